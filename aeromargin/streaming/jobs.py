"""Streaming jobs. Each processes the data added since its last run and returns its output table.

Schedule a job with the same ``warehouse_dir`` on every run: its tables and checkpoint are stored
there under ``live/``. Feeds should be append-only directories. If a streamed feed is a single file
and that file changes, the job reprocesses everything.

The four fact table jobs also apply the warehouse's withdrawals. Withdrawn filings are removed in
place, and only a withdrawal of duplicates triggers a full rebuild. The other jobs record what was
received, so withdrawals do not affect them.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.operators.fares import (
    expand_to_month_keys,
    aggregate_quarterly_tickets,
    pivot_quarterly_traffic,
)
from aeromargin.operators.financials import THOUSANDS, combine_filings, detect_unit
from aeromargin.operators.segments import (
    HAS_CAPACITY,
    aggregate_traffic,
    with_traffic_metrics,
)
from aeromargin.plans.facts import Facts
from aeromargin.plans.inputs import Inputs, RawTables
from aeromargin.policy import COSTS
from aeromargin.schemas import (
    CARRIER_MONTH,
    PRICED_ECONOMICS,
    SEGMENT_KEY,
    STRING,
    build_schema,
)
from aeromargin.session import create_small_dataframe
from aeromargin.sources import feeds
from aeromargin.sources.folders import Folder
from aeromargin.sources.tables import Table
from aeromargin.sources.warehouse import Warehouse
from aeromargin.sources.withdrawn import Withdrawals
from aeromargin.streaming import facts, ingest, monitors
from aeromargin.streaming.arrivals import process_new_rows, reset_checkpoint_if_changed
from aeromargin.streaming.at_rest import StaticFeeds


def stream_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Incrementally update segment facts for all carriers from the traffic stream."""
    job_folder, withdrawals = _prepare_fact_job(
        spark, data_dir, warehouse_dir, "segments", [feeds.TRAFFIC]
    )
    table = Table(
        job_folder,
        "segments",
        facts.LIVE_SEGMENTS,
        ["month"],
        by_market=True,
        buckets=buckets,
    )
    with withdrawals.news(job_folder) as new_withdrawals:
        table.delete(new_withdrawals.covers(feeds.TRAFFIC))
    consumer = partial(facts.keep_segments, table=table)
    process_new_rows(data_dir, [feeds.TRAFFIC], job_folder, consumer, withdrawals)
    return table.read()


def stream_fares(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Incrementally update market yields and confidence from streamed tickets and static traffic.

    A new traffic file triggers reallocation of only the market-quarters it contains.
    """
    job_folder, withdrawals = _prepare_fact_job(
        spark, data_dir, warehouse_dir, "fares", [feeds.TICKETS]
    )
    table = Table(
        job_folder,
        "fares",
        facts.LIVE_FARES,
        ["month"],
        by_market=True,
        buckets=buckets,
    )
    traffic = StaticFeeds(
        job_folder, data_dir, [feeds.TRAFFIC], _aggregate_market_traffic, withdrawals
    )
    tables = {"traffic": traffic.totals, "table": table}

    def recompute(new_inputs: Inputs | None) -> None:
        if table.is_complete():
            facts.reallocate_fares(
                new_inputs and _aggregate_market_traffic(new_inputs), **tables
            )

    with withdrawals.news(job_folder) as new_withdrawals:
        table.delete(new_withdrawals.covers(feeds.TICKETS))
    traffic.follow(recompute)
    process_new_rows(
        data_dir,
        [feeds.TICKETS],
        job_folder,
        partial(facts.keep_fares, **tables),
        withdrawals,
    )
    return table.read().drop("quarter_passengers", "quarter_revenue")


def stream_financials(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    cost_unit: float = THOUSANDS,
) -> DataFrame:
    """Incrementally combine the fuel and cost filing streams into monthly totals."""
    streamed = [feeds.FUEL, feeds.COSTS]
    job_folder, withdrawals = _prepare_fact_job(
        spark, data_dir, warehouse_dir, "financials", streamed
    )
    table = Table(job_folder, "financials", facts.LIVE_FINANCIALS)
    with withdrawals.news(job_folder) as new_withdrawals:
        if new_withdrawals.filings(*streamed) and table.is_complete():
            table.overwrite(
                facts.exclude_withdrawn_filings(table.read(), new_withdrawals)
            )
    options = dict(table=table, cost_unit=cost_unit, withdrawals=withdrawals)
    process_new_rows(
        data_dir,
        streamed,
        job_folder,
        partial(facts.keep_financials, **options),
        withdrawals,
    )
    return table.read()


def stream_route_economics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Incrementally update route margins from streamed traffic and static tickets and filings.

    A new ticket, fuel or cost file triggers reallocation of only the carrier-quarters it contains.
    """
    job_folder, withdrawals = _prepare_fact_job(
        spark, data_dir, warehouse_dir, "economics", [feeds.TRAFFIC]
    )
    make_table = partial(
        Table, job_folder, partition_by=["month"], by_carrier=True, buckets=buckets
    )
    segments = make_table("segments", facts.LIVE_SEGMENTS)
    table = make_table("economics", PRICED_ECONOMICS)
    static_feeds = [feeds.TICKETS, feeds.FUEL, feeds.COSTS]
    static_inputs = StaticFeeds(
        job_folder, data_dir, static_feeds, _aggregate_tickets, withdrawals
    )
    costs = withdrawals.remaining(feeds.COSTS, feeds.COSTS.read(spark, data_dir))
    unit = detect_unit(costs).first().unit
    filings = Facts(
        RawTables(spark, data_dir, cost_unit=unit, withdrawals=withdrawals)
    ).filings
    tables = dict(
        ticket_totals=static_inputs.totals,
        filings=filings,
        segments=segments,
        economics=table,
    )

    def recompute(new_inputs: Inputs | None) -> None:
        if segments.is_complete():
            # The unit is inferred from all cost rows, so a change to it invalidates every month.
            is_incremental = new_inputs and job_folder.note("cost_unit") == str(unit)
            facts.recompute_economics(
                _filed_months(new_inputs) if is_incremental else segments.read(),
                **tables,
            )
        job_folder.mark("cost_unit", str(unit))

    static_inputs.follow(recompute)
    with withdrawals.news(job_folder) as new_withdrawals:
        if new_withdrawals.filings(feeds.TRAFFIC) and segments.is_complete():
            segments.delete(new_withdrawals.covers(feeds.TRAFFIC))
            facts.recompute_economics(
                _withdrawn_traffic_months(spark, new_withdrawals), **tables
            )
    process_new_rows(
        data_dir,
        [feeds.TRAFFIC],
        job_folder,
        partial(facts.keep_economics, **tables),
        withdrawals,
    )
    return table.read().select(
        *SEGMENT_KEY, "asms", "rpms", "revenue", *COSTS, "total_cost", "margin"
    )


def stream_ticket_dedup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Emit each ticket exactly once, no matter how often or how late its duplicates arrive."""
    job_folder = _home(spark, data_dir, warehouse_dir, "tickets", [feeds.TICKETS])
    table = ingest.batch_table(job_folder, "tickets", ingest.UNIQUE_TICKETS_SCHEMA)
    process_new_rows(
        data_dir,
        [feeds.TICKETS],
        job_folder,
        partial(ingest.append_new_tickets, table=table),
    )
    return table.read().drop("batch_no")


def stream_arrival_monitor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count incoming traffic rows per carrier and day, alerting if too many are invalid or late."""
    job_folder = _home(spark, data_dir, warehouse_dir, "arrivals", [feeds.TRAFFIC])
    table = Table(job_folder, "arrivals", monitors.ARRIVALS_SCHEMA, ["arrival_year"])
    process_new_rows(
        data_dir,
        [feeds.TRAFFIC],
        job_folder,
        partial(monitors.keep_arrivals, table=table),
    )
    return table.read().drop("arrival_year")


def stream_close_readiness(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report when each carrier-month has received all four feeds and is ready for allocation."""
    monitored_feeds = [feeds.TRAFFIC, feeds.FUEL, feeds.COSTS, feeds.TICKETS]
    job_folder = _home(spark, data_dir, warehouse_dir, "readiness", monitored_feeds)
    table = Table(job_folder, "readiness", monitors.READINESS_SCHEMA)
    process_new_rows(
        data_dir,
        monitored_feeds,
        job_folder,
        partial(monitors.keep_readiness, table=table),
    )
    return table.read()


def stream_extract_folder(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each incoming CSV file exactly once and return the file ledger."""
    job_folder = _home(
        spark, data_dir, warehouse_dir, "extracts", [feeds.EXTRACT_FILES]
    )
    process_new_rows(
        data_dir,
        [feeds.EXTRACT_FILES],
        job_folder,
        partial(ingest.load_extracts, folder=job_folder),
    )
    return (
        ingest.batch_table(job_folder, "ledger", ingest.LEDGER_SCHEMA)
        .read()
        .drop("batch_no")
    )


def _home(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    name: str,
    streamed: Sequence[feeds.Feed],
) -> Folder:
    job_folder = Warehouse(spark, warehouse_dir).folder / "live" / name
    reset_checkpoint_if_changed(data_dir, streamed, job_folder)
    return job_folder


def _prepare_fact_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    name: str,
    streamed: Sequence[feeds.Feed],
) -> tuple[Folder, Withdrawals]:
    """Reset a fact job's state if needed, and return its folder and this run's withdrawals."""
    warehouse = Warehouse(spark, warehouse_dir)
    job_folder = warehouse.folder / "live" / name
    withdrawals = Withdrawals.read(warehouse.root)
    withdrawals.start_over_for_copies(job_folder)
    reset_checkpoint_if_changed(data_dir, streamed, job_folder)
    return job_folder, withdrawals


def _withdrawn_traffic_months(
    spark: SparkSession, withdrawals: Withdrawals
) -> DataFrame:
    filings = withdrawals.filings(feeds.TRAFFIC)
    carrier_months = [
        (filing.carrier, month) for filing in filings for month in filing.months
    ]
    return create_small_dataframe(
        spark, carrier_months, build_schema(carrier=STRING, month=STRING)
    )


def _aggregate_tickets(rows: Inputs) -> DataFrame:
    return aggregate_quarterly_tickets(rows.tickets())


def _aggregate_market_traffic(rows: Inputs) -> DataFrame:
    """Aggregate traffic by market-quarter.

    Markets with no seats are kept with empty totals, so reversal-only changes are still detected.
    """
    metrics = with_traffic_metrics(aggregate_traffic(rows.traffic()))
    masked_metrics = {
        name: F.when(F.expr(HAS_CAPACITY), F.col(name))
        for name in ("pax", "asms", "rpms")
    }
    return pivot_quarterly_traffic(metrics.withColumns(masked_metrics))


def _filed_months(rows: Inputs) -> DataFrame:
    filing_months = combine_filings(rows.fuel(), rows.costs()).select(CARRIER_MONTH)
    return filing_months.union(
        expand_to_month_keys(rows.tickets()).select(CARRIER_MONTH)
    )
