"""Incrementally update stored segments and fares from late-arriving filings."""

import logging
from collections.abc import Callable
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin import schemas
from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import sum_columns
from aeromargin.functions.periods import quarter_months
from aeromargin.operators.conform import TRAFFIC_MEASURES
from aeromargin.operators.fares import (
    TICKET_TOTALS,
    build_fares,
    expand_to_month_keys,
    aggregate_quarterly_tickets,
    with_ticket_keys,
)
from aeromargin.operators.joins import broadcast_if_small
from aeromargin.operators.segments import (
    TRAFFIC_TOTALS,
    select_flown_segments,
    aggregate_traffic,
)
from aeromargin.plans.inputs import Inputs, RawTables
from aeromargin.schemas import (
    BOOLEAN,
    MARKET_QUARTER,
    SEGMENT_KEY,
    STRING,
    build_schema,
)
from aeromargin.session import run_concurrently
from aeromargin.sources import feeds
from aeromargin.sources.deliveries import FileLedger, deduplicate_across_deliveries
from aeromargin.sources.folders import Folder
from aeromargin.sources.tables import Table
from aeromargin.sources.warehouse import Warehouse
from aeromargin.sources.withdrawn import Withdrawals

log = logging.getLogger(__name__)

_TRAFFIC_TOTALS_SCHEMA = build_schema(
    **dict.fromkeys(SEGMENT_KEY, STRING),
    **dict.fromkeys(TRAFFIC_MEASURES, schemas.DOUBLE),
    distance_rows=schemas.BIGINT,
    delivery=STRING,
)
_TICKET_TOTALS_SCHEMA = build_schema(
    **dict.fromkeys(schemas.CARRIER_MARKET, STRING),
    year=schemas.INT,
    quarter=schemas.INT,
    tickets=schemas.BIGINT,
    passengers=schemas.DOUBLE,
    revenue=schemas.DOUBLE,
    delivery=STRING,
)


class IncrementalFacts:
    """Segments and fares updated incrementally from named deliveries of raw rows.

    The facts are not additive: they hold mean distances and truncated counts, and omit segments
    without seats. Each delivery's additive totals are therefore stored in their own partition, and
    the affected keys are recomputed from the totals of all deliveries. Every step is idempotent,
    and deliveries marked as applied are skipped. A row's ``delivery`` column identifies the last
    delivery that affected it.
    """

    def __init__(self, folder: Folder, buckets: int | None = None):
        segments_schema = build_schema(
            schemas.SEGMENTS, delivery=STRING, inserted=BOOLEAN
        )
        fares_schema = build_schema(schemas.FARES, delivery=STRING)
        make_table = partial(
            Table, folder, partition_by=["month"], by_market=True, buckets=buckets
        )
        self.segments = make_table("segments", segments_schema)
        self.fares = make_table("fares", fares_schema)
        self._traffic = Table(
            folder, "traffic_sums", _TRAFFIC_TOTALS_SCHEMA, ["delivery", "month"]
        )
        self._tickets = Table(
            folder,
            "ticket_sums",
            _TICKET_TOTALS_SCHEMA,
            ["delivery", "year", "quarter"],
        )
        self.folder = folder
        self._applied = folder / "applied"

    def merge_traffic(self, delivery: str, inputs: Inputs) -> None:
        """Insert, update and delete the segments affected by a delivery's traffic."""
        marker = f"traffic-{quote(delivery, safe='')}"
        if self._applied.has(marker):
            log.info("The traffic of delivery %s is already applied", delivery)
            return
        history = _record(self._traffic, delivery, aggregate_traffic(inputs.traffic()))
        in_delivery = F.col("delivery") == delivery
        affected_keys = history.filter(in_delivery).select(SEGMENT_KEY)
        if self.segments.is_complete():
            affected_keys = broadcast_if_small(affected_keys)
            history = self._traffic.read_around(affected_keys).join(
                affected_keys, SEGMENT_KEY, "left_semi"
            )
        prior_seats = F.sum(F.when(~in_delivery, F.col("seats")))
        prior_distance = F.sum(F.when(~in_delivery, F.col("distance")))
        was_stored = (prior_seats * prior_distance > 0).eqNullSafe(True)
        totals = history.groupBy(SEGMENT_KEY).agg(
            *sum_columns(*TRAFFIC_TOTALS),
            *named_expressions(delivery=F.lit(delivery), inserted=~was_stored),
        )
        self.segments.merge(select_flown_segments(totals), affected_keys)
        self._applied.mark(marker)

    def refresh_fares(self, delivery: str, inputs: Inputs) -> None:
        """Merge a delivery's traffic and tickets, and rebuild the affected market-quarters' fares.

        All three months are rebuilt, because late traffic in one changes the shares of the others.
        """
        marker = f"fares-{quote(delivery, safe='')}"
        if self._applied.has(marker):
            log.info("The tickets of delivery %s are already applied", delivery)
            return
        tickets, _ = run_concurrently(
            inputs.spark,
            lambda: _record(
                self._tickets, delivery, aggregate_quarterly_tickets(inputs.tickets())
            ),
            lambda: self.merge_traffic(delivery, inputs),
        )
        in_delivery = F.col("delivery") == delivery
        late_traffic = with_ticket_keys(self._traffic.read().filter(in_delivery))
        late_tickets = tickets.filter(in_delivery)
        affected_keys = late_tickets.select(MARKET_QUARTER).union(
            late_traffic.select(MARKET_QUARTER)
        )
        self._rebuild_fares(delivery, affected_keys)
        self._applied.mark(marker)

    def withdraw(self, withdrawals: Withdrawals) -> None:
        """Delete withdrawn filings from every delivery's totals and from the facts.

        Withdrawn traffic changes its markets' fares for the whole quarter. The traffic totals
        identify those markets, so they are deleted last to keep an interrupted call safe to retry.
        """
        if withdrawals.filings(feeds.TICKETS):
            self._tickets.delete(withdrawals.covers(feeds.TICKETS, quarter_months()[0]))
            self.fares.delete(withdrawals.covers(feeds.TICKETS))
        if withdrawals.filings(feeds.TRAFFIC):
            is_withdrawn = withdrawals.covers(feeds.TRAFFIC)
            self.segments.delete(is_withdrawn)
            if self.fares.is_complete():
                withdrawn_traffic = with_ticket_keys(
                    self._traffic.read().filter(is_withdrawn)
                )
                self._rebuild_fares(
                    "withdrawal", withdrawn_traffic.select(MARKET_QUARTER)
                )
            self._traffic.delete(is_withdrawn)

    def _rebuild_fares(self, delivery: str, affected_keys: DataFrame) -> None:
        tickets, segments, month_keys = (
            self._tickets.read(),
            self.segments.read(),
            expand_to_month_keys(affected_keys),
        )
        if self.fares.is_complete():
            affected_keys = broadcast_if_small(affected_keys.distinct())
            month_keys = broadcast_if_small(expand_to_month_keys(affected_keys))
            tickets = self._tickets.read_around(affected_keys)
            segments = with_ticket_keys(self.segments.read_around(month_keys))
            tickets, segments = (
                df.join(affected_keys, MARKET_QUARTER, "left_semi")
                for df in (tickets, segments)
            )
        fares = build_fares(
            tickets.groupBy(MARKET_QUARTER).agg(*sum_columns(*TICKET_TOTALS)), segments
        )
        self.fares.merge(fares.withColumn("delivery", F.lit(delivery)), month_keys)


def segments_late_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_load_until: str = "2023-10-01T00:00:00Z",
    buckets: int | None = None,
) -> DataFrame:
    """Merge the traffic that has arrived since the last run into the stored segments.

    A new warehouse gets an initial load of the rows received before ``first_load_until``.
    ``change_type`` shows whether a segment was inserted, updated or unchanged in the latest merge.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source_feeds = [feeds.TRAFFIC]
    facts = IncrementalFacts(warehouse.folder / "late_segments", buckets)
    is_latest = _apply_pending_deliveries(
        warehouse, facts, data_dir, source_feeds, first_load_until, facts.merge_traffic
    )
    change_type = (
        F.when(~is_latest, "unchanged")
        .when(F.col("inserted"), "inserted")
        .otherwise("updated")
    )
    return facts.segments.read().select(
        *schemas.SEGMENTS.names, change_type.alias("change_type")
    )


def fares_late_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_load_until: str = "2024-03-01T00:00:00Z",
    buckets: int | None = None,
) -> DataFrame:
    """Refresh the stored fares for only the markets affected by new tickets or traffic.

    A new warehouse gets an initial load of the rows received before ``first_load_until``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source_feeds = [feeds.TRAFFIC, feeds.TICKETS]
    facts = IncrementalFacts(warehouse.folder / "late_fares", buckets)
    is_latest = _apply_pending_deliveries(
        warehouse, facts, data_dir, source_feeds, first_load_until, facts.refresh_fares
    )
    return facts.fares.read().select(*schemas.FARES.names, is_latest.alias("refreshed"))


def _apply_pending_deliveries(
    warehouse: Warehouse,
    facts: IncrementalFacts,
    data_dir: str,
    source_feeds: list[feeds.Feed],
    first_load_until: str,
    apply_delivery: Callable[[str, Inputs], None],
) -> Column:
    """Apply pending deliveries and return a predicate for the rows affected by the latest one.

    The new files discovered by a run form one delivery. Only the first batch is split by
    ``received_at``, into the initial load and the remainder. New withdrawals are applied first.
    """
    folder = facts.folder
    withdrawals = Withdrawals.read(warehouse.root)
    withdrawals.start_over_for_copies(folder)
    ledger = FileLedger(folder, data_dir, source_feeds)
    run_markers = folder / "done"
    runs = ledger.update()
    with withdrawals.news(folder) as new_withdrawals:
        facts.withdraw(new_withdrawals)

    def build_inputs(
        delivery: str, raw_by_feed: dict[str, DataFrame], received_filter: Column
    ) -> Inputs:
        batch = {name: raw.filter(received_filter) for name, raw in raw_by_feed.items()}
        if withdrawals.drops_copies:
            batch = {
                feed.name: deduplicate_across_deliveries(
                    folder, feed, delivery, batch[feed.name]
                )
                for feed in source_feeds
            }
        return RawTables(
            folder.spark, data_dir, replaced=batch, withdrawals=withdrawals
        )

    # Persist the cutoff so that a resumed initial load splits at the same timestamp.
    if not folder.note("first_load_until"):
        folder.mark("first_load_until", first_load_until)
    cutoff = F.lit(folder.note("first_load_until")).cast("timestamp")
    before_cutoff = (F.col("received_at") < cutoff).eqNullSafe(True)
    for run in (run for run in runs if not run_markers.has(str(run))):
        raw_by_feed = {feed.name: ledger.rows(feed, run) for feed in source_feeds}
        filters = (
            {f"files-{run}": F.lit(True)}
            if run
            else {"first-load": before_cutoff, "files-0": ~before_cutoff}
        )
        for delivery, received_filter in filters.items():
            apply_delivery(
                delivery, build_inputs(delivery, raw_by_feed, received_filter)
            )
        run_markers.mark(
            str(run),
            "empty" if all(raw.isEmpty() for raw in raw_by_feed.values()) else "",
        )
    latest_run = next(
        (run for run in reversed(runs) if run_markers.note(str(run)) != "empty"), 0
    )
    return F.col("delivery") == f"files-{latest_run}"


def _record(history: Table, delivery: str, totals: DataFrame) -> DataFrame:
    """Write one delivery's totals to the history table and return the full history."""
    history.replace_partitions(totals.withColumn("delivery", F.lit(delivery)))
    return history.read()
