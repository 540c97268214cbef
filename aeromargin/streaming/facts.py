"""Incrementally maintain the four fact tables from raw input streams.

Each streaming function returns an unstarted writer; the caller sets the trigger and checkpoint
location. The transformations reuse the batch operators, so streaming and batch results match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aeromargin import schemas
from aeromargin.functions import named_expressions
from aeromargin.functions.periods import (
    month_index_in_quarter,
    quarter_months,
    year_and_quarter,
)
from aeromargin.operators import conform, fares
from aeromargin.operators.allocation import allocate_to_routes
from aeromargin.operators.financials import FUEL_MEASURES, THOUSANDS, combine_filings
from aeromargin.operators.joins import broadcast_if_small
from aeromargin.operators.segments import select_flown_segments, aggregate_traffic
from aeromargin.policy import OPERATING_EXPENSES
from aeromargin.schemas import (
    CARRIER_MONTH,
    CARRIER_QUARTER,
    MARKET_MONTH,
    MARKET_QUARTER,
    SEGMENT_KEY,
    build_schema,
)
from aeromargin.sources import feeds
from aeromargin.sources.tables import Table
from aeromargin.sources.withdrawn import Withdrawals
from aeromargin.streaming.arrivals import for_each_change

LIVE_SEGMENTS = build_schema(
    schemas.SEGMENTS, source_rows=schemas.BIGINT, last_received_at=schemas.TIMESTAMP
)
LIVE_FARES = build_schema(
    schemas.FARES,
    quarter_tickets=schemas.BIGINT,
    quarter_passengers=schemas.DOUBLE,
    quarter_revenue=schemas.DOUBLE,
)
LIVE_FINANCIALS = build_schema(
    schemas.FINANCIALS, has_fuel=schemas.BOOLEAN, has_costs=schemas.BOOLEAN
)


def keep_segments(traffic: DataFrame, *, table: Table) -> DataStreamWriter:
    """Upsert changed segments and delete any left with no seats after a reversal."""
    return for_each_change(
        _aggregate_segments(traffic), lambda totals: _merge_segments(table, totals)
    )


def keep_fares(tickets: DataFrame, *, traffic: Table, table: Table) -> DataStreamWriter:
    """Upsert the three monthly rows of each changed market-quarter.

    ``traffic`` holds the output of ``pivot_quarterly_traffic``.
    """
    totals = fares.aggregate_quarterly_tickets(conform.kept_tickets(tickets))
    return for_each_change(
        totals, lambda batch_df: _merge_fares(table, batch_df, traffic)
    )


def reallocate_fares(
    markets: DataFrame | None, *, traffic: Table, table: Table
) -> None:
    """Reallocate ticket totals by current traffic for the given market-quarters (all if None)."""
    stored_fares = table.read()
    if markets is not None:
        month_keys = broadcast_if_small(fares.expand_to_month_keys(markets))
        stored_fares = table.read_around(month_keys).join(
            month_keys, MARKET_MONTH, "left_semi"
        )
    total_columns = named_expressions(
        **{name: f"quarter_{name}" for name in fares.TICKET_TOTALS}
    )
    quarters = stored_fares.filter(month_index_in_quarter() == 0).withColumns(
        year_and_quarter()
    )
    _merge_fares(table, quarters.select(*MARKET_QUARTER, *total_columns), traffic)


def keep_financials(
    fuel: DataFrame,
    costs: DataFrame,
    *,
    table: Table,
    cost_unit: float = THOUSANDS,
    withdrawals: Withdrawals = Withdrawals(),
) -> DataStreamWriter:
    """Upsert each changed carrier-month as soon as its fuel or cost filing arrives.

    ``cost_unit`` cannot be inferred because a stream's maximum value is not known in advance. The
    streaming state may still hold withdrawn filings, so ``withdrawals`` is applied to the output.
    """
    filings = combine_filings(
        conform.kept_fuel(fuel), conform.clean_costs(costs, cost_unit)
    )

    def process_batch(batch_df: DataFrame) -> None:
        table.upsert(exclude_withdrawn_filings(batch_df, withdrawals), CARRIER_MONTH)

    return for_each_change(filings, process_batch)


def exclude_withdrawn_filings(
    filings: DataFrame, withdrawals: Withdrawals
) -> DataFrame:
    """Zero out withdrawn filings and drop months left with neither a fuel nor a cost filing."""
    filing_types = {
        "has_fuel": (withdrawals.covers(feeds.FUEL), FUEL_MEASURES),
        "has_costs": (withdrawals.covers(feeds.COSTS), OPERATING_EXPENSES),
    }
    for flag, (is_withdrawn, measures) in filing_types.items():
        zeroed = {
            name: F.when(is_withdrawn, 0.0).otherwise(F.col(name)) for name in measures
        }
        filings = filings.withColumns({**zeroed, flag: F.col(flag) & ~is_withdrawn})
    return filings.filter("has_fuel OR has_costs")


def keep_economics(
    traffic: DataFrame,
    *,
    ticket_totals: Table,
    filings: DataFrame,
    segments: Table,
    economics: Table,
) -> DataStreamWriter:
    """Upsert changed segments, then recompute the economics of their carrier-quarters.

    New traffic changes the cost shares of its entire carrier-month, and its market's yield in all
    three months of the quarter. Nothing outside the carrier-quarter is affected.
    """

    def process_batch(totals: DataFrame) -> None:
        _merge_segments(segments, totals)
        recompute_economics(totals, ticket_totals, filings, segments, economics)

    return for_each_change(_aggregate_segments(traffic), process_batch)


def recompute_economics(
    changed_months: DataFrame,
    ticket_totals: Table,
    filings: DataFrame,
    segments: Table,
    economics: Table,
) -> None:
    """Recompute and replace the economics of the carrier-quarters containing ``changed_months``."""
    quarters = (
        changed_months.withColumns(year_and_quarter())
        .select(CARRIER_QUARTER)
        .distinct()
    )
    period_keys = broadcast_if_small(
        quarters.withColumn("month", F.explode(quarter_months()))
    )
    month_keys = period_keys.select(CARRIER_MONTH)
    stored_segments = segments.read_around(month_keys).select(schemas.SEGMENTS.names)
    affected_segments = stored_segments.join(month_keys, CARRIER_MONTH, "left_semi")
    tickets = ticket_totals.read_around(period_keys).join(
        period_keys, CARRIER_QUARTER, "left_semi"
    )
    routes = fares.with_ticket_fares(affected_segments, tickets)
    economics.merge(allocate_to_routes(routes, affected_segments, filings), month_keys)


def _merge_fares(table: Table, totals: DataFrame, traffic: Table) -> None:
    monthly_fares = fares.with_fare_metrics(
        fares.allocate_tickets_by_traffic(totals, traffic.read_around(totals))
    )
    renames = {name: f"quarter_{name}" for name in fares.TICKET_TOTALS}
    table.merge(
        monthly_fares.withColumnsRenamed(renames), fares.expand_to_month_keys(totals)
    )


def _aggregate_segments(traffic: DataFrame) -> DataFrame:
    audit_columns = named_expressions(
        source_rows="count(*)", last_received_at="max(received_at)"
    )
    return aggregate_traffic(conform.kept_traffic(traffic), *audit_columns)


def _merge_segments(table: Table, totals: DataFrame) -> None:
    table.merge(select_flown_segments(totals), totals.select(SEGMENT_KEY))
