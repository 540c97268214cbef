"""Monitor the input feeds for data quality and monthly completeness."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aeromargin.functions import named_expressions
from aeromargin.functions.codes import clean_carrier
from aeromargin.functions.periods import (
    is_valid_period,
    month_index_in_quarter,
    quarter_months,
    quarter_of,
    utc_date,
)
from aeromargin.operators import conform
from aeromargin.operators.quality import traffic_rule_violations
from aeromargin.schemas import (
    BIGINT,
    BOOLEAN,
    CARRIER_MONTH,
    CARRIER_QUARTER,
    DATE,
    STRING,
    TIMESTAMP,
    build_schema,
)
from aeromargin.sources.tables import Table
from aeromargin.streaming.arrivals import for_each_change

# A row is late if it arrives more than this many days after the end of its month.
LATE_AFTER_DAYS = 90

# Alert if more than 1 in N of a day's rows failed validation, or more than 1 in N arrived late.
ALERT_ONE_IN = 10

ARRIVALS_SCHEMA = build_schema(
    arrival_day=DATE,
    carrier=STRING,
    row_count=BIGINT,
    failed_rows=BIGINT,
    late_rows=BIGINT,
    alert=BOOLEAN,
    arrival_year=STRING,
)

_FIRST_ARRIVAL_COLUMNS = ["traffic_at", "fuel_at", "costs_at", "tickets_at"]
READINESS_SCHEMA = build_schema(
    carrier=STRING,
    month=STRING,
    **dict.fromkeys([*_FIRST_ARRIVAL_COLUMNS, "ready_at"], TIMESTAMP),
)


def daily_arrivals(traffic: DataFrame) -> DataFrame:
    """Count total, failed and late raw rows per UTC arrival day and carrier, with an alert flag."""
    arrival_day = utc_date("received_at")
    month_end = F.when(
        is_valid_period("month"), F.expr("last_day(make_date(year, month, 1))")
    )
    flagged_df = traffic.select(
        *named_expressions(
            arrival_day=arrival_day,
            carrier=F.coalesce(clean_carrier("carrier"), F.lit("")),
            failed=traffic_rule_violations() != "",
            late=F.datediff(arrival_day, month_end) > LATE_AFTER_DAYS,
        )
    )
    count_exprs = named_expressions(
        row_count="count(*)", failed_rows="count_if(failed)", late_rows="count_if(late)"
    )
    return (
        flagged_df.groupBy("arrival_day", "carrier")
        .agg(*count_exprs)
        .selectExpr(
            "*",
            f"greatest(failed_rows, late_rows) * {ALERT_ONE_IN} > row_count AS alert",
            "string(year(arrival_day)) AS arrival_year",
        )
    )


def readiness(
    traffic: DataFrame, fuel: DataFrame, costs: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return each feed's first valid arrival time per carrier-month, and when all four had arrived.

    State is keyed by quarter to avoid tripling the rows of tickets, by far the largest feed.
    """
    feeds = (
        conform.kept_traffic(traffic),
        conform.kept_fuel(fuel),
        conform.clean_costs(costs, unit=1.0),
        conform.kept_tickets(tickets),
    )
    arrivals = reduce(
        DataFrame.unionByName, map(_select_arrival_times, feeds, _FIRST_ARRIVAL_COLUMNS)
    )

    def build_first_arrivals_sql(feed: str) -> str:
        month_filters = (
            f"feed = '{feed}' AND (slot IS NULL OR slot = {month_index})"
            for month_index in range(3)
        )
        min_exprs = (
            f"min(received_at) FILTER (WHERE {condition})"
            for condition in month_filters
        )
        return f"array({', '.join(min_exprs)})"

    latest_arrival = F.greatest(*_FIRST_ARRIVAL_COLUMNS)
    all_arrived = F.expr(
        " AND ".join(f"{feed} IS NOT NULL" for feed in _FIRST_ARRIVAL_COLUMNS)
    )
    return (
        arrivals.groupBy(CARRIER_QUARTER)
        .agg(
            *named_expressions(
                **{
                    feed: build_first_arrivals_sql(feed)
                    for feed in _FIRST_ARRIVAL_COLUMNS
                }
            )
        )
        .select("*", F.posexplode(quarter_months()).alias("slot", "month"))
        .select(
            *CARRIER_MONTH,
            *named_expressions(
                **{feed: f"{feed}[slot]" for feed in _FIRST_ARRIVAL_COLUMNS}
            ),
        )
        .filter(latest_arrival.isNotNull())
        .withColumn("ready_at", F.when(all_arrived, latest_arrival))
    )


def keep_arrivals(traffic: DataFrame, *, table: Table) -> DataStreamWriter:
    """Upsert the changed rows of :func:`daily_arrivals` after each micro-batch."""
    merge_key = ["arrival_year", "arrival_day", "carrier"]
    return for_each_change(
        daily_arrivals(traffic), lambda batch_df: table.upsert(batch_df, merge_key)
    )


def keep_readiness(*feeds: DataFrame, table: Table) -> DataStreamWriter:
    """Upsert the changed rows of :func:`readiness` after each micro-batch."""
    return for_each_change(
        readiness(*feeds), lambda batch_df: table.upsert(batch_df, CARRIER_MONTH)
    )


def _select_arrival_times(kept: DataFrame, feed: str) -> DataFrame:
    """Select arrival times. Quarterly rows have a null ``slot`` and apply to all three months."""
    if "month" in kept.columns:
        period_columns = named_expressions(
            quarter=quarter_of(), slot=month_index_in_quarter()
        )
    else:
        period_columns = named_expressions(quarter="quarter", slot="int(NULL)")
    return kept.select(
        "carrier", "year", *period_columns, F.lit(feed).alias("feed"), "received_at"
    )
