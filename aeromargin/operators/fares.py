"""Fare facts: the quarterly ticket sample, allocated to months in proportion to traffic.

Tickets and traffic are each aggregated by market and quarter and joined on that same key, so the
join needs no extra shuffle. Quarters are exploded into months only after the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.classes import fare_confidence
from aeromargin.functions.codes import truncate_airport_codes
from aeromargin.functions.numbers import safe_divide, sum_columns
from aeromargin.functions.periods import (
    month_index_in_quarter,
    quarter_months,
    year_and_quarter,
)
from aeromargin.operators.segments import build_segments
from aeromargin.schemas import FARES, MARKET_MONTH, MARKET_QUARTER
from aeromargin.session import get_shuffle_partitions

# Yield in dollars per passenger mile, used when it cannot be estimated from tickets.
FALLBACK_YIELD = 0.125

TICKET_TOTALS = ["tickets", "passengers", "revenue"]

# Aggregating and sorting this many traffic rows takes about 100 MB of task memory.
TRAFFIC_ROWS_PER_TASK = 200_000

_FLOWN_MEASURES = ("pax", "asms", "rpms")


def aggregate_quarterly_tickets(tickets: DataFrame) -> DataFrame:
    """Count conformed tickets and sum passengers and revenue by carrier, quarter and market."""
    return tickets.groupBy(MARKET_QUARTER).agg(
        F.expr("count(*) AS tickets"), *sum_columns("passengers", "revenue")
    )


def with_ticket_keys(segments: DataFrame) -> DataFrame:
    """Add the ticket join keys to monthly rows: year, quarter and three-character airport codes."""
    return segments.withColumns(_ticket_keys())


def expand_to_month_keys(market_quarters: DataFrame) -> DataFrame:
    """Explode each market-quarter into the keys of its three monthly fare rows."""
    return market_quarters.withColumn("month", F.explode(quarter_months())).select(
        MARKET_MONTH
    )


def pivot_quarterly_traffic(segments: DataFrame) -> DataFrame:
    """Pivot monthly traffic into three-element arrays, one row per carrier, quarter and market."""

    def build_monthly_array_sql(measure: str) -> str:
        monthly_sums = (
            f"sum({measure}) FILTER (WHERE slot = {slot})" for slot in range(3)
        )
        return f"array({', '.join(monthly_sums)})"

    monthly_arrays = {
        f"monthly_{measure}": build_monthly_array_sql(measure)
        for measure in _FLOWN_MEASURES
    }
    return (
        with_ticket_keys(segments)
        .withColumn("slot", month_index_in_quarter())
        .groupBy(MARKET_QUARTER)
        .agg(*named_expressions(quarter_pax="sum(pax)", **monthly_arrays))
    )


def unpivot_to_months(quarters: DataFrame) -> DataFrame:
    """Unpivot each row from :func:`pivot_quarterly_traffic` into three monthly rows.

    ``flown_pax``, ``flown_asms`` and ``flown_rpms`` are null for a month without a segment.
    """
    traffic_columns = {
        f"flown_{name}": F.expr(f"monthly_{name}[slot]") for name in _FLOWN_MEASURES
    }
    months = quarters.select("*", F.posexplode(quarter_months()).alias("slot", "month"))
    return months.withColumns(traffic_columns)


def get_flown_market_months(segments: DataFrame) -> DataFrame:
    """Return the :func:`unpivot_to_months` rows for months in which the market was flown."""
    return unpivot_to_months(pivot_quarterly_traffic(segments)).filter(
        "flown_asms IS NOT NULL"
    )


def quarter_share() -> Column:
    """Return a flown month's share of its quarter's passengers, or null if the quarter had none."""
    return safe_divide("flown_pax", "quarter_pax")


def allocate_tickets_by_traffic(
    ticket_totals: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Allocate ticketed quarters to months, adding ``share``, ``month_pax``, ``month_revenue``."""
    return _apportion_to_months(
        unpivot_to_months(ticket_totals.join(traffic, MARKET_QUARTER, "left"))
    )


def with_fare_metrics(months: DataFrame) -> DataFrame:
    """Add the fare fact columns to the output of :func:`allocate_tickets_by_traffic`."""
    return months.withColumns({"pax": F.col("month_pax"), **_fare_metric_columns()})


def build_fares(ticket_totals: DataFrame, segments: DataFrame) -> DataFrame:
    """Build fare facts from :func:`aggregate_quarterly_tickets` output and segment facts."""
    months = allocate_tickets_by_traffic(
        ticket_totals, pivot_quarterly_traffic(segments)
    )
    return with_fare_metrics(months).select(FARES.names)


def with_fares(segments: DataFrame, fares: DataFrame) -> DataFrame:
    """Join each segment to its market's yield, average fare, coverage and confidence."""
    return segments.join(fares.drop("pax"), MARKET_MONTH, "left")


def with_ticket_fares(
    segments: DataFrame, ticket_totals: DataFrame, keys: dict[str, Column] | None = None
) -> DataFrame:
    """Compute :func:`with_fares` output directly from tickets, for runs that do not store fares.

    A single shuffle of the segments by market and quarter serves both the traffic windows and the
    ticket join. Each window partition holds only three months of one market's aircraft types.
    Segments already partitioned this way skip the shuffle if ``keys`` gives the partition columns.
    """
    market_window = Window.partitionBy(MARKET_QUARTER).orderBy("month")
    month_window = market_window.rangeBetween(Window.currentRow, Window.currentRow)
    quarter_window = market_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_original_codes = segments.selectExpr(
        "*", "origin AS own_origin", "dest AS own_dest"
    )
    keyed_segments = with_original_codes.withColumns(keys or _ticket_keys())
    with_traffic_totals = keyed_segments.withColumns(
        {
            "flown_pax": F.sum("pax").over(month_window),
            "flown_rpms": F.sum("rpms").over(month_window),
            "quarter_pax": F.sum("pax").over(quarter_window),
        }
    )
    # Segments with longer airport codes count towards the truncated market's traffic but get no fare.
    has_fare = F.expr("tickets IS NOT NULL AND own_origin = origin AND own_dest = dest")
    metrics = {
        name: F.when(has_fare, metric)
        for name, metric in _fare_metric_columns().items()
    }
    return (
        _apportion_to_months(
            with_traffic_totals.join(ticket_totals, MARKET_QUARTER, "left")
        )
        .withColumns(
            {"origin": F.col("own_origin"), "dest": F.col("own_dest"), **metrics}
        )
        .select(*segments.columns, *metrics)
    )


def build_routes(traffic: DataFrame, ticket_totals: DataFrame) -> DataFrame:
    """Build :func:`with_ticket_fares` output from conformed traffic in one shuffle instead of two.

    A segment belongs to one market and quarter, so the same task can aggregate and price it.
    The partition count scales with the number of traffic rows to avoid spills.
    """
    required_partitions = 1 + traffic.count() // TRAFFIC_ROWS_PER_TASK
    num_partitions = max(
        required_partitions, get_shuffle_partitions(traffic.sparkSession)
    )
    keys = _ticket_keys()
    partitioned_traffic = traffic.repartition(
        num_partitions, *(keys.get(name, name) for name in MARKET_QUARTER)
    )
    key_columns = {f"ticket_{name}": key for name, key in keys.items()}
    segments = build_segments(
        partitioned_traffic.withColumns(key_columns), keep=list(key_columns)
    )
    partition_keys = {name: F.col(f"ticket_{name}") for name in keys}
    return with_ticket_fares(segments, ticket_totals, partition_keys).drop(*key_columns)


def _ticket_keys() -> dict[str, Column]:
    return {**year_and_quarter(), **truncate_airport_codes()}


def _apportion_to_months(months: DataFrame) -> DataFrame:
    """Allocate the quarter's ticket passengers and revenue by each month's share.

    A null share defaults to one third. Shares in a partly flown quarter therefore sum to more than
    1, but the excess falls in unflown months, which never join to a route.
    """
    months_with_share = months.withColumn(
        "share", F.coalesce(quarter_share(), F.lit(1 / 3))
    )
    return months_with_share.selectExpr(
        "*", "passengers * share AS month_pax", "revenue * share AS month_revenue"
    )


def _fare_metric_columns() -> dict[str, Column]:
    """Return the yield, average fare, coverage and confidence expressions.

    Sampled revenue is not scaled up, so a small sample gives a low yield, indicated by low coverage.
    """
    coverage = safe_divide("month_pax", "flown_pax", 0.0)
    return {
        "yield_est": safe_divide("month_revenue", "flown_rpms", FALLBACK_YIELD),
        "avg_fare": safe_divide("month_revenue", "month_pax"),
        "coverage": coverage,
        "confidence": fare_confidence(coverage),
    }
