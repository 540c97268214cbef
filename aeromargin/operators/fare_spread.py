"""Exact fare distributions by market and quarter, across all carriers.

Tickets are pre-aggregated by distinct fare in one scan, so only the aggregates are sorted. A skewed
market, which may hold a third of all tickets, is range-partitioned and sorted across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import sum_columns
from aeromargin.operators.conform import priced_tickets
from aeromargin.operators.joins import broadcast_if_small
from aeromargin.operators.ordering import with_running_totals
from aeromargin.schemas import MARKET

_FARE_GROUP = ["year", "quarter", *MARKET]


def compute_fare_percentiles(tickets: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th fare percentiles, weighted by paying passengers."""
    fare_stats = named_expressions(
        avg_fare="sum(revenue) / sum(passengers)",
        p10_fare=_weighted_fare_percentile(10),
        median_fare=_weighted_fare_percentile(50),
        p90_fare=_weighted_fare_percentile(90),
    )
    by_market = _build_cumulative_distribution(tickets, "passengers").groupBy(
        _FARE_GROUP
    )
    return by_market.agg(*sum_columns("tickets", "passengers"), *fare_stats)


def find_fare_outliers(
    tickets: DataFrame, factor: float, min_tickets: int
) -> DataFrame:
    """Return tickets priced above their market's ``median * factor`` or below ``median / factor``."""
    fares = _build_cumulative_distribution(tickets, "tickets").filter(
        F.col("total_weight") >= min_tickets
    )
    medians = fares.groupBy(_FARE_GROUP).agg(
        _weighted_fare_percentile(50).alias("median_fare")
    )
    # If the medians are too large to broadcast, adaptive query execution splits skewed markets.
    # Salting would require a third scan of the tickets.
    tickets_with_median = priced_tickets(tickets).join(
        broadcast_if_small(medians), _FARE_GROUP
    )
    fare, median = F.col("fare"), F.col("median_fare")
    side = (
        F.when(fare > median * factor, "high")
        .when(fare < median / factor, "low")
        .alias("side")
    )
    flagged_tickets = tickets_with_median.select(
        "mkt_id", "carrier", *_FARE_GROUP, fare, median, side
    )
    return flagged_tickets.filter("side IS NOT NULL")


def _build_cumulative_distribution(tickets: DataFrame, weight_column: str) -> DataFrame:
    """Return each distinct fare with its market's running and total sums of ``weight_column``."""
    aggregates = [F.expr("count(*) AS tickets"), *sum_columns("passengers", "revenue")]
    fares = priced_tickets(tickets).groupBy(*_FARE_GROUP, "fare").agg(*aggregates)
    return with_running_totals(fares, _FARE_GROUP, ["fare"], {"weight": weight_column})


def _weighted_fare_percentile(percent: int) -> Column:
    """Aggregate to the lowest fare whose cumulative weight reaches ``percent`` of the total."""
    return F.expr(
        f"min(if(running_weight * 100 >= total_weight * {percent}, fare, NULL))"
    )
