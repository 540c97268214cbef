"""Standard errors of sampled fares and the resulting confidence intervals for market margins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import sum_columns
from aeromargin.operators.conform import prevent_filter_pushdown
from aeromargin.operators.fares import with_ticket_keys
from aeromargin.operators.joins import join_summary
from aeromargin.schemas import MARKET_QUARTER
from aeromargin.session import materialize

# Standard normal critical value for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96


def compute_fare_standard_errors(tickets: DataFrame) -> DataFrame:
    """Compute ``itineraries``, ``avg_fare`` and its ``standard_error`` per market-quarter.

    The sampling unit is the itinerary, so this is the standard error of a ratio estimator over
    itineraries; it is null if there is only one. Residuals are computed in a second pass because
    raw moments would suffer catastrophic cancellation.
    """
    valid_tickets = prevent_filter_pushdown(tickets, "passengers").filter(
        "passengers > 0"
    )
    itineraries = materialize(
        valid_tickets.groupBy(*MARKET_QUARTER, "itin_id").agg(
            *sum_columns("passengers", "revenue")
        )
    )
    fares = itineraries.groupBy(MARKET_QUARTER).agg(
        F.expr("sum(revenue) / sum(passengers) AS avg_fare")
    )
    variance_sql = "try_divide(count(*), count(*) - 1) * sum(pow(revenue - avg_fare * passengers, 2))"
    agg_exprs = named_expressions(
        itineraries="count(*)", standard_error=f"sqrt({variance_sql}) / sum(passengers)"
    )
    itineraries_with_fares = join_summary(itineraries, fares, MARKET_QUARTER)
    return itineraries_with_fares.groupBy(*MARKET_QUARTER, "avg_fare").agg(*agg_exprs)


def compute_margin_intervals(
    economics: DataFrame, standard_errors: DataFrame
) -> DataFrame:
    """Compute fare-based margin, 95% confidence bounds and ``verdict`` per flown market-quarter."""
    markets = (
        with_ticket_keys(economics)
        .groupBy(MARKET_QUARTER)
        .agg(*sum_columns("pax", "total_cost"))
    )
    margin = F.expr("pax * avg_fare - total_cost")
    half_width = Z_SCORE_95 * F.col("pax") * F.col("standard_error")
    verdict = (
        F.when(half_width.isNull(), "unknown")
        .when(margin - half_width > 0, "earns")
        .when(margin + half_width < 0, "loses")
        .otherwise("undecided")
    )
    interval_exprs = named_expressions(
        fare_margin=margin,
        margin_low=margin - half_width,
        margin_high=margin + half_width,
        verdict=verdict,
    )
    joined = markets.filter("pax > 0").join(standard_errors, MARKET_QUARTER, "left")
    joined = joined.na.fill(0, "itineraries")
    return joined.select(
        *markets.columns, "itineraries", "avg_fare", "standard_error", *interval_exprs
    )
