"""Yield-based and fare-based route revenue estimates and their accuracy.

``routes`` are segments joined to their market's fare columns, as returned by ``fares.with_fares``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.codes import truncate_airport_codes
from aeromargin.functions.numbers import (
    finite_or_null,
    safe_divide,
    sum_columns,
    weighted_mean,
)
from aeromargin.functions.periods import is_valid_period, year_and_quarter
from aeromargin.operators.allocation import with_revenue
from aeromargin.operators.conform import normalize_and_filter_carrier
from aeromargin.operators.joins import join_summary
from aeromargin.schemas import CARRIER_MONTH, CARRIER_QUARTER, SEGMENT_KEY

BY_YIELD = "yield"
BY_FARE = "fare"


def compare_revenue(routes: DataFrame) -> DataFrame:
    """Compare yield-based revenue (RPMs * yield) with fare-based revenue (pax * average fare)."""
    return (
        with_revenue(routes)
        .select(
            *SEGMENT_KEY,
            *named_expressions(yield_revenue="revenue", fare_revenue="pax * avg_fare"),
        )
        .withColumn("revenue_ratio", safe_divide("yield_revenue", "fare_revenue"))
    )


def summarize_fare_coverage(routes: DataFrame) -> DataFrame:
    """Aggregate traffic and revenue by fare confidence level, using ``none`` for missing fares."""
    confidence_totals = (
        with_revenue(routes)
        .na.fill("none", ["confidence"])
        .groupBy(*CARRIER_MONTH, "confidence")
        .agg(F.expr("count(*) AS routes"), *sum_columns("rpms", "revenue"))
    )
    # Each window partition has at most four rows, one per confidence level.
    month_rpms = F.sum("rpms").over(Window.partitionBy(CARRIER_MONTH))
    return confidence_totals.withColumn(
        "rpm_share", F.when(month_rpms > 0, F.col("rpms") / month_rpms)
    )


def build_flown_quarters(
    segments: DataFrame, revenue: DataFrame, sampling: DataFrame
) -> DataFrame:
    """Return flown carrier-quarters with ``reported`` revenue and ``declared_rate``, if positive.

    The rate is the passenger-weighted mean of the units' sampling rates. Rates above 1 are treated
    as percentages, and rates outside 0 to 100 are ignored. Filings are not deduplicated.
    """

    def aggregate_by_quarter(
        raw_df: DataFrame, name: str, agg_expr: Column
    ) -> DataFrame:
        filings = normalize_and_filter_carrier(
            raw_df.filter(is_valid_period("quarter"))
        )
        return (
            filings.groupBy(CARRIER_QUARTER)
            .agg(agg_expr.alias(name))
            .filter(f"{name} > 0")
        )

    valid_rate_sql = "CASE WHEN sampling_rate BETWEEN 0 AND 100 THEN sampling_rate END"
    rate = weighted_mean(
        f"{valid_rate_sql} / if(sampling_rate > 1, 100, 1)", "ticketed_passengers"
    )
    reported = aggregate_by_quarter(
        revenue, "reported", F.sum(finite_or_null("passenger_revenue"))
    )
    return (
        segments.withColumns(year_and_quarter())
        .select(CARRIER_QUARTER)
        .distinct()
        .join(reported, CARRIER_QUARTER, "left")
        .join(
            aggregate_by_quarter(sampling, "declared_rate", rate),
            CARRIER_QUARTER,
            "left",
        )
    )


def find_quarter_caveats(quarters: DataFrame) -> DataFrame:
    """Find :func:`build_flown_quarters` rows missing reported revenue or a sampling rate.

    Quarters without revenue cannot be reconciled; those without a rate count as fully sampled.
    """
    missing_flags = named_expressions(
        lacks_revenue="reported IS NULL", lacks_rate="declared_rate IS NULL"
    )
    return quarters.select(*CARRIER_QUARTER, *missing_flags).filter(
        "lacks_revenue OR lacks_rate"
    )


def estimate_yield_and_fare_revenue(
    routes: DataFrame, quarters: DataFrame
) -> DataFrame:
    """Estimate each route's ``yield_revenue`` (grossed up from the sample) and ``fare_revenue``.

    The fallback yield already represents all passengers, so it is not grossed up. It applies to
    markets with no tickets or no passenger miles.
    """
    market_window = Window.partitionBy(
        *CARRIER_MONTH, *truncate_airport_codes().values()
    )
    is_sampled = F.col("yield_est").isNotNull() & (
        F.sum("rpms").over(market_window) > 0
    )
    route_revenue = with_revenue(routes.withColumn("is_sampled", is_sampled))
    rates = quarters.selectExpr(
        *CARRIER_QUARTER, "coalesce(declared_rate, 1) AS sampling_rate"
    )
    yield_revenue_sql = "if(is_sampled, revenue / sampling_rate, revenue)"
    fare_revenue_sql = f"coalesce(pax * avg_fare, {yield_revenue_sql})"
    estimate_exprs = named_expressions(
        yield_revenue=yield_revenue_sql, fare_revenue=fare_revenue_sql
    )
    routes_with_rates = join_summary(
        route_revenue.withColumns(year_and_quarter()), rates, CARRIER_QUARTER
    )
    return routes_with_rates.select(*SEGMENT_KEY, "sampling_rate", *estimate_exprs)


def choose_revenue_methods(estimates: DataFrame, quarters: DataFrame) -> DataFrame:
    """Choose the revenue method with the lowest total absolute quarterly error for each carrier.

    Errors are fractions of reported revenue. Defaults to yield on ties or if nothing was reported.
    """
    totals = (
        estimates.withColumns(year_and_quarter())
        .groupBy(CARRIER_QUARTER)
        .agg(*sum_columns("yield_revenue", "fare_revenue"))
    )
    error_exprs = named_expressions(
        yield_error="sum(abs(yield_revenue - reported)) / sum(reported)",
        fare_error="sum(abs(fare_revenue - reported)) / sum(reported)",
    )
    method = F.when(F.expr("fare_error < yield_error - 1e-9"), BY_FARE).otherwise(
        BY_YIELD
    )
    carrier_errors = (
        totals.join(quarters, CARRIER_QUARTER).groupBy("carrier").agg(*error_exprs)
    )
    return carrier_errors.withColumn("method", method)


def restate_margins(
    economics: DataFrame, estimates: DataFrame, methods: DataFrame
) -> DataFrame:
    """Recompute each route's revenue and margin using its carrier's chosen method."""
    routes = join_summary(economics.join(estimates, SEGMENT_KEY), methods, ["carrier"])
    revenue_sql = f"if(method = '{BY_FARE}', fare_revenue, yield_revenue)"
    restated_exprs = named_expressions(
        revenue=revenue_sql,
        total_cost="total_cost",
        margin=f"{revenue_sql} - total_cost",
    )
    return routes.select(
        *estimates.columns, "yield_error", "fare_error", "method", *restated_exprs
    )
