"""Reports on route economics for all carriers.

Pass a ``warehouse_dir`` populated by ``all_carrier_economics`` to avoid recomputing the allocation.
"""

from pyspark.sql import DataFrame, SparkSession

from aeromargin.operators import proration, rankings, rollups, stage_length, trends
from aeromargin.plans.facts import open_facts
from aeromargin.sources import feeds


def network_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str | None = None,
) -> DataFrame:
    """Compute the route count and unweighted mean unit revenue and unit cost per carrier-month."""
    return rollups.summarize_network(
        open_facts(spark, data_dir, warehouse_dir, carrier).economics
    )


def monthly_route_rankings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    places: int = rankings.REPORT_TOP_N,
) -> DataFrame:
    """Return the top and bottom routes by margin for each carrier-month."""
    return rankings.monthly_rankings(
        open_facts(spark, data_dir, warehouse_dir).economics, places
    )


def network_heatmap(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate capacity, revenue and margin between geographic areas per carrier-month."""
    economics = open_facts(spark, data_dir, warehouse_dir).economics
    return rollups.heatmap(economics, feeds.AIRPORTS.read(spark, data_dir))


def profit_subtotals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up carrier and industry profit and loss by month, quarter, year and overall."""
    return rollups.compute_subtotals(
        open_facts(spark, data_dir, warehouse_dir).economics
    )


def fleet_economics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize yearly utilization, unit cost and margin per carrier and aircraft type."""
    return rollups.summarize_by_fleet(
        open_facts(spark, data_dir, warehouse_dir).economics
    )


def airport_economics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute airport profit per carrier-year, splitting routes evenly between their endpoints."""
    return rollups.summarize_by_airport(
        open_facts(spark, data_dir, warehouse_dir).economics
    )


def round_trip_profitability(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Combine both directions of each route to show where one subsidizes the other."""
    return rollups.round_trips(open_facts(spark, data_dir, warehouse_dir).economics)


def network_contribution(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute quarterly margins with connecting revenue to identify unprofitable feeder markets."""
    facts = open_facts(spark, data_dir, warehouse_dir)
    tickets = facts.behind("fares").tickets()
    legs = proration.prorate_over_legs(tickets, feeds.AIRPORTS.read(spark, data_dir))
    return proration.compute_network_contribution(facts.economics, legs)


def profit_concentration(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute cumulative profit against capacity per carrier-year, from best market to worst."""
    return rollups.compute_margin_concentration(
        open_facts(spark, data_dir, warehouse_dir).economics
    )


def stage_length_benchmark(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Benchmark each route's unit cost against all carriers' routes of similar stage length."""
    return stage_length.benchmark_against_peers(
        open_facts(spark, data_dir, warehouse_dir).economics
    )


def approx_unit_cost_bands(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    percentiles: tuple[int, ...] = (25, 50, 75),
) -> DataFrame:
    """Estimate industry unit cost and unit revenue percentiles per month and stage-length bin."""
    economics = open_facts(spark, data_dir, warehouse_dir).economics
    return stage_length.estimate_unit_percentiles(economics, percentiles)


def route_trends(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each market's margin with the prior month, prior year and trailing twelve months."""
    return trends.compute_route_trends(
        open_facts(spark, data_dir, warehouse_dir).economics
    )


def margin_bridge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Break down each market's YoY margin change by traffic, yield, capacity, cost and network."""
    return trends.build_margin_bridge(
        open_facts(spark, data_dir, warehouse_dir).economics
    )


def loss_streaks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    min_months: int = 3,
) -> DataFrame:
    """Find markets with at least ``min_months`` consecutive monthly losses; flag ongoing ones."""
    return trends.find_loss_streaks(
        open_facts(spark, data_dir, warehouse_dir).economics, min_months
    )
