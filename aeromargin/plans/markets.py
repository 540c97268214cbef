"""Jobs that analyze markets and the ticket sample. None of them requires the cost filings."""

from pyspark.sql import DataFrame, SparkSession

from aeromargin.operators import estimates, fare_spread, markets, raking
from aeromargin.operators.conform import priced_tickets
from aeromargin.operators.proration import prorate_over_legs
from aeromargin.plans.facts import open_facts
from aeromargin.plans.inputs import RawTables
from aeromargin.sources import feeds
from aeromargin.sources.warehouse import Warehouse


def market_seasonality(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute traffic, load factor, stage length and share of the quarter per market and month."""
    return markets.compute_seasonality(
        open_facts(spark, data_dir, warehouse_dir).scan_segments()
    )


def market_competition(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each market's leading carrier and concentration by month, as context for yield."""
    return markets.compute_market_concentration(
        open_facts(spark, data_dir, warehouse_dir).scan_segments()
    )


def unflown_markets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find markets that a carrier ticketed but did not fly in the same quarter.

    Their revenue is not allocated to any route.
    """
    facts = open_facts(spark, data_dir, warehouse_dir)
    facts.ensure("fares")
    return markets.find_unflown_markets(facts.ticket_totals, facts.segments)


def ticket_pax_raking(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    passes: int = 10,
) -> DataFrame:
    """Estimate monthly ticket passengers by raking to market-quarter and carrier-month totals."""
    facts = open_facts(spark, data_dir, warehouse_dir)
    facts.behind("fares")
    return raking.rake_passengers(
        facts.fares, facts.ticket_totals, facts.segments, passes
    )


def leg_revenue_proration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate ticket revenue across legs to attribute connecting revenue to the routes flown."""
    tickets = RawTables(spark, data_dir).tickets()
    return prorate_over_legs(tickets, feeds.AIRPORTS.read(spark, data_dir))


def market_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact passenger-weighted fare percentiles per market and quarter."""
    return fare_spread.compute_fare_percentiles(RawTables(spark, data_dir).tickets())


def fare_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 4.0, min_tickets: int = 10
) -> DataFrame:
    """Find tickets priced far from their market's median fare, which skew yield estimates."""
    return fare_spread.find_fare_outliers(
        RawTables(spark, data_dir).tickets(), factor, min_tickets
    )


def approx_fare_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: tuple[int, ...] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Estimate fare percentiles per carrier and quarter, with a rank error of at most 0.1%."""
    tickets = priced_tickets(RawTables(spark, data_dir).tickets())
    return estimates.estimate_fare_percentiles(tickets, percentiles)


def approx_distinct_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct itinerary and market counts per carrier by quarter, year and overall."""
    return estimates.estimate_distinct_itineraries(RawTables(spark, data_dir).tickets())


def approx_heavy_markets(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0005
) -> DataFrame:
    """Return the most frequent markets in the ticket sample, with their ticket counts."""
    return estimates.find_frequent_markets(
        RawTables(spark, data_dir).tickets(), min_share
    )


def ticket_sample_estimate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Save a deterministic sample of complete itineraries and estimate yearly revenue from it."""
    tickets = RawTables(spark, data_dir).tickets()
    sample = estimates.sample_itineraries(tickets, fraction, seed)
    stored_sample = Warehouse(spark, warehouse_dir).save("ticket_sample", sample)
    return estimates.estimate_revenue(tickets, stored_sample, fraction)
