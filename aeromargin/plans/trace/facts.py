"""Trace jobs for the steps from cleaned rows to the segments, financials and fares fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.periods import month_number, year_and_quarter
from aeromargin.operators import fares, financials, segments
from aeromargin.operators.rollups import aggregate_by_market_month
from aeromargin.plans.facts import open_facts
from aeromargin.plans.inputs import RawTables
from aeromargin.policy import OPERATING_EXPENSES
from aeromargin.schemas import CARRIER_MONTH, CARRIER_QUARTER, MARKET_MONTH, SEGMENTS
from aeromargin.sources import feeds


def segment_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the raw measures by segment and count the values used for the mean distance."""
    return segments.aggregate_traffic(RawTables(spark, data_dir).traffic())


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours, miles and counts for every segment, including those with no seat capacity."""
    return segments.with_traffic_metrics(segment_sums(spark, data_dir)).select(
        SEGMENTS.names
    )


def capacity_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the segments kept and dropped by the seat capacity filter per carrier and month."""
    has_capacity = segments.HAS_CAPACITY
    return (
        segment_metrics(spark, data_dir)
        .groupBy(CARRIER_MONTH)
        .agg(
            *named_expressions(
                kept_segments=f"count_if({has_capacity})",
                dropped_segments=f"count_if(NOT {has_capacity})",
                dropped_block_hours=f"sum(if({has_capacity}, 0, block_hours))",
            )
        )
    )


def flown_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segments per month, with the year and quarter used to look up the month's tickets."""
    segments_df = open_facts(spark, data_dir).scan_segments()
    monthly_counts = segments_df.groupBy("month").agg(F.expr("count(*) AS segments"))
    return monthly_counts.withColumns(
        {**year_and_quarter(), "month_no": month_number()}
    )


def fuel_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuel expense and gallons per carrier and month."""
    return financials.monthly_fuel(RawTables(spark, data_dir).fuel())


def cost_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum value in the cost table and the unit inferred from it."""
    return financials.detect_unit(feeds.COSTS.read(spark, data_dir))


def filing_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labor, maintenance and station totals in dollars for each cleaned cost row."""
    costs = RawTables(spark, data_dir).costs()
    return costs.select("entity_id", *CARRIER_QUARTER, *OPERATING_EXPENSES)


def cost_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labor, maintenance and station expenses in dollars per carrier and quarter."""
    return financials.aggregate_quarterly_costs(RawTables(spark, data_dir).costs())


def cost_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each carrier's quarterly costs evenly across the quarter's three months."""
    return financials.build_monthly_costs(RawTables(spark, data_dir).costs())


def filed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuel and operating costs for every month with either filing, regardless of traffic."""
    return open_facts(spark, data_dir).filings


def filings_flown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each filed carrier-month has traffic and so is included in the financials."""
    facts = open_facts(spark, data_dir)
    flown_months = facts.financials.selectExpr(*CARRIER_MONTH, "true AS flown")
    return (
        facts.filings.select(CARRIER_MONTH)
        .join(flown_months, CARRIER_MONTH, "left")
        .na.fill(False)
    )


def market_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum passengers, RPMs and ASMs per market and month across all fleet types."""
    return aggregate_by_market_month(
        open_facts(spark, data_dir).scan_segments(), "pax", "rpms", "asms"
    )


def seasonal_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flown month's share of its market's quarterly passengers."""
    return fares.get_flown_market_months(
        open_facts(spark, data_dir).scan_segments()
    ).select(
        *MARKET_MONTH, "flown_pax", "quarter_pax", fares.quarter_share().alias("share")
    )


def ticket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tickets, passengers and revenue by carrier, quarter and market."""
    return fares.aggregate_quarterly_tickets(RawTables(spark, data_dir).tickets())


def ticket_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's share of quarterly tickets, flagging use of the one-third fallback."""
    is_fallback = fares.quarter_share().isNull().alias("fallback")
    return _load_monthly_fare_metrics(spark, data_dir).select(
        *MARKET_MONTH, "share", is_fallback
    )


def spread_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket passengers and revenue allocated to each month from quarterly totals."""
    return _load_monthly_fare_metrics(spark, data_dir).select(
        *MARKET_MONTH, "month_pax", "month_revenue"
    )


def ticketed_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flown traffic for each market-month with tickets, or null if there was none."""
    return _load_monthly_fare_metrics(spark, data_dir).select(
        *MARKET_MONTH, "flown_pax", "flown_rpms"
    )


def market_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's yield and average fare with the underlying revenue and RPMs."""
    return _load_monthly_fare_metrics(spark, data_dir).select(
        *MARKET_MONTH, "month_revenue", "flown_rpms", "yield_est", "avg_fare"
    )


def sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's ratio of sampled ticket passengers to flown passengers."""
    return _load_monthly_fare_metrics(spark, data_dir).select(
        *MARKET_MONTH, "pax", "flown_pax", "coverage"
    )


def confidence_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market count and coverage range per carrier, month and confidence class."""
    return (
        _load_monthly_fare_metrics(spark, data_dir)
        .groupBy(*CARRIER_MONTH, "confidence")
        .agg(
            *named_expressions(
                markets="count(*)", lowest="min(coverage)", highest="max(coverage)"
            )
        )
    )


def _load_monthly_fare_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = open_facts(spark, data_dir)
    facts.ensure("fares")
    traffic = fares.pivot_quarterly_traffic(facts.segments)
    return fares.with_fare_metrics(
        fares.allocate_tickets_by_traffic(facts.ticket_totals, traffic)
    )
