"""Trace jobs for the steps from the three fact tables to route economics (standard policy)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.operators import allocation
from aeromargin.operators.segments import build_segments
from aeromargin.plans import DEFAULT_MONTH
from aeromargin.plans.facts import open_facts
from aeromargin.plans.inputs import RawTables
from aeromargin.policy import (
    EXPENSES,
    FUEL,
    LABOR,
    MAINTENANCE,
    STANDARD_POLICY,
    STATION,
    WEIGHTED_ACTIVITIES,
    CostBucket,
)
from aeromargin.schemas import SEGMENT_KEY


def month_segments(
    spark: SparkSession, data_dir: str, *, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Return the segments that one month's costs are allocated to."""
    traffic = RawTables(spark, data_dir, months=[month]).traffic()
    return build_segments(traffic).filter(F.col("month") == month)


def segment_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's market fare, or null if the market has no tickets."""
    routes = open_facts(spark, data_dir).routes
    return routes.select(
        *SEGMENT_KEY, "yield_est", "avg_fare", "coverage", "confidence"
    )


def applied_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yield applied to each segment, flagging values imputed for missing fares."""
    routes = open_facts(spark, data_dir).routes.selectExpr(
        "*", "yield_est IS NULL AS filled_in"
    )
    return allocation.with_revenue(routes).select(
        *SEGMENT_KEY, "yield_est", "filled_in"
    )


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and RASM for each segment, including those without financials."""
    revenue_df = allocation.with_revenue(open_facts(spark, data_dir).routes)
    return revenue_df.select(*SEGMENT_KEY, "rpms", "asms", "revenue", "rasm")


def fleet_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's hourly burn rate and modelled fuel burn."""
    return (
        open_facts(spark, data_dir)
        .scan_segments()
        .select(
            *SEGMENT_KEY,
            allocation.burn_rate(STANDARD_POLICY).alias("burn_rate"),
            allocation.modelled_burn(STANDARD_POLICY).alias("burn"),
        )
    )


def segment_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment with its carrier's total expenses for the month."""
    return _load_allocation_shares(spark, data_dir).select(*SEGMENT_KEY, *EXPENSES)


def activity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's share of its carrier-month's block hours, departures and passengers."""
    share_columns = [f"{activity}_share" for activity in allocation.COST_DRIVERS]
    segments = open_facts(spark, data_dir).segments
    return allocation.with_allocation_shares(segments, segments, None, {}).select(
        *SEGMENT_KEY, *share_columns
    )


def fuel_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's fuel cost with the underlying expense and fuel burn share."""
    return _trace_bucket_allocation(spark, data_dir, FUEL)


def labor_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's labor cost with the underlying expense and allocation shares."""
    return _trace_bucket_allocation(spark, data_dir, LABOR)


def maintenance_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's maintenance cost with the underlying expense and allocation shares."""
    return _trace_bucket_allocation(spark, data_dir, MAINTENANCE)


def station_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's station cost with the underlying expense and allocation shares."""
    return _trace_bucket_allocation(spark, data_dir, STATION)


def route_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's cost and margin, in total and per available seat mile."""
    return open_facts(spark, data_dir).economics.select(
        *SEGMENT_KEY, "revenue", "total_cost", "casm", "margin", "margin_per_asm"
    )


def _load_allocation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = open_facts(spark, data_dir)
    facts.ensure("financials")
    burn_exprs = {"burn": allocation.modelled_burn(STANDARD_POLICY)}
    return allocation.with_allocation_shares(
        facts.segments, facts.segments, facts.filings, burn_exprs
    )


def _trace_bucket_allocation(
    spark: SparkSession, data_dir: str, bucket: CostBucket
) -> DataFrame:
    share_columns = [
        f"{name}_share" for name in WEIGHTED_ACTIVITIES.get(bucket.name, ["burn"])
    ]
    cost = allocation.allocated_cost_columns(STANDARD_POLICY.weight)[bucket.cost].alias(
        bucket.cost
    )
    return _load_allocation_shares(spark, data_dir).select(
        *SEGMENT_KEY, bucket.expense, *share_columns, cost
    )
