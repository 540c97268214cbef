"""Monthly close jobs for a single carrier: load facts, validate them and allocate a month."""

from pyspark.sql import DataFrame, SparkSession

from aeromargin.operators import financials, quality
from aeromargin.plans import DEFAULT_CARRIER, DEFAULT_MONTH
from aeromargin.plans.facts import open_stored_facts
from aeromargin.plans.notices import require_passed
from aeromargin.policy import STANDARD_POLICY, AllocationPolicy
from aeromargin.schemas import ROUTE_ECONOMICS_COLUMNS
from aeromargin.sources import feeds


def fact_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str = DEFAULT_CARRIER,
    strict: bool = False,
) -> DataFrame:
    """Store a carrier's monthly departures, hours, seat miles and traffic per route and fleet."""
    facts = open_stored_facts(spark, data_dir, warehouse_dir, carrier, strict=strict)
    facts.rebuild("segments")
    return facts.segments.drop("carrier")


def monthly_fuel(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str = DEFAULT_CARRIER,
    strict: bool = False,
) -> DataFrame:
    """Return a carrier's fuel cost and gallons for each filed month, even those without flights."""
    inputs = open_stored_facts(
        spark, data_dir, warehouse_dir, carrier, strict=strict
    ).inputs
    inputs.audit_periods(feeds.FUEL)
    return financials.monthly_fuel(inputs.fuel()).drop("carrier")


def monthly_operating_costs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str = DEFAULT_CARRIER,
    strict: bool = False,
    cost_unit: float | None = None,
) -> DataFrame:
    """Split a carrier's quarterly labor, maintenance and station costs evenly across months."""
    facts = open_stored_facts(
        spark, data_dir, warehouse_dir, carrier, strict=strict, cost_unit=cost_unit
    )
    facts.inputs.audit_periods(feeds.COSTS)
    return financials.build_monthly_costs(facts.inputs.costs()).drop("carrier")


def fact_financials(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str = DEFAULT_CARRIER,
    strict: bool = False,
    cost_unit: float | None = None,
) -> DataFrame:
    """Store a carrier's fuel and operating costs for the months in its stored segments."""
    facts = open_stored_facts(
        spark, data_dir, warehouse_dir, carrier, strict=strict, cost_unit=cost_unit
    )
    facts.rebuild("financials")
    return facts.financials.drop("carrier")


def fact_fares(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str = DEFAULT_CARRIER,
    strict: bool = False,
) -> DataFrame:
    """Store a carrier's monthly yield, average fare and confidence per ticketed market."""
    facts = open_stored_facts(spark, data_dir, warehouse_dir, carrier, strict=strict)
    facts.rebuild("fares")
    return facts.fares.drop("carrier")


def segment_quality_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str = DEFAULT_CARRIER,
    gate: bool = False,
) -> DataFrame:
    """Check that stored traffic never exceeds capacity and departures are never negative.

    If ``gate`` is True, any rule violation fails the run.
    """
    facts = open_stored_facts(spark, data_dir, warehouse_dir, carrier)
    checks = quality.check_rules(facts.segments)
    if gate:
        require_passed(checks, facts.warehouse, "segment_rules", by="rule_name")
    return checks


def route_economics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str = DEFAULT_CARRIER,
    month: str = DEFAULT_MONTH,
    policy: AllocationPolicy = STANDARD_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Compute a month's revenue, allocated cost and margin per route and fleet from stored facts.

    Only that month is overwritten in the stored economics. A month without financials is logged as
    an error and stored empty, or fails the run if ``strict`` is True.
    """
    facts = open_stored_facts(
        spark, data_dir, warehouse_dir, carrier, strict=strict, month=month
    )
    return facts.store_month(month, policy, strict).select(ROUTE_ECONOMICS_COLUMNS)
