"""All-carrier fact tables, partitioned by month so that one month can be read or overwritten."""

from pyspark.sql import DataFrame, SparkSession

from aeromargin.operators import rollups
from aeromargin.plans.facts import BASE_FACTS, open_facts, open_stored_facts
from aeromargin.policy import STANDARD_POLICY, AllocationPolicy
from aeromargin.schemas import ECONOMICS


def all_carrier_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Store every carrier's monthly departures, hours, seat miles and traffic per route."""
    facts = open_stored_facts(spark, data_dir, warehouse_dir, strict=strict)
    facts.rebuild("segments")
    return facts.segments


def all_carrier_financials(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False,
    cost_unit: float | None = None,
) -> DataFrame:
    """Store every carrier's fuel and operating costs for the months it operated flights."""
    facts = open_stored_facts(
        spark, data_dir, warehouse_dir, strict=strict, cost_unit=cost_unit
    )
    facts.rebuild("financials")
    return facts.financials


def all_carrier_fares(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Store every carrier's monthly yield, average fare and confidence per ticketed market."""
    facts = open_stored_facts(spark, data_dir, warehouse_dir, strict=strict)
    facts.rebuild("fares")
    return facts.fares


def all_carrier_economics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    policy: AllocationPolicy = STANDARD_POLICY,
    strict: bool = False,
    cost_unit: float | None = None,
) -> DataFrame:
    """Rebuild the warehouse from raw tables: all three base facts, then every month's economics.

    Months with flights but no financials are excluded and listed in ``unallocated_months``.
    """
    facts = open_stored_facts(
        spark, data_dir, warehouse_dir, strict=strict, cost_unit=cost_unit
    )
    facts.rebuild(*BASE_FACTS)
    return facts.store_all_months(policy).select(ECONOMICS.names)


def load_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the row count, months and years of each of the four fact tables, per carrier."""
    facts = open_facts(spark, data_dir, warehouse_dir)
    return rollups.summarize_fact_tables(
        {name: getattr(facts, name) for name in ("economics", *BASE_FACTS)}
    )
