"""Trace jobs for the steps from route economics to rankings, curves, scenarios and checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.classes import stage_bin_label, stage_bin_no
from aeromargin.functions.numbers import sum_columns, weighted_mean
from aeromargin.operators import quality, reconciliation, scenarios, stage_length
from aeromargin.operators.allocation import allocate_to_routes
from aeromargin.operators.rankings import BOTTOM, REPORT_TOP_N, TOP, rank_routes
from aeromargin.plans import DEFAULT_FUEL_PCT, DEFAULT_MONTH, tie_outs
from aeromargin.plans.facts import Facts, open_facts
from aeromargin.plans.inputs import RawTables
from aeromargin.schemas import CARRIER_MONTH, ECONOMICS, SEGMENT_KEY


def best_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = DEFAULT_MONTH,
    places: int = REPORT_TOP_N
) -> DataFrame:
    """Return each carrier's highest-margin routes for one month, with all economics columns."""
    economics = _load_quarter_facts(spark, data_dir, month).economics
    return _rank_routes(economics, month, places, TOP)


def worst_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = DEFAULT_MONTH,
    places: int = REPORT_TOP_N
) -> DataFrame:
    """Return each carrier's lowest-margin routes for one month, with all economics columns."""
    economics = _load_quarter_facts(spark, data_dir, month).economics
    return _rank_routes(economics, month, places, BOTTOM)


def market_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market-month's stage length, computed as miles flown per passenger."""
    return stage_length.compute_market_stage_lengths(
        open_facts(spark, data_dir).scan_segments()
    )


def market_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market-month's stage-length bin, or null if the length is out of range."""
    binned_df = market_lengths(spark, data_dir).withColumn(
        "bin_no", stage_bin_no("stage_length")
    )
    return binned_df.withColumn("stage_bin", stage_bin_label("bin_no"))


def route_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage-length curve's inputs: each route's stage length, ASMs, RASM and CASM."""
    routes = stage_length.with_stage_length(open_facts(spark, data_dir).economics)
    return routes.select(*SEGMENT_KEY, "stage_length", "asms", "rasm", "casm")


def weighted_unit_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ASM-weighted mean RASM and CASM per carrier and month."""
    means = named_expressions(
        rasm=weighted_mean("rasm", "asms"), casm=weighted_mean("casm", "asms")
    )
    return open_facts(spark, data_dir).economics.groupBy(CARRIER_MONTH).agg(*means)


def shocked_financials(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = DEFAULT_MONTH,
    pct: float = DEFAULT_FUEL_PCT
) -> DataFrame:
    """Return all carriers' financials with one month's fuel expense adjusted by a percentage."""
    return scenarios.shock_fuel(open_facts(spark, data_dir).financials, month, pct)


def scenario_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = DEFAULT_MONTH,
    pct: float = DEFAULT_FUEL_PCT
) -> DataFrame:
    """Join baseline and fuel-shock results for routes in their carrier's top ten under both."""
    return scenarios.join_scenarios(
        *_get_scenario_top_tens(spark, data_dir, month, pct)
    )


def scenario_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = DEFAULT_MONTH,
    pct: float = DEFAULT_FUEL_PCT
) -> DataFrame:
    """Return fuel-shock deltas for routes that remain in their carrier's top ten."""
    return scenarios.compute_scenario_deltas(
        *_get_scenario_top_tens(spark, data_dir, month, pct)
    )


def carrier_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the segment data quality rules per carrier."""
    return quality.check_rules(
        open_facts(spark, data_dir).scan_segments(), by=["carrier"]
    )


def reconciliation_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unreconciled months and reported and allocated totals per carrier and bucket."""
    return (
        tie_outs.cost_reconciliation(spark, data_dir)
        .groupBy("carrier", "cost_bucket")
        .agg(
            *named_expressions(months="count(*)", failed_months="count_if(NOT passed)"),
            *sum_columns("reported", "allocated"),
        )
    )


def residual_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factors that scale each carrier-month's route costs to the reported totals."""
    facts = open_facts(spark, data_dir)
    return reconciliation.compute_residual_factors(facts.economics, facts.financials)


def fleet_gallons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum modelled fuel burn and calibrated gallons per carrier, month and aircraft type."""
    routes = tie_outs.fuel_gallon_calibration(spark, data_dir)
    return routes.groupBy(*CARRIER_MONTH, "fleet_type").agg(
        *sum_columns("modelled_burn", "gallons")
    )


def _load_quarter_facts(spark: SparkSession, data_dir: str, month: str) -> Facts:
    return Facts(RawTables(spark, data_dir, months=[month]))


def _rank_routes(
    economics: DataFrame, month: str, limit: int, report: str
) -> DataFrame:
    ranked = rank_routes(economics.filter(F.col("month") == month), limit, (report,))
    return ranked.select("place", *ECONOMICS.names)


def _get_scenario_top_tens(
    spark: SparkSession, data_dir: str, month: str, pct: float
) -> list[DataFrame]:
    facts = _load_quarter_facts(spark, data_dir, month)
    baseline = facts.economics
    shocked_filings = scenarios.shock_fuel(facts.filings, month, pct)
    shocked = allocate_to_routes(facts.routes, facts.segments, shocked_filings)
    return [
        _rank_routes(economics, month, 10, TOP) for economics in (baseline, shocked)
    ]
