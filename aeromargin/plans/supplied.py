"""Jobs that run on three externally supplied fact CSV files, with no raw filings required.

File paths are absolute or relative to ``data_dir``. The rows are stored as one carrier's facts, so
checks, memos, scenarios and reports can then run against the same warehouse. A missing segment
measure defaults to 0, a missing yield uses the fallback yield, and a missing expense results in a
null cost.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.periods import split_month
from aeromargin.operators import quality, scenarios
from aeromargin.operators.allocation import require_unique_key
from aeromargin.operators.conform import filter_by_carrier
from aeromargin.operators.rankings import BOTTOM, REPORT_TOP_N, TOP, rank_routes
from aeromargin.operators.stage_length import monthly_curves
from aeromargin.plans import BASELINE, DEFAULT_CARRIER, DEFAULT_FUEL_PCT, SHOCKED
from aeromargin.plans.facts import (
    BASE_FACTS,
    StoredFacts,
    stage_fact,
    open_stored_facts,
)
from aeromargin.plans.notices import log_findings, require_passed
from aeromargin.plans.scenarios import COMPARISON_TOP_N, store_scenario
from aeromargin.policy import STANDARD_POLICY, AllocationPolicy
from aeromargin.schemas import (
    CARRIER_MONTH,
    MARKET_MONTH,
    ROUTE,
    ROUTE_ECONOMICS_COLUMNS,
    SEGMENT_KEY,
)
from aeromargin.session import materialize, run_concurrently
from aeromargin.sources.commits import committing
from aeromargin.sources.csv_tables import read_fact_csv
from aeromargin.sources.folders import Folder
from aeromargin.sources.versions import revising
from aeromargin.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RUN_KEY = ["month", "scenario"]
_RULES_BY_FAILURE_COLUMN = {
    "capacity_failures": "asms_cover_rpms",
    "departure_failures": "departures_not_negative",
}


def allocate_fact_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    segments: str = "fact_segments.csv",
    financials: str = "fact_financials.csv",
    fares: str = "fact_fares.csv",
    carrier: str = DEFAULT_CARRIER,
    month: str | None = None,
    policy: AllocationPolicy = STANDARD_POLICY,
    multi_line: bool = True,
) -> DataFrame:
    """Allocate one carrier's costs from three supplied fact CSV files, for ``month`` or all months.

    The result is stored as the carrier's close and exported to ``csv/supplied_economics``.
    """
    files = (segments, financials, fares)
    facts = store_fact_files(spark, data_dir, warehouse_dir, files, carrier, multi_line)
    economics = _close(facts, month, policy).select(ROUTE_ECONOMICS_COLUMNS)
    observation = Observation()
    observed_df = economics.observe(observation, F.count("*").alias("rows"))
    path = facts.warehouse.export_csv("supplied_economics", observed_df)
    log.info("Wrote %d economics rows to %s", observation.get["rows"], path)
    return economics


def review_fact_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    segments: str = "fact_segments.csv",
    financials: str = "fact_financials.csv",
    fares: str = "fact_fares.csv",
    carrier: str = DEFAULT_CARRIER,
    month: str | None = None,
    policy: AllocationPolicy = STANDARD_POLICY,
    pct: float = DEFAULT_FUEL_PCT,
    gate: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Run validation, allocation, a fuel shock and reporting on one carrier's three fact CSV files.

    Returns one row per allocated month and scenario. For each, the three memo tables and the top
    ten routes are exported to ``csv/review``, along with each month's top-ten deltas between
    scenarios. Validation results for all segment rows are saved to ``segment_checks``. Invalid rows
    are still allocated unless ``gate`` is set, in which case they fail the run.
    """
    if month:
        split_month(month)
    files = (segments, financials, fares)
    facts = store_fact_files(spark, data_dir, warehouse_dir, files, carrier, multi_line)
    warehouse = facts.warehouse
    months = [month] if month else facts.versions.months()
    checks = warehouse.save(
        "segment_checks", quality.check_rules(facts.segments, by=["month"])
    )
    log_findings(checks.filter("NOT passed"), "failed checks of the supplied segments")
    if gate:
        require_passed(checks, warehouse, "segment_rules", by="rule_name")

    def allocate_scenarios() -> list[DataFrame]:
        _close(facts, month, policy)
        store_scenario(facts, dict.fromkeys(months, pct), only_these=True)
        return facts.closed("economics", "scenario_economics", months=months)

    shocked_financials = scenarios.shock_fuel(facts.financials, month, pct)
    runs, _ = run_concurrently(
        spark,
        allocate_scenarios,
        partial(warehouse.save, "shocked_financials", shocked_financials),
    )
    rankings, curves, means = run_concurrently(
        spark,
        *(
            partial(_union_scenario_reports, runs, report)
            for report in (_build_rankings, monthly_curves, _compute_monthly_means)
        ),
    )
    _write_review(warehouse, rankings, curves)
    return _build_summary(means, rankings, curves, checks)


def store_fact_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    files: tuple[str, str, str],
    carrier: str = DEFAULT_CARRIER,
    multi_line: bool = True,
) -> StoredFacts:
    """Atomically store the segments, financials and fares in ``files`` without transforming them.

    Rejects months not in ``YYYY-MM`` format. Also rejects duplicate financial rows per month and
    duplicate fares per market-month, which would duplicate route rows when joined.
    """
    facts = open_stored_facts(spark, data_dir, warehouse_dir, carrier)

    def read_fact(fact: str, file: str) -> DataFrame:
        path = Folder(spark, data_dir).resolve(file).path
        carrier_code = carrier.strip().upper()
        return filter_by_carrier(
            read_fact_csv(spark, path, fact, carrier_code, multi_line), carrier
        )

    def require_unique(df: DataFrame, key_columns: list[str], label: str) -> DataFrame:
        return require_unique_key(df, key_columns, df.drop(*key_columns).columns, label)

    read_tasks = (
        partial(read_fact, fact, file) for fact, file in zip(BASE_FACTS, files)
    )
    segments, financials, fares = run_concurrently(spark, *read_tasks)
    with revising(facts.warehouse.folder) as revision:
        stage = partial(stage_fact, revision, facts.warehouse)
        stage("segments", segments)
        run_concurrently(
            spark,
            partial(
                stage,
                "financials",
                require_unique(financials, CARRIER_MONTH, "financial"),
            ),
            partial(stage, "fares", require_unique(fares, MARKET_MONTH, "fare")),
        )
    return facts


def _close(
    facts: StoredFacts, month: str | None, policy: AllocationPolicy
) -> DataFrame:
    return facts.store_month(month, policy) if month else facts.store_all_months(policy)


def _union_scenario_reports(
    runs: list[DataFrame], report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    baseline, shocked = (
        report(economics).withColumn("scenario", F.lit(scenario))
        for scenario, economics in zip((BASELINE, SHOCKED), runs)
    )
    return materialize(baseline.unionByName(shocked))


def _build_rankings(economics: DataFrame) -> DataFrame:
    return rank_routes(
        economics.select("carrier", *ROUTE_ECONOMICS_COLUMNS), REPORT_TOP_N
    )


def _compute_monthly_means(economics: DataFrame) -> DataFrame:
    agg_exprs = named_expressions(
        routes="count(*)", mean_rasm="avg(rasm)", mean_casm="avg(casm)"
    )
    return economics.groupBy("month").agg(*agg_exprs)


def _filter_top_routes(rankings: DataFrame) -> DataFrame:
    return rankings.filter(f"report = '{TOP}' AND place <= {COMPARISON_TOP_N}")


def _write_review(warehouse: Warehouse, rankings: DataFrame, curves: DataFrame) -> None:
    top_routes = _filter_top_routes(rankings)
    baseline, shocked = (
        top_routes.filter(F.col("scenario") == scenario)
        for scenario in (BASELINE, SHOCKED)
    )
    deltas = scenarios.compute_scenario_deltas(baseline, shocked).drop("carrier")
    tables = {
        f"{report}_routes": rankings.filter(F.col("report") == report).drop(
            "carrier", "report"
        )
        for report in (TOP, BOTTOM)
    }
    tables["stage_length_curve"] = curves.drop("carrier").withColumnRenamed(
        "bin_no", "place"
    )
    tables["top_ten"] = top_routes.select(
        *_RUN_KEY, "place", *ROUTE, *scenarios.DELTA_DECIMALS
    )
    tables["top_ten_deltas"] = deltas.withColumn(
        "place", F.struct(-F.col("margin_b"), *ROUTE)
    )
    with committing(warehouse.folder) as commit:

        def export_table(name: str, df: DataFrame) -> None:
            # Partition columns are omitted from the data files, so partition by a copy of month.
            df = df.withColumn("for_month", F.col("month"))
            partition_columns = [
                column for column in ("for_month", "scenario") if column in df.columns
            ]
            warehouse.export_report(
                f"review/{name}", df, "place", partition_columns, commit
            )

        run_concurrently(
            rankings.sparkSession,
            *(partial(export_table, *table) for table in tables.items()),
        )


def _build_summary(
    means: DataFrame, rankings: DataFrame, curves: DataFrame, checks: DataFrame
) -> DataFrame:
    top_routes = _filter_top_routes(rankings)
    retained_routes = top_routes.join(
        top_routes.filter(F.col("scenario") == BASELINE), SEGMENT_KEY, "left_semi"
    )
    margin_aggs = {
        f"{report}_margin": f"sum(margin) FILTER (WHERE report = '{report}')"
        for report in (TOP, BOTTOM)
    }
    failure_aggs = {
        name: f"sum(failed_rows) FILTER (WHERE rule_name = '{rule}')"
        for name, rule in _RULES_BY_FAILURE_COLUMN.items()
    }
    curve_aggs = named_expressions(curve_routes="sum(routes)", curve_asm_m="sum(asm_m)")
    return (
        means.join(
            rankings.groupBy(_RUN_KEY).agg(*named_expressions(**margin_aggs)), _RUN_KEY
        )
        .join(curves.groupBy(_RUN_KEY).agg(*curve_aggs), _RUN_KEY)
        .join(
            retained_routes.groupBy(_RUN_KEY).agg(F.expr("count(*) AS top_ten_kept")),
            _RUN_KEY,
            "left",
        )
        .join(checks.groupBy("month").agg(*named_expressions(**failure_aggs)), "month")
        .na.fill(0, ["top_ten_kept"])
    )
