"""Jobs that export a carrier's monthly memo tables as CSV to the warehouse's ``csv`` folder.

A memo is built from the stored close, which is refreshed first. Its three tables are overwritten
in a single commit.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.errors import ArgumentError
from aeromargin.functions.periods import months_of_quarter
from aeromargin.operators.conform import filter_by_carrier
from aeromargin.operators.rankings import BOTTOM, REPORT_TOP_N, TOP, rank_routes
from aeromargin.operators.stage_length import stage_curve, with_stage_length
from aeromargin.plans import (
    BASELINE,
    DEFAULT_CARRIER,
    DEFAULT_FUEL_PCT,
    DEFAULT_MONTH,
    SHOCKED,
)
from aeromargin.plans.facts import StoredFacts, open_stored_facts
from aeromargin.plans.scenarios import is_shocked, store_scenario
from aeromargin.schemas import CARRIER_MONTH, ROUTE, ROUTE_ECONOMICS_COLUMNS
from aeromargin.session import materialize, run_concurrently
from aeromargin.sources.commits import Commit, read_committed_metadata, committing

# Source table and output file prefix for each scenario.
_SCENARIO_TABLES = {BASELINE: "economics", SHOCKED: "scenario_economics"}
_SCENARIO_PREFIXES = {BASELINE: "", SHOCKED: "shocked_"}


def memo_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str = DEFAULT_CARRIER,
    month: str = DEFAULT_MONTH,
    places: int = REPORT_TOP_N,
    scenario: str = BASELINE,
) -> DataFrame:
    """Write a month's top routes, bottom routes and stage-length curve, and return the rankings.

    The ``shocked`` scenario uses the fuel shock already stored for the month.
    """
    facts = open_stored_facts(spark, data_dir, warehouse_dir, carrier, month=month)
    if is_shocked(scenario):
        version_stamp = facts.versions.of(_SCENARIO_TABLES[scenario], month)
        if not version_stamp or version_stamp.settings["pct"] is None:
            raise ArgumentError(
                f"No fuel shock is stored for {month}. Run shocked_memo."
            )
    return Memo(facts, carrier, month, places, scenario).write()[0]


def stage_length_curve(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str = DEFAULT_CARRIER,
    month: str = DEFAULT_MONTH,
) -> DataFrame:
    """Write and return a month's capacity, RASM and CASM in eight stage-length bins."""
    facts = open_stored_facts(spark, data_dir, warehouse_dir, carrier, month=month)
    return Memo(facts, carrier, month).write_curve()


def shocked_memo(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    carrier: str = DEFAULT_CARRIER,
    month: str = DEFAULT_MONTH,
    pct: float = DEFAULT_FUEL_PCT,
    places: int = REPORT_TOP_N,
    scenario: str = SHOCKED,
) -> DataFrame:
    """Store a month's fuel-shock allocation, write its memo and compare it with the baseline.

    Returns the rows of all three memo tables, with the baseline rank for routes and the baseline
    unit cost for routes and bins. The shock is applied to the stored financials, so shocks never
    compound. Output files are prefixed with ``shocked_``. The ``baseline`` scenario writes the
    baseline memo instead.
    """
    facts = open_stored_facts(spark, data_dir, warehouse_dir, carrier, month=month)
    if is_shocked(scenario):
        store_scenario(facts, {month: pct}, only_these=True)
    memo, base_memo = (
        Memo(facts, carrier, month, places, name) for name in (scenario, BASELINE)
    )
    (ranked, curve), base_ranked, base_curve = run_concurrently(
        spark, memo.write, base_memo.rankings, base_memo.curve
    )
    # Safe to broadcast: the rankings contain at most 2 * ``places`` routes.
    base_routes = base_memo.economics.join(
        F.broadcast(ranked.select(ROUTE)), ROUTE, "left_semi"
    )
    base_routes = materialize(base_routes.selectExpr(*ROUTE, "casm AS baseline_casm"))
    base_ranks = base_ranked.selectExpr("report", *ROUTE, "place AS baseline_place")
    ranked = ranked.join(base_routes, ROUTE, "left").join(
        base_ranks, ["report", *ROUTE], "left"
    )
    curve = curve.join(
        base_curve.selectExpr("bin_no", "casm AS baseline_casm"), "bin_no"
    )
    result = ranked.unionByName(
        curve.selectExpr("*", "'curve' AS report", "bin_no AS place"), True
    )
    columns = ["stage_bin", "routes", "asm_m", "rasm", "casm", "fuel_cost", "margin"]
    return result.select(
        "report", "place", *ROUTE, *columns, "baseline_place", "baseline_casm"
    )


class Memo:
    """Builds a carrier-month's memo from its segments and stored baseline or scenario economics."""

    def __init__(
        self,
        facts: StoredFacts,
        carrier: str,
        month: str,
        places: int = REPORT_TOP_N,
        scenario: str = BASELINE,
    ):
        facts.has_financials(month)
        tables = facts.closed(_SCENARIO_TABLES[scenario], "segments", months=[month])
        self.economics, self._segments = (
            filter_by_carrier(df, carrier) for df in tables
        )
        self._warehouse = facts.warehouse
        self._prefix = _SCENARIO_PREFIXES[scenario]
        self._subject = {
            "carrier": carrier.strip().upper(),
            "month": month,
            "places": places,
        }

    def rankings(self) -> DataFrame:
        """Return the top and bottom routes with all route economics columns."""
        ranked = rank_routes(self.economics, self._subject["places"])
        return materialize(ranked.select("report", "place", *ROUTE_ECONOMICS_COLUMNS))

    def curve(self) -> DataFrame:
        """Return the eight-bin stage-length curve.

        The carrier-month is passed explicitly so that all bins appear even if it has no routes.
        """
        key_columns = (F.lit(self._subject[key]).alias(key) for key in CARRIER_MONTH)
        carrier_month = self.economics.sparkSession.range(1).select(*key_columns)
        routes = with_stage_length(self.economics, self._segments)
        return materialize(stage_curve(routes, carrier_month).drop(*CARRIER_MONTH))

    def write(self) -> list[DataFrame]:
        """Overwrite all three memo tables and return the rankings and the curve."""
        folder = self._warehouse.folder
        with committing(folder) as commit:
            commit.note(f"csv/{self._prefix}memo.json", json.dumps(self._subject))
            return run_concurrently(
                folder.spark,
                lambda: self._write_rankings(commit),
                lambda: self.write_curve(commit),
            )

    def write_curve(self, commit: Commit | None = None) -> DataFrame:
        """Overwrite only the stage-length curve and return it."""
        curve = self.curve()
        name = f"{self._prefix}stage_length_curve"
        self._warehouse.export_report(name, curve, "bin_no", commit=commit)
        return curve

    def _write_rankings(self, commit: Commit) -> DataFrame:
        ranked = self.rankings()
        for report in (TOP, BOTTOM):
            name = f"{self._prefix}{report}_routes"
            routes = ranked.filter(F.col("report") == report)
            self._warehouse.export_report(
                name, routes.drop("report"), "place", commit=commit
            )
        return ranked


def rewrite_memos(facts: StoredFacts) -> None:
    """Regenerate the existing memos in a warehouse scope from its current close."""
    for scenario, prefix in _SCENARIO_PREFIXES.items():
        if metadata := read_committed_metadata(
            facts.warehouse.folder, f"csv/{prefix}memo.json"
        ):
            memo_params = json.loads(metadata)
            quarter_months = months_of_quarter(memo_params["month"])
            quarter_facts = StoredFacts(facts.inputs, facts.warehouse, quarter_months)
            Memo(quarter_facts, **memo_params, scenario=scenario).write()
