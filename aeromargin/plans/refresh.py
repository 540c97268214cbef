"""Incremental refresh of a completed close after its fact tables are rebuilt."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import sum_columns
from aeromargin.operators.rankings import REPORT_TOP_N, TOP
from aeromargin.plans.facts import BASE_FACTS, StoredFacts, open_stored_facts
from aeromargin.plans.memo import rewrite_memos
from aeromargin.schemas import CARRIER_MONTH

_LF_POINTS = 2

# The reports that are stored with a close, and their settings.
_REPORTS = {
    "route_rankings": {"places": REPORT_TOP_N},
    "stage_length_curves": {},
    "load_factor_shocks": {"points": [-_LF_POINTS, _LF_POINTS]},
}


def stale_close_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    closed_at: str = "2024-11-01T00:00:00Z",
    rebuild: bool = True,
    carrier: str | None = None,
    cost_unit: float | None = None,
) -> DataFrame:
    """Rebuild the facts and refresh economics and reports for stale carrier-months only.

    A new warehouse first gets an initial close from the rows received before ``closed_at``. If
    ``rebuild`` is False, the stored facts are used as is. Returns one row per carrier-month, with
    flags for the facts that changed in its latest close and the totals currently stored.
    """
    is_before_cutoff = F.col("received_at") < F.lit(closed_at).cast("timestamp")
    initial_facts = open_stored_facts(
        spark,
        data_dir,
        warehouse_dir,
        carrier,
        cost_unit=cost_unit,
        received=is_before_cutoff,
    )
    if "economics" not in initial_facts.versions.stamps:
        store_reports(initial_facts)
    facts = open_stored_facts(
        spark, data_dir, initial_facts.warehouse.root.path, carrier, cost_unit=cost_unit
    )
    if rebuild:
        facts.rebuild(*BASE_FACTS, same_unit=cost_unit is None)
    totals = _aggregate_report_totals(*store_reports(facts))
    rewrite_memos(facts)
    return (
        _get_latest_closes(facts.close.history.read())
        .join(totals, CARRIER_MONTH, "left")
        .na.fill(0)
    )


def store_reports(facts: StoredFacts) -> list[DataFrame]:
    """Store and return current economics, rankings, curves and load-factor shocks for all months.

    Any later job that finds the economics stale also refreshes these reports.
    """
    facts.ensure(*BASE_FACTS)
    months = facts.versions.months()
    report_settings = {
        name: dict.fromkeys(months, settings) for name, settings in _REPORTS.items()
    }
    return facts.closed("economics", *_REPORTS, orders=report_settings)


def _get_latest_closes(history: DataFrame) -> DataFrame:
    """Return each carrier-month's latest close, if it or the previous close has economics."""
    window = Window.partitionBy(CARRIER_MONTH).orderBy("close_no")
    change_flags = {}
    for fact in BASE_FACTS:
        version = F.col(f"{fact}_version")
        has_changed = version != F.lag(version, default=1).over(window)
        change_flags[f"{fact}_changed"] = has_changed & (F.col("close_no") > 1)
    had_economics = F.col("has_financials") | F.lag(
        "has_financials", default=False
    ).over(window)
    is_included = had_economics & F.lead("close_no").over(window).isNull()
    flagged = history.select(
        "*", *named_expressions(**change_flags, is_shown=is_included)
    )
    return flagged.filter("is_shown").select(*CARRIER_MONTH, *change_flags, "close_no")


def _aggregate_report_totals(
    economics: DataFrame, rankings: DataFrame, curves: DataFrame, shocks: DataFrame
) -> DataFrame:
    top_routes = rankings.filter(F.col("report") == TOP)
    positive_shocks = shocks.filter(F.col("lf_points") == _LF_POINTS)
    metric_dfs = [
        economics.selectExpr(*CARRIER_MONTH, "1L AS routes", "margin"),
        top_routes.selectExpr(*CARRIER_MONTH, "margin AS top_margin"),
        curves.selectExpr(*CARRIER_MONTH, "routes AS curve_routes"),
        positive_shocks.selectExpr(*CARRIER_MONTH, "margin AS lf_margin"),
    ]
    combined = reduce(lambda acc, df: acc.unionByName(df, True), metric_dfs)
    return combined.groupBy(CARRIER_MONTH).agg(
        *sum_columns(*combined.drop(*CARRIER_MONTH).columns)
    )
