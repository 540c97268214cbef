"""Scenario analysis for fuel prices and load factors. Scenarios never modify their inputs."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import safe_divide, sum_columns
from aeromargin.operators.allocation import with_margin
from aeromargin.operators.ordering import with_row_number
from aeromargin.schemas import CARRIER_MONTH, ROUTE, SEGMENT_KEY

# Measures to compare, mapped to the number of decimal places for each delta.
DELTA_DECIMALS = {"rasm": 5, "casm": 5, "margin": 0}

GRID_FUEL_PCTS = (-10, 0, 10)
GRID_LF_POINTS = (-2, 0, 2)


def shock_fuel(financials: DataFrame, month: str | None, pct: float) -> DataFrame:
    """Adjust fuel expense by ``pct`` percent in ``month`` (all if None). Gallons are unchanged."""
    is_shocked = F.lit(True) if month is None else F.col("month") == month
    factor = F.when(is_shocked, 1 + pct / 100).otherwise(1.0)
    return financials.withColumn("fuel_expense", F.col("fuel_expense") * factor)


def join_scenarios(baseline: DataFrame, shocked: DataFrame) -> DataFrame:
    """Inner join two runs by segment, suffixing measures ``_b`` (baseline) and ``_s`` (shocked)."""

    def suffix_measures(routes: DataFrame, suffix: str) -> DataFrame:
        measures = {f"{name}_{suffix}": name for name in DELTA_DECIMALS}
        return routes.select(*SEGMENT_KEY, *named_expressions(**measures))

    return suffix_measures(baseline, "b").join(
        suffix_measures(shocked, "s"), SEGMENT_KEY
    )


def compute_scenario_deltas(baseline: DataFrame, shocked: DataFrame) -> DataFrame:
    """Return baseline measures and deltas for routes present in both runs.

    Deltas are shocked minus baseline, rounded half to even.
    """
    delta_exprs = {
        f"delta_{name}": f"bround({name}_s - {name}_b, {decimals})"
        for name, decimals in DELTA_DECIMALS.items()
    }
    return join_scenarios(baseline, shocked).select(
        *SEGMENT_KEY,
        *(f"{name}_b" for name in DELTA_DECIMALS),
        *named_expressions(**delta_exprs),
    )


def shifted_load_factor(points: Column) -> Column:
    """Return the load factor shifted by signed percentage points and clamped to [0, 1]."""
    return F.least(
        F.greatest(safe_divide("rpms", "asms") + points / 100, F.lit(0.0)), F.lit(1.0)
    )


def shock_load_factor(economics: DataFrame, points: Sequence[int]) -> DataFrame:
    """Return one row per route and load factor shift. Yields, passengers and costs stay fixed."""
    shifted = (
        economics.withColumn("lf_points", F.explode(F.lit(list(points))))
        .withColumn("load_factor", shifted_load_factor(F.col("lf_points")))
        .withColumn("rpms", F.expr("asms * load_factor"))
        .withColumn("revenue", F.expr("rpms * yield_est"))
    )
    return shifted.select(
        *SEGMENT_KEY,
        "lf_points",
        "load_factor",
        "rpms",
        "revenue",
        safe_divide("revenue", "asms").alias("rasm"),
        "total_cost",
        F.expr("revenue - total_cost AS margin"),
    )


def apply_route_shocks(
    economics: DataFrame, shocks: Sequence[tuple[float, int]]
) -> DataFrame:
    """Apply each ``(fuel_pct, lf_points)`` shock pair, returning one row per route and pair.

    Fuel allocation shares do not depend on price, so costs do not need to be reallocated.
    """
    shock_structs = [
        F.struct(*named_expressions(fuel_pct=F.lit(pct), lf_points=F.lit(lf)))
        for pct, lf in shocks
    ]
    points = F.col("lf_points")
    shifted_revenue = F.col("asms") * shifted_load_factor(points) * F.col("yield_est")
    shocked = economics.select("*", F.inline(F.array(shock_structs))).withColumns(
        {
            "revenue": F.when(points == 0, F.col("revenue")).otherwise(shifted_revenue),
            "fuel_cost": F.expr("fuel_cost + fuel_cost * fuel_pct / 100"),
        }
    )
    return with_margin(shocked).withColumn("rasm", safe_divide("revenue", "asms"))


def build_sensitivity_grid(
    economics: DataFrame,
    fuel_pcts: Sequence[int] = GRID_FUEL_PCTS,
    lf_points: Sequence[int] = GRID_LF_POINTS,
) -> DataFrame:
    """Compute carrier-month results for every shock pair. A 0-point shift keeps baseline revenue.

    Scenario rows are generated and partially aggregated map-side, so only the totals are shuffled.
    """
    scenarios = apply_route_shocks(economics, list(product(fuel_pcts, lf_points)))
    return scenarios.groupBy(*CARRIER_MONTH, "fuel_pct", "lf_points").agg(
        *sum_columns("revenue", "total_cost"),
        *named_expressions(
            margin="sum(revenue) - sum(total_cost)",
            rasm=safe_divide("sum(revenue)", "sum(asms)"),
            casm=safe_divide("sum(total_cost)", "sum(asms)"),
            loss_routes="count_if(revenue < total_cost)",
        ),
    )


def compute_rank_shifts(economics: DataFrame, pct: float) -> DataFrame:
    """Rank routes by margin within each carrier-month before and after a fuel shock."""
    shocked_margin = F.col("margin") - F.col("fuel_cost") * (pct / 100)
    routes = economics.select(
        *SEGMENT_KEY, *named_expressions(margin_b="margin", margin_s=shocked_margin)
    )
    for suffix in ("b", "s"):
        margin_order = [F.desc(f"margin_{suffix}"), *ROUTE]
        routes = with_row_number(routes, CARRIER_MONTH, margin_order, f"place_{suffix}")
    return routes.selectExpr(
        "*",
        "place_s - place_b AS places_lost",
        "margin_b >= 0 AND margin_s < 0 AS turns_to_loss",
    )


def compute_margin_ranges(policy_economics: DataFrame) -> DataFrame:
    """Compute each route's minimum and maximum margin across allocation policies."""
    verdict = (
        F.when(F.col("lowest_margin") >= 0, "earns")
        .when(F.col("highest_margin") < 0, "loses")
        .otherwise("depends")
    )
    range_exprs = named_expressions(
        lowest_margin="min(margin)", highest_margin="max(margin)"
    )
    return (
        policy_economics.groupBy(SEGMENT_KEY)
        .agg(*range_exprs)
        .withColumn("verdict", verdict)
    )


def compute_break_even_points(economics: DataFrame) -> DataFrame:
    """Compute each route's break-even load factor, yield and fuel price change."""
    load_factor = safe_divide("rpms", "asms")
    cost_to_revenue = F.when(F.col("rpms") > 0, safe_divide("total_cost", "revenue"))
    return economics.select(
        *SEGMENT_KEY,
        *named_expressions(
            load_factor=load_factor,
            break_even_load_factor=load_factor * cost_to_revenue,
            break_even_yield=safe_divide("total_cost", "rpms"),
            break_even_fuel_pct=safe_divide("100 * margin", "fuel_cost"),
        ),
    )
