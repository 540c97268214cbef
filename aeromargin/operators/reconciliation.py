"""Reconcile allocated costs and modelled fuel burn against carrier-reported totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import or_zero, safe_divide, sum_columns
from aeromargin.operators.allocation import (
    modelled_burn,
    with_margin,
    with_allocation_shares,
)
from aeromargin.operators.joins import join_summary
from aeromargin.policy import BUCKETS, COSTS, STANDARD_POLICY, AllocationPolicy
from aeromargin.schemas import CARRIER_MONTH, SEGMENT_KEY
from aeromargin.session import materialize

RECONCILIATION_TOLERANCE = 0.02

# A month is marked as restated if its revenue or cost changes by more than this amount.
RESTATEMENT_THRESHOLD_DOLLARS = 0.5


def reconcile(
    economics: DataFrame,
    financials: DataFrame,
    segments: DataFrame,
    allowed_drift: float = RECONCILIATION_TOLERANCE,
) -> DataFrame:
    """Compare allocated and reported cost per flown month and bucket. A null in either fails."""
    monthly_costs = (
        segments.select(CARRIER_MONTH)
        .distinct()
        .join(financials, CARRIER_MONTH, "left")
        .join(
            economics.groupBy(CARRIER_MONTH).agg(*sum_columns(*COSTS)),
            CARRIER_MONTH,
            "left",
        )
    )
    buckets = [
        F.struct(
            *named_expressions(
                cost_bucket=F.lit(name), reported=expense, allocated=cost
            )
        )
        for name, expense, cost in BUCKETS
    ]
    within_tolerance = (
        F.expr("abs(allocated - reported)") <= F.abs("reported") * allowed_drift
    )
    return monthly_costs.select(*CARRIER_MONTH, F.inline(F.array(buckets))).withColumns(
        {
            "allocated_ratio": F.try_divide("allocated", "reported"),
            "passed": F.coalesce(within_tolerance, F.lit(False)),
        }
    )


def compute_residual_factors(economics: DataFrame, financials: DataFrame) -> DataFrame:
    """Compute ``<cost>_factor`` per carrier-month as reported / allocated, or 1 if undefined."""
    factor_exprs = {
        f"{bucket.cost}_factor": f"coalesce(try_divide({bucket.expense}, {bucket.cost}), 1)"
        for bucket in BUCKETS
    }
    allocated = economics.groupBy(CARRIER_MONTH).agg(*sum_columns(*COSTS))
    return allocated.join(financials, CARRIER_MONTH, "left").select(
        *CARRIER_MONTH, *named_expressions(**factor_exprs)
    )


def allocate_residual(economics: DataFrame, financials: DataFrame) -> DataFrame:
    """Scale each bucket's route costs so that they add up to the reported total."""
    routes = materialize(economics.select(*SEGMENT_KEY, "asms", "revenue", *COSTS))
    scaled = join_summary(
        routes, compute_residual_factors(routes, financials), CARRIER_MONTH
    ).withColumns({cost: F.expr(f"{cost} * {cost}_factor") for cost in COSTS})
    return with_margin(scaled.select(routes.columns))


def calibrate_gallons(
    segments: DataFrame,
    financials: DataFrame,
    policy: AllocationPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Scale modelled fuel burn so that each carrier-month's routes sum to its reported gallons."""
    factor = safe_divide("fuel_gallons", "network_modelled_burn")
    return (
        with_allocation_shares(
            segments, segments, financials, {"modelled_burn": modelled_burn(policy)}
        )
        .withColumns(
            {
                "calibration_factor": factor,
                "gallons": or_zero(F.col("modelled_burn") * factor),
            }
        )
        .withColumn("asms_per_gallon", safe_divide("asms", "gallons"))
        .select(
            *SEGMENT_KEY,
            "modelled_burn",
            "calibration_factor",
            "gallons",
            "asms_per_gallon",
        )
    )


def compare_economics_versions(closed: DataFrame, final: DataFrame) -> DataFrame:
    """Compare closed and final economics per carrier-month and add a change ``status``."""
    measures = {
        "routes": "count(*)",
        "revenue": "sum(revenue)",
        "cost": "sum(total_cost)",
        "margin": "sum(margin)",
    }

    def aggregate_version(economics: DataFrame, version: str) -> DataFrame:
        agg_exprs = {f"{version}_{name}": expr for name, expr in measures.items()}
        return economics.groupBy(CARRIER_MONTH).agg(*named_expressions(**agg_exprs))

    max_delta = F.expr(
        "greatest(abs(final_revenue - closed_revenue), abs(final_cost - closed_cost))"
    )
    status = (
        F.when(F.col("closed_routes") == 0, "added")
        .when(F.col("final_routes") == 0, "removed")
        .when(
            F.expr("closed_routes != final_routes")
            | (max_delta > RESTATEMENT_THRESHOLD_DOLLARS),
            "restated",
        )
        .otherwise("same")
    )
    joined = aggregate_version(closed, "closed").join(
        aggregate_version(final, "final"), CARRIER_MONTH, "full"
    )
    return joined.na.fill(0, ["closed_routes", "final_routes"]).select(
        *CARRIER_MONTH,
        *(f"{version}_{name}" for name in measures for version in ("closed", "final")),
        status.alias("status"),
    )
