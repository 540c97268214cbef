"""Allocate the costs reported for an aircraft type directly to the routes that type flew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import safe_divide, sum_columns
from aeromargin.functions.periods import quarter_months
from aeromargin.operators.allocation import COST_DRIVERS
from aeromargin.operators.joins import join_summary
from aeromargin.policy import (
    OPERATING_BUCKETS,
    OPERATING_EXPENSES,
    STANDARD_POLICY,
    WEIGHTED_ACTIVITIES,
    AllocationPolicy,
)
from aeromargin.schemas import CARRIER_MONTH, CARRIER_QUARTER, SEGMENT_KEY

_FLEET_MONTH_KEY = [*CARRIER_MONTH, "fleet_type"]


def allocate_direct_costs(
    economics: DataFrame, costs: DataFrame, policy: AllocationPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute each route's operating costs and margin using direct costing by fleet type.

    ``costs`` holds cleaned cost rows. A fleet type's costs are direct in the months it flew, and are
    allocated only to its routes. All other costs are common, and are allocated across all routes.
    """
    routes = join_summary(
        economics, _build_fleet_cost_pools(economics, costs), _FLEET_MONTH_KEY
    )
    direct_costs, totals = [], {}
    for bucket in OPERATING_BUCKETS:
        direct_cost, common_cost = (
            F.col(f"{pool}_{bucket.expense}")
            * sum(
                safe_divide(activity, f"{pool}_{activity}", 0.0)
                * policy.weight(bucket.name, activity)
                for activity in WEIGHTED_ACTIVITIES[bucket.name]
            )
            for pool in ("fleet", "network")
        )
        direct_costs.append(direct_cost)
        totals[bucket.cost] = direct_cost + common_cost
    margin = F.col("revenue") - F.col("fuel_cost") - sum(totals.values())
    cols = named_expressions(
        **totals, direct_cost=sum(direct_costs), margin=margin, baseline_margin="margin"
    )
    return routes.select(*SEGMENT_KEY, *cols)


def _build_fleet_cost_pools(economics: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute the direct and common pools' expenses and activity for each fleet-month flown."""
    monthly_sums = named_expressions(
        **{f"fleet_{name}": f"sum({name}) / 3" for name in OPERATING_EXPENSES}
    )
    monthly_costs = (
        costs.groupBy(*CARRIER_QUARTER, F.col("aircraft_type").alias("fleet_type"))
        .agg(*monthly_sums)
        .withColumn("month", F.explode(quarter_months()))
        .drop("year", "quarter")
    )
    activity = economics.groupBy(_FLEET_MONTH_KEY).agg(
        *sum_columns(*COST_DRIVERS), F.lit(True).alias("flown")
    )
    activity = activity.withColumnsRenamed(
        {name: f"fleet_{name}" for name in COST_DRIVERS}
    )
    # Window partitions are small: each carrier-month now has only one row per aircraft type.
    window = Window.partitionBy(CARRIER_MONTH)
    common_totals = {
        name: f"sum(if(flown, 0, fleet_{name}))" for name in OPERATING_EXPENSES
    }
    common_totals |= {name: f"sum(fleet_{name})" for name in COST_DRIVERS}
    return (
        activity.join(monthly_costs, _FLEET_MONTH_KEY, "full")
        .na.fill(0)
        .withColumns(
            {
                f"network_{name}": F.expr(sql).over(window)
                for name, sql in common_totals.items()
            }
        )
        .filter("flown")
    )
