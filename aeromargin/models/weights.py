"""Fit allocation weights by regressing cost on activity across a carrier's reporting entities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import sum_columns
from aeromargin.functions.periods import quarter_of
from aeromargin.operators.joins import join_summary
from aeromargin.policy import OPERATING_BUCKETS, OPERATING_EXPENSES, WEIGHTED_ACTIVITIES
from aeromargin.schemas import CARRIER_QUARTER
from aeromargin.session import materialize

# Below this sum of squared differences between activity shares, the weights are not identifiable.
_MIN_REGRESSOR_VARIATION = 1e-12


def fit_weights(traffic: DataFrame, costs: DataFrame) -> DataFrame:
    """Fit the two activity weights that best explain entity costs, per carrier and cost bucket.

    Let ``y``, ``a`` and ``b`` be an entity's shares of its carrier-quarter's cost and activities.
    The first weight is the ``w`` in [0, 1] that minimises the sum of ``(y - w a - (1 - w) b)^2``.
    """
    observations_df = materialize(_build_observations(traffic, costs))
    group_cols = [*CARRIER_QUARTER, "cost_bucket"]
    totals_df = observations_df.groupBy(group_cols).agg(
        *named_expressions(
            all_cost="sum(cost)", all_first="sum(first)", all_second="sum(second)"
        )
    )
    shares_df = join_summary(observations_df, totals_df, group_cols).select(
        *group_cols,
        *named_expressions(
            y="cost / all_cost", a="first / all_first", b="second / all_second"
        ),
    )
    is_identifiable = F.expr("sum(pow(a - b, 2))") >= _MIN_REGRESSOR_VARIATION
    optimal_weight = F.expr(
        "least(greatest(sum((y - b) * (a - b)) / sum(pow(a - b, 2)), 0), 1)"
    )
    return (
        shares_df.groupBy("carrier", "cost_bucket")
        .agg(
            *named_expressions(
                observations="count(*)",
                first_weight=F.when(is_identifiable, optimal_weight),
            )
        )
        .withColumn("second_weight", 1 - F.col("first_weight"))
    )


def weights_to_settings(weights: DataFrame) -> DataFrame:
    """Convert fitted weights to allocation settings, with one configuration per carrier."""
    map_entries = ", ".join(
        f"'{bucket}', map('{first}', first_weight, '{second}', second_weight)"
        for bucket, (first, second) in WEIGHTED_ACTIVITIES.items()
    )
    return weights.filter("first_weight IS NOT NULL").selectExpr(
        "concat('learned_', carrier) AS config_name",
        "cost_bucket",
        f"explode(map({map_entries})[cost_bucket]) AS (setting, amount)",
    )


def _build_observations(traffic: DataFrame, costs: DataFrame) -> DataFrame:
    """Return one row per entity, quarter and bucket where cost and both activities are positive."""
    entity_keys = [*CARRIER_QUARTER, "entity_id"]
    activity_exprs = named_expressions(
        block_hours="sum(ramp_to_ramp) / 60",
        departures="sum(departures_performed)",
        pax="sum(passengers)",
    )
    activity_df = (
        traffic.withColumn("quarter", quarter_of())
        .groupBy(entity_keys)
        .agg(*activity_exprs)
    )
    expenses_df = costs.groupBy(entity_keys).agg(*sum_columns(*OPERATING_EXPENSES))
    stack_args = ", ".join(
        f"'{bucket.name}', {bucket.expense}, {', '.join(WEIGHTED_ACTIVITIES[bucket.name])}"
        for bucket in OPERATING_BUCKETS
    )
    unpivot_expr = f"stack({len(OPERATING_BUCKETS)}, {stack_args}) AS (cost_bucket, cost, first, second)"
    unpivoted_df = activity_df.join(expenses_df, entity_keys).selectExpr(
        *CARRIER_QUARTER, unpivot_expr
    )
    return unpivoted_df.filter("cost > 0 AND first > 0 AND second > 0")
