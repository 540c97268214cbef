"""Weighted linear regression per group: unit cost on stage length, and block time on distance."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.periods import year_of
from aeromargin.operators.joins import join_summary
from aeromargin.operators.stage_length import with_stage_length
from aeromargin.schemas import CARRIER_YEAR, SEGMENT_KEY
from aeromargin.session import materialize

# Carriers' unit costs are compared at this stage length.
STANDARD_STAGE_MILES = 1000

# Below this variance of ln(stage length), a carrier's routes are too similar to fit a curve.
_MIN_STAGE_VARIANCE = 1e-4


def fit_weighted_lines(points: DataFrame, group_cols: list[str]) -> DataFrame:
    """Fit a weighted least-squares line of ``y`` on ``x`` per group, with positive weights ``w``.

    Returns ``observations``, ``variance`` (of x), ``intercept`` and ``slope``; the coefficients are
    null if x is constant. Values are mean-centred in a second pass for numerical stability when x
    has low variance.
    """
    points = materialize(points.select(*group_cols, "x", "y", "w"))
    means_df = points.groupBy(group_cols).agg(
        *named_expressions(mean_x="sum(w * x) / sum(w)", mean_y="sum(w * y) / sum(w)")
    )
    sum_squares_x = "sum(w * pow(x - mean_x, 2))"
    slope = f"try_divide(sum(w * (x - mean_x) * (y - mean_y)), {sum_squares_x})"
    return (
        join_summary(points, means_df, group_cols)
        .groupBy(*group_cols, "mean_x", "mean_y")
        .agg(
            *named_expressions(
                observations="count(*)",
                variance=f"{sum_squares_x} / sum(w)",
                slope=f"if(min(x) < max(x), {slope}, NULL)",
            )
        )
        .withColumn("intercept", F.expr("mean_y - slope * mean_x"))
        .select(*group_cols, "observations", "variance", "intercept", "slope")
    )


def fit_stage_cost_curves(economics: DataFrame) -> DataFrame:
    """Regress ln(unit cost) on ln(stage length) per carrier-year, weighted by capacity."""
    train_df = (
        with_stage_length(economics)
        .filter("casm > 0 AND stage_length > 0")
        .select(
            "carrier",
            *named_expressions(
                year=year_of(), x="ln(stage_length)", y="ln(casm)", w="asms"
            ),
        )
    )
    curve_cols = {
        "intercept": F.col("intercept"),
        "slope": F.col("slope"),
        "casm_at_1000": F.exp(
            F.col("intercept") + F.col("slope") * math.log(STANDARD_STAGE_MILES)
        ),
    }
    has_enough_variance = F.col("variance") >= _MIN_STAGE_VARIANCE
    return fit_weighted_lines(train_df, CARRIER_YEAR).select(
        *CARRIER_YEAR,
        "observations",
        *(
            F.when(has_enough_variance, value).alias(name)
            for name, value in curve_cols.items()
        ),
    )


def impute_block_hours(traffic: DataFrame) -> DataFrame:
    """Impute block hours for valid traffic rows that report none, and sum them by segment.

    Minutes per departure are regressed on distance for each aircraft type, across all carriers.
    """
    flights_df = traffic.filter("departures_performed > 0 AND distance > 0")
    # Pre-aggregating flights of equal distance to their weighted mean leaves the fit unchanged.
    train_df = (
        flights_df.filter("ramp_to_ramp > 0")
        .groupBy("fleet_type", F.col("distance").alias("x"))
        .agg(
            *named_expressions(
                w="sum(departures_performed)", minutes="sum(ramp_to_ramp)"
            )
        )
        .withColumn("y", F.expr("minutes / w"))
    )
    missing_df = flights_df.filter("(ramp_to_ramp > 0) IS NOT TRUE")
    imputed_hours = "sum(departures_performed * (intercept + slope * distance)) / 60"
    return (
        join_summary(
            missing_df,
            fit_weighted_lines(train_df, ["fleet_type"]),
            ["fleet_type"],
            "left",
        )
        .groupBy(SEGMENT_KEY)
        .agg(*named_expressions(gap_rows="count(*)", imputed_block_hours=imputed_hours))
    )
