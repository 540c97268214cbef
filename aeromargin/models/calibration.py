"""Replace the allocation's three fallbacks with model estimates.

The fallbacks are zero for unreported block hours, placeholder burn rates, and a flat yield.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.codes import airport_code
from aeromargin.functions.numbers import weighted_mean
from aeromargin.functions.periods import year_and_quarter
from aeromargin.operators.joins import join_summary
from aeromargin.schemas import CARRIER_QUARTER, SEGMENT_KEY

# Burn rates estimated from fewer fuel filings than this are mostly noise.
MIN_BURN_OBSERVATIONS = 30


def with_imputed_hours(segments: DataFrame, imputed_hours: DataFrame) -> DataFrame:
    """Add hours from ``lines.impute_block_hours`` to ``block_hours`` and as a separate column."""
    hours_df = imputed_hours.filter("imputed_block_hours > 0").select(
        *SEGMENT_KEY, "imputed_block_hours"
    )
    return (
        join_summary(segments, hours_df, SEGMENT_KEY, "left")
        .na.fill(0.0, ["imputed_block_hours"])
        .withColumn("block_hours", F.expr("block_hours + imputed_block_hours"))
    )


def with_learned_burn(segments: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``burn_rate``: the fleet's rate if reliable, else the weighted mean of reliable rates."""
    reliable_df = rates.filter(
        f"gallons_per_hour > 0 AND observations >= {MIN_BURN_OBSERVATIONS}"
    )
    mean_rate = reliable_df.agg(
        weighted_mean("gallons_per_hour", "block_hours")
    ).first()[0]
    fleet_rates_df = reliable_df.selectExpr(
        "fleet_type", "gallons_per_hour AS burn_rate"
    )
    joined_df = join_summary(segments, fleet_rates_df, ["fleet_type"], "left")
    return joined_df.na.fill(mean_rate or 1.0, ["burn_rate"])


def with_modelled_yields(routes: DataFrame, predictions: DataFrame) -> DataFrame:
    """Fill missing route yields from the fare model and record each route's ``yield_source``."""
    market_keys = {
        "from_airport": airport_code("origin"),
        "to_airport": airport_code("dest"),
    }
    yields_df = predictions.select(
        *CARRIER_QUARTER, *named_expressions(**market_keys), "predicted_yield"
    )
    yield_source = (
        F.when(F.col("yield_est").isNotNull(), "tickets")
        .when(F.col("predicted_yield").isNotNull(), "model")
        .otherwise("flat")
    )
    return (
        routes.withColumns({**year_and_quarter(), **market_keys})
        .join(yields_df, [*CARRIER_QUARTER, *market_keys], "left")
        .withColumn("yield_source", yield_source)
        .withColumn("yield_est", F.coalesce("yield_est", "predicted_yield"))
        .select(*routes.columns, "yield_source")
    )
