"""Predict fares for markets without ticket data, as a better fallback than a flat yield.

Log yield is modelled as a quadratic in log stage length, plus carrier and quarter offsets.
A fitted model is a small table of ``(term, level, value)``.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import or_zero, sum_columns
from aeromargin.operators.conform import priced_tickets
from aeromargin.operators.fares import FALLBACK_YIELD, with_ticket_keys
from aeromargin.operators.joins import join_summary
from aeromargin.schemas import DOUBLE, MARKET_QUARTER, STRING, build_schema
from aeromargin.session import create_small_dataframe, materialize

MODEL_SCHEMA = build_schema(term=STRING, level=STRING, value=DOUBLE)

# Offset terms in fitting order, each mapped to the SQL expression for its categorical level.
_OFFSETS = {"carrier": "carrier", "quarter": "concat(year, '-Q', quarter)"}

# Huber threshold on log residuals. Caps the influence of grossly incorrect fares on the fit.
_LARGE_ERROR_THRESHOLD = 0.25

# Shrink each offset towards 0 as if its level had this many extra markets with zero residual.
_PRIOR_MARKETS = 5

_FLAT_CURVE = {
    "constant": math.log(FALLBACK_YIELD),
    "linear": 0.0,
    "square": 0.0,
    "shortest": 1.0,
    "longest": 1.0,
}


def market_quarters(segments: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return ``stage_length`` and, if ticketed, ``actual_fare`` per flown market-quarter."""
    stage_lengths_df = (
        with_ticket_keys(segments)
        .groupBy(MARKET_QUARTER)
        .agg(*sum_columns("pax", "rpms"))
        .filter("pax > 0 AND rpms > 0")
        .selectExpr(*MARKET_QUARTER, "rpms / pax AS stage_length")
    )
    mean_fare = F.expr("sum(revenue) / sum(passengers) AS actual_fare")
    fares_df = priced_tickets(tickets).groupBy(MARKET_QUARTER).agg(mean_fare)
    return stage_lengths_df.join(fares_df, MARKET_QUARTER, "left")


def fit(markets: DataFrame) -> DataFrame:
    """Fit the model on markets with a fare. If there are none, it predicts the fallback yield."""
    spark = markets.sparkSession
    train_df = markets.filter("actual_fare > 0").withColumn(
        "log_yield", F.expr("ln(actual_fare / stage_length)")
    )
    min_length, max_length = train_df.agg(
        F.min("stage_length"), F.max("stage_length")
    ).first()
    if min_length is None:
        return create_small_dataframe(
            spark, [("curve", *item) for item in _FLAT_CURVE.items()], MODEL_SCHEMA
        )

    curve = _fit_curve(
        train_df, {"shortest": min_length, "longest": max_length}, F.lit(1.0)
    )
    floored_residual = F.greatest(
        F.abs(F.col("log_yield") - _evaluate_curve(curve)),
        F.lit(_LARGE_ERROR_THRESHOLD),
    )
    curve = _fit_curve(train_df, curve, _LARGE_ERROR_THRESHOLD / floored_residual)

    model = create_small_dataframe(
        spark, [("curve", *item) for item in curve.items()], MODEL_SCHEMA
    )
    fitted_df = train_df.withColumn("estimate", _evaluate_curve(curve))
    clipped_residual = f"least(greatest(log_yield - estimate, -{_LARGE_ERROR_THRESHOLD}D), {_LARGE_ERROR_THRESHOLD}D)"
    for term, level in _OFFSETS.items():
        offsets_df = materialize(
            fitted_df.groupBy(*named_expressions(term=F.lit(term), level=level)).agg(
                F.expr(
                    f"sum({clipped_residual}) / (count(*) + {_PRIOR_MARKETS}) AS value"
                )
            )
        )
        model = model.unionByName(offsets_df)
        fitted_df = _add_offset(fitted_df, offsets_df, term)
    return model


def predict(markets: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_fare`` and ``predicted_yield``. Unseen carriers or quarters get no offset."""
    curve = dict(model.filter("term = 'curve'").select("level", "value").collect())
    scored_df = markets.withColumn("estimate", _evaluate_curve(curve))
    for term in _OFFSETS:
        scored_df = _add_offset(scored_df, model, term)
    return scored_df.select(
        *markets.columns,
        *named_expressions(
            predicted_fare="exp(estimate) * stage_length",
            predicted_yield="exp(estimate)",
        ),
    )


def median_error(predictions: DataFrame) -> float | None:
    """Return the approximate median absolute relative error over rows with an actual fare."""
    return predictions.selectExpr(
        "percentile_approx(abs(predicted_fare / actual_fare - 1), 0.5)"
    ).first()[0]


def _clamped_log_length(curve: dict[str, float]) -> Column:
    """Return ln(stage length / 1000), clamped to the training range to avoid extrapolation."""
    miles = F.least(
        F.greatest("stage_length", F.lit(curve["shortest"])), F.lit(curve["longest"])
    )
    return F.log(miles / 1000)


def _evaluate_curve(curve: dict[str, float]) -> Column:
    log_length = _clamped_log_length(curve)
    return curve["constant"] + log_length * (
        curve["linear"] + log_length * curve["square"]
    )


def _fit_curve(
    markets: DataFrame, curve: dict[str, float], weight: Column
) -> dict[str, float]:
    log_length = _clamped_log_length(curve)
    features = array_to_vector(F.array(log_length, log_length * log_length))
    # The small L2 penalty only keeps the system solvable when there are few distinct lengths.
    regression = LinearRegression(solver="normal", weightCol="weight", regParam=1e-6)
    train_df = markets.select(
        *named_expressions(features=features, label="log_yield", weight=weight)
    )
    model = regression.fit(train_df)
    linear, quadratic = model.coefficients.toArray().tolist()
    return {**curve, "constant": model.intercept, "linear": linear, "square": quadratic}


def _add_offset(df: DataFrame, model: DataFrame, term: str) -> DataFrame:
    offsets_df = model.filter(F.col("term") == term).select("level", "value")
    keyed_df = df.withColumn("level", F.expr(_OFFSETS[term]))
    joined_df = join_summary(keyed_df, offsets_df, ["level"], "left")
    return joined_df.withColumn(
        "estimate", F.col("estimate") + or_zero("value")
    ).select(df.columns)
