"""Predict each market's next-quarter loss probability by logistic regression on its margins."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromargin.errors import ArgumentError
from aeromargin.functions import named_expressions
from aeromargin.functions.numbers import safe_divide
from aeromargin.functions.periods import quarter_of, split_month, year_of
from aeromargin.schemas import CARRIER_MARKET, DOUBLE, build_schema
from aeromargin.session import create_small_dataframe, materialize

# Model schema for the log odds of a loss: an intercept and one coefficient per feature.
MODEL = build_schema(
    intercept=DOUBLE, health=DOUBLE, year_health=DOUBLE, losing_share=DOUBLE
)


def quarter_index(month: str) -> int:
    """Convert a quarter-end month to the number of quarters since year 0."""
    year, month_no = split_month(month)
    if month_no % 3:
        raise ArgumentError(f"{month} does not end a quarter.")
    return year * 4 + (month_no - 1) // 3


def aggregate_quarterly_margins(economics: DataFrame) -> DataFrame:
    """Aggregate ``margin`` and ``health`` per market-quarter.

    ``health`` is margin divided by the sum of absolute revenue and cost, ranging from -1 to 1.
    """
    normalized_margin = safe_divide(
        "sum(margin)", "abs(sum(revenue)) + abs(sum(total_cost))", 0.0
    )
    return (
        economics.withColumn("quarter_no", year_of() * 4 + quarter_of() - 1)
        .groupBy(*CARRIER_MARKET, "quarter_no")
        .agg(*named_expressions(margin="sum(margin)", health=normalized_margin))
    )


def with_features_and_label(
    quarterly_margins: DataFrame, last_quarter: int
) -> DataFrame:
    """Add features (``signals``) and a next-quarter loss ``label``, up to ``last_quarter``.

    The features are the quarter's ``health``, plus the mean ``health`` and share of loss-making
    quarters over the trailing year. Later quarters are filtered out first to prevent leakage.
    """
    market_window = Window.partitionBy(CARRIER_MARKET).orderBy("quarter_no")
    trailing_year = market_window.rangeBetween(-3, 0)
    is_loss = F.expr("double(margin < 0)")
    return quarterly_margins.filter(F.col("quarter_no") <= last_quarter).withColumns(
        {
            "signals": F.array(
                "health",
                F.avg("health").over(trailing_year),
                F.avg(is_loss).over(trailing_year),
            ),
            "label": F.max(is_loss).over(market_window.rangeBetween(1, 1)),
        }
    )


def fit(features: DataFrame) -> DataFrame:
    """Fit on all labelled quarters and return one row with the ``MODEL`` schema.

    Unless both classes are present, falls back to an intercept-only model that predicts the
    Laplace-smoothed loss rate, which is 0.5 when there is no training data.
    """
    train_df = features.filter("label IS NOT NULL")
    loss_count, profit_count = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    coefficients = (math.log((loss_count + 1) / (profit_count + 1)), 0.0, 0.0, 0.0)
    if loss_count and profit_count:
        regression = LogisticRegression(regParam=1e-3, tol=1e-8)
        model = regression.fit(
            train_df.withColumn("features", array_to_vector("signals"))
        )
        coefficients = (model.intercept, *model.coefficients.toArray().tolist())
    return create_small_dataframe(features.sparkSession, [coefficients], MODEL)


def score(features: DataFrame, model: DataFrame, quarter: int) -> DataFrame:
    """Return ``last_margin`` and next-quarter ``loss_probability`` for markets in ``quarter``."""
    intercept, *coefficients = model.first()
    log_odds = intercept + sum(
        F.col("signals")[i] * coef for i, coef in enumerate(coefficients)
    )
    score_cols = named_expressions(
        last_margin="margin", loss_probability=1 / (1 + F.exp(-log_odds))
    )
    return features.filter(F.col("quarter_no") == quarter).select(
        *CARRIER_MARKET, *score_cols
    )


def with_actual_loss(
    scores: DataFrame, quarterly_margins: DataFrame, quarter: int
) -> DataFrame:
    """Join ``actual_loss`` for ``quarter`` to the scores; null for markets with no flights then."""
    actuals_df = quarterly_margins.filter(F.col("quarter_no") == quarter).selectExpr(
        *CARRIER_MARKET, "margin < 0 AS actual_loss"
    )
    return materialize(
        scores.join(actuals_df, CARRIER_MARKET, "left").select(
            *CARRIER_MARKET, "last_margin", "actual_loss", "loss_probability"
        )
    )


def quality(predictions: DataFrame) -> dict[str, float | None]:
    """Return ROC AUC and the Brier scores of the model and the best constant baseline."""
    labelled_df = predictions.filter("actual_loss IS NOT NULL").selectExpr(
        "*", "double(actual_loss) AS label"
    )
    brier_score, baseline_brier_score = labelled_df.selectExpr(
        "avg(pow(loss_probability - label, 2))", "var_pop(label)"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="loss_probability")
    return {
        "roc_area": evaluator.evaluate(labelled_df) if baseline_brier_score else None,
        "squared_error": brier_score,
        "constant_squared_error": baseline_brier_score,
    }
