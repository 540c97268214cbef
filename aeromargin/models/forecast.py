"""Forecast passengers per market for the next three months.

Seasonality varies by market, so the forecast starts from the same period in each prior year,
adjusted for the market's growth. This is blended with a baseline: the market's trailing
twelve-month level times the network seasonal index. Markets with too little history use the
baseline alone. Medians limit the effect of missing or duplicate filings, and a market that
suspended service in the same period last year is expected to do so again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.periods import month_from_index, month_index, split_month
from aeromargin.operators.joins import join_summary
from aeromargin.operators.rollups import aggregate_by_market_month
from aeromargin.schemas import CARRIER_MARKET, MARKET_MONTH
from aeromargin.session import materialize

HORIZON = 3

# Decay factor: the weight of each year's seasonal estimate relative to the following year's.
_EARLIER_YEAR_WEIGHT = 0.5

# Blend weight of the market's own seasonal estimate; the network baseline gets the remainder.
_OWN_SEASON_WEIGHT = 0.8

# Shrink the growth factor towards 1 as if there were this many extra months of zero growth.
_PRIOR_MONTHS = 2


def forecast_passengers(segments: DataFrame, as_of: str) -> DataFrame:
    """Return ``forecast_pax`` for markets with passengers in all three months ending at ``as_of``.

    Later months are filtered out first to prevent leakage. ``last_pax`` is the count for ``as_of``.
    """
    year, month = split_month(as_of)
    as_of_index = year * 12 + month - 1
    projections_df = materialize(
        _project_markets(_active_histories(segments, as_of_index))
    )
    seasonality_df = projections_df.groupBy("ahead").agg(
        F.expr("coalesce(exp(avg(ln(own_season / level))), 1) AS network_season")
    )
    baseline = F.expr("level * network_season")
    blended = (
        _OWN_SEASON_WEIGHT * F.col("own_season") + (1 - _OWN_SEASON_WEIGHT) * baseline
    )
    forecast_pax = F.when(F.col("pauses"), 0.0).otherwise(F.coalesce(blended, baseline))
    return (
        join_summary(projections_df, seasonality_df, ["ahead"])
        .withColumn("month", month_from_index(f"{as_of_index} + ahead"))
        .select(*MARKET_MONTH, "last_pax", forecast_pax.alias("forecast_pax"))
    )


def with_actuals(forecast: DataFrame, segments: DataFrame) -> DataFrame:
    """Join ``actual_pax`` to the forecast, defaulting to 0 for months with no flights."""
    actuals_df = aggregate_by_market_month(segments, "pax").withColumnRenamed(
        "pax", "actual_pax"
    )
    return (
        forecast.join(actuals_df, MARKET_MONTH, "left")
        .na.fill(0, ["actual_pax"])
        .select(*MARKET_MONTH, "last_pax", "actual_pax", "forecast_pax")
    )


def relative_error(predictions: DataFrame) -> float | None:
    """Return the total absolute error relative to a naive forecast that repeats the last month."""
    return predictions.selectExpr(
        "try_divide(sum(abs(forecast_pax - actual_pax)), sum(abs(last_pax - actual_pax)))"
    ).first()[0]


def _active_histories(segments: DataFrame, as_of_index: int) -> DataFrame:
    """Return one row per active market, with its monthly passenger history in ``past``.

    ``past[n]`` is the count ``n`` months before ``as_of_index``. The array extends back to the
    market's first month and is zero-padded to a whole number of years.
    """
    lags = "sequence(0, int(array_max(map_keys(flown)) DIV 12 * 12 + 23))"
    return (
        aggregate_by_market_month(segments.filter(month_index() <= as_of_index), "pax")
        .withColumn("age", as_of_index - month_index())
        .groupBy(CARRIER_MARKET)
        .agg(F.expr("map_from_entries(collect_list(struct(age, pax))) AS flown"))
        .filter("flown[0] > 0 AND flown[1] > 0 AND flown[2] > 0")
        .selectExpr(
            *CARRIER_MARKET, f"transform({lags}, age -> nvl(flown[age], 0)) AS past"
        )
    )


def _project_markets(histories: DataFrame) -> DataFrame:
    """Project each market from its own history, returning one row per forecast step ``ahead``."""
    yoy_ratios = """array_compact(zip_with(
        past, slice(past, 13, size(past)),
        (new, old) -> if(new > 0 AND old > 0, new / old, NULL)
    ))"""
    shrinkage_factor = F.expr(f"size(changes) / (size(changes) + {_PRIOR_MONTHS})")
    growth = F.pow(
        F.expr(f"nvl({_positive_median_sql('changes')}, 1)"), shrinkage_factor
    )
    seasonal_estimates = f"""filter(
        transform(sequence(1, int(size(past) DIV 12)), years -> struct(
            {_positive_median_sql("slice(past, 12 * years - ahead, 3)")} * pow(growth, years) AS pax,
            pow({_EARLIER_YEAR_WEIGHT}, years) AS weight
        )),
        season -> season.pax IS NOT NULL
    )"""
    seasonal_mean = """try_divide(
        aggregate(seasons, 0D, (total, season) -> total + season.pax * season.weight),
        aggregate(seasons, 0D, (total, season) -> total + season.weight)
    )"""
    # Two consecutive empty months indicate suspended service; one is more often a missing filing.
    is_suspended = "array_max(slice(past, 13, 3)) > 0 AND past[12 - ahead] <= 0 AND past[11 - ahead] <= 0"
    return (
        histories.withColumn("changes", F.expr(yoy_ratios))
        .withColumns(
            {
                "growth": growth,
                "level": F.expr(_positive_median_sql("slice(past, 1, 12)")),
            }
        )
        .withColumn("ahead", F.expr(f"explode(sequence(1, {HORIZON}))"))
        .withColumn("seasons", F.expr(seasonal_estimates))
        .select(
            *CARRIER_MARKET,
            "ahead",
            "level",
            *named_expressions(
                last_pax="past[0]", own_season=seasonal_mean, pauses=is_suspended
            ),
        )
    )


def _positive_median_sql(array_sql: str) -> str:
    """Build SQL for the median of an array's positive elements, or null if there are none."""
    sorted_sql = f"sort_array(filter({array_sql}, value -> value > 0))"
    middle_elements = (
        f"get({sorted_sql}, int((size({sorted_sql}) - {shift}) DIV 2))"
        for shift in (1, 0)
    )
    return f"(({' + '.join(middle_elements)}) / 2)"
