"""Market time series. Windows are partitioned by market, so the month count bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.periods import month_from_index, month_index
from aeromargin.operators.joins import join_summary
from aeromargin.operators.rollups import aggregate_by_market_month
from aeromargin.schemas import CARRIER_MARKET, CARRIER_MONTH, MARKET_MONTH
from aeromargin.session import materialize


def compute_route_trends(economics: DataFrame) -> DataFrame:
    """Compute each market's margin with prior-month, prior-year and trailing 12-month metrics."""

    def rolling_sum(measure: str, start_offset: int, end_offset: int) -> Column:
        market_window = Window.partitionBy(CARRIER_MARKET).orderBy("index")
        return F.sum(measure).over(market_window.rangeBetween(start_offset, end_offset))

    markets = aggregate_by_market_month(
        economics, "asms", "revenue", "total_cost", "margin"
    )
    return markets.withColumns({"index": month_index(), "months": F.lit(1)}).select(
        *MARKET_MONTH,
        "margin",
        *named_expressions(
            prior_month_margin=rolling_sum("margin", -1, -1),
            prior_year_margin=rolling_sum("margin", -12, -12),
            months_12=rolling_sum("months", -11, 0),
            margin_12=rolling_sum("margin", -11, 0),
            rasm_12=F.try_divide(
                rolling_sum("revenue", -11, 0), rolling_sum("asms", -11, 0)
            ),
            casm_12=F.try_divide(
                rolling_sum("total_cost", -11, 0), rolling_sum("asms", -11, 0)
            ),
        ),
    )


def build_margin_bridge(economics: DataFrame) -> DataFrame:
    """Decompose each market's year-over-year margin change into five additive effects.

    Only months that the carrier has in both years are compared. A market that is new, dropped or
    had no prior-year traffic is not comparable, so its entire change goes to the network effect.
    """
    traffic_expr = "(rpms - prior_rpms) * prior_revenue / prior_rpms"
    capacity_expr = "(prior_asms - asms) * prior_total_cost / prior_asms"
    effects = {
        "traffic_effect": traffic_expr,
        "yield_effect": f"revenue - prior_revenue - {traffic_expr}",
        "capacity_effect": capacity_expr,
        "unit_cost_effect": f"prior_total_cost - total_cost - {capacity_expr}",
    }
    is_comparable = "status = 'kept' AND prior_rpms > 0 AND prior_asms > 0"
    status = (
        F.when(F.col("prior_margin").isNull(), "new")
        .when(F.col("margin").isNull(), "dropped")
        .otherwise("kept")
    )
    year_over_year = _join_prior_year(
        economics, ["asms", "rpms", "revenue", "total_cost", "margin"]
    )
    return (
        year_over_year.withColumn("status", status)
        .na.fill(0.0, ["prior_margin", "margin"])
        .select(
            *MARKET_MONTH,
            "status",
            "prior_margin",
            "margin",
            *named_expressions(
                **{
                    name: f"if({is_comparable}, {expr}, 0)"
                    for name, expr in effects.items()
                }
            ),
            F.expr(f"if({is_comparable}, 0, margin - prior_margin) AS network_effect"),
        )
    )


def find_loss_streaks(economics: DataFrame, min_months: int) -> DataFrame:
    """Find each market's streaks of at least ``min_months`` consecutive loss-making months."""
    markets = materialize(
        aggregate_by_market_month(economics, "margin").withColumn(
            "index", month_index()
        )
    )
    # Gaps and islands: month index minus row number is constant within a streak and identifies it.
    loss_row_number = F.row_number().over(
        Window.partitionBy(CARRIER_MARKET).orderBy("index")
    )
    streaks = (
        markets.filter("margin < 0")
        .withColumn("run", F.col("index") - loss_row_number)
        .groupBy(*CARRIER_MARKET, "run")
        .agg(
            *named_expressions(
                last_index="max(index)", months="count(*)", margin="sum(margin)"
            )
        )
        .filter(F.col("months") >= min_months)
    )
    latest_months = markets.groupBy("carrier").agg(F.expr("max(index) AS latest_index"))
    return join_summary(streaks, latest_months, ["carrier"]).select(
        *CARRIER_MARKET,
        month_from_index("last_index - months + 1").alias("first_month"),
        month_from_index("last_index").alias("last_month"),
        "months",
        "margin",
        F.expr("last_index = latest_index AS ongoing"),
    )


def _join_prior_year(economics: DataFrame, measures: list[str]) -> DataFrame:
    """Full outer join market-months to their prior-year measures, prefixed with ``prior_``.

    Only carrier-months present in both years are kept. Measures are null on the unmatched side.
    """
    current = materialize(aggregate_by_market_month(economics, *measures))
    prior = (
        current.withColumn("index", month_index() + 12)
        .withColumn("month", month_from_index("index"))
        .select(
            *MARKET_MONTH,
            *named_expressions(**{f"prior_{name}": name for name in measures}),
        )
    )
    months, prior_months = (
        df.select(CARRIER_MONTH).distinct() for df in (current, prior)
    )
    joined = current.join(prior, MARKET_MONTH, "full")
    return join_summary(
        joined, months.join(prior_months, CARRIER_MONTH), CARRIER_MONTH, "left_semi"
    )
