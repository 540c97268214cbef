"""Top-N and bottom-N route rankings by margin."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromargin.schemas import CARRIER_MONTH, ROUTE

TOP = "top"
BOTTOM = "bottom"
REPORT_TOP_N = 20


def rank_routes(
    economics: DataFrame, places: int, reports: tuple[str, ...] = (TOP, BOTTOM)
) -> DataFrame:
    """Rank routes by margin and return the first ``places`` per carrier, month and report.

    Adds ``report`` and ``place`` columns. Ties are broken by route, and null margins sort last in
    both reports. Spark applies the limit within each task before the shuffle, so each task shuffles
    at most ``places`` rows per carrier-month and report.
    """
    margin_order = F.expr(f"if(report = '{TOP}', -margin, margin)").asc_nulls_last()
    report_window = Window.partitionBy(*CARRIER_MONTH, "report").orderBy(
        margin_order, *ROUTE
    )
    return (
        economics.withColumn("report", F.explode(F.lit(list(reports))))
        .withColumn("place", F.row_number().over(report_window))
        .filter(F.col("place") <= places)
    )


def monthly_rankings(economics: DataFrame, places: int = REPORT_TOP_N) -> DataFrame:
    """Return :func:`rank_routes` with only the unit revenue, unit cost and margin of each route."""
    return rank_routes(economics, places).select(
        *CARRIER_MONTH, "report", "place", *ROUTE, "rasm", "casm", "margin"
    )
