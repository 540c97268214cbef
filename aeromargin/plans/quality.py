"""Data quality jobs that inspect the raw feeds as filed, before they are cleaned on load."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.operators import quality
from aeromargin.operators.conform import COST_COLUMNS, TRAFFIC_MEASURES
from aeromargin.operators.segments import build_segments
from aeromargin.plans.inputs import RawTables
from aeromargin.session import run_concurrently
from aeromargin.sources import feeds
from aeromargin.sources.warehouse import Warehouse

# Each entry is (feed, measure columns used by the loads, primary measure).
_FEED_MEASURES = (
    (feeds.TRAFFIC, TRAFFIC_MEASURES, "passengers"),
    (feeds.TICKETS, ["passengers", "market_fare"], "market_fare"),
    (feeds.FUEL, ["sdomt_gallons", "sdomt_cost"], "sdomt_cost"),
    (feeds.COSTS, COST_COLUMNS, "tot_air_op_expenses"),
)


def raw_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw measure for missing, invalid, zero and negative values, and its range."""
    return _union_table_results(
        (feed, quality.profile_measures(feed.read(spark, data_dir), measures))
        for feed, measures, _ in _FEED_MEASURES
    )


def repeated_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows inflate each carrier's totals."""
    return _union_table_results(
        (
            feed,
            quality.summarize_duplicates(feed.read(spark, data_dir), primary_measure),
        )
        for feed, _, primary_measure in _FEED_MEASURES
    )


def traffic_row_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine raw traffic rows that fail validation, recording every rule they violate.

    Each row is written in full to exactly one of ``traffic_quarantine`` and ``clean_traffic``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    df = feeds.TRAFFIC.read(spark, data_dir).withColumn(
        "reasons", quality.traffic_rule_violations()
    )
    quarantined, _ = run_concurrently(
        spark,
        lambda: warehouse.save("traffic_quarantine", df.filter("reasons != ''")),
        lambda: warehouse.save(
            "clean_traffic", df.filter("reasons = ''").drop("reasons")
        ),
    )
    return quarantined.drop("service_class", *TRAFFIC_MEASURES, "remarks")


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carrier-months with missing traffic, fuel, cost or ticket data."""
    inputs = RawTables(spark, data_dir)
    segments = build_segments(inputs.traffic())
    return quality.find_filing_gaps(
        segments, inputs.fuel(), inputs.costs(), inputs.tickets()
    )


def distance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport pairs filed with conflicting distances, which distort mileage metrics."""
    return quality.find_distance_conflicts(RawTables(spark, data_dir).traffic())


def _union_table_results(results: Iterable[tuple[feeds.Feed, DataFrame]]) -> DataFrame:
    labelled_dfs = (
        df.select(F.lit(feed.name).alias("table_name"), "*") for feed, df in results
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
