"""Trace jobs for the steps from source files and raw rows to cleaned rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.codes import airport_code
from aeromargin.functions.numbers import amount
from aeromargin.functions.periods import is_valid_period, month_key
from aeromargin.operators import conform
from aeromargin.operators.extracts import layouts, lines, loads
from aeromargin.operators.segments import build_segments
from aeromargin.plans import DEFAULT_CARRIER
from aeromargin.plans.inputs import (
    DeliveredFiles,
    RawTables,
    open_extracts,
    get_parsing_parallelism,
)
from aeromargin.schemas import SEGMENT_KEY
from aeromargin.sources import feeds
from aeromargin.sources.csv_folder import read_csv_folder


def delivered_cells(
    spark: SparkSession, data_dir: str, *, files: tuple[str, ...] = ()
) -> DataFrame:
    """Return every cell in the source files as a raw string, with its line and column.

    ``data_dir`` is a CSV file, or a directory containing CSV files or the ``extract_files`` table.
    """
    if not files and feeds.EXTRACT_FILES.is_in(spark, data_dir):
        file_contents = feeds.EXTRACT_FILES.read(spark, data_dir)
        return lines.parse_raw_cells(
            lines.split_texts_into_lines(
                file_contents, get_parsing_parallelism(spark, data_dir)
            )
        )
    _, split_lines = read_csv_folder(spark, data_dir, files=files)
    return lines.parse_raw_cells(lines.number_split_lines(split_lines))


def header_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each raw column name per feed, with its normalized form."""
    columns = layouts.header_columns(open_extracts(spark, data_dir).layouts)
    return columns.groupBy("feed", "raw_name", "clean_name").agg(
        F.expr("count(*) AS occurrences")
    )


def alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files per field and source column alias, including files that lack the field."""
    sources = layouts.field_sources(open_extracts(spark, data_dir).layouts)
    return sources.groupBy("feed", "field_name", "source_column").agg(
        F.expr("count(*) AS files")
    )


def cost_column_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cost files per column-to-bucket mapping, to help verify pattern-based matches."""
    mappings = layouts.cost_columns(open_extracts(spark, data_dir).layouts)
    return mappings.groupBy("cost_bucket", "clean_name", "found_by").agg(
        F.expr("count(*) AS files")
    )


def delivered_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build segment facts from all traffic files, unioned by column name."""
    return build_segments(DeliveredFiles.of(open_extracts(spark, data_dir)).traffic())


def delivered_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted ticket line with revenue derived from its file's fare columns."""
    return loads.ticket_lines(open_extracts(spark, data_dir).lines)


def usable_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic rows used to build segments, with the fact table's column names."""
    return (
        RawTables(spark, data_dir)
        .traffic()
        .select(*SEGMENT_KEY, *conform.TRAFFIC_MEASURES)
    )


def carrier_spellings(
    spark: SparkSession, data_dir: str, *, carrier: str = DEFAULT_CARRIER
) -> DataFrame:
    """Count traffic rows for each raw carrier code that normalizes to ``carrier``."""
    raw_traffic = feeds.TRAFFIC.read(spark, data_dir).withColumn(
        "filed_as", F.col("carrier")
    )
    carrier_traffic = conform.normalize_and_filter_carrier(raw_traffic, carrier)
    return carrier_traffic.groupBy("carrier", "filed_as").agg(
        F.expr("count(*) AS row_count")
    )


def ticket_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's raw passenger and fare strings with their parsed numeric values."""
    return feeds.TICKETS.read(spark, data_dir).select(
        "mkt_id",
        *named_expressions(
            passengers_text="passengers",
            fare_text="market_fare",
            passengers=amount("passengers"),
            revenue=amount("market_fare"),
        ),
    )


def filed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traffic rows per year and month, with the month key (null for invalid periods)."""
    periods = feeds.TRAFFIC.read(spark, data_dir).groupBy("year", "month")
    key = F.when(is_valid_period("month"), month_key())
    return periods.agg(F.expr("count(*) AS row_count")).withColumn("month_key", key)


def ticketed_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw airport code in the ticket feed, with its normalized three-character code."""
    tickets = feeds.TICKETS.read(spark, data_dir)
    raw_codes = tickets.selectExpr("explode(array(origin, dest)) AS filed_as")
    code_counts = raw_codes.groupBy("filed_as").agg(F.expr("count(*) AS mentions"))
    return code_counts.withColumn("airport", airport_code("filed_as"))
