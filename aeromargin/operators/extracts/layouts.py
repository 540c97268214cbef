"""Resolve CSV headers: map each field to its source column and check whether the file can be loaded.

Headers are treated as data. Each is resolved by array expressions within its own row, so any number
of files and layouts is handled in one pass without a shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.functions.codes import strip_white_space
from aeromargin.functions.csv_text import (
    has_csv_name,
    normalize_column_name,
    split_cells,
    unquote,
)
from aeromargin.operators.conform import prevent_filter_pushdown
from aeromargin.operators.extracts.vocabulary import (
    COST_COLUMN_FRAGMENTS,
    OPTIONAL_FIELDS,
    Vocabulary,
)
from aeromargin.policy import OPERATING_BUCKETS


def with_layout(files: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Resolve each row's ``header`` against the expected fields of its ``feed``.

    Adds ``raw_names`` and ``names`` (null without a header), ``fields`` and ``buckets`` (null if the
    feed has none), ``lacks`` (the missing columns and the candidate names tried) and ``refusal``
    (the rejection reason, where an existing ``fault`` takes precedence; null for a valid file).
    """
    header = F.col("header")

    def clean_name(name: Column) -> Column:
        upper_name = F.upper(strip_white_space(name))
        return F.when(F.col("feed") == "traffic", upper_name).otherwise(
            normalize_column_name(name)
        )

    rejection_reason = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("fields").isNull(), "unknown_feed")
        .when(F.col("names").isNull(), "no_header")
        .when(F.col("lacks") != "", "missing_column")
    )
    raw_names = F.when(header != "", F.transform(split_cells(header), unquote))
    layouts = (
        files.withColumn("raw_names", raw_names)
        .withColumn("names", F.transform("raw_names", clean_name))
        .withColumns(
            {"fields": _resolve_fields(vocabulary), "buckets": _buckets(vocabulary)}
        )
        .withColumn("lacks", _describe_missing_columns())
        .withColumn("refusal", rejection_reason)
    )
    return prevent_filter_pushdown(
        layouts, "raw_names", "names", "fields", "buckets", "lacks", "refusal"
    )


def with_detected_feed(files: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Detect each file's ``feed`` from its ``header``; set ``fault`` unless exactly one feed matches."""
    matches = files.withColumn("fits", F.array().cast("array<string>"))
    for feed in vocabulary.fields:
        layout = with_layout(matches.withColumn("feed", F.lit(feed)), vocabulary)
        matching_feeds = F.expr(
            "if(refusal IS NULL, array_append(fits, feed), fits) AS fits"
        )
        matches = layout.select(*files.columns, matching_feeds, "names")
    fault = (
        F.when(~has_csv_name(F.col("file_name")), "not_csv")
        .when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("names").isNull(), "no_header")
        .when(F.size("fits") == 0, "unknown_layout")
        .when(F.size("fits") > 1, "ambiguous")
    )
    result_columns = {"feed": F.when(fault.isNull(), F.get("fits", 0)), "fault": fault}
    return prevent_filter_pushdown(
        matches.withColumns(result_columns).select(files.columns), *result_columns
    )


def header_columns(layouts: DataFrame) -> DataFrame:
    """Return one row per file and header column, with its raw and normalised names."""
    cells = layouts.select("*", F.posexplode("raw_names").alias("position", "raw_name"))
    return cells.selectExpr(
        "file_id",
        "position + 1 AS column_no",
        "feed",
        "raw_name",
        "names[position] AS clean_name",
    )


def field_sources(layouts: DataFrame) -> DataFrame:
    """Return one row per file and feed field, with its source column, if any."""
    is_resolved = (
        "forall(fields, field -> field.optional OR field.source_column IS NOT NULL)"
    )
    fields = layouts.selectExpr(
        "file_id", "feed", "names", "fields", f"{is_resolved} AS resolved"
    )
    return fields.select("*", F.inline("fields")).selectExpr(
        "file_id",
        "feed",
        "field_name",
        "source_column",
        "int(array_position(names, source_column)) AS column_no",
        "resolved",
    )


def cost_columns(layouts: DataFrame) -> DataFrame:
    """Return one row per cost file, bucket and matched column; unmatched buckets get column 0."""
    buckets = layouts.filter("feed = 'costs'").select(
        "file_id", "names", F.inline("buckets")
    )
    return buckets.withColumn("clean_name", F.explode_outer("chosen")).selectExpr(
        "file_id",
        "cost_bucket",
        "int(coalesce(array_position(names, clean_name), 0)) AS column_no",
        "clean_name",
        "if(clean_name IS NULL, 'missing', found_by) AS found_by",
    )


def refused_files(layouts: DataFrame) -> DataFrame:
    """Return the rejected files, with the rejection reason and any missing columns."""
    files = layouts.selectExpr(
        "file_id", "file_name", "feed", "refusal AS reason", "lacks"
    )
    return files.filter("reason IS NOT NULL")


def _sql_array(names: Iterable[str]) -> str:
    return "array('" + "', '".join(names) + "')"


def _present_names_sql(names: Iterable[str]) -> str:
    """Build SQL that filters ``names`` to those present in the header, preserving their order."""
    return f"filter({_sql_array(names)}, name -> array_contains(names, name))"


def _resolve_fields(vocabulary: Vocabulary) -> Column:
    def resolve(field: str, candidates: tuple[str, ...]) -> str:
        return (
            f"struct('{field}' AS field_name, get({_present_names_sql(candidates)}, 0) AS source_column,"
            f" {field in OPTIONAL_FIELDS} AS optional, '{', '.join(candidates)}' AS tried)"
        )

    when_clauses = (
        f"WHEN '{feed}' THEN array({', '.join(resolve(*field) for field in fields.items())})"
        for feed, fields in vocabulary.fields.items()
    )
    return F.expr(f"CASE feed {' '.join(when_clauses)} END")


def _buckets(vocabulary: Vocabulary) -> Column:
    buckets = []
    for bucket in OPERATING_BUCKETS:
        preferred = F.expr(_present_names_sql(vocabulary.cost_columns[bucket.name]))
        pattern = "|".join(COST_COLUMN_FRAGMENTS[bucket.name])
        pattern_matches = F.expr(
            f"filter(array_distinct(names), name -> name RLIKE '{pattern}')"
        )
        has_preferred = F.array_size(preferred) > 0
        buckets.append(
            F.struct(
                F.lit(bucket.name).alias("cost_bucket"),
                F.when(has_preferred, "preferred")
                .otherwise("pattern")
                .alias("found_by"),
                F.when(has_preferred, preferred)
                .otherwise(pattern_matches)
                .alias("chosen"),
            )
        )
    return F.when(F.col("feed") == "costs", F.array(buckets))


def _describe_missing_columns() -> Column:
    missing_fields = """transform(
        filter(fields, field -> field.source_column IS NULL AND NOT field.optional),
        field -> concat(field.field_name, ' (tried ', field.tried, ')'))"""
    missing_buckets = """transform(
        filter(buckets, bucket -> get(bucket.chosen, 0) IS NULL),
        bucket -> concat('a ', bucket.cost_bucket, ' column'))"""
    return F.expr(f"concat_ws('; ', {missing_fields}, {missing_buckets})")
