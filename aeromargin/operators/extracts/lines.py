"""Number and validate the lines of source CSV files.

A validated line has ``file_id``, ``feed``, ``line_no``, ``year``, ``period`` (month or quarter),
``texts`` (its cells in the order of the feed's fields; null for a column missing from the file),
``cost_texts`` (its cells per bucket), and ``reason`` and ``line_text`` if it is rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.functions.codes import clean_carrier
from aeromargin.functions.csv_text import header_line, split_cells, split_lines, unquote
from aeromargin.functions.numbers import or_zero, parse_number
from aeromargin.operators.conform import prevent_filter_pushdown
from aeromargin.operators.extracts.layouts import (
    refused_files,
    with_detected_feed,
    with_layout,
)
from aeromargin.operators.extracts.vocabulary import (
    FEED_FIELDS,
    STANDARD_VOCABULARY,
    Vocabulary,
)
from aeromargin.operators.joins import join_summary
from aeromargin.session import materialize, materialize_as_parquet, run_concurrently

# Lines per block. Files are split into blocks so a large file can be distributed across tasks.
_BLOCK_LINES = 2000


@dataclass(frozen=True)
class Extracts:
    """Parsed source files: one ``layouts`` row per file, and the validated ``lines`` of loadable files.

    With ``detect_feed``, a file's label is ignored and its feed is detected from the header.
    """

    layouts: DataFrame
    lines: DataFrame

    @classmethod
    def from_texts(
        cls,
        files: DataFrame,
        num_partitions: int | None = None,
        vocabulary: Vocabulary = STANDARD_VOCABULARY,
        detect_feed: bool = False,
    ) -> "Extracts":
        """Build extracts from rows that each hold a whole file in ``csv_text``.

        Lines are validated in the task that reads their file, without a shuffle. If the input is too
        small to be read by many tasks, set ``num_partitions`` to repartition its blocks.
        """
        metadata_columns = named_expressions(
            header=header_line(F.col("csv_text")), fault="string(NULL)"
        )
        files_with_header = files.select("*", *metadata_columns)
        if detect_feed:
            files_with_header = with_detected_feed(files_with_header, vocabulary)
        blocks = with_layout(
            _split_into_blocks(files_with_header, num_partitions), vocabulary
        )
        lines = _explode_blocks(
            blocks.select("file_id", "first_no", "lines", *_layout_parsing_columns())
        )
        return cls(
            with_layout(files_with_header.drop("csv_text"), vocabulary),
            _validate_lines(lines),
        )

    @classmethod
    def from_splits(
        cls,
        files: DataFrame,
        lines: DataFrame,
        vocabulary: Vocabulary = STANDARD_VOCABULARY,
        detect_feed: bool = False,
    ) -> "Extracts":
        """Build extracts from files read in input splits, as returned by ``sources.csv_folder``."""
        splits = _compute_split_offsets(lines)
        headers = splits.filter("lines_before = 0").selectExpr(
            "file_id", "text AS header"
        )
        files_with_header = files.join(headers, "file_id", "left")
        if detect_feed:
            files_with_header = with_detected_feed(files_with_header, vocabulary)
        layouts = materialize(with_layout(files_with_header, vocabulary))
        split_layouts = splits.join(
            layouts.select("file_id", *_layout_parsing_columns()), "file_id"
        )
        return cls(layouts, _validate_lines(_apply_split_offsets(lines, split_layouts)))

    def of_feed(self, feed: str) -> "Extracts":
        """Filter the extracts to a single feed."""
        matches_feed = F.col("feed") == feed
        return Extracts(
            self.layouts.filter(matches_feed), self.lines.filter(matches_feed)
        )

    def stored(self, carrier: str | None = None) -> "Extracts":
        """Materialise the extracts so validation runs once and each load reads only its own lines.

        If ``carrier`` is given, other carriers' valid lines are dropped. Their cost lines are kept,
        since they help infer a file's reporting unit.
        """
        lines = self.lines
        if carrier is not None:
            positions = (
                f"'{feed}', {[*fields].index('carrier')}"
                for feed, fields in FEED_FIELDS.items()
            )
            carrier_code = clean_carrier(f"texts[map({', '.join(positions)})[feed]]")
            is_cost_or_rejected = F.expr("feed = 'costs' OR reason IS NOT NULL")
            lines = lines.filter(
                is_cost_or_rejected | (carrier_code == carrier.strip().upper())
            )
        layouts, lines = run_concurrently(
            lines.sparkSession,
            lambda: materialize(self.layouts),
            lambda: materialize_as_parquet(lines, ["feed", "reason"]),
        )
        return Extracts(layouts, lines)

    def quarantine(self) -> DataFrame:
        """Return all rejected lines, plus one row with line number 0 for each rejected file."""
        rejected_files = refused_files(self.layouts).selectExpr(
            "file_id", "0 AS line_no", "feed", "reason", "string(NULL) AS line_text"
        )
        rejected_lines = self.lines.filter("reason IS NOT NULL").select(
            rejected_files.columns
        )
        return rejected_files.unionByName(rejected_lines)


def split_texts_into_lines(
    files: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Split rows that each hold a whole file in ``csv_text`` into numbered lines."""
    files_without_bom = files.withColumn(
        "csv_text", F.regexp_replace("csv_text", r"\A\uFEFF", "")
    )
    return _explode_blocks(_split_into_blocks(files_without_bom, num_partitions))


def number_split_lines(lines: DataFrame) -> DataFrame:
    """Assign line numbers for files that were read in input splits."""
    return _apply_split_offsets(lines, _compute_split_offsets(lines))


def parse_raw_cells(lines: DataFrame) -> DataFrame:
    """Return one row per cell of every non-empty line, without applying a layout.

    A ``badly_quoted`` line cannot be split into cells, so it is returned whole as column 0.
    """
    cell_columns = named_expressions(
        column_no="nvl(cell_index + 1, 0)",
        cell=F.coalesce(unquote(F.col("cell")), "line_text"),
        badly_quoted="cell_index IS NULL",
    )
    cells = F.posexplode_outer(split_cells(F.col("line_text"))).alias(
        "cell_index", "cell"
    )
    return (
        lines.filter("line_text != ''")
        .select("*", cells)
        .select("file_id", "line_no", *cell_columns)
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's ``lines_before`` and first ``text``; the first pass stores only this summary."""
    file_window = Window.partitionBy("file_id").orderBy("split")
    offset = F.sum("length").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    split_stats = named_expressions(
        length="count(*)", start="min(serial)", text="min_by(line_text, serial)"
    )
    splits = lines.groupBy("file_id", "split").agg(*split_stats)
    return materialize(splits.withColumn("lines_before", or_zero(offset)))


def _apply_split_offsets(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Number lines as split offset plus position in the split, so no task needs a whole file."""
    joined = join_summary(lines, splits.drop("text"), ["file_id", "split"])
    return joined.withColumn(
        "line_no", F.expr("int(lines_before + serial - start + 1)")
    )


def _split_into_blocks(files: DataFrame, num_partitions: int | None) -> DataFrame:
    """Split each file's ``csv_text`` into blocks of ``lines``, each starting at line ``first_no``."""
    blocks = (
        files.withColumn("lines", split_lines(F.col("csv_text")))
        .drop("csv_text")
        .selectExpr(
            "*", f"explode(sequence(1, array_size(lines), {_BLOCK_LINES})) AS first_no"
        )
        .withColumn("lines", F.expr(f"slice(lines, first_no, {_BLOCK_LINES})"))
    )
    return (
        blocks.repartition(num_partitions, "file_id", "first_no")
        if num_partitions
        else blocks
    )


def _explode_blocks(blocks: DataFrame) -> DataFrame:
    lines = blocks.select("*", F.posexplode("lines").alias("position", "line_text"))
    return lines.withColumn("line_no", F.expr("first_no + position")).drop("lines")


def _layout_parsing_columns() -> list[Column]:
    """Return the layout columns needed to parse a line."""
    position_sql = "name -> int(array_position(names, name))"
    return named_expressions(
        feed="feed",
        width="if(refusal IS NULL, array_size(names), NULL)",
        positions=f"transform(fields.source_column, {position_sql})",
        cost_positions=f"transform(buckets, bucket -> transform(bucket.chosen, {position_sql}))",
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    def extract_cells(positions: Column) -> Column:
        return F.transform(
            positions, lambda position: unquote(F.try_element_at("cells", position))
        )

    monthly_feeds = [feed for feed, fields in FEED_FIELDS.items() if "month" in fields]
    periods_per_year = F.when(F.col("feed").isin(monthly_feeds), 12).otherwise(4)
    has_valid_format = F.expr(
        "year = rint(year) AND period = rint(period) AND year BETWEEN 1000 AND 9999"
    )
    rejection_reason = (
        F.when(~F.col("well_formed"), "malformed")
        .when(has_valid_format & F.col("period").between(1, periods_per_year), None)
        .otherwise("bad_period")
    )
    result_columns = {
        "year": "if(reason IS NULL, try_cast(year AS int), NULL)",
        "period": "if(reason IS NULL, try_cast(period AS int), NULL)",
        "texts": "texts",
        "cost_texts": "cost_texts",
        "reason": "reason",
        "line_text": "if(reason IS NULL, NULL, line_text)",
    }
    validated = (
        lines.filter("width IS NOT NULL AND line_no > 1 AND line_text != ''")
        .withColumn("cells", split_cells(F.col("line_text")))
        .withColumns(
            {
                "well_formed": F.expr("array_size(cells) <=> width"),
                "texts": extract_cells(F.col("positions")),
                "cost_texts": F.transform("cost_positions", extract_cells),
            }
        )
        .withColumns(
            {"year": parse_number("texts[0]"), "period": parse_number("texts[1]")}
        )
        .withColumn("reason", rejection_reason)
        .select("file_id", "feed", "line_no", *named_expressions(**result_columns))
    )
    return prevent_filter_pushdown(validated, *result_columns)
