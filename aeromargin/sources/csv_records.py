"""Parallel reader for CSV files whose quoted fields may contain line breaks.

A task that starts mid-file cannot tell whether it is inside quotes, so Spark reads such a file in
a single task. This reader first counts the lines with an odd number of quotes in each split. Each
such line opens or closes a multiline record, so the preceding splits' counts give a split's initial
quote state. Only splits containing part of a multiline record are shuffled for reassembly.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeromargin.errors import DataQualityError
from aeromargin.functions import named_expressions
from aeromargin.functions.csv_text import is_well_quoted
from aeromargin.functions.numbers import or_zero
from aeromargin.operators.joins import join_summary
from aeromargin.operators.ordering import windowed_totals
from aeromargin.session import materialize, with_fixed_splits

_SPLIT_KEY = ["file", "split"]
# Matches a quoted carriage return, which Spark's built-in reader would treat as a line ending.
_QUOTED_CR_PATTERN = r'\A[^"]*+(?:"[^"\r]*+"[^"]*+)*+"[^"\r]*+\r'


def read_multiline_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the ``text`` of each record after the shared header, preserving embedded line breaks.

    Returns ``None`` if no field contains a line break, since Spark can then split the files itself.
    The read fails on an unclosed quote, or a mid-field quote that would open a multiline record.
    """
    line_cols = named_expressions(
        file="_metadata.file_path",
        split="_metadata.file_block_start",
        serial="monotonically_increasing_id()",
        text="value",
        odd="""(octet_length(value) - octet_length(replace(value, '"'))) % 2""",
    )
    lines_df = with_fixed_splits(spark.read.text(path, lineSep="\n").select(*line_cols))
    splits_df = materialize(_summarize_splits(lines_df))
    summary_exprs = named_expressions(
        broken="bool_or(broken OR has_return)",
        unclosed="min(file) FILTER (WHERE total_odd % 2 = 1)",
        headers=r"""count(DISTINCT lower(translate(header.text, '"\r', '')))""",
        bare_returns=r"bool_or(header.text RLIKE '\r.')",
    )
    summary = splits_df.agg(*summary_exprs).first()
    if summary.unclosed:
        raise DataQualityError(
            f"{summary.unclosed} has a quote that is never closed. If none of its cells holds a line "
            "break, read it without multi_line."
        )
    if not summary.broken:
        return None
    if summary.headers > 1:
        raise DataQualityError(f"The files in {path} do not all have the same header.")
    if summary.bare_returns:
        raise DataQualityError(f"The lines of {path} do not end in line feeds.")
    split_cols = named_expressions(
        broken="broken", odd_before="running_odd - odd", header="header.serial"
    )
    lines_df = join_summary(
        lines_df, splits_df.select(*_SPLIT_KEY, *split_cols), _SPLIT_KEY
    )
    lines_df = lines_df.withColumn("is_header", F.expr("serial <=> header"))
    records_df = _reassemble_records(lines_df.filter("broken"))
    records_df = records_df.union(
        lines_df.filter("NOT broken").select(records_df.columns)
    )
    return (
        records_df.filter("NOT is_header")
        .select(_strip_trailing_cr())
        .filter("text != ''")
    )


def _strip_trailing_cr() -> Column:
    return F.regexp_replace("text", r"\r\z", "").alias("text")


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Compute each split's running count of lines with an odd number of quotes.

    ``broken`` flags the splits that contain part of a multiline record.
    """
    agg_exprs = named_expressions(
        odd="sum(odd)",
        has_return=F.bool_or(
            F.col("text").contains('"') & F.col("text").rlike(_QUOTED_CR_PATTERN)
        ),
        header=r"min(struct(serial, text)) FILTER (WHERE split = 0 AND text NOT IN ('', '\r'))",
    )
    splits_df = lines_df.groupBy(_SPLIT_KEY).agg(*agg_exprs)
    totals_df = windowed_totals(splits_df, ["file"], ["split"], {"odd": "odd"})
    return totals_df.withColumn("broken", F.expr("odd > 0 OR running_odd % 2 = 1"))


def _reassemble_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble records from the lines of splits flagged as ``broken``.

    A file's n-th pair of lines with odd quote counts delimits its n-th multiline record.
    """
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("serial")
    prior_odd_count = F.sum("odd").over(
        split_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_df = lines_df.withColumn(
        "passed", F.col("odd_before") + or_zero(prior_odd_count)
    )
    is_fragment = F.expr("odd = 1 OR passed % 2 = 1")
    quotes = (
        F.expr(f"""if({count} % 2 = 1, '"', '')""")
        for count in ("passed", "(passed + odd)")
    )
    is_valid = is_well_quoted(
        F.concat(next(quotes), _strip_trailing_cr(), next(quotes))
    )
    error_msg = F.expr("concat(file, ' has a stray quote in: ', left(text, 200))")
    fragments_df = lines_df.filter(
        F.when(is_fragment, F.assert_true(is_valid, error_msg).isNull())
    )
    agg_exprs = named_expressions(
        is_header="bool_or(is_header)",
        text=r"array_join(sort_array(collect_list(struct(split, serial, text))).text, '\n')",
    )
    multiline_df = (
        fragments_df.groupBy("file", F.expr("passed DIV 2"))
        .agg(*agg_exprs)
        .select("is_header", "text")
    )
    return multiline_df.union(
        lines_df.filter(~is_fragment).select(multiline_df.columns)
    )
