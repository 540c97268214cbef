"""Expressions for parsing raw CSV text into lines, cells and column names.

Spark's CSV reader maps columns by position across all files and silently repairs bad quoting. Each
extract has its own header, and malformed lines must be quarantined unchanged, so these expressions
parse the raw text instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching time linear in the line length.
_CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_WELL_QUOTED_LINE = rf"\A{_CELL}(?:,{_CELL})*+\z"
_FIRST_LINE = r"\A\uFEFF?+([^\n]*?)(?:\r?\n|\z)"


def has_csv_name(file_name: Column) -> Column:
    """Check whether a file name ends in ``.csv``, ``.csv.gz`` or ``.csv.bz2``, ignoring case."""
    return file_name.rlike(r"(?i)\.csv(\.gz|\.bz2)?\z")


def header_line(text: Column) -> Column:
    """Extract a file's first line, without the line ending or byte order mark."""
    return F.regexp_extract(text, _FIRST_LINE, 1)


def split_lines(text: Column) -> Column:
    """Split file contents into lines on LF or CRLF."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def is_well_quoted(line: Column) -> Column:
    """Check that every cell in a line is either fully quoted or contains no quotes."""
    return line.rlike(_WELL_QUOTED_LINE)


def split_cells(line: Column) -> Column:
    """Split a line into cells, preserving quotes. Return null if the quoting is malformed."""
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL}),"), 1
    )
    is_unquoted = ~line.contains('"')
    return F.when(is_unquoted, F.split(line, ",")).when(
        is_well_quoted(line), quoted_cells
    )


def unquote(cell: Column) -> Column:
    """Strip enclosing quotes and unescape inner quotes in a cell from :func:`split_cells`."""
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def normalize_column_name(name: Column) -> Column:
    """Normalize a column name to upper snake case: ``Fuel Cost ($)`` becomes ``FUEL_COST``."""
    return F.btrim(F.regexp_replace(F.upper(name), "[^A-Z0-9]+", "_"), F.lit("_"))
