"""Order-insensitive DataFrame assertions with floating-point tolerance."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from aeromargin.specifications import build_spec_sql

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-7


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for every table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql_spec(data_dir: str, spec_name: str) -> list[dict]:
    """Run the named SQL spec on the tables in ``data_dir`` and return its rows as dicts."""
    result = connect(data_dir).sql(build_spec_sql(spec_name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql_spec(actual: DataFrame, data_dir: str, spec_name: str) -> None:
    """Assert that ``actual`` has the same columns and rows as the named SQL spec's result."""
    expected = connect(data_dir).sql(build_spec_sql(spec_name))
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or row lists match in any order, including duplicate counts."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} are expected"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        if math.isnan(found):
            return math.isnan(wanted)
        return math.isclose(
            found, wanted, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return found == wanted


def _sorted_rows(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    rows = [
        tuple(
            value.timestamp() if isinstance(value, datetime) else value for value in row
        )
        for row in rows
    ]
    return sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-numeric values first, so rounding cannot reorder rows with different keys."""
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    numbers = [
        float(f"{value:.7g}") if isinstance(value, float) else value
        for value in row
        if isinstance(value, (int, float)) and not math.isnan(value)
    ]
    return non_numeric, [round(number, 5) for number in numbers]
