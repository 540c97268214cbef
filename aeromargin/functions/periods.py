"""Calendar helpers for raw year, quarter and month numbers and the fact tables' ``YYYY-MM`` key.

Arguments are column names or SQL expressions. Nothing here depends on the session time zone.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromargin.errors import ArgumentError

_PERIODS_PER_YEAR = {"month": 12, "quarter": 4}
_SECONDS_PER_DAY = 86_400


def split_month(month: str) -> tuple[int, int]:
    """Parse a ``YYYY-MM`` string into year and month number. Raise ``ArgumentError`` if invalid."""
    if not re.fullmatch(r"[1-9][0-9]{3}-(0[1-9]|1[0-2])", month):
        raise ArgumentError(f"A month is written YYYY-MM, not {month!r}.")
    return int(month[:4]), int(month[5:])


def months_of_quarter(month: str) -> list[str]:
    """Return the three month keys of the quarter containing a ``YYYY-MM`` month."""
    year, month_no = split_month(month)
    first_month = month_no - (month_no - 1) % 3
    return [f"{year}-{m:02d}" for m in range(first_month, first_month + 3)]


def is_valid_period(period: str) -> Column:
    """Check for a four-digit ``year`` and an in-range ``period`` (month or quarter); never null."""
    return F.expr(
        f"year IS NOT NULL AND {period} IS NOT NULL AND year BETWEEN 1000 AND 9999"
        f" AND {period} BETWEEN 1 AND {_PERIODS_PER_YEAR[period]}"
    )


def month_key(year: str = "year", month: str = "month") -> Column:
    """Build a ``YYYY-MM`` key from a valid year and month number."""
    return F.expr(f"concat(string({year}), '-', lpad(string({month}), 2, '0'))")


def quarter_months() -> Column:
    """Return the three month keys for ``year`` and ``quarter``, in order."""
    return F.array(
        *(month_key("year", f"quarter * 3 - {offset}") for offset in (2, 1, 0))
    )


def year_of(month: str = "month") -> Column:
    """Extract the year from a month key."""
    return F.expr(f"int(substr({month}, 1, 4))")


def month_number(month: str = "month") -> Column:
    """Extract the month number (1 to 12) from a month key."""
    return F.expr(f"int(substr({month}, 6, 2))")


def month_index_in_quarter(month: str = "month") -> Column:
    """Return a month key's index (0 to 2) within :func:`quarter_months`."""
    return (month_number(month) - 1) % 3


def quarter_of(month: str = "month") -> Column:
    """Return the quarter (1 to 4) of a month key."""
    return F.expr(f"int((int(substr({month}, 6, 2)) + 2) DIV 3)")


def year_and_quarter(month: str = "month") -> dict[str, Column]:
    """Derive ``year`` and ``quarter`` from a month key, for ``withColumns``."""
    return {"year": year_of(month), "quarter": quarter_of(month)}


def month_index(month: str = "month") -> Column:
    """Return months since year 0, so consecutive months differ by 1 across year boundaries."""
    return year_of(month) * 12 + month_number(month) - 1


def month_from_index(index: str) -> Column:
    """Convert a :func:`month_index` back to a month key."""
    return month_key(f"({index}) DIV 12", f"({index}) % 12 + 1")


def rollup_period_labels(year: Column, quarter: Column) -> Column:
    """Return the rollup labels for a quarter, such as ``[2023-Q3, 2023, all]``."""
    year = year.cast("string")
    return F.array(
        F.concat(year, F.lit("-Q"), quarter.cast("string")), year, F.lit("all")
    )


def utc_date(ts: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({ts}) / {_SECONDS_PER_DAY})))"
    )
