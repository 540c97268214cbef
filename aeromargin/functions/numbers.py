"""Numeric parsing and safe arithmetic for dirty input data."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(_finite_sql(value))


def parse_number(text: str) -> Column:
    """Parse a finite ASCII decimal (optional sign, exponent and space padding); null if invalid."""
    return F.expr(parse_number_sql(text))


def parse_number_sql(text: str) -> str:
    """Return :func:`parse_number` as SQL, for use inside other expressions.

    Spark's cast also accepts surrounding tabs, a ``d`` or ``f`` suffix and hexadecimal. Rejecting
    those by checking the end characters and for ``x`` is far cheaper than a regex on every ticket.
    """
    trimmed = f"trim({text})"
    is_plain_decimal = (
        f"{trimmed} >= '+' AND substr({trimmed}, -1) BETWEEN '.' AND '9'"
        f" AND NOT contains({text}, 'x') AND NOT contains({text}, 'X')"
    )
    return _finite_sql(f"if({is_plain_decimal}, try_cast({text} AS double), NULL)")


def or_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def amount(text: str) -> Column:
    """Parse a number from a string, treating blank and invalid values as 0."""
    return or_zero(parse_number(text))


def safe_divide(numerator: str, divisor: str, otherwise: float | None = None) -> Column:
    """Return the quotient if the divisor is positive, falling back to ``otherwise``."""
    fallback = "NULL" if otherwise is None else f"{otherwise!r}D"
    return F.expr(f"if(({divisor}) > 0, ({numerator}) / ({divisor}), {fallback})")


def sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregate for each column, keeping its name. Null sums become 0."""
    return [F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in names]


def weighted_mean(value: str, weight: str) -> Column:
    """Compute the weighted mean of rows with a finite value and positive weight; null if none."""
    values = finite_or_null(value)
    weights = finite_or_null(weight)
    valid_weights = F.when(values.isNotNull() & (weights > 0), weights)
    return F.sum(values * valid_weights) / F.sum(valid_weights)


def _finite_sql(value: str) -> str:
    # Modulo infinity preserves finite numbers and turns the rest into NaN. Unlike a CASE, it
    # references ``value`` once, so an expensive expression is only evaluated once.
    return f"nanvl(mod({value}, double('Infinity')), NULL)"
