"""Normalization of carrier and airport codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions

_OUTER_WHITE_SPACE = (
    r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)


def strip_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_WHITE_SPACE, "")


def clean_carrier(code: str) -> Column:
    """Trim and uppercase a carrier code."""
    # Fast path: nearly all codes are ASCII and already trimmed, so they can skip the regex.
    clean = f"octet_length({code}) = length({code}) AND {code} >= '!' AND substr({code}, -1) >= '!'"
    text = F.expr(code)
    return F.upper(F.when(F.expr(clean), text).otherwise(strip_white_space(text)))


def airport_code(code: str) -> Column:
    """Truncate a code to three characters, the airport key in tickets and the airport list."""
    return F.expr(f"substr({code}, 1, 3)")


def truncate_airport_codes() -> dict[str, Column]:
    """Return ``origin`` and ``dest`` truncated to three characters, for ``withColumns``."""
    return {"origin": airport_code("origin"), "dest": airport_code("dest")}


def airport_pair() -> list[Column]:
    """Return the undirected market key: ``airport_a`` and ``airport_b`` in ascending order."""
    return named_expressions(
        airport_a="least(origin, dest)", airport_b="greatest(origin, dest)"
    )


def all_non_empty(*names: str) -> Column:
    """Check that none of the named string columns is null or empty. Never returns null."""
    return F.expr(
        " AND ".join(f"`{name}` IS NOT NULL AND `{name}` != ''" for name in names)
    )
