"""Column expressions that use only built-in Spark functions and run in the JVM.

A ``str`` argument is a column name or a SQL expression, such as ``"revenue - total_cost"``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_expressions(**expressions: Column | str) -> list[Column]:
    """Alias each expression with its keyword, in order, for ``select`` or ``agg``."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]
