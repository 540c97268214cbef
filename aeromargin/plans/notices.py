"""Data quality reporting helpers. Jobs persist all findings before logging them or failing."""

import logging

from pyspark.sql import DataFrame

from aeromargin.errors import DataQualityError
from aeromargin.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MAX_LOGGED_EXAMPLES = 5


def log_findings(findings: DataFrame, description: str) -> None:
    """Log a warning with the row count and a few example rows, unless ``findings`` is empty."""
    examples = findings.take(_MAX_LOGGED_EXAMPLES)
    if examples:
        total = (
            len(examples) if len(examples) < _MAX_LOGGED_EXAMPLES else findings.count()
        )
        log.warning(
            "%d %s, such as %s", total, description, [row.asDict() for row in examples]
        )


def require_passed(
    checks: DataFrame, warehouse: Warehouse, name: str, by: str = "month"
) -> None:
    """Raise ``DataQualityError`` if ``passed`` is false for any row in ``checks``.

    All failing rows are first written to ``failed_<name>``. The error lists that table's path and
    every failing value of ``by``, which should be a low-cardinality column such as the month.
    """
    table = warehouse.table(f"failed_{name}", checks.schema)
    failures = table.overwrite(checks.filter("NOT passed"))
    if table.rows_written:
        failed_values = sorted(
            row[0] for row in failures.select(by).distinct().collect()
        )
        raise DataQualityError(
            f"{table.rows_written} checks of {name} failed. They are all in {table.folder.path}, "
            f"and concern {', '.join(failed_values)}"
        )
