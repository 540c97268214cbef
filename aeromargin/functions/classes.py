"""Ordinal categories: stage-length bins and fare estimate confidence levels."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stage-length bins in miles. Each excludes its lower edge and includes its upper.
STAGE_EDGES = (-1, 250, 500, 750, 1000, 1500, 2000, 3000, 5000)
STAGE_LABELS = [
    f"<{STAGE_EDGES[1]}",
    *(f"{low}-{high}" for low, high in pairwise(STAGE_EDGES[1:])),
]

# Inclusive upper bounds on ticket coverage for low and medium confidence.
LOW_COVERAGE = 0.25
MEDIUM_COVERAGE = 0.6

# Coverage is a product of fractions, so floating-point error can push it just above a threshold.
_EDGE_TOLERANCE = 1e-9


def stage_bin_no(miles: str) -> Column:
    """Return the 1-based bin number for a stage length, or null if it is out of range."""
    branches = (
        f"WHEN {miles} > {low} AND {miles} <= {high} THEN {bin_no}"
        for bin_no, (low, high) in enumerate(pairwise(STAGE_EDGES), start=1)
    )
    return F.expr(f"CASE {' '.join(branches)} END")


def stage_bin_label(bin_no: str) -> Column:
    """Return the label for a bin number, such as ``500-750``, or null if the number is null."""
    return F.get(F.lit(STAGE_LABELS), F.expr(f"{bin_no} - 1"))


def fare_confidence(coverage: Column) -> Column:
    """Classify the share of passengers covered by tickets as ``low``, ``medium`` or ``high``."""
    return (
        F.when(coverage <= LOW_COVERAGE + _EDGE_TOLERANCE, "low")
        .when(coverage <= MEDIUM_COVERAGE + _EDGE_TOLERANCE, "medium")
        .when(coverage.isNotNull(), "high")
    )
