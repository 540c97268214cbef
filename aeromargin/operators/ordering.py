"""Skew-aware row numbers and running totals within groups of any size.

A standard window sorts a whole group in one task. Here, hot groups are range-partitioned into
slices; each slice is windowed independently and then offset by the totals of the preceding slices.

For each measure, the functions add ``running_<name>`` (including the current row) and
``total_<name>``. A measure of ``"1"`` produces row numbers. Grouping columns must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromargin.functions.numbers import or_zero
from aeromargin.operators.skew import PIECES_PER_PARTITION, split_hot_keys
from aeromargin.session import materialize, get_shuffle_partitions

SortOrder = Sequence[Column | str]


def with_running_totals(
    rows: DataFrame, group: list[str], order: SortOrder, measures: Mapping[str, str]
) -> DataFrame:
    """Add running totals, using one window for regular groups and range partitions for hot ones."""
    regular_rows, hot_rows = split_hot_keys(materialize(rows), group)
    totals = windowed_totals(regular_rows, group, order, measures)
    return (
        totals
        if hot_rows is None
        else totals.unionByName(sliced_totals(hot_rows, group, order, measures))
    )


def with_row_number(
    rows: DataFrame, group: list[str], order: SortOrder, name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group, sorted by ``order``."""
    numbered = with_running_totals(rows, group, order, {"rows": "1"})
    return numbered.withColumnRenamed("running_rows", name).drop("total_rows")


def windowed_totals(
    rows: DataFrame, group: list[str], order: SortOrder, measures: Mapping[str, str]
) -> DataFrame:
    """Add running totals for groups that are known to fit in a single task."""
    window = Window.partitionBy(*group).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, measure in measures.items():
        totals[f"running_{name}"] = F.expr(f"sum({measure})").over(running_window)
        totals[f"total_{name}"] = F.expr(f"sum({measure})").over(group_window)
    return rows.withColumns(totals)


def sliced_totals(
    rows: DataFrame, group: list[str], order: SortOrder, measures: Mapping[str, str]
) -> DataFrame:
    """Add running totals for groups of any size using range partitioning.

    ``rows`` should be materialized: Spark reads it twice, and a sum that differs on task retry
    could move a row to another slice.
    """
    num_slices = PIECES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    # Spark resamples range boundaries for every query, so materialize to keep the slices stable.
    sliced = materialize(
        rows.repartitionByRange(num_slices, *group, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = [*group, "_slice"]
    adjusted_totals = {}
    for name in measures:
        adjusted_totals[f"running_{name}"] = F.col(f"running_{name}") + or_zero(
            f"_before_{name}"
        )
        adjusted_totals[f"total_{name}"] = F.coalesce(f"_whole_{name}", f"total_{name}")
    return (
        windowed_totals(sliced, slice_keys, order, measures)
        .join(F.broadcast(_slice_offsets(sliced, group, measures)), slice_keys, "left")
        .withColumns(adjusted_totals)
        .select(*rows.columns, *adjusted_totals)
    )


def _slice_offsets(
    sliced: DataFrame, group: list[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute per-slice offsets and group totals for groups that span multiple slices.

    Only a slice's first and last groups can extend into another slice, so the result has at most
    two rows per slice, regardless of the number of groups.
    """
    subtotals = sliced.groupBy(*group, "_slice").agg(
        *(F.expr(f"sum({measure})").alias(name) for name, measure in measures.items())
    )
    window = Window.partitionBy(*group).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return subtotals.select(
        *group,
        "_slice",
        F.count("*").over(group_window).alias("_pieces"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"_whole_{name}") for name in measures),
    ).filter("_pieces > 1")
