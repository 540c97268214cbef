"""Detect changes between two builds of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from aeromargin.functions import named_expressions
from aeromargin.operators.joins import broadcast_if_small
from aeromargin.session import materialize

# Floating-point sums depend on summation order, so a checksum alone cannot prove a value changed.
TOLERANCE = 1e-9

# Quantisation steps per tolerance interval. Values on the same step are within tolerance, and
# values within tolerance are fewer than 2 * _STEPS steps apart.
_STEPS = 4


def find_changed_groups(
    old: DataFrame, new: DataFrame, key: Sequence[str], group: Sequence[str]
) -> DataFrame:
    """Return the values of ``group``, a subset of ``key``, that contain any :func:`changed_keys`.

    Sums aggregated map-side resolve most groups. A group is unchanged if the checksum of its keys
    and quantised values matches. It has changed if its keys differ, or if a column differs by more
    than the combined tolerance of its rows. Only the remaining groups' rows are shuffled.
    """
    measures = _numbers(old, key)
    key_sql = ", ".join(f"isnull({name}), {name}" for name in key)
    quantized_columns = {
        name: F.rint(
            F.signum(name) * F.log1p(F.abs(F.col(name) * 1.0)) * (_STEPS / TOLERANCE)
        )
        for name in measures
    }
    content_sql = ", ".join(
        [key_sql, *(f"isnull({name}), {name}" for name in measures)]
    )
    exceeds_tolerance = (
        f"abs(try_sum(side * try_cast({name} AS bigint))) > {_STEPS} * count(*)"
        for name in measures
    )

    def mismatch_sql(digest: str) -> str:
        halves = (
            f"shiftright({digest}, 32)",
            f"shiftright(shiftleft({digest}, 32), 32)",
        )
        return " OR ".join(f"sum(side * {half}) != 0" for half in halves)

    change_flags = named_expressions(
        is_suspect=mismatch_sql("row_digest"),
        is_sure=" OR ".join([mismatch_sql("key_digest"), *exceeds_tolerance]),
    )
    digests = named_expressions(
        key_digest=f"xxhash64({key_sql})", row_digest=f"xxhash64({content_sql})"
    )
    quantized = (
        _union_with_side(old, new).withColumns(quantized_columns).select("*", *digests)
    )
    candidates = materialize(
        quantized.groupBy(*group).agg(*change_flags).filter("is_suspect OR is_sure")
    )
    changed = candidates.filter("is_sure").select(*group)
    unresolved = candidates.filter("is_sure IS NOT TRUE")
    if unresolved.isEmpty():
        return changed
    # Wrap the group columns in a struct to make the join null-safe.
    group_keys = broadcast_if_small(unresolved.select(F.struct(*group).alias("_group")))
    sides = (
        df.join(group_keys, F.struct(*group) == F.col("_group"), "semi")
        for df in (old, new)
    )
    return changed.union(changed_keys(*sides, key).select(*group).distinct())


def changed_keys(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the values of ``key`` with an inserted row, a deleted row or a changed numeric value.

    Comparison is null-safe, and values within ``TOLERANCE``, absolute or relative, are equal. Labels
    derived from numeric values, such as a confidence, are not compared. Rows with duplicate keys
    cannot be paired, so they must match exactly. Both sides are shuffled once, by the key.
    """
    measures = _numbers(old, key)
    content_sql = ", ".join(f"isnull({name}), {name}" for name in measures)
    aggregations = {
        "copies": "count(*)",
        "gained": "sum(side)",
        "checksum": f"sum(side * shiftright(xxhash64({content_sql}), 32))",
    }
    match_conditions = []
    for name in measures:
        old_col, new_col = f"old_{name}", f"new_{name}"
        aggregations[old_col] = f"max(double({name})) FILTER (WHERE side < 0)"
        aggregations[new_col] = f"max(double({name})) FILTER (WHERE side > 0)"
        relative_diff = (
            f"abs({new_col} - {old_col}) / greatest(1, abs({old_col}), abs({new_col}))"
        )
        match_conditions.append(
            f"({old_col} <=> {new_col} OR {relative_diff} <= {TOLERANCE})"
        )
    is_unchanged = (
        f"gained = 0 AND if(copies = 2, {' AND '.join(match_conditions)}, checksum = 0)"
    )
    compared = (
        _union_with_side(old, new).groupBy(*key).agg(*named_expressions(**aggregations))
    )
    return compared.filter(f"({is_unchanged}) IS NOT TRUE").select(*key)


def _numbers(rows: DataFrame, key: Sequence[str]) -> list[str]:
    numeric_columns = (
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_columns if name not in key]


def _union_with_side(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("side", F.lit(-1)).unionByName(
        new.withColumn("side", F.lit(1))
    )
