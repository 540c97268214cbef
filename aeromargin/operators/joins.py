"""Skew-aware many-to-one joins, for data where a single key may hold a third of the rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, MapType, StringType, StructType

from aeromargin.operators.skew import estimate_splits_per_key
from aeromargin.session import materialize, get_shuffle_partitions, get_conf_bytes


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: list[str],
    how: str = "inner",
    keyed_alike: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``summary`` that has one row per key (inner, left, semi or anti).

    The summary is materialized and measured. If it fits ``spark.sql.autoBroadcastJoinThreshold``,
    it is broadcast and ``rows`` is not shuffled. Otherwise both sides are shuffled, with hot keys
    salted across tasks. If ``keyed_alike`` is given, hot keys are detected from it instead, which
    avoids computing an expensive ``rows`` twice.
    """
    summary, size_bytes = materialize_and_measure(summary)
    if size_bytes <= _get_broadcast_threshold(summary):
        return rows.join(F.broadcast(summary), keys, how)
    # Force a sort-merge join so Spark cannot underestimate the oversized summary and broadcast it.
    return SaltedRows.of(rows, keys, keyed_alike).join(summary.hint("merge"), how)


def join_skewed_summary(
    rows: DataFrame, summary: DataFrame, keys: list[str], count_column: str
) -> DataFrame:
    """Inner-join like :func:`join_summary`, using the summary's row counts in ``count_column``.

    If the summary is too large to broadcast, the hottest keys that fit are still broadcast and only
    the remaining rows are shuffled. That reads ``rows`` several times, so materialize it first.
    """
    summary, size_bytes = materialize_and_measure(summary)
    threshold_bytes = _get_broadcast_threshold(summary)
    if size_bytes <= threshold_bytes:
        return rows.join(F.broadcast(summary), keys)
    max_row_bytes = summary.agg(F.max(_estimate_row_size(summary))).first()[0]
    if not max_row_bytes or max_row_bytes > threshold_bytes:
        return SaltedRows.of(rows, keys).join(summary.hint("merge"))
    top_counts = (
        summary.select(count_column)
        .orderBy(F.desc(count_column))
        .limit(threshold_bytes // max_row_bytes + 1)
    )
    is_hot_key = F.col(count_column) > top_counts.agg(F.min(count_column)).first()[0]
    hot_summary = summary.filter(is_hot_key)
    remaining_summary = summary.filter(~is_hot_key)
    remaining_rows = rows.join(F.broadcast(hot_summary.select(keys)), keys, "left_anti")
    shuffle_joined = SaltedRows.of(remaining_rows, keys).join(
        remaining_summary.hint("merge")
    )
    return rows.join(F.broadcast(hot_summary), keys).unionByName(shuffle_joined)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse across joins and add a broadcast hint if it fits the threshold.

    Spark would choose the same join strategy itself, but only after shuffling the other side.
    """
    df, size_bytes = materialize_and_measure(df)
    return (
        F.broadcast(df)
        if size_bytes <= _get_broadcast_threshold(df)
        else df.hint("merge")
    )


@dataclass(frozen=True)
class SaltedRows:
    """The large side of a many-to-one shuffle join, with any hot keys salted."""

    rows: DataFrame
    keys: list[str]
    pieces: Column | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: list[str], keyed_alike: DataFrame | None = None
    ) -> "SaltedRows":
        """Salt the hot keys in ``rows``, detecting them from ``keyed_alike`` if it is given."""
        num_splits = estimate_splits_per_key(
            rows if keyed_alike is None else keyed_alike, keys
        )
        if num_splits is None:
            return cls(rows, keys, None)
        # Hashing codes and IDs distributes the rows of one input partition; the partition ID
        # distributes duplicates. Exclude fractional sums, which may round differently on task retry.
        exact_types = (StringType, IntegralType)
        hash_columns = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, exact_types)
        ]
        salted = rows.withColumn(
            "_salt", F.pmod(F.hash(F.spark_partition_id(), *hash_columns), num_splits)
        )
        return cls(salted, [*keys, "_salt"], num_splits)

    def join(self, summary: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a ``summary`` with one row per key, replicating only its hot-key rows."""
        if self.pieces is not None:
            summary = summary.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), self.pieces - 1))
            )
        return self.rows.join(summary, self.keys, how).drop("_salt")

    @contextmanager
    def partitioned(self) -> Iterator["SaltedRows"]:
        """Repartition, sort and cache the rows once for reuse in iterative joins.

        Unlike a checkpoint, a cache preserves partitioning. Lost blocks are recomputed.
        """
        num_partitions = get_shuffle_partitions(self.rows.sparkSession)
        cached = self.rows.repartition(num_partitions, *self.keys).sortWithinPartitions(
            self.keys
        )
        try:
            cached.persist().count()
            yield replace(self, rows=cached)
        finally:
            cached.unpersist()


def materialize_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and estimate its in-memory size from the actual rows in the same pass."""
    observation = Observation()
    size_metric = F.coalesce(F.sum(_estimate_row_size(df)), F.lit(0)).alias("size")
    return materialize(df.observe(observation, size_metric)), observation.get["size"]


def _estimate_row_size(df: DataFrame) -> Column:
    size_exprs = [str(8 * (len(df.columns) + 1))]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            # A nested value takes 8 bytes in memory, and at least two characters as JSON.
            size_exprs.append(f"coalesce(4 * octet_length(to_json(`{field.name}`)), 0)")
    return F.expr(" + ".join(size_exprs))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
