"""Parquet tables that support full overwrites, partition overwrites and merges by key.

Every write is staged and then committed, so a failed write leaves the table unchanged. A table
supports only one writer at a time.
"""

from collections.abc import Iterable, Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aeromargin.functions.codes import airport_code
from aeromargin.schemas import INT, MARKET, build_schema
from aeromargin.session import get_shuffle_partitions
from aeromargin.sources.commits import (
    Commit,
    read_committed_metadata,
    committing,
    recover_pending_commits,
)
from aeromargin.sources.folders import Folder

# By default, a new table gets one bucket per _TASKS_PER_BUCKET shuffle partitions.
MIN_BUCKETS, _TASKS_PER_BUCKET = 4, 50

_BUCKET_COLUMN = "carrier_bucket"
_COMPLETE = "_COMPLETE"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# With fewer tasks, several months hash to the same task while other tasks stay idle.
_MIN_WRITE_TASKS = 64


class Table:
    """A directory of Parquet files with a declared schema.

    Partition values must be simple, such as months or numbers. With ``by_carrier``, each partition
    is bucketed by a hash of the carrier, so a merge avoids rewriting most other carriers.
    ``by_market`` adds the market to the hash, which spreads a skewed carrier across buckets. The
    number of ``buckets`` is fixed by the first write and stored with the table.
    """

    def __init__(
        self,
        parent: Folder,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        by_carrier: bool = False,
        by_market: bool = False,
        buckets: int | None = None,
    ):
        self.name = name
        self.schema = schema
        self.parent, self.folder = parent, parent / name
        self.rows_written = 0
        self._hashed = ["carrier", *MARKET] if by_market else ["carrier"] * by_carrier
        self._levels = [*partition_by, *[_BUCKET_COLUMN] * bool(self._hashed)]
        self._first_buckets = buckets

    @cached_property
    def buckets(self) -> int:
        """The number of hash buckets per partition."""
        if self.is_complete():
            return int(
                read_committed_metadata(self.parent, f"{self.name}/{_COMPLETE}")
                or MIN_BUCKETS
            )
        default_buckets = get_shuffle_partitions(self.folder.spark) // _TASKS_PER_BUCKET
        return self._first_buckets or max(default_buckets, MIN_BUCKETS)

    def is_complete(self) -> bool:
        """Return whether the table's initial write has completed."""
        recover_pending_commits(self.parent)
        return self.folder.has(_COMPLETE)

    def partitions(self) -> list[str]:
        """The paths of the stored partitions, such as ``month=2023-07``."""
        return self.folder.matches("/".join(["*=*"] * len(self._levels)))

    def read(self) -> DataFrame:
        """Read the table. Filters on partition columns benefit from partition pruning."""
        return self._scan().select(self.schema.names)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read only the partitions that may contain the keys in ``keys_df``."""
        if set(self._hashed) <= set(keys_df.columns):
            keys_df = self._with_bucket(keys_df)
        partition_cols = [col for col in self._levels if col in keys_df.columns]
        return self._read_partitions(
            partition_cols, _collect_partition_paths(keys_df, partition_cols)
        )

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back. ``df`` may be derived from this table."""
        with committing(self.parent) as commit:
            self.stage(commit, df)
            self.publish(commit)
        return self.read()

    def replace_partitions(
        self, df: DataFrame, regroup: bool = True, commit: Commit | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving all other partitions untouched.

        If all rows belong to one partition, disable ``regroup`` to avoid a shuffle.
        """
        with committing(self.parent, commit) as active_commit:
            self.publish(
                active_commit, self.stage(active_commit, df, regroup).partitions()
            )

    def upsert(self, df: DataFrame, key_cols: list[str]) -> None:
        """Insert the rows of ``df``, replacing existing rows that match on ``key_cols``."""
        self.merge(df, df.select(key_cols))

    def merge(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Replace all existing rows that match a key in ``keys_df`` with the rows of ``df``.

        ``keys_df`` holds the key columns, including the partition columns, and must cover every row
        of ``df``. Keys with no new row are deleted. Only the affected partitions are read, and each
        is written once. The merge is idempotent and can be interrupted without data loss.
        """
        affected_partitions = None
        if self.is_complete():
            affected_partitions = _collect_partition_paths(
                self._with_bucket(keys_df), self._levels
            )
            existing_df = self._read_partitions(self._levels, affected_partitions)
            unmatched_df = existing_df.join(keys_df, keys_df.columns, "left_anti")
            df = unmatched_df.unionByName(df.select(self.schema.names))
        if affected_partitions != []:
            with committing(self.parent) as commit:
                self.stage(commit, df)
                self.publish(commit, affected_partitions if self._levels else None)

    def delete(self, condition: Column) -> None:
        """Delete the rows that match ``condition``, rewriting only the affected partitions."""
        affected_partitions = self.is_complete() and _collect_partition_paths(
            self._scan().filter(condition), self._levels
        )
        if affected_partitions:
            existing_df = self._read_partitions(self._levels, affected_partitions)
            with committing(self.parent) as commit:
                self.stage(commit, existing_df.filter(~condition.eqNullSafe(True)))
                self.publish(commit, affected_partitions if self._levels else None)

    def stage(
        self,
        commit: Commit,
        df: DataFrame,
        regroup: bool = True,
        sort_cols: Sequence[str] = (),
    ) -> "Table":
        """Write ``df`` to the staging directory and return the staged table for validation.

        Without ``regroup`` there is no shuffle, and each task writes a file to every partition
        that it has rows for. Sorting by ``sort_cols`` improves compression.
        """
        df = self._with_bucket(df.select(self.schema.names))
        if self._levels and regroup:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            num_tasks = max(get_shuffle_partitions(df.sparkSession), _MIN_WRITE_TASKS)
            df = df.hint("rebalance", num_tasks, *self._levels)
        staged, observation = copy(self), Observation()
        staged.folder = commit.staged / self.name
        df = df.observe(observation, F.count("*").alias("rows"))
        if sort_cols:
            df = df.sortWithinPartitions(*dict.fromkeys([*self._levels, *sort_cols]))
        df.write.parquet(
            staged.folder.path, partitionBy=self._levels or None, compression="zstd"
        )
        staged.folder.mark(_COMPLETE, str(self.buckets) if self._hashed else "")
        self.rows_written = observation.get["rows"]
        return staged

    def publish(self, commit: Commit, partitions: Iterable[str] | None = None) -> None:
        """Replace the table, or only ``partitions``, on commit. Unstaged partitions are emptied."""
        if partitions is None or not self.is_complete():
            commit.replace(self.name)
        else:
            commit.replace(*(f"{self.name}/{partition}" for partition in partitions))

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        if not self._hashed:
            return df
        # Tickets use three-character airport codes and must hash to the same bucket as segments.
        bucket_hash = F.hash("carrier", *map(airport_code, self._hashed[1:]))
        return df.withColumn(_BUCKET_COLUMN, F.pmod(bucket_hash, F.lit(self.buckets)))

    def _scan(self) -> DataFrame:
        recover_pending_commits(self.parent)
        schema = (
            build_schema(self.schema, **{_BUCKET_COLUMN: INT})
            if self._hashed
            else self.schema
        )
        return self.folder.spark.read.schema(schema).parquet(self.folder.path)

    def _read_partitions(
        self, partition_cols: list[str], partitions: list[str]
    ) -> DataFrame:
        """Read ``partitions`` using literals, as only plan-time values guarantee pruning."""
        return (
            self._scan()
            .filter(_partition_path(partition_cols).isin(partitions))
            .select(self.schema.names)
        )


def _partition_path(partition_cols: list[str]) -> Column:
    """Build each row's partition path, relative to the table directory."""
    values = {
        col: F.nvl(F.col(col).cast("string"), F.lit(_NULL_PARTITION))
        for col in partition_cols
    }
    return F.concat_ws(
        "/", *(F.concat(F.lit(f"{col}="), values[col]) for col in partition_cols)
    )


def _collect_partition_paths(df: DataFrame, partition_cols: list[str]) -> list[str]:
    """Collect the distinct partition paths. The result is small: one value per directory."""
    return [
        row[0]
        for row in df.select(_partition_path(partition_cols)).distinct().collect()
    ]
