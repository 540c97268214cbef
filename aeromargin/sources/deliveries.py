"""Track which raw files a job has ingested and which delivery each belongs to."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from aeromargin.schemas import BIGINT, INT, STRING, TIMESTAMP, build_schema
from aeromargin.session import materialize
from aeromargin.sources.feeds import Feed
from aeromargin.sources.folders import Folder
from aeromargin.sources.tables import Table
from aeromargin.sources.withdrawn import content_digest

log = logging.getLogger(__name__)

_FILE_SCHEMA = build_schema(
    feed=STRING, file_path=STRING, file_size=BIGINT, file_modification_time=TIMESTAMP
)
_FILE_METADATA_COLUMNS = [f"_metadata.{name}" for name in _FILE_SCHEMA.names[1:]]


class FileLedger:
    """A ledger of feed files, each tagged with the run that first discovered it.

    Tracking files instead of row timestamps ensures that late-arriving rows are ingested. A run's
    files are recorded before processing, so an interrupted run resumes with the same files.
    """

    def __init__(self, home: Folder, data_dir: str, feeds: Sequence[Feed]):
        self._home = home
        self._data_dir = data_dir
        self._watched = feeds
        self._files = Table(home, "files", build_schema(_FILE_SCHEMA, run=INT), ["run"])
        self._runs = home / "runs"

    def update(self) -> range:
        """Record the files added since the last run and return all run numbers.

        Ingested data cannot be rolled back. If a recorded file was modified or deleted, all of
        ``home`` is archived and the job does a full reload from the current files.
        """
        current_df = materialize(
            reduce(DataFrame.union, map(self._listing, self._watched))
        )
        num_runs = len(self._runs.names())
        new_df = current_df
        if num_runs:
            recorded_df = self._files.read().filter(F.col("run") < num_runs).drop("run")
            if recorded_df.join(current_df, _FILE_SCHEMA.names, "left_anti").isEmpty():
                new_df = current_df.join(recorded_df, _FILE_SCHEMA.names, "left_anti")
            else:
                log.warning(
                    "A merged file has changed. Set aside %s",
                    self._home.set_aside().path,
                )
                num_runs = 0
        if not num_runs or not new_df.isEmpty():
            self._files.replace_partitions(
                new_df.withColumn("run", F.lit(num_runs)), regroup=False
            )
            self._runs.mark(str(num_runs))
            num_runs += 1
        return range(num_runs)

    def rows(self, feed: Feed, run: int) -> DataFrame:
        """Read the raw rows from one run's files. A modification time filter prunes older files."""
        files_df = self._files.read().filter(
            (F.col("run") == run) & (F.col("feed") == feed.name)
        )
        min_mtime = files_df.agg(
            F.unix_micros(F.min("file_modification_time"))
        ).first()[0]
        is_recent = F.col("_metadata.file_modification_time") >= F.timestamp_micros(
            F.lit(min_mtime)
        )
        raw_df = feed.read(self._home.spark, self._data_dir).filter(is_recent)
        run_df = raw_df.select("*", "_metadata.file_path").join(
            files_df, "file_path", "left_semi"
        )
        return run_df.drop("file_path")

    def _listing(self, feed: Feed) -> DataFrame:
        reader = self._home.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(feed.path(self._data_dir)).select(
            F.lit(feed.name).alias("feed"), *_FILE_METADATA_COLUMNS
        )


def deduplicate_across_deliveries(
    home: Folder, feed: Feed, delivery: str, raw_df: DataFrame
) -> DataFrame:
    """Drop the rows of a delivery that duplicate rows from earlier deliveries.

    Each delivery's row hashes are stored in ``home``, partitioned by period. Later deliveries read
    only the hashes for the periods they cover and never rescan earlier raw files. Deliveries must
    be processed in order.
    """
    period_cols = ["year", feed.period_column]
    schema = build_schema(
        content=BinaryType(), delivery=STRING, **dict.fromkeys(period_cols, INT)
    )
    digest_table = Table(home, f"sent_{feed.name}", schema, ["delivery", *period_cols])
    hashed_df = raw_df.withColumns(
        {"content": content_digest(feed), "delivery": F.lit(delivery)}
    )
    digest_table.replace_partitions(hashed_df.select(schema.names).distinct())
    is_current = F.col("delivery") == delivery
    previous_df = digest_table.read_around(
        digest_table.read().filter(is_current).select(period_cols)
    ).filter(~is_current)
    return hashed_df.join(previous_df, "content", "left_anti").select(raw_df.columns)
