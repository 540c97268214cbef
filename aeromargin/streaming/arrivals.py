"""Run streaming queries over the available data and resume them from their checkpoints."""

import logging
import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from aeromargin.session import checkpoint_root, run_concurrently
from aeromargin.sources.feeds import Feed
from aeromargin.sources.folders import Folder
from aeromargin.sources.withdrawn import Withdrawals

log = logging.getLogger(__name__)

# Split a backlog into about this many micro-batches to limit the work lost on interruption.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The row count is only used for a metric, and tracking it would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Streams that start concurrently must not see each other's temporary session config.
_stream_start_lock = threading.Lock()

# Takes one streaming DataFrame per feed and returns the writer that consumes them.
Consumer = Callable[..., DataStreamWriter]


def process_new_rows(
    data_dir: str,
    feeds: Sequence[Feed],
    state_dir: Folder,
    consumer: Consumer,
    withdrawals: Withdrawals = Withdrawals(),
) -> None:
    """Stream the unprocessed rows of ``feeds`` to ``consumer`` in micro-batches, then stop.

    The checkpoint in ``state_dir`` records every completed batch. The next call resumes from it,
    whether this run finished or was interrupted, and picks up any newly added files.
    A single-file feed is ingested only once; see :func:`reset_checkpoint_if_changed`. Rows that
    match ``withdrawals`` are filtered out before they reach the consumer.
    """
    spark = state_dir.spark

    def build_stream(feed: Feed) -> DataFrame:
        source = Folder(spark, feed.path(data_dir))
        if source.is_file():
            source = _split_into_files(
                feed.read(spark, data_dir), state_dir / "pieces" / feed.name
            )
        elif source.size():
            feed.require_columns(spark, data_dir)
        files_per_batch = (
            math.ceil(source.count("*.parquet") / BACKLOG_BATCHES) or math.inf
        )
        stream_df = read_feed_stream(
            spark, feed, source.path, min(files_per_batch, MAX_FILES_PER_BATCH)
        )
        return withdrawals.remaining(feed, stream_df)

    streams = run_concurrently(spark, *(partial(build_stream, feed) for feed in feeds))
    run_available_now(spark, consumer(*streams), state_dir / "checkpoint")


def reset_checkpoint_if_changed(
    data_dir: str, feeds: Sequence[Feed], state_dir: Folder
) -> None:
    """Archive ``state_dir`` if an input has changed in a way that a stream cannot detect.

    A file stream detects only new files. If a single-file feed is overwritten, the existing results
    are stale and all input must be reprocessed.
    """
    sources = {
        feed.name: Folder(state_dir.spark, feed.path(data_dir)) for feed in feeds
    }
    fingerprints = str(
        {
            name: source.fingerprint()
            for name, source in sources.items()
            if source.is_file()
        }
    )
    if state_dir.note("_INPUTS") not in ("", fingerprints):
        log.warning("An input has changed. Set aside %s", state_dir.set_aside().path)
    if not state_dir.note("_INPUTS"):
        state_dir.mark("_INPUTS", fingerprints)


def read_feed_stream(
    spark: SparkSession, feed: Feed, path: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, using the feed's declared schema."""
    reader = spark.readStream.schema(feed.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: Folder
) -> None:
    """Run the stream from its checkpoint until all currently available input is processed."""
    writer = writer.option("checkpointLocation", checkpoint.path).trigger(
        availableNow=True
    )
    with _stream_start_lock, _use_default_conf(spark, _ROCKSDB_STATE_CONF):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_change(
    totals_df: DataFrame, apply_changes: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that calls ``apply_changes`` with each micro-batch's updated aggregates.

    The changes are written to shared storage and read back. This runs the stateful stage only once
    and lets ``apply_changes`` use adaptive query execution, which a stateful stream disables in its
    own session.
    """
    spark = totals_df.sparkSession
    scratch_dir = Folder(spark, checkpoint_root(spark))

    def process_batch(changes_df: DataFrame, _batch_id: int) -> None:
        with scratch_dir.temporary_child() as batch_dir:
            changes_df.write.mode("append").parquet(batch_dir.path)
            apply_changes(spark.read.schema(changes_df.schema).parquet(batch_dir.path))

    return totals_df.writeStream.outputMode("update").foreachBatch(process_batch)


def _split_into_files(df: DataFrame, output_dir: Folder) -> Folder:
    """Copy a single-file feed into several files once, as a file cannot span micro-batches."""
    if not output_dir.has("_COMPLETE"):
        rows_per_file = math.ceil(df.count() / BACKLOG_BATCHES)
        df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(
            output_dir.path
        )
        output_dir.mark("_COMPLETE")
    return output_dir


@contextmanager
def _use_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings not already set. A stream copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
