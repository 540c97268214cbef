"""Materialize intermediate tables on shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.errors import ArgumentError
from aeromargin.session import scratch_dir
from aeromargin.sources.folders import Folder

MAX_BROADCAST_ROWS = 500_000

Store = Callable[[DataFrame], DataFrame]


def store(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``frame`` as Parquet, by default under ``spark.checkpoint.dir``, and read it back.

    Spark then knows its true size. It broadcasts the table only if that is small enough, and is
    otherwise free to split a hot key of any join with it.
    """
    path = path or scratch_dir(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def create_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Make a folder for an output, by default in ``spark.checkpoint.dir``. It must be empty."""
    folder = Folder(spark, path or scratch_dir(spark))
    if folder.names():
        raise ArgumentError(f"{folder.path} is not empty. Name a new folder.")
    folder.make()
    return folder


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``store`` function whose tables are deleted when the block exits successfully."""
    with Folder(spark, scratch_dir(spark)).temporary_child() as folder:
        yield lambda frame: store(frame, (folder / uuid.uuid4().hex).path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join for up to ``MAX_BROADCAST_ROWS`` rows, otherwise a sort-merge join.

    The check runs a row count, so ``df`` should be materialized and have narrow, fixed-width rows.
    Broadcasting avoids shuffling the other side of the join, which is often the full corpus.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df.hint("merge")
