"""Spark session setup and helpers for materializing intermediate results on shared storage."""

import os
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aeromargin.errors import AeromarginError
from aeromargin.sources.folders import Folder

Result = TypeVar("Result")

_SIZE_ESTIMATE_LIMIT = 10**300

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One run of the fact pipeline generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("aeromargin")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SPARK_CONF, **(extra_conf or {})}).getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then works in the folder that the variable
    ``AEROMARGIN_SCRATCH_DIR`` names, or else under ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if conf_dir and not (current_dir and Folder(spark, conf_dir).contains(current_dir)):
        sc.setCheckpointDir(conf_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise AeromarginError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        sc.setCheckpointDir(os.environ.get("AEROMARGIN_SCRATCH_DIR", default_dir))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path on shared storage, for runs with no configured warehouse."""
    return f"{checkpoint_root(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    checkpoint_root(df.sparkSession)
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimated_bytes < _SIZE_ESTIMATE_LIMIT:
        return df.checkpoint()
    # A checkpoint inherits its plan's size estimate and each self-join squares it, so big-integer
    # multiplication eventually dominates long loops. Writing Parquet resets it to the actual size.
    return materialize_as_parquet(df)


def materialize_as_parquet(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`materialize`, but write Parquet to allow column and partition pruning."""
    path = scratch_dir(df.sparkSession)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin a file scan so each task reads the same byte ranges, in the same order, in every query.

    Spark otherwise reassigns splits for each query based on the available cores. Pinning them keeps
    generated row IDs stable across passes and retries without persisting any data.
    """
    spark, jdf = scan_df.sparkSession, scan_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. model coefficients) via Arrow, avoiding Python workers."""
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as ``10MB`` or ``-1``, in bytes."""
    size = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
