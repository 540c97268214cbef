"""Helpers for running NumPy and Arrow code on executors in slices of bounded size."""

import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 12 << 20
_IMPORT_ROOT = str(Path(__file__).resolve().parents[3])

# Takes one Arrow array per input column, and returns each output column by name.
Kernel = Callable[..., Mapping[str, object]]


def sanitize_text(column: str | Column) -> Column:
    """Coerce a column to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    kernel: Kernel,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to ``inputs`` in an Arrow UDF.

    Only ``inputs`` are serialized to Python. Each kernel call receives about ``slice_size`` bytes
    (or list elements) of the first input.
    """
    prepare_workers(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in bounded_slices(arrays[0], slice_size):
                results = dict(kernel(*(array[row_slice] for array in arrays)))
                yield pa.record_batch(results, schema=arrow_schema).to_struct_array()
            release_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    computed = F.arrow_udf(apply_kernel, output_schema).asNondeterministic()(*inputs)
    struct_col = f"computed_{uuid.uuid4().hex}"
    with_struct = df.select("*", computed.alias(struct_col)).drop(*output_schema.names)
    return with_struct.select("*", f"{struct_col}.*").drop(struct_col)


def bounded_slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Yield evenly sized row slices over strings or lists, each at most ``size`` plus one row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    if len(ends):
        targets = np.linspace(0, ends[-1], -(-ends[-1] // size) + 1)[1:-1]
        boundaries = np.unique(
            [0, *np.searchsorted(ends, targets, "right"), len(ends)]
        ).tolist()
        yield from map(slice, boundaries, boundaries[1:])


def release_memory() -> None:
    """Release unused memory to the OS, since reused workers would retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def prepare_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes and add this package to local workers' ``PYTHONPATH``.

    A user-configured batch size is preserved. On a cluster, ship the package with ``--py-files``.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and _IMPORT_ROOT not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, _IMPORT_ROOT])
