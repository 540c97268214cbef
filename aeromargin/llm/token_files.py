"""Read and write token IDs as binary training files with random access by document.

Each document is an independent Zstandard frame of little-endian IDs. A file ends with its document
list and a seek table with per-frame checksums, so readers decompress only the requested frames.
File names sort in ``doc_id`` order, and ``cat *.zst | zstd -d`` yields the flat token stream.

Executors read and write through Arrow file systems. Task retries are safe: a file gets its final
name only when fully written, and is visible only after Spark commits it to the catalogue.
"""

import io
import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.errors import ArgumentError
from aeromargin.llm.common.arrays import lengths_to_offsets
from aeromargin.llm.common.batches import (
    SLICE_BYTES,
    bounded_slices,
    prepare_workers,
    release_memory,
    sanitize_text,
)
from aeromargin.llm.common.seekable import FrameReader, FrameWriter
from aeromargin.llm.common.storage import create_output_folder, store
from aeromargin.llm.common.text_encoder import TextEncoder
from aeromargin.operators.ordering import with_running_totals
from aeromargin.session import get_shuffle_partitions
from aeromargin.sources.folders import Folder

_CATALOGUE, _COMPLETE = "catalogue", "_COMPLETE"
_ENCODE_BATCH_SIZE = 16 << 20

# File label header: bytes per token ID and the number of null doc_ids. Non-null doc_ids follow.
_LABEL_STRUCT = struct.Struct("<BI")

Document = tuple[int | None, bytes]


@dataclass(frozen=True)
class PackingConfig:
    """File size limits and Zstandard compression ``level``. Files roll over at either limit."""

    file_bytes: int = 128 << 20
    file_documents: int = 250_000
    level: int = 3


class TokenFiles:
    """Reader for the files written to ``folder`` by :func:`write_token_files`.

    Attributes:
        catalogue: One row per file: ``file_no``, ``name``, ``doc_ids``, ``start`` and ``n_tokens``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Folder(spark, folder)
        if not self.folder.has(_COMPLETE):
            raise ArgumentError(f"{folder} holds no finished token files.")
        self.catalogue = spark.read.parquet((self.folder / _CATALOGUE).path)

    def read(
        self, doc_ids_df: DataFrame | None = None, packed: bool = False
    ) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for all or selected documents.

        ``doc_ids_df`` selects documents by its ``doc_id`` column. Unknown and duplicate IDs are
        ignored, and only files with a match are opened. ``start`` is the document's global token
        offset. With ``packed``, token IDs are returned as binary (little-endian uint32) instead of
        an array. A corrupt frame fails the read if and only if it is requested.
        """
        spark = self.folder.spark
        prepare_workers(spark)
        file_cols = ["file_no", "name", "start"]
        if doc_ids_df is None:
            requests = self.catalogue.selectExpr(
                *file_cols, "cast(NULL AS array<int>) AS frames"
            )
        else:
            frames_df = self.catalogue.selectExpr(
                *file_cols, "posexplode(doc_ids) AS (frame, held_id)"
            )
            matched_df = frames_df.join(
                doc_ids_df.select("doc_id"), F.expr("held_id <=> doc_id"), "left_semi"
            )
            requests = matched_df.groupBy(file_cols).agg(
                F.expr("sort_array(collect_list(frame)) AS frames")
            )
        token_ids_type = "binary" if packed else "array<int>"
        schema = f"doc_id long, start long, n_tokens long, token_ids {token_ids_type}"
        partitioned_df = requests.repartitionById(
            get_shuffle_partitions(spark), "file_no"
        )
        return partitioned_df.mapInArrow(
            partial(_read_files, self.folder.address(), packed), schema
        )


def write_token_files(
    documents: DataFrame,
    folder: str | None = None,
    encoder: TextEncoder | None = None,
    end_id: int | None = None,
    packing: PackingConfig = PackingConfig(),
) -> TokenFiles:
    """Write each document's token IDs, followed by ``end_id``, to a new ``folder``.

    Tokenizes ``text`` with ``encoder`` if given; otherwise uses the ``token_ids`` column. Null
    content is treated as empty, and a null, negative or out-of-range token ID fails the write. Rows
    are sorted by ``doc_id`` (nulls first), with ties broken by content hash. Duplicate rows are
    preserved, other columns are ignored, and empty input produces no token files.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    output_folder = create_output_folder(spark, folder)
    content = sanitize_text("text") if encoder else F.coalesce("token_ids", F.array())
    content_df = documents.select(
        F.col("doc_id").cast("long"), content.alias("content")
    )
    # Salt with the source partition ID so identical rows can span several range partitions.
    content_df = content_df.withColumns(
        {"tie": F.xxhash64("content"), "origin": F.spark_partition_id()}
    )
    partitioned_df = content_df.repartitionByRange(
        get_shuffle_partitions(spark), "doc_id", "tie", "origin"
    )
    broadcast_encoder = encoder and spark.sparkContext.broadcast(encoder)
    files_df = (
        partitioned_df.sortWithinPartitions("doc_id", "tie", "content")
        .select("doc_id", "content")
        .mapInArrow(
            partial(
                _write_range,
                output_folder.address(),
                broadcast_encoder,
                end_id,
                packing,
            ),
            "name string, doc_ids array<long>, n_tokens long",
        )
    )
    count_exprs = {"files": "1", "tokens": "n_tokens"}
    cumulative_df = with_running_totals(
        files_df.withColumn("all", F.lit(0)), ["all"], ["name"], count_exprs
    )
    position_exprs = [
        "int(running_files - 1) AS file_no",
        "running_tokens - n_tokens AS start",
    ]
    store(
        cumulative_df.selectExpr(*position_exprs, *files_df.columns),
        (output_folder / _CATALOGUE).path,
    )
    output_folder.mark(_COMPLETE)
    return TokenFiles(spark, output_folder.path)


def _write_range(
    address: str,
    encoder: Broadcast | None,
    end_id: int | None,
    packing: PackingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream one range partition to token files, yielding a metadata row per file."""
    file_system, folder = _resolve_filesystem(address)
    encoder = encoder and encoder.value
    id_bytes = max(
        encoder.id_bytes if encoder else 4, 2 if (end_id or 0) < 1 << 16 else 4
    )
    documents = _pack_documents(batches, encoder, end_id, id_bytes)
    for part, first_document in enumerate(documents):
        name = f"tokens-{TaskContext.get().partitionId():07d}-{part:05d}.zst"
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, None, SLICE_BYTES) as stream:
            doc_ids, size = _write_file(
                stream, chain([first_document], documents), id_bytes, packing
            )
        file_system.move(temp_path, f"{folder}/{name}")
        doc_ids = pa.array([doc_ids], pa.list_(pa.int64()))
        yield pa.record_batch(
            {"name": [name], "doc_ids": doc_ids, "n_tokens": [size // id_bytes]}
        )


def _pack_documents(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder | None,
    end_id: int | None,
    id_bytes: int,
) -> Iterator[Document]:
    terminator = b"" if end_id is None else end_id.to_bytes(id_bytes, "little")
    for batch in batches:
        for row_slice in bounded_slices(batch["content"], _ENCODE_BATCH_SIZE):
            token_ids, offsets = (encoder.encode if encoder else _flatten_lists)(
                batch["content"][row_slice]
            )
            token_ids = token_ids.astype(f"<u{id_bytes}", copy=False)
            bounds = offsets.tolist()
            for doc_id, start, end in zip(
                batch["doc_id"][row_slice].to_pylist(), bounds, bounds[1:]
            ):
                yield doc_id, token_ids[start:end].tobytes() + terminator
        release_memory()


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    token_ids = lists.flatten().cast(pa.int32()).cast(pa.uint32()).to_numpy()
    return token_ids, lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def _write_file(
    stream: pa.NativeFile,
    documents: Iterable[Document],
    id_bytes: int,
    packing: PackingConfig,
) -> tuple[list[int | None], int]:
    """Write one file and return its document IDs and their total uncompressed size in bytes."""
    writer = FrameWriter(stream, packing.level)
    doc_ids = []
    size = 0
    for doc_id, payload in documents:
        writer.append(payload)
        doc_ids.append(doc_id)
        size += len(payload)
        if writer.size >= packing.file_bytes or len(doc_ids) >= packing.file_documents:
            break
    null_count = doc_ids.count(None)
    writer.finish(
        _LABEL_STRUCT.pack(id_bytes, null_count)
        + np.array(doc_ids[null_count:], "<i8").tobytes()
    )
    return doc_ids, size


def _read_files(
    address: str, packed: bool, requests: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _resolve_filesystem(address)
    for request in chain.from_iterable(batch.to_pylist() for batch in requests):
        path = f"{folder}/{request['name']}"
        buffer_size = io.DEFAULT_BUFFER_SIZE if request["frames"] else SLICE_BYTES
        with io.BufferedReader(
            file_system.open_input_file(path), buffer_size
        ) as stream:
            reader = FrameReader(stream, path)
            yield from _read_frames(reader, request["frames"], request["start"], packed)


def _read_frames(
    reader: FrameReader, frames: Sequence[int] | None, start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    id_bytes, null_count = _LABEL_STRUCT.unpack_from(reader.label)
    non_null_ids = pa.array(np.frombuffer(reader.label[_LABEL_STRUCT.size :], "<i8"))
    doc_ids = pa.concat_arrays([pa.nulls(null_count, pa.int64()), non_null_ids])
    token_counts = reader.lengths // id_bytes
    starts = start + lengths_to_offsets(token_counts)
    frames = np.arange(len(token_counts)) if frames is None else np.array(frames)
    batch_no = np.cumsum(reader.lengths[frames]) // SLICE_BYTES
    for indices in np.split(frames, np.flatnonzero(np.diff(batch_no)) + 1):
        decompressed = b"".join(map(reader.frame, indices.tolist()))
        token_ids = np.frombuffer(decompressed, f"<u{id_bytes}").astype("<i4")
        offsets = lengths_to_offsets(token_counts[indices])
        if packed:
            byte_offsets = pa.array(offsets * token_ids.itemsize, pa.int32()).buffers()[
                1
            ]
            lists = pa.Array.from_buffers(
                pa.binary(), len(indices), [None, byte_offsets, pa.py_buffer(token_ids)]
            )
        else:
            lists = pa.ListArray.from_arrays(offsets, token_ids)
        metadata = {
            "doc_id": doc_ids.take(indices),
            "start": starts[indices],
            "n_tokens": token_counts[indices],
        }
        yield pa.record_batch({**metadata, "token_ids": lists})


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = address.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
