"""Sparse all-reduce that gives each block of a corpus the global counts of its keys.

Each block range-partitions its sorted keys and sends each range, compressed, to the owning shard.
The shard sums the counts and responds in request order, so responses need no keys. A block sends
each key once, regardless of its frequency.

With more shards than ``fan_out``, requests would shrink to a few keys each, so they are routed
through relays that pre-aggregate for a group of senders and forward the result: a sparse butterfly
all-reduce (Zhao and Canny, "Kylix", 2014). Every task holds about one block's worth of keys.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.llm.common.arrays import lengths_to_offsets

# Takes one block's row and returns its distinct keys in ascending order, with their counts.
KeyCounter = Callable[[dict], tuple[np.ndarray, np.ndarray]]

_REQUEST_SCHEMA = "sender long, part long, keys binary, counts binary"
_RESPONSE_SCHEMA = "sender long, part long, totals binary, credited long"


def all_reduce_counts(
    blocks: DataFrame,
    count_keys: KeyCounter,
    key_bits: int,
    shards: int,
    fan_out: int = 2048,
) -> DataFrame:
    """Return the responses carrying the global key counts for each ``block``.

    Keys must be uniformly distributed below ``2 ** key_bits``. ``read_totals`` decodes a block's
    rows into one total per key. Summing ``credited`` over all rows gives the number of distinct
    keys with a positive total.
    """
    stage = _ShuffleStage(key_bits, 1, shards, fan_out)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield stage.packets(row["block"], 0, *count_keys(row))

    return _reduce_requests(
        blocks.mapInArrow(build_requests, _REQUEST_SCHEMA), stage
    ).withColumnRenamed("sender", "block")


def read_totals(responses: pa.Table) -> np.ndarray:
    """Decode the responses to one sender into totals, in key order."""
    return np.concatenate(
        [unpack(part) for part in responses.sort_by("part")["totals"].to_pylist()]
    )


def pack(values: np.ndarray) -> bytes:
    """Split integers into byte planes and compress them, so small values take little space."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into unsigned 64-bit integers."""
    width = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8)
    values = np.zeros((len(planes) // width, 8), np.uint8)
    values[:, :width] = planes.reshape(width, -1).T
    return values.view("<u8").ravel()


@dataclass(frozen=True)
class _ShuffleStage:
    """One shuffle. Each sender holds one of ``parts`` key ranges, split over ``shards`` shards."""

    key_bits: int
    parts: int
    shards: int
    fan_out: int

    @property
    def relays(self) -> int:
        """Number of receivers per subrange. If 1, that receiver aggregates over the full corpus."""
        return -(-self.shards // self.fan_out)

    @property
    def ways(self) -> int:
        """Number of subranges each sender splits its key range into."""
        return -(-self.shards // self.relays)

    def packets(
        self, sender: int, part: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build one request per subrange, with delta-encoded keys."""
        subranges = range(part * self.ways, (part + 1) * self.ways)
        lower_bounds = [
            (i << self.key_bits) // (self.parts * self.ways) for i in subranges
        ]
        split_indices = np.searchsorted(keys, np.array(lower_bounds[1:], np.uint64))
        deltas = [
            np.diff(chunk, prepend=np.uint64(lower_bound))
            for chunk, lower_bound in zip(np.split(keys, split_indices), lower_bounds)
        ]
        return pa.record_batch(
            {
                "sender": [sender] * self.ways,
                "part": list(subranges),
                "keys": [pack(chunk) for chunk in deltas],
                "counts": [pack(chunk) for chunk in np.split(counts, split_indices)],
            }
        )


def _reduce_requests(requests: DataFrame, stage: _ShuffleStage) -> DataFrame:
    if stage.relays == 1:
        return requests.groupBy("part").applyInArrow(
            _aggregate_and_respond, _RESPONSE_SCHEMA
        )
    next_stage = _ShuffleStage(
        stage.key_bits, stage.parts * stage.ways, stage.relays, stage.fan_out
    )

    def forward_requests(received: pa.Table) -> pa.Table:
        relay = received["relay"][0].as_py()
        part = received["part"][0].as_py()
        keys, sums, _ = _sum_by_key(received)
        keys += np.uint64((part << stage.key_bits) // next_stage.parts)
        return pa.table(next_stage.packets(relay, part, keys, sums))

    def route_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        num_keys = sum(responses["credited"].to_pylist())
        return _build_response(
            received, _sum_by_key(received)[2], read_totals(responses), num_keys
        )

    routed = requests.withColumn(
        "relay", F.pmod(F.xxhash64("sender"), F.lit(stage.relays))
    )
    by_relay = routed.groupBy("relay", "part")
    responses = _reduce_requests(
        by_relay.applyInArrow(forward_requests, _REQUEST_SCHEMA), next_stage
    )
    responses = responses.withColumn("wider", F.expr(f"part div {next_stage.ways}"))
    return by_relay.cogroup(responses.groupBy("sender", "wider")).applyInArrow(
        route_responses, _RESPONSE_SCHEMA
    )


def _aggregate_and_respond(received: pa.Table) -> pa.Table:
    _, sums, request_indices = _sum_by_key(received)
    return _build_response(received, request_indices, sums, np.count_nonzero(sums))


def _sum_by_key(received: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return distinct keys relative to the range start, their sums, and key indices per request."""
    request_keys = [
        np.cumsum(unpack(deltas)) for deltas in received["keys"].to_pylist()
    ]
    counts = np.concatenate(
        [unpack(packed) for packed in received["counts"].to_pylist()]
    )
    keys, inverse = np.unique(np.concatenate(request_keys), return_inverse=True)
    sums = np.bincount(inverse, counts, len(keys)).astype(np.int64)
    return (
        keys,
        sums,
        np.split(inverse, lengths_to_offsets([len(k) for k in request_keys])[1:-1]),
    )


def _build_response(
    received: pa.Table,
    request_indices: list[np.ndarray],
    totals: np.ndarray,
    num_keys: int,
) -> pa.Table:
    senders = received["sender"].to_numpy()
    return pa.table(
        {
            "sender": senders,
            "part": received["part"],
            "totals": [pack(totals[indices]) for indices in request_indices],
            "credited": np.where(senders == senders.min(), num_keys, 0),
        }
    )
