"""Detect skewed (hot) keys that would overload a task, so only they incur the cost of splitting.

Rows are counted in a fixed number of hash buckets rather than by key. This keeps the aggregation
small regardless of key cardinality, and a bucket's count is an upper bound for each key in it.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.session import get_shuffle_partitions

# Keys at or below this row count are never worth splitting.
MIN_HOT_ROWS = 50_000

# A key is hot if its row count exceeds the average shuffle partition size divided by this value.
PIECES_PER_PARTITION = 4

_BUCKETS_PER_SPLIT = 32


def estimate_splits_per_key(rows: DataFrame, keys: list[str]) -> Column | None:
    """Build an expression over ``keys`` giving the number of tasks to split each key across.

    The expression is 1 for all but the hot keys. Returns ``None`` if no key is hot.
    """
    total_splits = PIECES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    # Cast the keys so that they hash identically on both sides of a join.
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    bucket = F.pmod(key_hash, F.lit(_BUCKETS_PER_SPLIT * total_splits))
    bucket_counts = rows.groupBy(bucket.alias("bucket")).count()
    counts_with_total = bucket_counts.rollup("bucket").agg(F.sum("count").alias("size"))
    # Fewer than ``total_splits`` buckets can be hot, so this collects them all plus the grand total.
    largest_buckets = dict(
        counts_with_total.orderBy(F.desc("size")).take(total_splits + 1)
    )
    rows_per_split = max(
        (largest_buckets.pop(None, 0) or 0) / total_splits, MIN_HOT_ROWS
    )

    # Round split counts up to a power of two to limit the number of ``isin`` checks.
    buckets_by_splits = defaultdict(list)
    for bucket_id, size in largest_buckets.items():
        if size > rows_per_split:
            buckets_by_splits[2 ** math.ceil(math.log2(size / rows_per_split))].append(
                bucket_id
            )
    if not buckets_by_splits:
        return None
    split_exprs = (
        F.when(bucket.isin(buckets), num_splits)
        for num_splits, buckets in buckets_by_splits.items()
    )
    return F.coalesce(*split_exprs, F.lit(1))


def split_hot_keys(
    rows: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into non-skewed and skewed rows. The latter is ``None`` if no key is hot."""
    num_splits = estimate_splits_per_key(rows, keys)
    if num_splits is None:
        return rows, None
    return rows.filter(num_splits == 1), rows.filter(num_splits > 1)
