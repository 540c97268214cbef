"""Deduplicate rows that were delivered more than once, without shuffling the whole dataset.

The first pass shuffles only a hash of each row. Repeated hashes go into a Bloom filter, stored as a
table of bounded size. All duplicates match it, along with a few false positives, and those rows are
then compared in full. The result is exact; a saturated filter only means a larger shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions

# Maximum number of 64-bit words (one per row) in the Bloom filter, which is always broadcast.
SCREEN_WORDS = 1 << 19

_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {bit}) & 63))" for bit in (40, 46, 52, 58)
)


def build_duplicate_filter(raw: DataFrame) -> DataFrame:
    """Build a Bloom filter of the duplicates in ``raw``. It is also valid for any subset of its rows."""
    duplicate_hashes = (
        raw.groupBy(_content_hash(raw).alias("_hash")).count().filter("count > 1")
    )
    return duplicate_hashes.groupBy(_word().alias("_word")).agg(
        F.expr(f"bit_or({_BLOOM_MASK_SQL}) AS _bits")
    )


def deduplicate_rows(
    raw: DataFrame, bloom_filter: DataFrame | None = None
) -> DataFrame:
    """Deduplicate on all columns except ``received_at``, keeping the earliest and counting ``copies``."""
    bloom_filter = build_duplicate_filter(raw) if bloom_filter is None else bloom_filter
    hashed = raw.withColumn("_hash", _content_hash(raw)).withColumn("_word", _word())
    joined = hashed.join(F.broadcast(bloom_filter), "_word", "left")
    is_candidate = F.expr(f"(({_BLOOM_MASK_SQL}) & ~coalesce(_bits, 0L)) = 0")
    unique = joined.filter(~is_candidate).select(
        *_content_columns(raw), "received_at", F.expr("1L AS copies")
    )
    aggregations = named_expressions(received_at="min(received_at)", copies="count(*)")
    return unique.unionByName(
        joined.filter(is_candidate).groupBy(_content_columns(raw)).agg(*aggregations)
    )


def _content_columns(raw: DataFrame) -> list[str]:
    return [name for name in raw.columns if name != "received_at"]


def _content_hash(raw: DataFrame) -> Column:
    return F.xxhash64(*sorted(_content_columns(raw)))


def _word() -> Column:
    return F.pmod("_hash", F.lit(SCREEN_WORDS))
