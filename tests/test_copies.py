"""Tests that deduplication is exact and shuffles little more than a hash for each unique row."""

import pytest
from pyspark.sql import functions as F

from aeromargin.operators import copies
from aeromargin.sources import feeds
from aeromargin.sources.withdrawn import COPIES, Withdrawals
from tests.comparison import assert_same_rows
from tests.shuffles import measure_shuffle


@pytest.fixture
def sent(spark):
    """Return 5,000 distinct rows plus 50 duplicates received later."""
    return spark.range(5050).selectExpr(
        "nullif(id % 5000, 7) AS mkt_id",
        "sha2(string(id % 5000), 512) AS airport_group",
        "timestamp_seconds(id) AS received_at",
    )


def group_duplicates(df):
    first_received = F.min("received_at").alias("received_at")
    return df.groupBy("mkt_id", "airport_group").agg(
        first_received, F.count("*").alias("copies")
    )


@pytest.mark.parametrize("words", [1, copies.SCREEN_WORDS])
def test_deduplication_is_exact_even_with_saturated_filter(sent, monkeypatch, words):
    monkeypatch.setattr(copies, "SCREEN_WORDS", words)
    assert_same_rows(copies.deduplicate_rows(sent), group_duplicates(sent))
    subset_df = sent.filter("received_at < timestamp_seconds(5020)")
    assert_same_rows(
        copies.deduplicate_rows(subset_df, copies.build_duplicate_filter(sent)),
        group_duplicates(subset_df),
    )


def test_unique_rows_are_not_shuffled_in_full(spark, sent):
    deduplicated_df = Withdrawals((COPIES,)).remaining(feeds.TICKETS, sent)
    full_shuffle = measure_shuffle(spark, group_duplicates(sent).collect)
    assert measure_shuffle(spark, deduplicated_df.collect).size < full_shuffle.size / 4
