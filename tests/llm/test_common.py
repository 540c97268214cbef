"""Tests for the shared utilities, checked against pure-Python reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aeromargin.llm.common.all_reduce import (
    all_reduce_counts,
    pack,
    read_totals,
    unpack,
)
from aeromargin.llm.common.arrays import mix64, lengths_to_offsets
from aeromargin.llm.common.batches import (
    bounded_slices,
    sanitize_text,
    with_computed_columns,
)
from aeromargin.llm.common.components import connected_components
from aeromargin.llm.common.samples import labelled_sample
from aeromargin.llm.common.scan import run_automaton
from aeromargin.llm.common.storage import store, working_tables
from aeromargin.llm.common.words import Words
from aeromargin.sources.folders import Folder
from tests.llm.corpus import table


@given(st.lists(st.text("ab é\t\n\x0b\x1c\u00a0")))
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    tokens = [word.encode() for word in words.vocabulary.take(words.ids).to_pylist()]
    actual = [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]
    assert actual == [text.encode().split() for text in texts]


@given(st.lists(st.integers(0, 40)), st.integers(1, 50))
def test_slices_cover_every_row_once_and_respect_size_limit(lengths, max_size):
    slices = list(
        bounded_slices(pa.array(["x" * n for n in lengths], pa.string()), max_size)
    )
    assert [length for row_slice in slices for length in lengths[row_slice]] == lengths
    assert all(
        lengths[row_slice] and sum(lengths[row_slice][1:]) <= max_size
        for row_slice in slices
    )


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers


@pytest.mark.parametrize("forgets", [True, False])
def test_chunked_scan_matches_sequential_scan_even_for_non_synchronizing_automaton(
    forgets,
):
    rng = np.random.default_rng(3)
    transitions = (
        rng.integers(0, 7, (7, 3)) if forgets else np.add.outer(range(7), range(3)) % 7
    )
    costs = rng.integers(0, 9, (7, 3))
    offsets = lengths_to_offsets([0, 1, 5, 6, 0, 333, 64])
    symbols = rng.integers(0, 3, offsets[-1])

    def step(states, inputs):
        return transitions[states, inputs], costs[states, inputs]

    actual = run_automaton(
        step, 2, symbols, offsets[:-1], offsets[1:], run_up=2, chunk_size=5
    )
    for start, end, final_state, total_cost in zip(offsets, offsets[1:], *actual):
        state, cost = 2, 0
        for symbol in symbols[start:end]:
            state, cost = transitions[state, symbol], cost + costs[state, symbol]
        assert (final_state, total_cost) == (state, cost)


@pytest.mark.parametrize("fan_out", [2, 100])
def test_all_reduce_returns_key_totals_to_each_block_with_or_without_relays(
    spark, fan_out
):
    def count_keys(row):
        keys = np.sort(
            mix64(np.arange(0, 300 if row["block"] else 0, row["block"] or 1))
        )
        return keys, (keys % 3).astype(np.int64)

    result = all_reduce_counts(
        spark.range(9).toDF("block"), count_keys, 64, 7, fan_out
    ).toArrow()
    block_keys = [count_keys({"block": block})[0].tolist() for block in range(9)]
    for block, keys in enumerate(block_keys):
        totals = read_totals(result.filter(result["block"].to_numpy() == block))
        assert totals.tolist() == [
            key % 3 * sum(key in other for other in block_keys) for key in keys
        ]
    assert sum(result["credited"].to_pylist()) == sum(
        key % 3 > 0 for key in block_keys[1]
    )


def test_connected_components_handles_long_chain_star_and_duplicate_edges(spark):
    nodes = random.Random(1).sample(range(10_000), 402)
    chain = nodes[:200]
    star = nodes[200:400]
    pair = nodes[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        pair,
        pair,
        pair[::-1],
    ]
    labels_df = connected_components(table(spark, "a long, b long", edges), store)
    components = labels_df.groupBy("label").agg(F.collect_list("node")).collect()
    expected = sorted(map(sorted, (chain, star, pair)))
    assert sorted(sorted(members) for _, members in components) == expected
    assert all(label in members for label, members in components)


def test_computed_columns_replace_same_named_columns_and_preserve_others(spark):
    df = spark.range(1).selectExpr(
        "string(X'61FF') AS text",
        "1 AS SIZE",
        "2 AS `a.b`",
        "3 AS twin",
        "map(4, 5) AS twin",
    )
    result_df = with_computed_columns(
        df, [sanitize_text("text")], "size string", lambda text: {"size": text}
    )
    assert result_df.columns == ["text", "a.b", "twin", "twin", "size"]
    assert result_df.first()[1:] == (2, 3, {4: 5}, "a\ufffd")


def test_computed_columns_stay_aligned_with_rows_across_slices_and_batches(
    spark, setting
):
    def kernel(text, number):
        return {"echo": text, "twice": number.to_numpy() * 2}

    df = spark.range(500, numPartitions=2).selectExpr(
        "id", "repeat(id, id % 9) AS text"
    )
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "70"):
        result_df = with_computed_columns(
            df, [df.text, df.id], "echo string, twice long", kernel, 100
        )
        assert result_df.filter("echo = text AND twice = 2 * id").count() == 500


def test_labelled_sample_is_bounded_and_skips_invalid_labels(spark):
    docs_df = table(
        spark, "doc_id long, text string", [(n % 30, f"t{n}") for n in range(60)]
    )
    labels = [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 7), (None, 1), (99, 1)]
    sample_df = labelled_sample(
        docs_df, table(spark, "doc_id long, good int", labels), "good", 10
    )
    assert sample_df.collect() == [(0, 1, "t30")]
    assert (
        labelled_sample(
            docs_df, docs_df.withColumn("good", F.lit(True)), "good", 10
        ).count()
        == 10
    )


def test_working_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with working_tables(spark) as materialize:
        (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert Folder(spark, spark.conf.get("spark.checkpoint.dir")).contains(path)
    assert not Folder(spark, path).exists()
