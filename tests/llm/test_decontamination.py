"""Tests for benchmark decontamination: parity with brute force, and recall on edited copies."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from aeromargin.llm.common.edit_distance import WalkHashes, infix_distance
from aeromargin.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.corpus import column_values, documents, generate_text, table

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def make_contaminated_document(item: str, num_edits: int, seed: int) -> str:
    """Build a document containing a randomly edited copy of the benchmark item."""
    rng, words = random.Random(seed), item.split()
    for i in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[i : i + 1] = rng.choice([["other"], ["extra", words[i]], []])
    prefix, suffix = (generate_text(-seed - side, rng.randrange(30)) for side in (0, 1))
    return " ".join([prefix, *words, suffix])


@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 3), max_size=80)
)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert infix_distance(pattern, text) == reference_edit_distance(pattern, text)


def test_embeddings_of_shifted_windows_have_small_hamming_distance():
    original = np.arange(1, 62)
    windows = np.stack([original[:60], np.delete(original, 2)])
    embeddings = WalkHashes.draw(60, 200).embed(windows)
    assert (windows[0] != windows[1]).mean() > 0.9
    assert np.median((embeddings[..., 0] != embeddings[..., 1]).mean(axis=0)) < 0.25


@pytest.mark.parametrize("words", [6, 15, 39, 63, 200])
def test_meets_target_recall_at_max_edit_distance(words):
    items = [(item_id, generate_text(item_id + 1000, words)) for item_id in range(100)]
    texts = pa.array(
        [
            make_contaminated_document(text, words // 5, item_id)
            for item_id, text in items
        ]
    )
    matches = ItemIndex(items).search(texts)
    assert (
        np.mean([item_id in dict(leaks) for item_id, leaks in enumerate(matches)])
        >= 0.93
    )


def test_search_matches_brute_force_with_and_without_window_pruning():
    items = [
        (item_id, generate_text(item_id + 1000, 12 + 2 * item_id))
        for item_id in range(8)
    ]
    texts = [
        make_contaminated_document(text, edits, edits)
        for _, text in items
        for edits in (0, 1, 2, 7, 10)
    ]
    expected = [
        [
            (item_id, edits)
            for item_id, item in items
            if (edits := reference_edit_distance(item.split(), text.split()))
            <= len(item.split()) // 5
        ]
        for text in texts
    ]
    for config in (
        MatchConfig(recall=0.99),
        MatchConfig(recall=0.99, skip_hopeless=False),
    ):
        assert ItemIndex(items, config).search(pa.array(texts)) == expected


def test_detects_leaks_regardless_of_case_punctuation_script_and_position(spark):
    item = generate_text(1, 20)
    cjk_item = "这是一个没有空格的测试问题吗"
    texts = [
        item.upper().replace(" ", ",\n"),
        f"{generate_text(2, 40_000)} {item}",
        f"前文{cjk_item}后文",
    ]
    texts += [
        " ".join(item.split()[:12]),
        " ".join(item.split()[12:]),
        generate_text(3, 50),
        None,
        "",
    ]
    benchmark_df = table(
        spark,
        ITEMS_SCHEMA,
        [(1, item), (1, item), (None, cjk_item), (3, None), (4, "?!")],
    )
    flagged_df = flag_contaminated(documents(spark, texts), benchmark_df)
    assert column_values(flagged_df, "leaked_items") == [1, 1, 1, 0, 0, 0, 0, 0]
    assert column_values(flagged_df, "fewest_edits") == [0, 0, 0, *[None] * 5]


def test_finds_same_leaks_when_benchmark_spans_multiple_blocks(spark):
    items = [(f"q{n}", generate_text(n, 16)) for n in range(3)]
    corpus_df = documents(spark, [f"{items[0][1]} {items[2][1]}", items[1][1]])
    benchmark_df = table(spark, "item_id string, text string", items)
    leaks_df = find_leaks(
        corpus_df, benchmark_df, replace(MatchConfig(), block_chars=150)
    )
    assert sorted(leaks_df.select("doc_id", "item_id").collect()) == [
        (0, "q0"),
        (0, "q2"),
        (1, "q1"),
    ]


def test_drops_only_contaminated_rows_when_ids_are_null_or_duplicated(spark):
    item = generate_text(1, 20)
    rows = [(None, item), (None, "clean"), (1, item), (1, item), (1, None), (1, None)]
    corpus_df = table(spark, "doc_id long, text string", rows)
    clean_df = drop_contaminated(corpus_df, table(spark, ITEMS_SCHEMA, [(1, item)]))
    assert sorted(clean_df.collect(), key=str) == [
        (1, None),
        (1, None),
        (None, "clean"),
    ]
