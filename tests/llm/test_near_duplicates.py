"""Tests for near-duplicate clustering, checked against a brute-force all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aeromargin.llm import near_duplicates
from aeromargin.llm.common.prob_minhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
)
from aeromargin.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import column_values, documents, generate_text, table

SHORT_TEXTS = st.lists(st.sampled_from("abcde"), min_size=1, max_size=30).map(" ".join)


def weights(text: str, width: int = 5) -> dict[tuple, float]:
    words = text.lower().split()
    counts = Counter(zip(*(words[shift:] for shift in range(width)))) or {
        tuple(words): 1
    }
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def plain_similarity(x: dict, y: dict) -> float:
    a, b = np.array([(x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y]).T
    shared = (a > 0) & (b > 0)
    return (1 / np.maximum(a / a[shared, None], b / b[shared, None]).sum(axis=1)).sum()


def reference_clusters(shingles: list, similarity) -> list[int]:
    cluster_ids = np.arange(len(shingles))
    for a, b in combinations(range(len(shingles)), 2):
        if similarity(shingles[a], shingles[b]) >= 0.8 - 1e-9:
            low, high = sorted(cluster_ids[[a, b]])
            cluster_ids[cluster_ids == high] = low
    return cluster_ids.tolist()


def templated_pages(num_pages: int, phrases: int) -> list[str]:
    """Generate pages of 300 fixed words, with one of ``phrases`` variants in each of ten slots."""
    rng = random.Random(num_pages)

    def make_section(slot: int) -> list[str]:
        phrase = rng.randrange(phrases)
        return [f"w{slot}.{i}" for i in range(30)] + [
            f"p{slot}.{phrase}.{i}" for i in range(8)
        ]

    return [
        " ".join(word for slot in range(10) for word in make_section(slot))
        for _ in range(num_pages)
    ]


@pytest.fixture(scope="module")
def tangle() -> tuple[list[str], list[int]]:
    """Return chained near-duplicates and texts sharing a long passage, with true cluster IDs."""
    rng = random.Random(4)
    texts = [generate_text(seed, 100) for seed in range(4)]
    for copy_idx in range(90):
        words = rng.choice(texts).split()
        for i in rng.sample(range(100), rng.randrange(4)):
            words[i] = f"edit{copy_idx}"
        texts.append(" ".join(words))
    texts += [
        f"{generate_text(9, 80)} {generate_text(seed, rng.randrange(5, 30))}"
        for seed in range(10, 50)
    ]
    rng.shuffle(texts)
    return texts, reference_clusters(list(map(weights, texts)), plain_similarity)


@pytest.fixture
def no_centres(monkeypatch):
    """Disable centre assignment so that all edges must come from tiled pairwise comparison."""

    def stub_with_centres(members_df, materialize):
        return members_df.selectExpr("band", "node", "-1L AS centre")

    monkeypatch.setattr(near_duplicates, "_with_centres", stub_with_centres)


@given(SHORT_TEXTS, SHORT_TEXTS)
def test_probability_jaccard_matches_reference_and_respects_upper_bound(text_a, text_b):
    x, y = weights(text_a, 2), weights(text_b, 2)
    shingles = Shingles.of(pa.array([text_a, text_b]), 2)
    similarity = probability_jaccard(shingles[0], shingles[1])
    assert similarity == pytest.approx(plain_similarity(x, y))
    if shared := x.keys() & y.keys():
        odds = sum(
            sum(side.values()) / sum(map(side.get, shared)) - 1 for side in (x, y)
        )
        assert similarity <= 1 / (1 + odds) + 1e-12


def test_signatures_estimate_similarity_and_are_batch_independent():
    texts = ["a " * 40 + "b c d", "a b b b c e f", generate_text(0, 5000)]
    signatures = compute_signatures(Shingles.of(pa.array(texts), 1), 4096)
    expected = plain_similarity(weights(texts[0], 1), weights(texts[1], 1))
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.025)
    assert np.array_equal(
        signatures[:1], compute_signatures(Shingles.of(pa.array(texts[:1]), 1), 4096)
    )


def test_clusters_match_all_pairs_reference(spark, tangle):
    texts, cluster_ids = tangle
    grouped_df = group_near_duplicates(documents(spark, texts))
    assert 10 < len(set(cluster_ids)) < len(texts) - 50
    assert column_values(grouped_df, "class_id") == cluster_ids
    assert column_values(grouped_df, "class_size") == [
        cluster_ids.count(cluster_id) for cluster_id in cluster_ids
    ]


def test_small_tiles_find_all_clusters_without_centres(spark, tangle, no_centres):
    texts, cluster_ids = tangle
    small_tile_config = SimilarityConfig(tile_bytes=50_000, tile_nodes=7)
    grouped_df = group_near_duplicates(documents(spark, texts), small_tile_config)
    assert column_values(grouped_df, "class_id") == cluster_ids


def test_oversized_buckets_are_rebanded_without_losing_matches(
    spark, no_centres, monkeypatch
):
    original_tiles = near_duplicates._tiles
    max_outsiders = []

    def spy_tiles(members_df, tile_size):
        max_outsiders.append(members_df.selectExpr("max(outsiders)").first()[0])
        return original_tiles(members_df, tile_size)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    texts = templated_pages(500, phrases=5)
    # Shingles are unique within a page, so the similarity reduces to unweighted Jaccard.
    shingles = [set(map(hash, weights(text))) for text in texts]
    cluster_ids = reference_clusters(shingles, lambda x, y: len(x & y) / len(x | y))
    assert 100 < len(set(cluster_ids)) < 450
    grouped_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(crowd=8)
    )
    assert column_values(grouped_df, "class_id") == cluster_ids
    assert len(max_outsiders) > 1
    assert all(count <= 8 * 4**level for level, count in enumerate(max_outsiders))


@pytest.mark.parametrize("level", [1, 2])
def test_wider_bands_match_configured_miss_rate_at_threshold(level):
    bands = SimilarityConfig(miss_rate=0.05, registers=32).wider_bands(level)
    matches = np.random.default_rng(0).random((10_000, 1024)) < 0.8
    assert 1 - matches[:, bands].all(axis=2).any(axis=1).mean() == pytest.approx(
        0.05, abs=0.012
    )


def test_deduplication_keeps_one_row_per_cluster_for_edge_cases(spark):
    long_text = generate_text(1, 30_000)
    words = generate_text(2, 14).split()
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\nWORDS"),
        (6, "two"),
    ]
    rows += [(7, "same"), (7, "same"), (None, "same"), (7, "other"), (None, "alone")]
    rows += [
        (8, long_text),
        (9, f"{long_text} more"),
        (10, f"{long_text[:9000]} {generate_text(3, 30_000)}"),
    ]
    rows += [
        (11, " ".join(words)),
        (12, " ".join(words[:12])),
        (13, " ".join(words[3:])),
    ]
    corpus_df = table(spark, "doc_id long, text string", rows)
    name_collision_df = corpus_df.selectExpr(
        "*", "1 AS digest", "2 AS class_id", "map(3, 4) AS document"
    )
    deduplicated_df = drop_near_duplicates(name_collision_df)
    assert deduplicated_df.columns == name_collision_df.columns
    assert column_values(deduplicated_df, "doc_id") == [
        1,
        4,
        6,
        7,
        7,
        8,
        10,
        11,
        13,
        None,
    ]


def test_near_misses_of_large_cluster_do_not_inflate_candidate_rows(spark, monkeypatch):
    def make_variant(seed: int, num_edits: int) -> str:
        positions = random.Random(seed).sample(range(5, 145, 5), num_edits)
        return " ".join(
            f"e{seed}.{i}" if i in positions else f"w{i}" for i in range(150)
        )

    texts = [
        make_variant(seed, num_edits)
        for seed, num_edits in enumerate([0, *[1] * 900, *[4] * 300])
    ]
    corpus_df = documents(spark, texts)
    row_counts = []
    original_map_in_arrow = type(corpus_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        result_df = original_map_in_arrow(df, *args)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(type(corpus_df), "mapInArrow", spy_map_in_arrow)
    shingles = [set(map(hash, weights(text))) for text in texts]
    cluster_ids = reference_clusters(
        shingles, lambda x, y: 1 / ((len(x) + len(y)) / len(x & y) - 1)
    )
    assert column_values(group_near_duplicates(corpus_df), "class_id") == cluster_ids
    assert 0 < sum(row_counts) < len(texts)
