"""Tests for the quality rules and tree classifier: exact counts and accuracy on held-out labels."""

import math
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aeromargin.llm import quality_rules
from aeromargin.llm.common.arrays import logistic
from aeromargin.llm.common.words import Words
from aeromargin.llm.quality_rules import apply_quality_rules, fit_ngram_classifier
from aeromargin.llm.quality_trees import (
    BoostingConfig,
    fit_boosted_trees,
    document_statistics,
    fit_quality_forest,
    score_quality,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, column_values, documents, read_rows, table

LABELS_SCHEMA = "doc_id long, quality int"
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def test_ngram_features_are_independent_of_other_texts_in_batch():
    def extract_features(*texts: str):
        return quality_rules.ngram_features(pa.array(texts), Words.of(pa.array(texts)))

    buckets, values, offsets = extract_features("before it", "", "one two one", "after")
    expected = extract_features("one two one")
    span = slice(offsets[2], offsets[3])
    assert offsets[1] == offsets[2] and (values[span] ** 2).sum() == pytest.approx(1)
    assert np.array_equal(buckets[span], expected[0]) and np.array_equal(
        values[span], expected[1]
    )


def test_document_statistics_match_reference(small_dir):
    def compute_reference_stats(text: str) -> list[float]:
        words = WORD_PATTERN.findall(text)
        lines = list(filter(WORD_PATTERN.search, text.split("\n")))
        trigrams = list(zip(words, words[1:], words[2:]))
        gram_counts = Counter(trigrams)
        char_counts = Counter(text)
        repeated = {
            i + k
            for i, gram in enumerate(trigrams)
            if gram_counts[gram] > 1
            for k in range(3)
        }
        charsets = ["#*$%&|<>", string.ascii_uppercase, string.digits, ".,;:", "!?"]
        charsets += [
            string.punctuation,
            [char for char in char_counts if not char.isascii()],
        ]
        per_char = [
            len("".join(words)),
            *(sum(map(char_counts.__getitem__, chars)) for chars in charsets),
        ]
        per_word = [
            len("".join(words)),
            len(repeated),
            sum(map(str.__eq__, words, words[1:])),
        ]
        per_word += [len(set(words)), max(Counter(words).values(), default=0)]
        per_line = [len(words), len(lines) - len(set(lines))]
        sizes = [len(text), len(words), len(lines)]
        ratio_inputs = zip(sizes, (per_char, per_word, per_line))
        return sizes + [
            count / max(size, 1) for size, counts in ratio_inputs for count in counts
        ]

    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(row["text"] for row in read_rows(small_dir, "documents")),
    ]
    assert np.allclose(
        document_statistics(pa.array(texts)), list(map(compute_reference_stats, texts))
    )


def test_split_gain_matches_brute_force_search():
    rng = np.random.default_rng(1)
    for _ in range(20):
        points, labels = rng.integers(0, 6, (200, 3)).astype(float), rng.integers(
            0, 2, 200
        )
        prior = (labels.sum() + 1) / 202

        def compute_gain(feature: int, threshold: float) -> float:
            is_right = points[:, feature] > threshold
            return sum(
                (child_labels - prior).sum() ** 2
                / (len(child_labels) * prior * (1 - prior) + 1)
                for child_labels in (labels[is_right], labels[~is_right])
            )

        stump = fit_boosted_trees(points, labels, BoostingConfig(trees=1, depth=1))
        best = max(
            compute_gain(feature, cutoff) for feature in range(3) for cutoff in range(5)
        )
        assert compute_gain(
            stump.features[0, 0], stump.thresholds[0, 0]
        ) == pytest.approx(best)


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = (rng.random(20_000) < logistic(3 * margins - 1)).astype(int)
    assert quality_rules.platt_scaling(margins, labels) == pytest.approx(
        (3, -1), abs=0.15
    )


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    points = np.random.default_rng(0).random((3000, 4))
    labels = ((points[:, 0] > 0.3) ^ (points[:, 2] > 0.6)).astype(int)
    forest = fit_boosted_trees(
        points[:2000], labels[:2000], BoostingConfig(trees=30, depth=3)
    )
    scores = forest.probabilities(points[2000:])
    assert ((scores > 0.5) == labels[2000:]).mean() > 0.97
    for point, score in zip(points[2000:2020], scores):
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if point[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


@pytest.mark.parametrize(
    ("marks", "least", "most"),
    [([], 0.5, 0.5), ([1, 1], 0.7, 1), ([0], 0, 0.4), ([0, 1], 0, 1)],
)
def test_scores_all_edge_case_texts_with_few_or_no_labels(spark, marks, least, most):
    texts = documents(spark, EDGE_CASE_TEXTS)
    labels = table(spark, LABELS_SCHEMA, enumerate(marks))
    rule_scores = apply_quality_rules(texts, fit_ngram_classifier(texts, labels))
    tree_scores = score_quality(texts, fit_quality_forest(texts, labels))
    probs = column_values(rule_scores, "probability") + column_values(
        tree_scores, "score"
    )
    assert (
        len(probs) == 2 * len(EDGE_CASE_TEXTS)
        and least <= min(probs) <= max(probs) <= most
    )
