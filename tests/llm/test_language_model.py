"""Tests for language model scores, checked against the smoothing formula applied word by word."""

import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from aeromargin.llm.language_model import SmoothingConfig, score_texts
from tests.comparison import connect
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column_values,
    documents,
    generate_text,
    table,
)


class ReferenceModel:
    def __init__(self, texts, smoothing: SmoothingConfig):
        self.smoothing, self.counts = smoothing, Counter()
        for tokens in map(self.tokens, texts):
            for order in range(1, smoothing.order + 1):
                self.counts.update(zip(*(tokens[shift:] for shift in range(order))))
        self.words = [
            ngram[0] for ngram in self.counts if len(ngram) == 1 and ngram != ("begin",)
        ]
        self.total = sum(self.counts[word,] for word in self.words)

    @staticmethod
    def tokens(text) -> tuple:
        return ("begin", *(text or "").encode().lower().split(), "end")

    def chance(self, context: tuple, word) -> float:
        if not context:
            return (self.counts[word,] + 0.1) / (
                self.total + 0.1 * (len(self.words) + 1)
            )
        context_count = self.counts[context]
        prior = (
            self.smoothing.prior_scale
            * max(context_count, 1) ** self.smoothing.prior_power
        )
        backoff_prob = self.chance(context[1:], word)
        return (self.counts[*context, word] + prior * backoff_prob) / (
            context_count + prior
        )

    def score(self, text) -> float:
        tokens = self.tokens(text)
        context_size = self.smoothing.order - 1
        ngrams = (
            (tokens[max(i - context_size, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        )
        return sum(math.log10(self.chance(*ngram)) for ngram in ngrams)


@pytest.mark.parametrize(("order", "size"), [(1, 10**6), (3, 10**6), (4, 5000)])
def test_automaton_scores_match_reference_model(spark, order, size):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(n % 7, 30).replace("a", "a ") + generate_text(n, 5)
            for n in range(40)
        ),
    ]
    smoothing = SmoothingConfig(order)
    is_training = F.expr("doc_id % 3 > 0")
    reference = ReferenceModel(
        [text for n, text in enumerate(texts) if n % 3], smoothing
    )
    scored_df = score_texts(
        documents(spark, texts), is_training, ["doc_id"], smoothing, block_bytes=size
    )
    assert column_values(scored_df, "score") == pytest.approx(
        list(map(reference.score, texts)), rel=1e-10
    )


@pytest.mark.parametrize(
    "context", [("begin",), (b"a", b"b"), (b"new", b"a"), (b"b", b"new")]
)
def test_smoothed_probabilities_sum_to_one(context):
    reference = ReferenceModel(["a b c a b a", "b a", ""], SmoothingConfig())
    assert sum(
        reference.chance(context, word) for word in [*reference.words, b"new"]
    ) == pytest.approx(1)


def test_counts_duplicate_rows_and_allows_any_passthrough_column_name(spark):
    df = table(
        spark, "doc_id long, text string, kept int, score int", [(None, "a", 1, 2)] * 2
    )
    scored_df = score_texts(df, F.lit(True), keep=["doc_id", "kept", "score"])
    assert scored_df.columns.count("score") == 1
    assert [row[:5] for row in scored_df.collect()] == [(None, 1, 2, 2, 4)] * 2


def test_scores_are_zero_without_training_data(spark):
    scored_df = score_texts(
        documents(spark, ["a b", None]), F.lit(None).cast("boolean")
    )
    assert sorted(scored_df.collect()) == [(0, 3, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0)]
