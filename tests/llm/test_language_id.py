"""Tests for language identification: parsing versus brute force, and held-out accuracy."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from aeromargin.llm.language_id import Language, fit_languages, identify_language
from tests.llm.corpus import SYLLABLES, column_values, documents, generate_text, table

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (generate_text(seed, 60, lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    rows += [
        ("zq", "tiny"),
        (None, "none"),
        ("123", "digits"),
        (generate_text(0, 9), None),
    ]
    return fit_languages(table(spark, LABELLED_SCHEMA, rows))


@settings(max_examples=60)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.text("abcd", max_size=40),
    st.integers(1, 30),
)
def test_phrase_count_matches_greedy_longest_match_parse(reference, pattern, repeats):
    remaining, num_phrases = pattern * repeats, 0
    data = np.frombuffer(remaining.encode(), np.uint8)
    offsets = np.array([0, len(remaining)])
    while remaining:
        match_length = max(
            n for n in range(len(reference) + 1) if remaining[:n] in reference
        )
        remaining, num_phrases = remaining[max(match_length, 1) :], num_phrases + 1
    assert Language.of("x", reference.encode()).count_phrases(data, offsets) == [
        num_phrases
    ]


def test_prediction_uses_full_text_and_is_not_biased_toward_tiny_references(
    spark, languages
):
    texts = [
        generate_text(50, 2000) + " " + generate_text(50, 30_000, "or"),
        generate_text(51, 8).upper(),
    ]
    texts += [None, "", "4 + 2"]
    predictions_df = identify_language(documents(spark, texts), languages)
    assert [language.name for language in languages] == ["ka", "or", "tiny"]
    assert column_values(predictions_df, "lang_pred") == [
        "or",
        "ka",
        "und",
        "und",
        "und",
    ]
    assert column_values(predictions_df, "score") == pytest.approx(
        [1, 1, 0, 0, 0], abs=1e-3
    )


def test_breaks_ties_by_language_name(spark):
    tied_models = fit_languages(
        table(spark, LABELLED_SCHEMA, [("same words", "b"), ("same words", "a")])
    )
    assert identify_language(documents(spark, ["same"]), tied_models).first()[2:4] == (
        "a",
        0.5,
    )


def test_model_has_bounded_size_and_ignores_duplicate_rows(spark):
    rows = [(generate_text(seed, 40), "ka") for seed in range(30)]
    baseline, with_duplicates = (
        fit_languages(
            table(spark, LABELLED_SCHEMA, train_rows),
            sample_rows=5,
            reference_bytes=900,
        )[0]
        for train_rows in (rows, rows[::-1] * 9)
    )
    assert (
        np.array_equal(baseline.arcs, with_duplicates.arcs)
        and (baseline.arcs >= 0).sum() < 3 * 900
    )


def test_step_count_does_not_grow_with_periodic_text_length(monkeypatch):
    language = Language.of("x", b"ha" * 151)
    original_step = Language._step
    calls = []
    monkeypatch.setattr(
        Language, "_step", lambda *args: calls.append(1) or original_step(*args)
    )
    step_counts = []
    for size in (200_000, 8_000_000):
        data = np.frombuffer(b"ha" * (size // 2), np.uint8)
        assert language.count_phrases(data, np.array([0, size])) == [
            math.ceil(size / 302)
        ]
        step_counts.append(len(calls) - sum(step_counts))
    assert step_counts[1] <= step_counts[0]
