"""Tests for the corpus pipeline, with edge-case input tables for its jobs and stages."""

import pytest

import corpus_pipeline
from aeromargin.errors import ArgumentError
from tests.llm.corpus import EDGE_CASE_TEXTS, column_values, generate_text, write_corpus

EDGE_CASE_ROWS = [
    (n, text, [None, "ka", "or"][n % 3], None, None)
    for n, text in enumerate(EDGE_CASE_TEXTS)
]
EDGE_CASE_ROWS += [(None,) * 5, *[(50, generate_text(0, 60), "ka", "web", 1)] * 2]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=EDGE_CASE_ROWS,
        pages=[(row[0], None, row[1]) for row in EDGE_CASE_ROWS],
        labels=[(0, 0), (1, None), (None, 1), (50, 1), (50, 1), (3, 0), (3, 1)],
        benchmark=[(None, None), (1, ""), *[(2, generate_text(7, 20))] * 2],
    )


def test_resumes_failed_run_and_rejects_changed_inputs(spark, tmp_path, monkeypatch):
    calls = []

    def first_stage(spark, docs_df, sf_dir):
        calls.append("first")
        return docs_df.filter("doc_id > 0")

    def second_stage(spark, docs_df, sf_dir):
        calls.append("second")
        return docs_df.filter(
            "raise_error('lost') IS NULL" if len(calls) == 2 else "doc_id > 1"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    paths = write_corpus(tmp_path, documents=enumerate("abc")), f"{tmp_path}/out"
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, *paths)
    for _ in range(2):
        assert column_values(corpus_pipeline.run(spark, *paths), "text") == ["c"]
    assert calls == ["first", "second", "second"]

    write_corpus(tmp_path, documents=enumerate("abcd"))
    with pytest.raises(ArgumentError, match="not written from these inputs"):
        corpus_pipeline.run(spark, *paths)
