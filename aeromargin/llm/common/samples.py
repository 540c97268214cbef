"""Deterministic, size-limited samples of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.llm.common.batches import sanitize_text


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    Labels other than 0 and 1 are ignored, and documents with conflicting labels are dropped.
    Duplicate ids are deduplicated by keeping the text that sorts last.
    """
    label = F.col(label_col).try_cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
    )
    sample = (
        valid_labels.select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    labelled_texts = texts.join(F.broadcast(sample), "doc_id")
    return labelled_texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
