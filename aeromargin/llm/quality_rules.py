"""Text quality filtering with heuristic rules and a calibrated n-gram classifier.

The classifier is a logistic regression over hashed word and character n-grams. Shards of the
labelled rows are trained in parallel and their weights averaged (Mann et al., 2009). Platt scaling
on held-out rows then calibrates the margin into a probability.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.llm.common.arrays import (
    logistic,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    window_hashes,
)
from aeromargin.llm.common.batches import (
    bounded_slices,
    prepare_workers,
    sanitize_text,
    with_computed_columns,
)
from aeromargin.llm.common.samples import labelled_sample
from aeromargin.llm.common.statistics import text_counts
from aeromargin.llm.common.storage import working_tables
from aeromargin.llm.common.words import Words, string_hashes

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_ORDERS, _CHARACTER_ORDERS = (1, 2), (2, 3)
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SLICE_BYTES = 256 << 10
_SHARD_ROWS = 1000
_EPOCHS = 12
_LEARNING_RATE = 4.0
_PENALTY = 1e-4
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_pct: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramClassifier:
    """Linear quality classifier with one weight per hash bucket and a bias term."""

    weights: np.ndarray
    bias: float

    def margins(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return the log odds that each text is high quality."""
        buckets, values, offsets = ngram_features(texts, words)
        terms = self.weights.take(buckets) * values
        return self.bias + np.bincount(
            offsets_to_segment_ids(offsets), terms, len(texts)
        )


def fit_ngram_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 10_000,
) -> NgramClassifier:
    """Fit on at most ``max_rows`` labelled documents, holding out a fifth for calibration.

    If either class is missing, the model predicts the add-one smoothed positive rate for every
    text, which is 0.5 when there are no labels.
    """
    prepare_workers(documents.sparkSession)
    with working_tables(documents.sparkSession) as materialize:
        # Split by text hash so duplicates cannot leak from training into the calibration set.
        is_calibration = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
        sample_df = labelled_sample(documents, labels, label, max_rows)
        sample_df = materialize(sample_df.withColumn("calibrates", is_calibration))
        num_pos, num_neg = sample_df.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        prior = NgramClassifier(
            np.zeros(_NUM_BUCKETS), float(np.log((num_pos + 1) / (num_neg + 1)))
        )
        if not num_pos or not num_neg:
            return prior
        model = _fit_and_average_shards(
            sample_df.filter("NOT calibrates"), -(-(num_pos + num_neg) // _SHARD_ROWS)
        )
        return _calibrate(model or prior, sample_df.filter("calibrates"))


def apply_quality_rules(
    documents: DataFrame,
    classifier: NgramClassifier,
    thresholds: QualityThresholds = QualityThresholds(),
    text: str = "text",
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, the classifier's ``probability``, ``base_failed`` and ``kept``.

    A text fails the base rules if it is too short (including empty) or too repetitive. It is
    kept if it passes them and its probability is at least the threshold.
    """
    broadcast_classifier = documents.sparkSession.sparkContext.broadcast(classifier)

    def score_batch(texts: pa.Array) -> dict:
        words = Words.of(texts)
        probability = logistic(broadcast_classifier.value.margins(texts, words))
        return {**text_counts(texts, words), "probability": probability}

    schema = ", ".join(
        [*(f"{name} long" for name in COUNT_COLUMNS), "probability double"]
    )
    scored_df = with_computed_columns(
        documents, [sanitize_text(text)], schema, score_batch, _SLICE_BYTES
    )
    num_words = F.col("n_words")
    num_repeats = F.col("n_repeat_words")
    base_failed = (num_words < thresholds.min_words) | (
        100 * num_repeats > thresholds.max_repeat_pct * num_words
    )
    passes_filter = ~base_failed & (F.col("probability") >= thresholds.min_probability)
    return scored_df.drop("base_failed", "kept").withColumns(
        {"base_failed": base_failed, "kept": passes_filter}
    )


def ngram_features(
    texts: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram features in CSR form: bucket indices, values and row offsets.

    Values are square roots of relative frequencies, so every non-empty row has unit L2 norm.
    """
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    streams = [
        (string_hashes(words.vocabulary)[words.ids], words.offsets, _WORD_ORDERS),
        (
            mix64(code_points),
            lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
            _CHARACTER_ORDERS,
        ),
    ]
    key_type = np.min_scalar_type(max(len(texts), 1) * _NUM_BUCKETS)
    keys = []
    for hashes, offsets, orders in streams:
        row_prefixes = offsets_to_segment_ids(offsets).astype(key_type) << _BUCKET_BITS
        for order in orders:
            buckets = (window_hashes(hashes, order) >> (64 - _BUCKET_BITS)).astype(
                key_type
            )
            start_prefixes = row_prefixes[: len(buckets)]
            end_prefixes = row_prefixes[order - 1 :]
            keys.append((start_prefixes | buckets)[start_prefixes == end_prefixes])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(keys >> _BUCKET_BITS, np.arange(len(texts) + 1))
    totals = np.repeat(np.diff(lengths_to_offsets(counts)[offsets]), np.diff(offsets))
    return (
        (keys & (_NUM_BUCKETS - 1)).astype(np.intp),
        np.sqrt(counts / totals),
        offsets,
    )


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds, with a weak prior at (1, 0)."""
    num_pos = labels.sum()
    num_neg = (1 - labels).sum()
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    # The log loss curvature is at most 1/4, so these steps cannot overshoot (Böhning, 1988).
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    coefs = prior
    for _ in range(500):
        coefs = coefs - inv_hessian_bound @ (
            design.T @ (logistic(design @ coefs) - targets) + coefs - prior
        )
    return float(coefs[0]), float(coefs[1])


def _fit_and_average_shards(
    train_df: DataFrame, num_shards: int
) -> NgramClassifier | None:
    """Fit a model per shard and average them, weighted by row count. The last bucket is the bias."""
    sharded_df = train_df.withColumn(
        "shard", F.pmod(F.hash("doc_id"), F.lit(num_shards))
    )
    weights_df = sharded_df.groupBy("shard").applyInArrow(
        _fit_shard, "bucket long, mass double, rows long"
    )
    totals = weights_df.groupBy("bucket").agg(
        F.sum("mass").alias("mass"), F.sum("rows").alias("rows")
    )
    totals = totals.toArrow()
    if not totals.num_rows:
        return None
    weights = np.zeros(_NUM_BUCKETS + 1)
    weights[totals["bucket"].to_numpy()] = totals["mass"].to_numpy()
    weights /= pc.max(totals["rows"]).as_py()
    return NgramClassifier(weights[:-1], float(weights[-1]))


def _fit_shard(shard: pa.Table) -> pa.Table:
    """Run SGD on the L2-regularised log loss, sorting by ``doc_id`` first for determinism."""
    shard = shard.sort_by("doc_id")
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_numpy()
    rows = []
    for batch_slice in bounded_slices(texts, _SLICE_BYTES):
        buckets, values, offsets = ngram_features(
            texts[batch_slice], Words.of(texts[batch_slice])
        )
        rows += zip(np.split(buckets, offsets[1:-1]), np.split(values, offsets[1:-1]))
    weights = np.zeros(_NUM_BUCKETS + 1)
    rng = np.random.default_rng(0)
    for epoch in range(_EPOCHS):
        learning_rate = _LEARNING_RATE / (1 + epoch) ** 1.5
        for row_idx in rng.permutation(len(rows)):
            buckets, values = rows[row_idx]
            error = labels[row_idx] - logistic(
                (weights[buckets] * values).sum() + weights[-1]
            )
            weights[buckets] += learning_rate * error * values
            weights[-1] += learning_rate * error / 10
        weights[:-1] *= (1 - learning_rate * _PENALTY) ** len(rows)
    active_buckets = np.append(np.flatnonzero(weights[:-1]), _NUM_BUCKETS)
    row_counts = np.full(len(active_buckets), len(rows))
    return pa.table(
        {
            "bucket": active_buckets,
            "mass": weights[active_buckets] * row_counts,
            "rows": row_counts,
        }
    )


def _calibrate(
    classifier: NgramClassifier, calibration_df: DataFrame
) -> NgramClassifier:
    def compute_margins(texts: pa.Array) -> dict:
        return {"margin": classifier.margins(texts, Words.of(texts))}

    scored = with_computed_columns(
        calibration_df, [F.col("text")], "margin double", compute_margins, _SLICE_BYTES
    )
    scored = scored.select("doc_id", "margin", "label").toArrow().sort_by("doc_id")
    slope, intercept = platt_scaling(
        scored["margin"].to_numpy(), scored["label"].to_numpy()
    )
    weights = slope * classifier.weights
    bias = slope * classifier.bias + intercept
    return replace(classifier, weights=weights, bias=bias)
