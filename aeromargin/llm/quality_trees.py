"""Text quality scoring with gradient-boosted trees over document statistics.

Each feature is discretised into quantile bins. Trees are grown level-wise from gradient histograms
per node and bin. They are stored as flat arrays of complete binary trees, so NumPy can vectorise
inference across all documents and trees.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.llm.common.arrays import logistic
from aeromargin.llm.common.batches import sanitize_text, with_computed_columns
from aeromargin.llm.common.samples import labelled_sample
from aeromargin.llm.common.statistics import byte_counts, text_counts
from aeromargin.llm.common.words import Words

# Byte classes whose relative frequency in a text is used as a feature.
_BYTE_CLASSES = {
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".,;:",
    "shout": b"!?",
    "punctuation": string.punctuation.encode(),
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    penalty: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class Forest:
    """Ensemble of complete binary trees, one per array row. Node ``n`` has children 2n+1 and 2n+2.

    A document goes to the right child when feature ``features[tree, node]`` exceeds the threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``statistics``."""
        tree_ids = np.arange(len(self.leaves))
        num_splits = self.features.shape[1]
        node_ids = np.zeros((len(statistics), len(tree_ids)), np.intp)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(
                statistics, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return logistic(
            self.bias + self.leaves[tree_ids, node_ids - num_splits].sum(axis=1)
        )


def fit_quality_forest(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit boosted trees on the statistics of at most ``max_rows`` labelled documents.

    The driver collects the statistics, not the texts. With no labels, every text scores 0.5.
    """

    def compute_statistics(texts: pa.Array) -> dict:
        return {"statistics": list(document_statistics(texts))}

    sample_df = labelled_sample(documents, labels, label, max_rows)
    schema = "statistics array<double>"
    features_df = with_computed_columns(
        sample_df, [F.col("text")], schema, compute_statistics, _SLICE_BYTES
    )
    train_table = features_df.drop("text").toArrow().sort_by("doc_id")
    if not train_table.num_rows:
        return Forest(
            0.0, np.zeros((0, 0), np.intp), np.zeros((0, 0)), np.zeros((0, 1))
        )
    statistics = (
        pc.list_flatten(train_table["statistics"])
        .to_numpy()
        .reshape(train_table.num_rows, -1)
    )
    return fit_boosted_trees(statistics, train_table["label"].to_numpy(), config)


def score_quality(
    documents: DataFrame, forest: Forest, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1. Empty texts are scored with all-zero features."""

    def score_batch(texts: pa.Array) -> dict:
        return {"score": forest.probabilities(document_statistics(texts))}

    return with_computed_columns(
        documents, [sanitize_text(text)], "score double", score_batch, _SLICE_BYTES
    )


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: character, word and line counts, and ratios over each."""
    counts = text_counts(texts, Words.of(texts))
    num_chars = pc.utf8_length(texts).to_numpy()
    class_counts = [
        byte_counts(texts, byte_class) for byte_class in _BYTE_CLASSES.values()
    ]
    word_metrics = (
        "word_chars",
        "n_repeat_words",
        "n_doubled_words",
        "n_distinct_words",
        "n_top_word",
    )
    ratio_groups = [
        (num_chars, [counts["word_chars"], counts["n_symbols"], *class_counts]),
        (counts["n_words"], [counts[name] for name in word_metrics]),
        (counts["n_lines"], [counts["n_words"], counts["n_dup_lines"]]),
    ]
    ratios = [
        numerator / np.maximum(total, 1)
        for total, numerators in ratio_groups
        for numerator in numerators
    ]
    return np.column_stack([*(total for total, _ in ratio_groups), *ratios])


def fit_boosted_trees(
    statistics: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit boosted trees on the log loss, taking one Newton step per tree."""
    quantile_levels = np.arange(1, config.bins) / config.bins
    edges = np.stack([_bin_edges(column, quantile_levels) for column in statistics.T])
    binned = np.stack([np.searchsorted(*pair) for pair in zip(edges, statistics.T)])
    bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    margins, trees = np.full(len(labels), bias), []
    for _ in range(config.trees):
        probabilities = logistic(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        split_features, split_bins, leaf_ids = _grow_tree(
            binned, residuals, hessians, config
        )
        residual_sums, hessian_sums = (
            np.bincount(leaf_ids, x, len(split_bins) + 1) for x in (residuals, hessians)
        )
        leaf_values = (
            config.learning_rate * residual_sums / (hessian_sums + config.penalty)
        )
        margins += leaf_values[leaf_ids]
        trees.append((split_features, edges[split_features, split_bins], leaf_values))
    return Forest(bias, *map(np.stack, zip(*trees)))


def _bin_edges(values: np.ndarray, quantile_levels: np.ndarray) -> np.ndarray:
    """Return upper edges midway between each quantile and the next distinct value, then infinity."""
    quantiles = np.quantile(values, quantile_levels, method="lower")
    distinct = np.append(np.unique(values), np.inf)
    return np.append(
        (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2,
        np.inf,
    )


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return each split's feature and last left bin, and each row's leaf index.

    A node with no positive gain splits at the last bin, which sends all its rows left. Ties in
    gain are broken by lowest feature index, then lowest bin.
    """
    num_bins = config.bins
    row_ids = np.arange(binned.shape[1])
    node_ids = np.zeros(len(row_ids), np.intp)
    split_features = []
    split_bins = []
    for level in range(config.depth):
        num_nodes, hist_indices = 1 << level, node_ids * num_bins + binned
        histograms = [
            [
                np.bincount(idx, weights, num_nodes * num_bins).reshape(
                    num_nodes, num_bins
                )
                for idx in hist_indices
            ]
            for weights in (residuals, hessians, None)
        ]
        left = np.cumsum(histograms, axis=-1)
        right = left[..., -1:] - left
        scores = sum(
            side[0] ** 2 / (side[1] + config.penalty) for side in (left, right)
        )
        is_valid = np.minimum(left[2], right[2]) >= config.min_leaf_rows
        gains = (
            np.where(is_valid, scores - scores[..., -1:], 0)
            .swapaxes(0, 1)
            .reshape(num_nodes, -1)
        )
        best_feature, best_bin = np.divmod(
            np.where(gains.max(1) > 0, gains.argmax(1), num_bins - 1), num_bins
        )
        node_ids = 2 * node_ids + (
            binned[best_feature[node_ids], row_ids] > best_bin[node_ids]
        )
        split_features.append(best_feature)
        split_bins.append(best_bin)
    return np.concatenate(split_features), np.concatenate(split_bins), node_ids
