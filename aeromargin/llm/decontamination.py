"""Detect exact and near-duplicate copies of benchmark items in a corpus.

Items are indexed by hashes of their CGK embeddings, using enough hash tables to reach the target
recall. Item-sized windows slide over each document one word at a time and are hashed the same way.
Each collision is verified with the exact edit distance, so there are no false positives.

Embedding a window is expensive, so windows that share too few n-grams with the benchmark to match
any item are pruned first. By Ukkonen's q-gram lemma, this filter does not reduce recall.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.errors import ArgumentError
from aeromargin.llm.common.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    places,
    window_hashes,
)
from aeromargin.llm.common.batches import sanitize_text, with_computed_columns
from aeromargin.llm.common.edit_distance import hashes_for_recall, infix_distance
from aeromargin.llm.common.storage import broadcast_if_small, store
from aeromargin.llm.common.words import Words

# Longer items are indexed in parts. If an item is within the edit ratio, at least one part is too.
_WORDS_PER_PART = 64
_GRAM_SIZES, _GRAM_BITS = (1, 2, 3), 23
_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and search settings for leak detection.

    An item has leaked into a document if the word-level edit distance between the item and some
    span of the document is at most ``max_edit_ratio`` times the item's word count. ``recall`` is
    the target recall at that distance; it is higher for closer matches, and exact matches are
    always found. Items are broadcast in blocks of ``block_chars`` characters, and each block
    requires one pass over the corpus.
    """

    max_edit_ratio: float = 0.2
    recall: float = 0.95
    block_chars: int = 4 << 20
    skip_hopeless: bool = True

    def __post_init__(self):
        if not (0 <= self.max_edit_ratio < 0.5 and 0 < self.recall < 1):
            raise ArgumentError(
                "Give an edit ratio in [0, 0.5) and a recall in (0, 1)."
            )

    def allowed_edits(self, num_words: int) -> int:
        """Return the maximum edit distance for an item with ``num_words`` words."""
        return int(self.max_edit_ratio * num_words + 1e-9)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text: str = "text",
) -> DataFrame:
    """Return one row per document and leaked benchmark item.

    The output columns are ``doc_id``, ``text_hash``, ``item_id`` and ``edits``. ``benchmark`` must
    have ``item_id`` and ``text`` columns. Matching is case-insensitive, and a word is a run of
    letters and digits or a single Chinese or Japanese character. Items with no words never match.
    Duplicate rows in either input do not add output rows, and ``text_hash`` distinguishes texts
    that share an ID.
    """
    hashed_df = documents.select(
        "doc_id", _text_hash(text).alias("text_hash"), sanitize_text(text).alias("text")
    )
    id_type = benchmark.select("item_id").schema[0].dataType.simpleString()

    def search_block(items: list[tuple]) -> DataFrame:
        index = documents.sparkSession.sparkContext.broadcast(ItemIndex(items, config))
        schema = f"leaks array<struct<item_id: {id_type}, edits: int>>"
        matches_df = with_computed_columns(
            hashed_df,
            [F.col("text")],
            schema,
            lambda texts: {"leaks": index.value.search(texts)},
        )
        leaks_df = store(matches_df.select("doc_id", "text_hash", F.inline("leaks")))
        index.unpersist()
        return leaks_df

    leaks_df = reduce(
        DataFrame.union,
        map(search_block, _split_benchmark(benchmark, config.block_chars)),
    )
    return leaks_df.groupBy("doc_id", "text_hash", "item_id").agg(
        F.min("edits").alias("edits")
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``leaked_items`` and ``fewest_edits`` columns.

    ``leaked_items`` is the number of matched items, and ``fewest_edits`` is their minimum edit
    distance, or null if there are none. An empty benchmark flags no rows. See ``find_leaks``.
    """
    base_df = documents.drop("contaminated", "leaked_items", "fewest_edits")
    summary_df, join_condition = _summarize_contamination(
        base_df, benchmark, config, text
    )
    return base_df.join(summary_df, join_condition, "left").select(
        base_df["*"],
        summary_df["items"].isNotNull().alias("contaminated"),
        F.coalesce(summary_df["items"], F.lit(0)).alias("leaked_items"),
        summary_df["edits"].alias("fewest_edits"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text: str = "text",
) -> DataFrame:
    """Drop rows that contain a benchmark item, leaving the rest unchanged. See ``find_leaks``."""
    return documents.join(
        *_summarize_contamination(documents, benchmark, config, text), "left_anti"
    )


def _summarize_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig, text: str
) -> tuple[DataFrame, Column]:
    """Return a summary per contaminated document and the condition to join it to ``documents``."""
    leaks_by_doc = find_leaks(documents, benchmark, config, text).groupBy(
        "doc_id", "text_hash"
    )
    aggregated_df = leaks_by_doc.agg(
        F.count("*").alias("items"), F.min("edits").alias("edits")
    )
    summary_df = broadcast_if_small(store(aggregated_df))
    same_id = documents["doc_id"].eqNullSafe(summary_df["doc_id"])
    return summary_df, same_id & (
        _text_hash(documents[text]) == summary_df["text_hash"]
    )


def _text_hash(text: str | Column) -> Column:
    return F.xxhash64(sanitize_text(text))


def _split_benchmark(benchmark: DataFrame, size: int) -> Iterator[list[tuple]]:
    """Yield one or more blocks of up to ``size`` characters. An oversized item is its own block."""
    block, block_chars = [], 0
    for item_id, text in benchmark.select(
        "item_id", sanitize_text("text")
    ).toLocalIterator():
        if block and block_chars + len(text) > size:
            yield block
            block, block_chars = [], 0
        block.append((item_id, text))
        # Count a minimum size per item, since even a short one has a key in every hash table.
        block_chars += max(len(text), 100)
    yield block


def _normalize_words(texts: pa.Array) -> Words:
    words = Words.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", " "
    )
    han_kana_pattern = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
    return words.respelled(
        pc.replace_substring_regex(normalized, han_kana_pattern, r" \0 ")
    )


class ItemIndex:
    """Search index for one benchmark block. Word ID 0 is reserved for out-of-vocabulary words."""

    def __init__(self, items: list[tuple], config: MatchConfig = MatchConfig()):
        words = _normalize_words(pa.array([text for _, text in items], pa.string()))
        self._matching = config
        self._item_ids = [item_id for item_id, _ in items]
        self._vocabulary = words.vocabulary
        self._words = words.ids + 1
        self._offsets = words.offsets
        self._grams = np.zeros(1 << _GRAM_BITS, bool)
        for ngram_size, slots in zip(_GRAM_SIZES, _ngram_slots(self._words)):
            self._grams[slots[: max(len(self._words) - ngram_size + 1, 0)]] = True

        parts_by_size = defaultdict(list)
        for item_idx, length in enumerate(np.diff(words.offsets).tolist()):
            bounds = (
                np.linspace(0, length, -(-length // _WORDS_PER_PART) + 1)
                .astype(int)
                .tolist()
            )
            for start, end in zip(bounds, bounds[1:]):
                parts_by_size[_window_size(end - start)].append(
                    (item_idx, start, end - start)
                )
        self._sizes = [
            _WindowIndex(size, *np.array(parts).T, self._words, self._offsets, config)
            for size, parts in parts_by_size.items()
        ]

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the (item ID, edit distance) matches for each text."""
        normalized = _normalize_words(texts)
        vocab_ids = (
            pc.index_in(normalized.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        word_ids = vocab_ids[normalized.ids]
        leaks = [[] for _ in range(len(texts))]
        hit_prefix_sums = [
            lengths_to_offsets(self._grams.take(slots)).astype(np.int32)
            for slots in _ngram_slots(word_ids)
        ]
        candidates = defaultdict(list)
        for index in self._sizes:
            for item_idx, text_idx, start in index.collisions(
                word_ids, normalized.offsets, hit_prefix_sums
            ):
                candidates[text_idx, item_idx].append(start)
        for (text_idx, item_idx), starts in candidates.items():
            pattern = self._words[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ].tolist()
            document = word_ids[
                normalized.offsets[text_idx] : normalized.offsets[text_idx + 1]
            ]
            max_edits = self._matching.allowed_edits(len(pattern))
            regions = _candidate_regions(
                starts, len(pattern), margin=max_edits + _WORDS_PER_PART // 2
            )
            edits = min(
                infix_distance(pattern, document[region].tolist()) for region in regions
            )
            if edits <= max_edits:
                leaks[text_idx].append((self._item_ids[item_idx], edits))
        return leaks


class _WindowIndex:
    """Hash tables for the items, or item parts, that share a window size."""

    def __init__(
        self,
        size: int,
        item_indices: np.ndarray,
        part_starts: np.ndarray,
        lengths: np.ndarray,
        word_ids: np.ndarray,
        offsets: np.ndarray,
        config: MatchConfig,
    ):
        max_length = int(lengths.max())
        self._size = size
        self._items = item_indices
        self._begins = part_starts
        self._edits = config.allowed_edits(max_length)
        self._skip_hopeless = config.skip_hopeless
        self._hashes = hashes_for_recall(size, max_length, self._edits, config.recall)
        windows = word_ids[
            (offsets[item_indices] + part_starts)[:, None] + np.arange(size)
        ]
        keys = np.concatenate(
            [keys for _, keys in self._hashed(windows)], axis=1
        ).ravel()
        unique_keys, bucket_sizes = np.unique(keys, return_counts=True)
        part_indices = (np.argsort(keys) % len(item_indices)).astype(np.int32)
        self._keys = pd.Index(unique_keys)
        self._buckets = pa.ListArray.from_arrays(
            lengths_to_offsets(bucket_sizes), part_indices
        )

    def collisions(
        self,
        word_ids: np.ndarray,
        offsets: np.ndarray,
        hit_prefix_sums: list[np.ndarray],
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (item index, text index, estimated item start) for each window-part collision."""
        starts = self._starts(len(word_ids), hit_prefix_sums)
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        for batch_start in range(0, len(starts), _CELLS_PER_BATCH // self._size):
            batch = slice(batch_start, batch_start + _CELLS_PER_BATCH // self._size)
            pos = starts[batch, None] + np.arange(self._size)
            windows = np.where(
                pos < offsets[text_idx[batch, None] + 1],
                word_ids.take(pos, mode="clip"),
                0,
            )
            window_idx, part_idx = self._colliding(windows)
            window_idx += batch_start
            item_starts = (
                starts[window_idx]
                - offsets[text_idx[window_idx]]
                - self._begins[part_idx]
            )
            yield from zip(
                self._items[part_idx].tolist(),
                text_idx[window_idx].tolist(),
                item_starts.tolist(),
            )

    def _starts(self, num_words: int, hit_prefix_sums: list[np.ndarray]) -> np.ndarray:
        """Return window starts that pass the q-gram filter. An edit changes at most q q-grams."""
        is_candidate = np.ones(num_words, bool)
        for ngram_size, prefix_sum in zip(_GRAM_SIZES, hit_prefix_sums):
            num_ngrams = self._size - ngram_size + 1
            if self._skip_hopeless and num_ngrams > 0:
                hit_counts = (
                    prefix_sum[num_ngrams : num_ngrams + num_words]
                    - prefix_sum[:num_words]
                )
                is_candidate &= hit_counts >= num_ngrams - ngram_size * self._edits
        return np.flatnonzero(is_candidate)

    def _colliding(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return window and part indices that share a key. Duplicate windows are embedded once."""
        fingerprints = (mix64(windows) * (mix64(np.arange(self._size)) | 1)).sum(axis=1)
        _, unique_idx, inverse = np.unique(
            fingerprints, return_index=True, return_inverse=True
        )
        pairs = []
        for batch_start, keys in self._hashed(windows[unique_idx]):
            bucket_idx = self._keys.get_indexer(keys.ravel())
            hits = np.flatnonzero(bucket_idx >= 0)
            parts = self._buckets.take(bucket_idx[hits])
            window_idx = (
                batch_start
                + hits[offsets_to_segment_ids(parts.offsets.to_numpy())] % keys.shape[1]
            )
            pairs.append(np.unique(window_idx << 32 | parts.flatten().to_numpy()))
        matched_idx, part_idx = np.divmod(np.concatenate(pairs), 1 << 32)
        bounds = np.searchsorted(matched_idx, np.arange(len(unique_idx) + 1))
        offsets = lengths_to_offsets(np.diff(bounds)[inverse])
        window_idx = offsets_to_segment_ids(offsets)
        return window_idx, part_idx[bounds[inverse[window_idx]] + places(offsets)]

    def _hashed(self, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        batch_size = max(_CELLS_PER_BATCH // self._hashes.cells, 1)
        for start in range(0, len(windows), batch_size):
            yield start, self._hashes.keys(windows[start : start + batch_size])


def _window_size(length: int) -> int:
    """Round ``length`` down to three significant bits so similar lengths share a window size."""
    shift = max(length.bit_length() - 3, 0)
    return length >> shift << shift


def _ngram_slots(word_ids: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the hash table slot at every position, including padding."""
    hashes = mix64(np.pad(word_ids, (0, _WORDS_PER_PART + max(_GRAM_SIZES))))
    for ngram_size in _GRAM_SIZES:
        yield (window_hashes(hashes, ngram_size) >> (64 - _GRAM_BITS)).view(np.int64)


def _candidate_regions(starts: list[int], length: int, margin: int) -> Iterator[slice]:
    """Yield document slices around the candidate start positions, merging any that overlap."""
    starts = sorted(starts)
    first_start = starts[0]
    for start, next_start in zip(starts, [*starts[1:], None]):
        if next_start is None or next_start - start > length + 2 * margin:
            yield slice(max(first_start - margin, 0), start + length + margin)
            first_start = next_start
