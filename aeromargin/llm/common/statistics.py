"""Exact word, symbol and repetition counts for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aeromargin.llm.common.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    utf8_bytes,
)
from aeromargin.llm.common.words import Words

SYMBOLS = b"#*$%&|<>"


def text_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute per-text counts from ``texts`` and their ``words``. Blank lines are ignored.

    ``n_dup_lines`` counts duplicates of an earlier line, ``n_repeat_words`` counts words covered by
    a trigram that repeats in the text, and ``n_doubled_words`` counts repeats of the previous word.
    """
    text_ids = offsets_to_segment_ids(words.offsets)
    # Assign a term id to each distinct (text, word) pair.
    term_ids, term_counts = _factorize(text_ids * len(words.vocabulary) + words.ids)
    term_to_text = np.zeros(len(term_counts), np.int64)
    max_counts = np.zeros(len(texts), np.int64)
    term_to_text[term_ids] = text_ids
    np.maximum.at(max_counts, term_to_text, term_counts)
    is_doubled = np.zeros(len(term_ids), bool)
    is_doubled[1:] = term_ids[1:] == term_ids[:-1]
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.offsets
        ),
        "n_symbols": byte_counts(texts, SYMBOLS),
        "n_repeat_words": segment_sums(_repeated_trigram_mask(term_ids), words.offsets),
        "n_doubled_words": segment_sums(is_doubled, words.offsets),
        "n_distinct_words": np.bincount(term_to_text, minlength=len(texts)),
        "n_top_word": max_counts,
        **_line_counts(texts),
    }


def byte_counts(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    """Count the bytes in each text that appear in ``target_bytes``."""
    data, offsets = utf8_bytes(texts)
    mask = data.tobytes().translate(bytes(byte in target_bytes for byte in range(256)))
    return np.diff(np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets))


def _repeated_trigram_mask(term_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated trigram.

    Trigrams that span two texts never repeat, because term ids are not shared between texts.
    """
    mask = np.zeros(len(term_ids), bool)
    if len(term_ids) > 2:
        bigram_ids, _ = _factorize(term_ids[:-1] * len(term_ids) + term_ids[1:])
        trigram_ids, counts = _factorize(bigram_ids[:-1] * len(term_ids) + term_ids[2:])
        is_repeated = counts[trigram_ids] > 1
        for shift in range(3):
            mask[shift : shift + len(is_repeated)] |= is_repeated
    return mask


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    non_blank = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)[
        lines.ids
    ]
    offsets = lengths_to_offsets(non_blank)[lines.offsets]
    stride = max(len(lines.vocabulary), 1)
    text_ids = (
        np.unique(offsets_to_segment_ids(offsets) * stride + lines.ids[non_blank])
        // stride
    )
    n_lines = np.diff(offsets)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(text_ids, None, len(texts)),
    }


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``keys`` and return the integer codes and the count of each code."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes, np.bincount(codes)
