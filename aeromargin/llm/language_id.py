"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases that occur in a language's reference text. The
bits needed to encode these phrases as pointers into the reference estimate the cross entropy, and
the language with the lowest value is predicted. A suffix automaton parses in one step per byte.
"""

import math
import pickle
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from aeromargin.llm.common.arrays import utf8_bytes
from aeromargin.llm.common.batches import (
    prepare_workers,
    sanitize_text,
    with_computed_columns,
)
from aeromargin.llm.common.scan import run_automaton
from aeromargin.llm.common.storage import broadcast_if_small, store

UNDETERMINED = "und"

_LEVELS_PER_BIT = 16
_PHRASES_COLUMN = "language_phrases"
# One bit wider than a byte, so the empty-cell sentinel (-1) never matches a byte value.
_LABEL_BITS = 9
_SPACE = ord(" ")
# Map every ASCII character except lowercase letters to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).islower() else _SPACE for byte in range(256)],
    np.uint8,
)
_PASSAGE = re.compile(rb".{1,160}[^ ]{0,40}", re.DOTALL)


@dataclass(frozen=True)
class Language:
    """Suffix automaton for one language, in which a mismatch starts a new phrase.

    ``arcs`` is the transition table, compressed by row displacement (Tarjan and Yao, 1979). Each
    state is identified by its row offset. The transition for a byte is at ``state + byte`` if that
    cell's low bits equal the byte; the high bits hold the next state. ``openings`` maps a phrase's
    first byte to the resulting state.
    """

    name: str
    arcs: np.ndarray
    openings: np.ndarray
    phrase_bits: float

    @classmethod
    def of(cls, name: str, reference: bytes) -> "Language":
        """Compile a reference text into a suffix automaton."""
        root, *rows = _build_suffix_automaton(reference)
        # Store no transitions for the root, so every byte read in that state starts a phrase.
        offsets, cells = [0], {}
        for row in rows:
            free_offsets = (
                i
                for i in count(offsets[-1] + 1)
                if all(i + b not in cells for b in row)
            )
            offsets.append(next(free_offsets))
            cells.update(
                (offsets[-1] + byte, (byte, target)) for byte, target in row.items()
            )
        transitions = np.full(offsets[-1] + 256, -1, np.int64)
        transitions[list(cells)] = [
            offsets[target] << _LABEL_BITS | b for b, target in cells.values()
        ]
        start_states = np.array([offsets[root.get(byte, 0)] for byte in range(256)])
        # Encode each phrase as a position plus a length byte, so tiny references get no advantage.
        return cls(name, transitions, start_states, math.log2(len(reference) + 1) + 8)

    def count_phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the phrases in the greedy longest-match parse of each byte sequence."""
        return run_automaton(self._step, 0, data, offsets[:-1], offsets[1:], run_up=32)[
            1
        ]

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        symbols = symbols.astype(np.int64)
        cells = self.arcs.take(states + symbols)
        mismatches = cells & ((1 << _LABEL_BITS) - 1) != symbols
        targets = cells >> _LABEL_BITS
        return (
            targets + mismatches * (self.openings.take(symbols) - targets),
            mismatches,
        )


def fit_languages(
    labelled_df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_rows: int = 500,
    reference_bytes: int = 65_536,
) -> list[Language]:
    """Fit a model per language on at most ``sample_rows`` distinct texts, sampled by hash.

    Passages from the sample form a reference text of at most ``reference_bytes`` bytes. Rows with
    no label or no letters are ignored. Any number of labels is supported, and their automata are
    compiled in parallel.
    """
    prepare_workers(labelled_df.sparkSession)
    # Bucket text hashes on a log scale, so the lowest levels stay small for any dataset size.
    level = F.floor(
        _LEVELS_PER_BIT * F.log2(F.shiftrightunsigned(F.xxhash64("text"), 1) + 1.0)
    )
    training_df = (
        labelled_df.select(
            F.col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
        )
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumns({"draw": F.xxhash64("text"), "level": level})
    )

    def compile_language(group: pa.Table) -> pa.Table:
        texts = group.sort_by("draw")["text"][:sample_rows].combine_chunks()
        language = Language.of(
            group["lang"][0].as_py(), _build_reference(texts, reference_bytes)
        )
        return pa.table({"language": [zstandard.compress(pickle.dumps(language))]})

    thresholds_df = broadcast_if_small(
        store(_sampling_thresholds(training_df, sample_rows))
    )
    sample_df = (
        training_df.join(thresholds_df, "lang").filter("level <= cutoff").distinct()
    )
    compiled = (
        sample_df.groupBy("lang")
        .applyInArrow(compile_language, "language binary")
        .collect()
    )
    languages = (pickle.loads(zstandard.decompress(row.language)) for row in compiled)
    return sorted(languages, key=lambda language: language.name)


def identify_language(
    documents: DataFrame,
    languages: Sequence[Language],
    text: str = "text",
    group_bytes: int = 128 << 20,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``bits_per_byte`` (cross entropy) columns.

    The score is the predicted language's softmax probability, where each extra phrase makes a
    language e times less likely. Ties are broken by the order of ``languages``. If a text has no
    letters or ``languages`` is empty, the prediction is ``und`` with score 0 and null entropy.

    The automata are broadcast in groups of about ``group_bytes`` bytes, with one pass per group.
    """
    cumulative_bytes = iter(np.cumsum([language.arcs.nbytes for language in languages]))
    groups = [
        list(group)
        for _, group in groupby(
            languages, lambda _: next(cumulative_bytes) // group_bytes
        )
    ]
    *earlier_groups, last_group = map(
        documents.sparkSession.sparkContext.broadcast, groups or [[]]
    )
    documents = documents.withColumn(_PHRASES_COLUMN, F.array().cast("array<long>"))
    inputs = [sanitize_text(text), F.col(_PHRASES_COLUMN)]
    for broadcast_group in earlier_groups:
        count_fn = partial(_accumulate_phrase_counts, broadcast_group)
        documents = store(
            with_computed_columns(
                documents, inputs, f"{_PHRASES_COLUMN} array<long>", count_fn
            )
        )
        broadcast_group.unpersist()
    names = np.array([language.name for language in languages], object)
    phrase_bits = np.array([language.phrase_bits for language in languages])
    schema = "lang_pred string, score double, bits_per_byte double"
    predictions_df = with_computed_columns(
        documents, inputs, schema, partial(_predict, last_group, names, phrase_bits)
    )
    return predictions_df.drop(_PHRASES_COLUMN)


def _sampling_thresholds(df: DataFrame, sample_rows: int) -> DataFrame:
    """Return each language's lowest cutoff level that covers enough distinct texts to sample."""
    histogram_df = df.drop("text").distinct().groupBy("lang", "level").count()
    count_below = F.sum("count").over(
        Window.partitionBy("lang").orderBy("level")
    ) - F.col("count")
    levels_df = histogram_df.withColumn("below", count_below).filter(
        F.col("below") < sample_rows
    )
    return levels_df.groupBy("lang").agg(F.max("level").alias("cutoff"))


def _count_phrases(
    group: Sequence[Language], texts: pa.Array, so_far: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's phrase counts (earlier groups, then this one) and normalized length."""
    data, offsets = _normalize_texts(texts)
    previous_counts = so_far.flatten().to_numpy().reshape(len(texts), len(so_far[0]))
    counts = [language.count_phrases(data, offsets) for language in group]
    return np.column_stack([previous_counts, *counts]), np.diff(offsets)


def _accumulate_phrase_counts(
    group: Broadcast, texts: pa.Array, so_far: pa.Array
) -> dict:
    return {
        _PHRASES_COLUMN: list(
            _count_phrases(group.value, texts, so_far)[0].astype(np.int64)
        )
    }


def _predict(
    group: Broadcast,
    names: np.ndarray,
    prices: np.ndarray,
    texts: pa.Array,
    so_far: pa.Array,
) -> dict:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    entropies = np.full(len(texts), np.nan)
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if len(names) and has_letters.any():
        counts, lengths = _count_phrases(
            group.value, texts.filter(has_letters), so_far.filter(has_letters)
        )
        bits = counts * prices
        best_idx, min_bits = bits.argmin(1), bits.min(1)
        predictions[has_letters] = names[best_idx]
        scores[has_letters] = 1 / np.exp((min_bits - bits.T) / prices[best_idx]).sum(0)
        entropies[has_letters] = min_bits / lengths
    entropies = pa.array(entropies, mask=np.isnan(entropies))
    return {"lang_pred": predictions, "score": scores, "bits_per_byte": entropies}


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert to lowercase bytes, prepend a space and collapse ASCII non-letters to one space."""
    data, offsets = utf8_bytes(pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " "))
    data = _BYTE_NORMALIZATION_TABLE[data]
    is_extra_space = np.append(False, (data[1:] == _SPACE) & (data[:-1] == _SPACE))
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _build_reference(texts: pa.Array, max_bytes: int) -> bytes:
    """Concatenate distinct passages, sampled by hash and taken round-robin so no text dominates."""
    data, offsets = _normalize_texts(texts)
    passages = [
        sorted(_PASSAGE.findall(data[start:end].tobytes()), key=xxh3_64_intdigest)
        for start, end in zip(offsets, offsets[1:])
    ]
    interleaved = chain.from_iterable(zip_longest(*passages, fillvalue=b""))
    return b"".join(dict.fromkeys(interleaved))[:max_bytes]


def _build_suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Return the minimal suffix automaton's transitions, rooted at state 0 (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last_state = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, depth: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(transitions) - 1

    for symbol in symbols:
        suffix = last_state
        last_state = add_state({}, 0, depths[last_state] + 1)
        while suffix >= 0 and symbol not in transitions[suffix]:
            transitions[suffix][symbol] = last_state
            suffix = suffix_links[suffix]
        if suffix < 0:
            continue
        suffix_links[last_state] = target = transitions[suffix][symbol]
        if depths[target] > depths[suffix] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], depths[suffix] + 1
            )
            suffix_links[last_state] = suffix_links[target] = clone
            while suffix >= 0 and transitions[suffix][symbol] == target:
                transitions[suffix][symbol] = clone
                suffix = suffix_links[suffix]
    return transitions
