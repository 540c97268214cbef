"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures.

In ProbMinHash (Ertl, 2020), each shingle generates arrivals from a Poisson process whose rate is
its weight. Each arrival is assigned to a random register, which keeps the shingle with the earliest
arrival time. The probability that two texts match in a register equals their similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aeromargin.llm.common.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    places,
    window_hashes,
)
from aeromargin.llm.common.words import Words, string_hashes

_ARRIVALS_PER_BATCH = 1 << 19
_REGISTER_BITS = 24


@dataclass(frozen=True)
class Shingles:
    """Each text's distinct shingle hashes in ascending order, with weights that sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build shingles of ``width`` lowercase words. A shorter or empty text yields one shingle.

        A shingle that occurs n times has weight 1 + ln n, so repeated phrases do not dominate.
        """
        words = Words.of(texts)
        lengths = np.diff(words.offsets)
        padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes = string_hashes(pc.utf8_lower(words.vocabulary))[words.ids]
        padded_hashes[
            np.repeat(padded_offsets[:-1], lengths) + places(words.offsets)
        ] = word_hashes

        offsets = lengths_to_offsets(np.diff(padded_offsets) - width + 1)
        starts = np.repeat(padded_offsets[:-1], np.diff(offsets)) + places(offsets)
        hashes = window_hashes(padded_hashes, width)[starts]
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.append(True, hashes[1:] != hashes[:-1])
        is_first[offsets[:-1]] = True
        first_indices = np.flatnonzero(is_first)
        weights = 1 + np.log(np.diff(first_indices, append=len(hashes)))
        offsets = np.searchsorted(first_indices, offsets)
        weights /= np.repeat(np.add.reduceat(weights, offsets[:-1]), np.diff(offsets))
        return cls(hashes[first_indices], weights, offsets)

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        segment = slice(self.offsets[text], self.offsets[text + 1])
        return self.hashes[segment], self.weights[segment]


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return one signature row per text, holding the hash of each register's earliest shingle.

    A shingle is pruned once its arrivals are too late to update any of its text's registers.
    """
    shape = (len(shingles.offsets) - 1, num_registers)
    min_times = np.full(shape, np.inf).ravel()
    signatures = np.zeros(shape, np.uint64).ravel()
    rows = offsets_to_segment_ids(shingles.offsets)
    seeds = shingles.hashes
    rates = shingles.weights
    elapsed, num_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        batch_size = max(min(num_drawn, _ARRIVALS_PER_BATCH // len(seeds)), 1)
        draws = mix64(
            seeds
            + GOLDEN_RATIO_64
            * np.arange(num_drawn, num_drawn + batch_size, dtype=np.uint64)[:, None]
        )
        uniform = ((draws >> _REGISTER_BITS).view(np.int64) + 0.5) / (
            1 << (64 - _REGISTER_BITS)
        )
        times = elapsed - np.cumsum(np.log(uniform), axis=0) / rates
        register_bits = (draws & ((1 << _REGISTER_BITS) - 1)).view(np.int64)
        slots = rows * num_registers + (register_bits * num_registers >> _REGISTER_BITS)
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        arrival_idx, shingle_idx = np.nonzero(times == min_times[slots])
        signatures[slots[arrival_idx, shingle_idx]] = seeds[shingle_idx]
        active = np.flatnonzero(times[-1] < min_times.reshape(shape).max(axis=1)[rows])
        rows = rows[active]
        seeds = seeds[active]
        rates = rates[active]
        elapsed = times[-1, active]
        num_drawn += batch_size
    return signatures.reshape(shape)


def probability_jaccard(
    first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the probability Jaccard similarity (Moulton and Jiang, 2018).

    This is the sum over shared shingles i of ``1 / sum_j max(xj / xi, yj / yi)``, and equals plain
    Jaccard similarity when no shingle repeats. Sorting by x / y determines which term each maximum
    takes, so all denominators can be computed from cumulative sums.
    """
    match_idx = np.searchsorted(second[0], first[0]).clip(max=len(second[0]) - 1)
    is_shared = second[0][match_idx] == first[0]
    x = first[1][is_shared]
    y = second[1][match_idx[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        (1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y)).sum()
    )
