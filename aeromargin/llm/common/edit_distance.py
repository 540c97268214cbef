"""Locality-sensitive hashing and exact edit distance for integer sequences.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current symbol, and a random bit determined by the step and symbol decides whether to
advance. Walks over similar sequences resynchronize after an edit, so edit distance maps to Hamming
distance, for which coordinate sampling is an LSH scheme (Zhang and Zhang, "EmbedJoin", 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from aeromargin.errors import ArgumentError
from aeromargin.llm.common.arrays import mix64

_TABLES_PER_WALK, _SAMPLED_STEPS = 4, 4
_TRIALS, _MOST_WALKS = 1000, 512


@dataclass(frozen=True)
class WalkHashes:
    """LSH functions for fixed-size windows, with several hash tables per random walk."""

    coins: np.ndarray
    sampled_steps: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def draw(cls, size: int, num_walks: int) -> "WalkHashes":
        """Generate seeded hash functions for windows of ``size`` symbols.

        Each walk takes ``2 * size`` steps, which covers the window on average. Each table samples
        one step from each of a few equal strata, so its symbols are spread across the window.
        """
        rng = np.random.default_rng([size, num_walks])
        num_samples = min(_SAMPLED_STEPS, size)
        shape = (num_samples, num_walks * _TABLES_PER_WALK)
        fractions = (np.arange(num_samples)[:, None] + rng.random(shape)) / num_samples
        coins = rng.integers(0, 1 << 32, (2 * size, num_walks, 1), np.uint32) | 1
        multipliers = rng.integers(0, 1 << 64, (*shape, 1), np.uint64) | 1
        return cls(coins, (fractions * 2 * size).astype(np.intp), multipliers)

    @property
    def cells(self) -> int:
        """Total embedding length per window, across all walks."""
        return self.coins.size

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings as hashed symbols, with shape (steps, walks, windows).

        A walk that reaches the end of its window repeats the last symbol.
        """
        num_windows, size = windows.shape
        num_steps, num_walks, _ = self.coins.shape
        symbols = np.pad(
            mix64(windows).astype(np.uint32), ((0, 0), (0, num_steps - size)), "edge"
        )
        pointers = np.tile(np.arange(num_windows) * num_steps, (num_walks, 1))
        embedded = np.empty((num_steps, num_walks, num_windows), np.uint32)
        for step, coins in enumerate(self.coins):
            embedded[step] = symbols.take(pointers)
            pointers += embedded[step] * coins >> 31
        return embedded

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH bucket keys, with shape (tables, windows)."""
        walk_ids = np.arange(self.sampled_steps.shape[1]) // _TABLES_PER_WALK
        return (
            self.embed(windows)[self.sampled_steps, walk_ids] * self.multipliers
        ).sum(axis=0)


@cache
def hashes_for_recall(size: int, length: int, edits: int, recall: float) -> WalkHashes:
    """Return hashes that reach ``recall`` on sequences of ``length`` with ``edits`` random edits.

    The theoretical bounds are loose, so walks are added until simulated recall meets the target.
    Both the original and the edited sequence are hashed over a window of ``size`` symbols.
    """
    rng = np.random.default_rng([size, length, edits])
    originals = rng.integers(1, 1 << 31, (_TRIALS, length))
    edited = np.array(
        [_apply_random_edits(row, edits, rng)[:size] for row in originals.tolist()]
    )
    num_walks = 1
    while num_walks <= _MOST_WALKS:
        hashes = WalkHashes.draw(size, num_walks)
        if (hashes.keys(originals[:, :size]) == hashes.keys(edited)).any(
            axis=0
        ).mean() >= recall:
            return hashes
        num_walks += (num_walks + 1) // 2
    raise ArgumentError(
        f"A recall of {recall} is out of reach at {edits} edits in {length} words."
    )


def infix_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses the bit-parallel algorithm of Myers (1999).
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) >> 1
    # Bit vectors of the rows whose vertical delta is +1 or -1 in the current DP matrix column.
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        matches = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_bit) - bool(h_neg & last_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


def _apply_random_edits(
    sequence: list[int], edits: int, rng: np.random.Generator
) -> list[int]:
    """Substitute, insert or delete at distinct positions, then pad with the unknown symbol 0."""
    edit_types = rng.integers(0, 3, edits).tolist()
    for i, edit_type in zip(
        np.sort(rng.permutation(len(sequence))[:edits])[::-1], edit_types
    ):
        sequence[i : i + 1] = ([0], [0, sequence[i]], [])[edit_type]
    return sequence + [0] * edits
