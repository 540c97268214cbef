"""Run a deterministic weighted automaton over many sequences, vectorized across their chunks.

Each chunk has a transition map from entry state to exit state and accumulated weight. A parallel
prefix scan then composes the maps (Mytkowicz et al., "Data-Parallel Finite-State Machines", 2014).
The result is equivalent to a sequential left-to-right run.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np

from aeromargin.llm.common.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    places,
)

# Maps (states, symbols) elementwise to (next states, transition weights).
TransitionFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_STATE_BITS = 32
_WIDE_ROUNDS = 3


def run_automaton(
    step: TransitionFn,
    initial_state: int,
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    run_up: int,
    chunk_size: int = 250,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the final state and total weight for each sequence ``symbols[start:end]``.

    Each chunk's entry state is predicted from the preceding ``run_up`` symbols, and its transition
    map is extended until it includes the actual entry state. ``run_up`` therefore only affects
    performance, and the runtime is linear even if the state depends on unbounded history.
    """
    chunk_offsets = lengths_to_offsets(np.maximum(-(-(ends - starts) // chunk_size), 1))
    sequence_ids = offsets_to_segment_ids(chunk_offsets)
    lows = starts[sequence_ids] + places(chunk_offsets) * chunk_size
    highs = np.minimum(lows + chunk_size, ends[sequence_ids])
    is_last = highs == ends[sequence_ids]

    warmup_starts = np.maximum(lows - run_up, starts[sequence_ids])
    predicted, _ = _advance_lanes(
        step, np.full(len(lows), initial_state), symbols, warmup_starts, lows
    )

    def run_chunks(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chunk, state = np.divmod(entries, 1 << _STATE_BITS)
        return _advance_lanes(step, state, symbols, lows[chunk], highs[chunk])

    maps = _ChunkTransitions(is_last)
    missing = np.arange(len(lows)) << _STATE_BITS | predicted
    for _ in range(_WIDE_ROUNDS):
        if len(missing):
            missing = maps.add(missing, *run_chunks(missing))
    if len(missing):
        missing.sort()
        chunk = missing >> _STATE_BITS
        roots = (
            np.unique(chunk_offsets[sequence_ids[chunk]]) << _STATE_BITS | initial_state
        )
        gap_starts = missing[np.diff(chunk, prepend=-2) > 1]
        get_bytes = partial(_chunk_bytes, symbols, lows, highs)
        maps.add(
            *_trace_paths(
                [*roots.tolist(), *gap_starts.tolist()], maps, get_bytes, run_chunks
            )
        )
    exits, weights = maps.composed()
    return exits[chunk_offsets[:-1]], weights[chunk_offsets[:-1]]


class _ChunkTransitions:
    """Per-chunk transition maps. An *entry* packs a chunk index and a state into one integer."""

    def __init__(self, is_last: np.ndarray):
        self.is_last = is_last
        self.entries, self.exits, self.weights = *np.zeros((2, 0), np.int64), np.zeros(
            0
        )

    def add(
        self, entries: np.ndarray, exits: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Add transitions and return their successor entries that have not been computed yet."""
        self.entries, self.exits = np.append(self.entries, entries), np.append(
            self.exits, exits
        )
        self.weights, chunk = np.append(self.weights, weights), entries >> _STATE_BITS
        targets = (chunk + 1) << _STATE_BITS | exits
        return np.setdiff1d(targets[~self.is_last[chunk]], self.entries)

    def composed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's furthest known exit state and total weight, using pointer jumping."""
        exits = self.exits.copy()
        weights = self.weights.copy()
        chunk = self.entries >> _STATE_BITS
        order = np.argsort(self.entries)
        targets = (chunk + 1) << _STATE_BITS | exits
        match_idx = order.take(
            np.searchsorted(self.entries, targets, sorter=order), mode="clip"
        )
        has_successor = (self.entries[match_idx] == targets) & ~self.is_last[chunk]
        successors = np.where(has_successor, match_idx, -1)
        active = np.flatnonzero(has_successor)
        while len(active):
            next_idx = successors[active]
            weights[active] += weights[next_idx]
            exits[active], successors[active] = exits[next_idx], successors[next_idx]
            active = active[successors[active] >= 0]
        return exits, weights


def _trace_paths(
    roots: list[int],
    maps: _ChunkTransitions,
    get_bytes: Callable[[int], bytes],
    run_chunks: Callable,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the missing transitions on each path from ``roots`` until it joins another or ends.

    State prediction fails repeatedly on periodic text. Its chunks also repeat, so memoizing
    transitions by chunk content keeps the number of rounds independent of the text length.
    """
    known_exits = dict(zip(maps.entries.tolist(), maps.exits.tolist()))
    cache, new_weights, visited = {}, {}, set(roots)

    def follow_path(entry: int) -> Iterator[tuple[tuple, int]]:
        """Yield each cache miss on the path. The caller must compute it before resuming."""
        while True:
            chunk, state = divmod(entry, 1 << _STATE_BITS)
            if entry not in known_exits:
                key = get_bytes(chunk), state
                if key not in cache:
                    yield key, entry
                known_exits[entry], new_weights[entry] = cache[key]
            entry = (chunk + 1) << _STATE_BITS | known_exits[entry]
            if maps.is_last[chunk] or entry in visited:
                return
            visited.add(entry)

    paths = list(map(follow_path, roots))
    while misses := {path: miss for path in paths if (miss := next(path, None))}:
        paths, pending = list(misses), dict(misses.values())
        exits, weights = run_chunks(np.array(list(pending.values())))
        cache.update(zip(pending, zip(exits.tolist(), weights.tolist())))
    exits = np.array([known_exits[entry] for entry in new_weights], np.int64)
    return (
        np.array(list(new_weights), np.int64),
        exits,
        np.array(list(new_weights.values())),
    )


def _chunk_bytes(
    symbols: np.ndarray, lows: np.ndarray, highs: np.ndarray, chunk: int
) -> bytes:
    return symbols[lows[chunk] : highs[chunk]].tobytes()


def _advance_lanes(
    step: TransitionFn,
    states: np.ndarray,
    symbols: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Scan every ``symbols[low:high]`` in lockstep, returning final states and total weights."""
    longest_first = np.argsort(lows - highs, kind="stable")
    lengths = (highs - lows)[longest_first]
    lows = lows[longest_first]
    states = states[longest_first]
    weights = np.zeros(len(lows))
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    for i, num_active in enumerate(active_counts):
        states[:num_active], deltas = step(
            states[:num_active], symbols[i:].take(lows[:num_active])
        )
        weights[:num_active] += deltas
    original_order = np.argsort(longest_first)
    return states[original_order], weights[original_order]
