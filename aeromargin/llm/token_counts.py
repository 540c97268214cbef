"""SentencePiece BPE token counting with a finite-state transducer, without materialising tokens.

The tokenizer is compiled by subset construction into a deterministic transducer that reads one
character at a time. Each transition emits the number of tokens it finalises, and each state stores
the number still pending. Texts are split into chunks whose state maps are composed by a prefix scan.
"""

from functools import cached_property, lru_cache
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from aeromargin.errors import ArgumentError
from aeromargin.llm.common.arrays import GOLDEN_RATIO_64, lengths_to_offsets
from aeromargin.llm.common.batches import sanitize_text, with_computed_columns
from aeromargin.llm.common.merges import MergeRules
from aeromargin.llm.common.scan import run_automaton

_SPACE_MARKER = "▁"
_CHARACTER_BITS = 21
_EMITTED_BITS = 8
_SLOT_BITS = 22
_START, _NO_PIECE = 0, -1

# A partial token match: (prefix read so far, bitmask of remaining candidate pieces with that
# prefix, number of pending tokens before it).
Hypothesis = tuple[str, int, int]
# The last piece and pending token count if the text ended here, plus the active hypotheses.
State = tuple[int, int, tuple[Hypothesis, ...]]


class Transducer:
    """Token-counting transducer for a vocabulary of ranked pieces, with byte fallback.

    The full transition table would have billions of entries, so transitions are compiled lazily.
    The cache is reset once it exceeds ``max_states``, which costs time but does not affect counts.
    """

    def __init__(self, ranks: dict[str, float], max_states: int = 200_000):
        self._ranks = dict(sorted(ranks.items()))
        self._pieces = list(self._ranks)
        self._max_states = max_states
        self._followers = lru_cache(8192)(self._find_followers)
        self._states: list[State] = []

    @classmethod
    def read(cls, path: str | PathLike) -> "Transducer":
        """Load a BPE model. It must use byte fallback and no normalisation beyond space markers."""
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = (
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        )
        probe = "  Aﬁ\t\n "
        if model.normalize(probe) != _add_space_markers(probe) or not model.is_byte(
            model["<0x00>"]
        ):
            raise ArgumentError(f"{path} normalises its texts or lacks byte fallback.")
        return cls(
            {model.id_to_piece(id_): -model.get_score(id_) for id_ in normal_ids}
        )

    def __reduce__(self):
        """Pickle only the vocabulary and state limit. Workers compile transitions on demand."""
        return Transducer, (self._ranks, self._max_states)

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not 0 < len(self._states) <= self._max_states:
            self._reset()
        texts = [_add_space_markers(text) for text in texts]
        symbols = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
        offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
        final_states, emitted = run_automaton(
            self._step, _START, symbols, offsets[:-1], offsets[1:], run_up=20
        )
        return (emitted + [self._states[state][1] for state in final_states]).astype(
            np.int64
        )

    def _reset(self) -> None:
        self._states, self._numbers = [], {}
        self._keys = np.full(1 << _SLOT_BITS, -1, np.int64)
        self._entries = np.zeros(1 << _SLOT_BITS, np.uint32)
        self._number((_NO_PIECE, 0, ()))

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up transitions in a direct-mapped cache, compiling them on a cache miss."""
        keys = states << _CHARACTER_BITS | symbols
        slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _SLOT_BITS)).view(
            np.int64
        )
        entries = self._entries.take(slots)
        for idx in np.flatnonzero(self._keys.take(slots) != keys).tolist():
            slot, key = slots[idx], keys[idx]
            if self._keys[slot] != key:
                next_state, emitted = self._compile(
                    self._states[states[idx]], chr(symbols[idx])
                )
                self._keys[slot] = key
                self._entries[slot] = (
                    self._number(next_state) << _EMITTED_BITS | emitted
                )
            entries[idx] = self._entries[slot]
        return entries >> _EMITTED_BITS, entries & ((1 << _EMITTED_BITS) - 1)

    def _compile(self, state: State, character: str) -> tuple[State, int]:
        """Return the next state and the number of tokens emitted on reading ``character``."""
        last_piece, pending, hypotheses = state
        if character not in self._ranks:
            return self._states[_START], pending + len(character.encode())
        active = []
        for prefix, candidates, num_before in (
            *hypotheses,
            ("", self._followers(last_piece), pending),
        ):
            next_prefix = prefix + character
            if next_prefix not in self._spans:
                continue
            first_piece, num_pieces = self._spans[next_prefix]
            candidates = candidates >> (first_piece - self._spans[prefix][0]) & (
                (1 << num_pieces) - 1
            )
            if candidates & 1 and self._pieces[first_piece] == next_prefix:
                last_piece, pending, candidates = (
                    first_piece,
                    num_before + 1,
                    candidates - 1,
                )
            if candidates:
                active.append((next_prefix, candidates, num_before))
        emitted = min([pending, *(num_before for _, _, num_before in active)])
        hypotheses = tuple(
            (prefix, candidates, num_before - emitted)
            for prefix, candidates, num_before in active
        )
        return (last_piece, pending - emitted, hypotheses), emitted

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _find_followers(self, piece_id: int) -> int:
        """Return a bitmask of the pieces that can directly follow ``piece_id``."""
        if piece_id == _NO_PIECE:
            return (1 << len(self._pieces)) - 1
        min_merge_ranks = np.full(len(self._pieces), np.nan)
        for suffix_id, rank_limit in self._rules.right_edges[piece_id]:
            eligible = {
                right_id: rank
                for right_id, rank in self._rules.merges[suffix_id].items()
                if rank < rank_limit
            }
            min_merge_ranks[list(eligible)] = np.fmin(
                min_merge_ranks[list(eligible)], list(eligible.values())
            )
        piece_ids, prefix_ids, rank_limit = self._openings
        allowed = np.ones(len(self._pieces), bool)
        allowed[piece_ids[min_merge_ranks.take(prefix_ids) <= rank_limit]] = False
        return int.from_bytes(
            np.packbits(allowed, bitorder="little").tobytes(), "little"
        )

    @cached_property
    def _rules(self) -> MergeRules:
        return MergeRules(self._ranks)

    @cached_property
    def _openings(self) -> list[np.ndarray]:
        """The left edges of all pieces, as three columns: piece ID, prefix token ID and rank."""
        edges = enumerate(self._rules.left_edges)
        rows = [(piece_id, *entry) for piece_id, edge in edges for entry in edge]
        return [np.array(column) for column in zip(*rows)]

    @cached_property
    def _spans(self) -> dict[str, list[int]]:
        """Index from each prefix to its first matching piece ID and number of matching pieces."""
        spans = {}
        for piece_id, piece in enumerate(self._pieces):
            for end in range(len(piece) + 1):
                spans.setdefault(piece[:end], [piece_id, 0])[1] += 1
        return spans


def count_tokens(
    documents: DataFrame, transducer: Transducer, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count excluding BOS and EOS tokens (0 for an empty text).

    Special token strings that appear in a text are counted as ordinary text.
    """
    broadcast_transducer = documents.sparkSession.sparkContext.broadcast(transducer)

    def count_batch(texts: pa.Array) -> dict:
        return {"n_tokens": broadcast_transducer.value.count(texts.to_pylist())}

    return with_computed_columns(
        documents, [sanitize_text(text)], "n_tokens long", count_batch
    )


def _add_space_markers(text: str) -> str:
    """Replace spaces with the SentencePiece space marker and prepend one to non-empty text."""
    return text and _SPACE_MARKER + text.replace(" ", _SPACE_MARKER)
