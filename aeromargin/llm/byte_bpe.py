"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has exactly one valid last token: the one compatible with the last
token of the preceding bytes. Backtracking through a table of those tokens yields the encoding.
Entries stay valid when bytes are appended or truncated, so only the changed suffix is re-encoded.
"""

import base64
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import cache, cached_property, lru_cache, partial
from itertools import accumulate
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.errors import ArgumentError
from aeromargin.llm.common.arrays import lengths_to_offsets, expand_ids
from aeromargin.llm.common.batches import (
    bounded_slices,
    sanitize_text,
    with_computed_columns,
)
from aeromargin.llm.common.merges import MergeRules
from aeromargin.llm.common.words import Words

# The GPT-2 pre-tokenization pattern. Each match (a piece) is encoded independently.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
_SMALL_SLICE, _POINTS_AT_ONCE = 128 << 10, 1 << 12
_REMEMBERED_PAIRS = 1 << 16
_REMEMBERED_PIECES = 250_000


class Vocabulary:
    """Byte-level BPE vocabulary. A token's id is its rank, and every single byte is a token."""

    def __init__(self, tokens: list[bytes]):
        if len({token for token in tokens if len(token) == 1}) != 256:
            raise ArgumentError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.tokens = tokens
        self._met = pa.array([], pa.string())
        self._met_ids = pa.array([], pa.list_(pa.int32()))

    @classmethod
    def read(cls, path: str | PathLike) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(by_rank) != list(range(len(lines))):
            raise ArgumentError(f"The ranks in {path} do not run from 0 without gaps.")
        return cls([by_rank[rank] for rank in range(len(lines))])

    def __reduce__(self):
        """Pickle only the tokens. Each worker lazily builds the lookup tables once."""
        return Vocabulary, (self.tokens,)

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids for each piece in an array of distinct pieces.

        The first pieces seen, which include the frequent ones, are cached. Cache misses are encoded
        in sorted order so that adjacent pieces can reuse their common prefix.
        """
        indices = pc.index_in(pieces, self._met).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        misses = misses[pc.sort_indices(pieces.take(misses)).to_numpy()]
        indices[misses] = len(self._met) + np.arange(len(misses))
        table, ids, offsets = PrefixTable(self), [], [0]
        for piece in (
            pieces.take(misses).cast(pa.binary()).to_numpy(zero_copy_only=False)
        ):
            table.rewrite(piece)
            ids += table.ids()
            offsets.append(len(ids))
        new_encodings = pa.ListArray.from_arrays(offsets, np.array(ids, np.int32))
        encodings = pa.concat_arrays([self._met_ids, new_encodings])
        if len(encodings) <= _REMEMBERED_PIECES:
            self._met, self._met_ids = (
                pa.concat_arrays([self._met, pieces.take(misses)]),
                encodings,
            )
        return encodings.take(indices)

    @cached_property
    def can_follow(self):
        """Cached predicate for whether the second token id can directly follow the first."""
        rules = MergeRules({token: rank for rank, token in enumerate(self.tokens)})
        return lru_cache(_REMEMBERED_PAIRS)(rules.can_follow)

    @cached_property
    def endings(self) -> dict[bytes, tuple[tuple[int, int], ...]]:
        """Map each token prefix to the ``(id, length)`` of its suffix tokens, longest first."""
        lookup = {token: (rank, len(token)) for rank, token in enumerate(self.tokens)}
        prefixes = {token[:end] for token in lookup for end in range(1, len(token) + 1)}
        return {
            prefix: tuple(
                lookup[prefix[i:]] for i in range(len(prefix)) if prefix[i:] in lookup
            )
            for prefix in prefixes
        }

    @cached_property
    def spellings(self) -> pa.Array:
        """The tokens as an Arrow array."""
        return pa.array(self.tokens, pa.binary())


class PrefixTable:
    """Dynamic programming table holding the valid last token for every prefix of a piece."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._piece = b""
        self._last = [-1]
        # For each prefix, its longest suffix that is also a prefix of some token.
        self._open = [b""]

    def append(self, data: bytes) -> None:
        """Append bytes to the piece, leaving existing entries unchanged."""
        endings = self._vocabulary.endings
        can_follow = self._vocabulary.can_follow
        last_tokens, suffix = self._last, self._open[-1]
        for i in range(len(data)):
            suffix += data[i : i + 1]
            while suffix not in endings:
                suffix = suffix[1:]
            for token, size in endings[suffix]:
                previous = last_tokens[-size]
                if previous < 0 or can_follow(previous, token):
                    break
            last_tokens.append(token)
            self._open.append(suffix)
        self._piece += data

    def rewrite(self, piece: bytes) -> None:
        """Replace the current piece, reusing the entries for the common prefix."""
        prefix_len = 0
        for old, new in zip(self._piece, piece):
            if old != new:
                break
            prefix_len += 1
        del self._last[prefix_len + 1 :], self._open[prefix_len + 1 :]
        self._piece = piece[:prefix_len]
        self.append(piece[prefix_len:])

    def ids(self) -> list[int]:
        """Return the token ids of the current piece."""
        tokens = self._vocabulary.tokens
        token_ids = []
        end = len(self._piece)
        while end:
            token_ids.append(self._last[end])
            end -= len(tokens[token_ids[-1]])
        return token_ids[::-1]


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``token_ids``, without special tokens. Empty text yields an empty array."""
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def kernel(texts: pa.Array) -> dict:
        return {"token_ids": _encode(vocab_bc.value, texts)}

    return with_computed_columns(
        documents, [sanitize_text(text)], "token_ids array<int>", kernel
    )


def decode(
    documents: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``: the decoded bytes, or null for a null list or a null or unknown id."""
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def kernel(lists: pa.Array) -> dict:
        return {"decoded": _decode(vocab_bc.value, lists)}

    return with_computed_columns(
        documents, [F.col(ids).cast("array<int>")], "decoded binary", kernel
    )


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Run ``encode`` and then ``decode`` using one Python worker per task instead of two."""
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def kernel(texts: pa.Array) -> dict:
        ids = _encode(vocab_bc.value, texts)
        return {
            "token_ids": ids,
            "decoded": _convert_in_slices(partial(_decode, vocab_bc.value), ids),
        }

    schema = "token_ids array<int>, decoded binary"
    return with_computed_columns(documents, [sanitize_text(text)], schema, kernel)


def edit(
    documents: DataFrame,
    vocabulary: Vocabulary,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Update ``token_ids`` to reflect replacing the code points in ``[start, end)``.

    Only the words around the edit are re-encoded, but the result matches encoding the full edited
    text. Positions are clamped to the text and null means its end, so two null positions append.
    Null ``token_ids`` or a null replacement is treated as empty; ids that do not decode to valid
    UTF-8 yield null.
    """
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def kernel(lists: pa.Array, *edit_columns: pa.Array) -> dict:
        columns = (lists, _decode(vocab_bc.value, lists), *edit_columns)
        rows = zip(*(column.to_pylist() for column in columns))
        return {"token_ids": [_reencode_edit(vocab_bc.value, *row) for row in rows]}

    inputs = [
        F.coalesce(F.col("token_ids"), F.array()).cast("array<int>"),
        start.cast("long"),
        end.cast("long"),
        F.make_valid_utf8(F.coalesce(replacement, F.lit(""))),
    ]
    return with_computed_columns(documents, inputs, "token_ids array<int>", kernel)


def _convert_in_slices(
    convert: Callable[[pa.Array], pa.Array], rows: pa.Array
) -> pa.Array:
    """Apply ``convert`` in small slices, since it can use several times its input in memory."""
    return pa.concat_arrays(
        [convert(rows[chunk]) for chunk in bounded_slices(rows, _SMALL_SLICE)]
    )


def _pretokenize(texts: pa.Array) -> pa.Array:
    """Split each text into pieces, using the slower compatibility pattern only where needed."""
    newer_class, compat_regex = _get_unicode_compat_rules()
    affected = pc.match_substring_regex(texts, newer_class).to_pylist()
    patterns = (
        compat_regex if is_affected else _SPLIT_REGEX for is_affected in affected
    )
    pieces = [
        pattern.findall(text) for pattern, text in zip(patterns, texts.to_pylist())
    ]
    return pa.array(pieces, pa.list_(pa.string()))


@cache
def _get_unicode_compat_rules() -> tuple[str, regex.Pattern]:
    """Return a character class of newer alphanumerics and a tiktoken-compatible split pattern.

    ``regex`` uses a later Unicode version than tiktoken and Arrow, which share one. The split
    pattern treats letters and digits that only ``regex`` recognizes as non-alphanumeric.
    """
    newer_points = []
    for start in range(0, sys.maxunicode, _POINTS_AT_ONCE):
        block = np.arange(start, start + _POINTS_AT_ONCE, dtype="<u4").tobytes()
        matches = regex.findall(r"[\p{L}\p{N}]", block.decode("utf-32-le", "ignore"))
        chars = pa.array(matches, pa.string())
        newer_points += map(
            ord, chars.filter(pc.invert(pc.utf8_is_alnum(chars))).to_pylist()
        )
    # The last code point is never assigned, and keeps the character class from being empty.
    code_points = np.array([*newer_points, sys.maxunicode])
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    newer_class = "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
    pattern = regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{newer_class}]", SPLIT_PATTERN
    )
    return newer_class, regex.compile(pattern, regex.VERSION1)


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    pieces = Words.from_lists(_convert_in_slices(_pretokenize, texts))
    encodings = vocabulary.encode_pieces(pieces.vocabulary)
    tokens, offsets = expand_ids(pieces.ids, pieces.offsets, encodings)
    return pa.ListArray.from_arrays(offsets, tokens)


def _decode(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
    offsets = lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    tokens = vocabulary.spellings.take(valid_ids)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=lists.is_null()), b""
    )


def _reencode_edit(
    vocabulary: Vocabulary,
    ids: list[int],
    data: bytes | None,
    start: int | None,
    end: int | None,
    replacement: str,
) -> list[int] | None:
    text = (data or b"").decode(errors="replace")
    if text.encode() != data:
        return None
    start = len(text) if start is None else max(start, 0)
    end = len(text) if end is None else max(end, start)
    start = len(text[:start].encode())
    end = len(text[:end].encode())
    offsets = list(
        accumulate((len(vocabulary.tokens[token]) for token in ids), initial=0)
    )

    def is_boundary(token_index: int) -> bool:
        """Check for a space after non-whitespace, which starts a piece regardless of context."""
        offset = offsets[token_index]
        previous = data[max(offset - 4, 0) : offset].decode(errors="ignore")[-1:]
        return data[offset] == ord(" ") and not previous.isspace()

    before = range(bisect_left(offsets, start) - 1, 0, -1)
    after = range(bisect_right(offsets, end), len(ids))
    left = next(filter(is_boundary, before), 0)
    right = next(filter(is_boundary, after), len(ids))
    edited_span = (
        data[offsets[left] : start] + replacement.encode() + data[end : offsets[right]]
    )
    table, new_ids = PrefixTable(vocabulary), []
    for piece in _pretokenize(pa.array([edited_span.decode()]))[0].as_py():
        table.rewrite(piece.encode())
        new_ids += table.ids()
    return ids[:left] + new_ids + ids[right:]
