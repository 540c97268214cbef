"""A tokenizer of the ``tokenizers`` library, applied to Arrow arrays of texts."""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from aeromargin.llm.common.arrays import lengths_to_offsets, expand_ids, utf8_bytes
from aeromargin.llm.common.batches import bounded_slices

_MAX_CACHE_BYTES = 32 << 20
_BYTES_AT_ONCE, _WORDS_AT_ONCE = 64 << 10, 128


def _byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_DELIMITERS = _byte_mask(b" \n.,;:!?")
_LOWERCASE_LETTERS = _byte_mask(b"abcdefghijklmnopqrstuvwxyz")
# The last but one byte in the UTF-8 of each white space character beyond ASCII.
_UNICODE_SPACE_BYTES = _byte_mask(b"\x80\x81\x9a\xa0\xc2")


@dataclass(frozen=True)
class TextEncoder:
    """The ids that the library gives a text, without added special tokens, padding or truncation.

    A plain byte-level BPE never merges across the end of a word. For such a tokenizer, each
    distinct word is encoded once and remembered by the worker. Any other gets the whole texts.
    """

    definition: str

    @classmethod
    def read(cls, path: str | Path) -> "TextEncoder":
        """From a ``tokenizer.json`` file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @property
    def id_bytes(self) -> int:
        """2 if every id fits 16 bits, and otherwise 4."""
        return _get_tokenizer(self.definition).id_type.itemsize

    @property
    def splits_at_words(self) -> bool:
        """Whether a text's ids are those of its words, one after the other."""
        return _get_tokenizer(self.definition).splits_at_words

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, end to end, and the offsets at which each text's begin."""
        loaded = _get_tokenizer(self.definition)
        return loaded.by_words(texts) if loaded.splits_at_words else loaded.whole(texts)


class _CachedTokenizer:
    """A process's tokenizer, and the words that it has encoded, in the order met."""

    def __init__(self, definition: str):
        # A task has one core to use.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.id_type = np.dtype(
            np.uint16 if len(self._token_bytes) <= 1 << 16 else np.uint32
        )
        self.splits_at_words = _is_plain_byte_level(json.loads(definition))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.from_numpy_dtype(self.id_type)))

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, self.id_type)], []
        for rows in bounded_slices(texts, _BYTES_AT_ONCE):
            some = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(lists), self.id_type))
            lengths += map(len, lists)
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))

    def by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Common words were met first, so the latest are the cheapest to forget.
        while self._words.nbytes > _MAX_CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        data, bounds = utf8_bytes(texts)
        is_start = _word_ends(data)
        known = len(self._words)
        is_start[bounds] = True
        starts = np.flatnonzero(is_start)
        numbered = pa.concat_arrays(
            [self._words, _split_at_offsets(data, starts)]
        ).dictionary_encode()
        self._ids = pa.concat_arrays(
            [self._ids, self._each(numbered.dictionary[known:])]
        )
        self._words = numbered.dictionary
        return expand_ids(
            numbered.indices[known:], np.searchsorted(starts, bounds), self._ids
        )

    def _each(self, words: pa.Array) -> pa.Array:
        """The library is quicker on runs of words, whose ids are then parted by their bytes."""
        data, bounds = utf8_bytes(words)
        would_merge = bounds[~_word_ends(data)[bounds]]
        ids, _ = self.whole(
            _split_at_offsets(data, np.union1d(bounds[::_WORDS_AT_ONCE], would_merge))
        )
        offsets = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        return pa.LargeListArray.from_arrays(offsets, ids)


_get_tokenizer = lru_cache(maxsize=1)(_CachedTokenizer)


def _split_at_offsets(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """True at each blank after a visible character, and at each stop after a small letter."""
    breaks = np.flatnonzero(_DELIMITERS[data[2:]]) + 2
    last = data[breaks - 1]
    is_visible = np.where(
        last < 0x80, last > 0x20, ~_UNICODE_SPACE_BYTES[data[breaks - 2]]
    )
    ends = np.zeros(len(data) + 1, bool)
    ends[breaks] = np.where(data[breaks] <= 0x20, is_visible, _LOWERCASE_LETTERS[last])
    return ends


def _is_plain_byte_level(parts: dict) -> bool:
    splitter = parts["pre_tokenizer"] or {}
    model = parts["model"]
    extras = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        (splitter.get("type"), splitter.get("use_regex")) == ("ByteLevel", True)
        and model.get("type") == "BPE"
        and not (
            splitter["add_prefix_space"]
            or parts["normalizer"]
            or any(map(model.get, extras))
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(map(_is_within_word, parts["added_tokens"]))
    )


def _is_within_word(added_token: dict) -> bool:
    content = added_token["content"]
    looks_around = any(
        added_token[rule] for rule in ("lstrip", "rstrip", "single_word")
    )
    return (
        content.isascii()
        and not looks_around
        and not _DELIMITERS[list(content.encode())].any()
    )
