"""Split batches of texts into dictionary-encoded words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from aeromargin.llm.common.arrays import lengths_to_offsets, expand_ids


@dataclass(frozen=True)
class Words:
    """Words stored as ``vocabulary`` indices. Text ``t`` is ``ids[offsets[t]:offsets[t + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split each text on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> "Words":
        """Dictionary-encode one list of strings per text, dropping empty strings."""
        strings = word_lists.flatten()
        non_empty = pc.binary_length(strings).to_numpy() > 0
        encoded = (
            strings if non_empty.all() else strings.filter(non_empty)
        ).dictionary_encode()
        raw_offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        offsets = raw_offsets - np.searchsorted(np.flatnonzero(~non_empty), raw_offsets)
        return cls(encoded.indices.to_numpy(), offsets, encoded.dictionary)

    def respelled(self, replacements: pa.Array) -> "Words":
        """Replace each vocabulary entry with the zero or more words in its replacement string."""
        new_words = Words.of(replacements)
        id_lists = pa.LargeListArray.from_arrays(new_words.offsets, new_words.ids)
        return Words(
            *expand_ids(self.ids, self.offsets, id_lists), new_words.vocabulary
        )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))
