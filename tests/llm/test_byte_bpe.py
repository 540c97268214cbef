"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import settings

from aeromargin.errors import ArgumentError
from aeromargin.llm import byte_bpe
from aeromargin.llm.common.merges import MergeRules
from tests.llm.corpus import table

FRAGMENTS = [
    *"ab é日😀\n\t\u00a0'.1",
    "  ",
    "the",
    "ing",
    "'ll",
    "tion",
    "ß",
    "-----",
    "я",
    "2024",
]


def test_pretokenization_matches_tiktoken_across_code_points():
    # With these merges, token IDs show whether a character groups with a letter, digit or symbol.
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [bytes([prefix, byte]) for prefix in b"a1!" for byte in range(256)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    encoder = tiktoken.Encoding("test", **options)
    vocabulary = byte_bpe.Vocabulary(tokens)
    # Only the first four Unicode planes contain letters or digits.
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for prefix in "a1!":
        text = "".join(f"{prefix}{character}\n" for character in characters)
        token_ids = byte_bpe._encode(vocabulary, pa.array([text])).flatten()
        assert token_ids.equals(pa.array(encoder.encode_ordinary(text), token_ids.type))


def test_rejects_vocabulary_that_cannot_be_built_from_merges():
    with pytest.raises(ArgumentError, match="abc"):
        MergeRules({"a": 0, "b": 1, "c": 2, "abc": 3})
    with pytest.raises(ArgumentError, match="256"):
        byte_bpe.Vocabulary([b"a"])
