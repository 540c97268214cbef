"""Tests for the token-counting transducer against SentencePiece behavior."""

import random

import pytest
from aeromargin.llm.token_counts import Transducer


def test_later_character_can_undo_merges_and_state_table_resets_when_full():
    ranks = {"de": 0, "cd": 1, "bc": 2, "ab": 3, **dict.fromkeys("abcde▁", 9)}
    transducer = Transducer(ranks, max_states=1)
    for _ in range(2):
        assert transducer.count(["abcd", "abcde", "bcd", "aé"]).tolist() == [3, 4, 3, 4]
