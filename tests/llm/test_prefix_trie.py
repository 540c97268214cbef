"""Tests for the prefix trie against a reference that stores full prefixes, on synthetic chats."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aeromargin.llm.common.fingerprints import Fingerprint, FingerprintScheme
from aeromargin.llm.prefix_trie import build_trie
from aeromargin.operators import skew
from tests.comparison import assert_same_rows
from tests.llm.corpus import table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FORKS_SCHEMA = "conv_id long, base_id long, head int"
REPORT_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256"
)


def stored_conversations(turns: list[tuple]) -> dict[int, tuple]:
    rows = [
        (cid, pos is not None, pos or 0, role or "", text or "")
        for cid, pos, role, text in turns
    ]
    stored = defaultdict(tuple)
    for row in sorted(row for row in rows if row[0] is not None):
        stored[row[0]] += (row[3:],)
    return dict(stored)


def rebuilt_conversations(turns: list[tuple], forks: list[tuple]) -> dict[int, tuple]:
    stored = stored_conversations(turns)
    return stored | {
        conv_id: stored.get(base_id, ())[:head] + stored.get(conv_id, ())[head:]
        for conv_id, base_id, head in forks
    }


def reference_trie(turns: list[tuple], forks: list[tuple]) -> list[tuple]:
    rebuilt = rebuilt_conversations(turns, forks)
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, conversation in sorted(rebuilt.items()):
        for depth in range(len(conversation) + 1):
            members[conversation[:depth]].append(conv_id)
            children[conversation[:depth]].update(conversation[depth : depth + 1])

    def build_node_row(node: tuple) -> tuple:
        subtree = [prefix for prefix in members if prefix[: len(node)] == node]
        ending_ids = ",".join(
            str(member) for member in members[node] if rebuilt[member] == node
        )
        return (
            *(members[node][0], len(node), members[node[:-1]][0] if node else None),
            *(
                len(members[node]),
                len(children[node]),
                sum(not children[prefix] for prefix in subtree),
            ),
            sum(
                (len(members[prefix]) - 1) * len(prefix[-1][1])
                for prefix in subtree
                if prefix
            ),
            hashlib.sha256(ending_ids.encode()).hexdigest(),
        )

    return list(map(build_node_row, members))


def random_conversations(seed: int, count: int) -> tuple[list[tuple], list[tuple]]:
    """Generate turns and forks from few distinct values, so shared prefixes arise in many ways."""
    rng = random.Random(seed)
    ids = range(-5, count - 5)
    turns = [
        (conv_id, rng.choice([None, *range(6)]), rng.choice([None, "", "user"]), text)
        for conv_id in ids
        for text in rng.choices(["ja", "né😀", None], k=rng.randrange(6))
    ]
    fork_ids = rng.sample(ids, count // 2)
    return turns, [
        (conv_id, rng.choice([*ids[:4], 999]), rng.randrange(5)) for conv_id in fork_ids
    ]


def test_fingerprint_concatenation_is_associative_order_sensitive_and_invertible(spark):
    scheme = FingerprintScheme(lanes=2)
    a, b, c = (scheme.stored(name, "1") for name in "abc")
    items = [
        column for name in "abc" for column in scheme.of_item(f"'{name}'").named(name)
    ]
    long_prefix = Fingerprint(scheme, a.values, "5000000000L")
    cases = [
        a.followed_by(b).followed_by(c),
        a.followed_by(b.followed_by(c)),
        c.followed_by(b).followed_by(a),
        long_prefix.followed_by(b).after(long_prefix),
        b,
    ]
    arrays = [
        F.array(case.named("value")).alias(f"case_{i}") for i, case in enumerate(cases)
    ]
    left, right, reverse, suffix, b_only = (
        spark.range(1).select(items).select(arrays).first()
    )
    assert left == right != reverse and suffix == b_only


def test_trie_matches_reference_for_forks_with_ties_nulls_and_missing_bases(spark):
    turns, forks = random_conversations(seed=1, count=150)
    trie = build_trie(
        table(spark, TURNS_SCHEMA, turns).repartition(3),
        table(spark, FORKS_SCHEMA, forks),
    )
    assert_same_rows(
        trie.with_end_digests().select(REPORT_COLUMNS.split()),
        reference_trie(turns, forks),
    )

    stored = stored_conversations(turns)
    rebuilt = rebuilt_conversations(turns, forks)
    for node in trie.nodes.filter("depth > 0").collect():
        last_turn = stored[node.turn_conv_id][node.turn_place - 1]
        assert last_turn == rebuilt[node.conv_id][node.depth - 1]
    actual = {
        row.member: rebuilt[row.conv_id][: row.depth] for row in trie.endings.collect()
    }
    assert actual == rebuilt


def test_handles_skew_from_long_and_heavily_duplicated_conversations(
    spark, monkeypatch, setting
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    turns, forks = random_conversations(seed=2, count=20)
    turns += [
        (conv_id, pos, "user", f"{pos % 7}")
        for conv_id in (50, 51)
        for pos in range(150)
    ]
    turns += [(conv_id, 0, "user", "hello") for conv_id in range(95, 160)]
    forks += [(conv_id, 50, 2) for conv_id in range(200, 240)]
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        trie = build_trie(
            table(spark, TURNS_SCHEMA, turns), table(spark, FORKS_SCHEMA, forks)
        )
        actual = (
            trie.with_end_digests(page_size=7).select(REPORT_COLUMNS.split()).collect()
        )
    assert_same_rows(actual, reference_trie(turns, forks))


@pytest.mark.parametrize("texts", [["{}"], ["{0[0]}", "{0[1]}"]])
def test_detects_collisions_and_widens_fingerprints(spark, job_log, texts):
    """Force collisions with more distinct turns (case 1) or turn pairs (case 2) than hashes."""
    turns = [
        (conv_id, pos, "user", text.format(f"{conv_id:02o}"))
        for conv_id in range(64)
        for pos, text in enumerate(texts)
    ]
    trie = build_trie(
        table(spark, TURNS_SCHEMA, turns), scheme=FingerprintScheme(lanes=1, prime=61)
    )
    assert "share a fingerprint of 1 lanes" in job_log.text
    assert_same_rows(
        trie.with_end_digests().select(REPORT_COLUMNS.split()),
        reference_trie(turns, []),
    )


def test_path_from_terminal_node_to_root_reconstructs_conversation(spark):
    turns, forks = random_conversations(seed=7, count=60)
    turns_df = table(spark, TURNS_SCHEMA, turns)
    trie = build_trie(turns_df, table(spark, FORKS_SCHEMA, forks))
    nodes = {
        (node.conv_id, node.depth): node
        for node in trie.with_last_turns(turns_df).collect()
    }

    def get_path(conv_id: int, depth: int) -> tuple:
        node = nodes[conv_id, depth]
        return (
            (*get_path(node.parent_conv_id, depth - 1), (node.role, node.text))
            if depth
            else ()
        )

    actual = {
        end.member: get_path(end.conv_id, end.depth) for end in trie.endings.collect()
    }
    assert actual == rebuilt_conversations(turns, forks)
