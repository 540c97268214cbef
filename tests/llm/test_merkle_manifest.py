"""Tests for the Merkle manifest, checked against a tree built level by level in pure Python."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aeromargin.errors import ArgumentError
from aeromargin.llm.merkle_manifest import (
    ManifestLayout,
    Manifest,
    InnerNode,
    build_manifest,
    compute_root_from_proof,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import table

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list]]:
    """Return the Merkle root and an inclusion proof for each input node."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        for proof, pos in zip(proofs, positions):
            group, slot = groups[pos // fan_out], pos % fan_out
            proof.append((slot, group[:slot] + group[slot + 1 :]))
        nodes, positions = [digest(*group) for group in groups], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], fan_out: int = 3) -> list[tuple]:
    """Return each row with its leaf hash, source subroot, root and inclusion proof."""

    def sort_key(row: tuple) -> tuple:
        source_key = row[1] is not None, (row[1] or "").encode()
        return source_key, (row[0] is not None, row[0] or 0), hash_leaf(row)

    sources = [
        list(source_rows)
        for _, source_rows in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        reference_merkle_tree([hash_leaf(row) for row in source_rows], fan_out)
        for source_rows in sources
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        (row, hash_leaf(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def reference_report(rows: list[tuple], tamper) -> list[tuple]:
    report = []
    for row, leaf, subroot, root, proof in reference_manifest(rows):
        node_hash = hash_leaf(tamper(row))
        for slot, siblings in proof:
            node_hash = digest(*siblings[:slot], node_hash, *siblings[slot:])
        siblings = digest(
            *(sibling for _, level_siblings in proof for sibling in level_siblings)
        )
        report.append(
            (row[0], leaf, subroot, root, siblings, node_hash, node_hash == root)
        )
    return report


def make_source_rows(*sizes: int) -> list[tuple]:
    sources = [None, "", "B", "a", "￿", "😀", *(f"s{i}" for i in range(len(sizes)))]
    return [
        (
            1000 * source_idx - 7 * row_idx,
            sources[source_idx],
            "ka",
            row_idx,
            f"text\n{source_idx} {row_idx}",
        )
        for source_idx, size in enumerate(sizes)
        for row_idx in range(size)
    ]


@given(
    st.lists(st.text("0123456789abcdef"), min_size=1, max_size=5),
    st.text("abc"),
    st.data(),
)
def test_resumed_midstate_matches_full_digest_after_replacing_child(
    children, replacement, data
):
    slot = data.draw(st.integers(0, len(children) - 1))
    parent = InnerNode(list(children))
    assert parent.digest == digest(*children) == parent.fold(slot, children[slot])
    parent.children[:slot] = [None] * slot
    expected = digest(*children[:slot], replacement, *children[slot + 1 :])
    assert parent.fold(slot, replacement) == expected


@pytest.mark.parametrize(("fan_out", "tile_levels"), [(3, 1), (2, 3)])
def test_manifest_matches_reference_with_many_tiles_and_skewed_sources(
    spark, fan_out, tile_levels
):
    rows = make_source_rows(1, 2, 3, 4, 8, 9, 10, 27, 28, 82, 1)
    docs_df = table(spark, SCHEMA, rows).repartition(3)
    manifest = build_manifest(
        docs_df, layout=ManifestLayout(fan_out=fan_out, tile_levels=tile_levels)
    )
    audit_df = manifest.audit(docs_df).select(
        "*", compute_root_from_proof(F.col("leaf"), F.col("proof"))
    )
    rows_by_leaf = {row.leaf: row for row in audit_df.collect()}
    assert len(rows_by_leaf) == len(rows)
    for row, leaf, subroot, root, proof in reference_manifest(rows, fan_out):
        assert rows_by_leaf[leaf] == (
            *row[:2],
            leaf,
            subroot,
            root,
            proof,
            "intact",
            root,
            True,
            root,
        )
        assert manifest.root == root


def test_stored_manifest_detects_altered_missing_and_added_rows(spark, tmp_path):
    row1, row2, row3 = ((doc_id, "a", "ka", 1, "text") for doc_id in (1, 2, 3))
    build_manifest(
        table(spark, SCHEMA, [row1, row1, row2, row3]), str(tmp_path / "manifest")
    )
    manifest = Manifest(spark, str(tmp_path / "manifest"))
    altered = (2, "b", "ka", 1, "text")
    added = (4, "a", "ka", 1, "text")
    received_df = table(spark, SCHEMA, [row1, altered, added, added])
    assert_same_rows(
        manifest.audit(received_df).selectExpr(
            "key", "status", "verified", "isnull(folded_root)"
        ),
        [
            (1, "intact", True, False),
            (1, "missing", False, True),
            (2, "altered", False, False),
            (3, "missing", False, True),
        ],
    )
    expected_unrecorded = [(2, hash_leaf(altered), 1), (4, hash_leaf(added), 2)]
    assert_same_rows(manifest.unrecorded(received_df), expected_unrecorded)
    with pytest.raises(ArgumentError, match="not empty"):
        build_manifest(received_df, str(tmp_path / "manifest"))
    with pytest.raises(ArgumentError, match="no finished manifest"):
        Manifest(spark, str(tmp_path))


@pytest.mark.parametrize(
    "layout", [{"fan_out": 1}, {"tile_levels": 0}, {"fields": ["text"]}]
)
def test_rejects_invalid_layout(layout):
    with pytest.raises(ArgumentError):
        ManifestLayout(**layout)


def test_diffs_releases_using_only_their_manifests(spark):
    unchanged = make_source_rows(4, 1, 10)
    duplicate = (7, "B", None, 0, "")
    before = [
        duplicate,
        duplicate,
        (1, "B", "ka", 3, "old"),
        (2, "gone", "ka", 0, None),
    ]
    after = [
        duplicate,
        (1, "B", "ka", 3, "new"),
        (2, None, "ka", 0, None),
        (None, "new", "ka", 0, ""),
    ]
    old, new = (
        build_manifest(table(spark, SCHEMA, unchanged + rows))
        for rows in (before, after)
    )
    changes = [(1, 1, 1, "altered"), (2, 1, 1, "altered"), (7, 0, 1, "removed")]
    assert_same_rows(new.changes_since(old), [*changes, (None, 1, 0, "added")])
    assert new.changes_since(new).isEmpty()
    old.layout = ManifestLayout(fields=("doc_id", "source"))
    with pytest.raises(ArgumentError, match="different fields"):
        new.changes_since(old)
