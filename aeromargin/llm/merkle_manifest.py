"""Merkle manifests: one digest for a whole dataset, and a short inclusion proof for each row.

Each row is a leaf. The leaves of one source, sorted by ID, form a tree whose root is a *subroot*.
The subroots, sorted by source, form the tree that yields the dataset's *root*. Each group of
``fan_out`` consecutive nodes (the last may be smaller) has the SHA-256 of their concatenated hex
digests as its parent, and this repeats until one node remains.

A parent caches the hash state before each of its children. To recompute its digest with one child
replaced, it resumes from that state and hashes only the replacement and its right siblings.

Each tree is partitioned into *tiles*, subtrees a few levels high, whose roots are tiled
recursively. A task holds one tile and the path above it, so a dominant source does not cause skew.
Full proofs are assembled only at output time.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromargin.errors import ArgumentError
from aeromargin.functions import named_expressions
from aeromargin.llm.common.batches import with_computed_columns
from aeromargin.llm.common.storage import (
    Store,
    create_output_folder,
    store,
    working_tables,
)
from aeromargin.operators.joins import join_summary
from aeromargin.operators.ordering import sliced_totals
from aeromargin.sources.folders import Folder

# One step per level, from leaf to root: the node's index within its parent, and its siblings.
PROOF_SCHEMA = "array<struct<slot: int, siblings: array<string>>>"

_METADATA_FILE = "manifest.json"
_TILE_KEYS = ["tree", "tile"]
_NODES_PER_BATCH = 2048


@dataclass(frozen=True)
class ManifestLayout:
    """The columns to hash and the shape of the Merkle tree.

    Attributes:
        fields: the columns hashed into each leaf, in order. Must include ``key`` and ``group``.
        tile_levels: the number of levels that a task builds at a time. Does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "source"
    fan_out: int = 3
    tile_levels: int = 6

    def __post_init__(self):
        if self.fan_out < 2 or self.tile_levels < 1:
            raise ArgumentError(
                "A tree needs a fan-out of 2 or more, and a tile at least a level."
            )
        if not {self.key, self.group} <= set(self.fields):
            raise ArgumentError(f"The fields must include {self.key} and {self.group}.")

    @property
    def tile_width(self) -> int:
        """The number of nodes in the bottom level of a full tile."""
        return self.fan_out**self.tile_levels

    def leaf(self) -> Column:
        """Return an expression for a row's SHA-256 leaf digest."""
        return F.sha2(F.concat(*map(_length_prefixed, self.fields)), 256)


class InnerNode:
    """An inner node that caches the intermediate hash state before each child."""

    def __init__(self, children: list[str]):
        self.children = children
        self.midstates = []
        state = hashlib.sha256()
        for child in children:
            self.midstates.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, slot: int, replacement: str) -> str:
        """Return the digest with ``replacement`` at ``slot``, without rehashing left siblings."""
        state = self.midstates[slot].copy()
        state.update("".join([replacement, *self.children[slot + 1 :]]).encode())
        return state.hexdigest()


# A node's ancestors from the bottom up, each paired with the index of its child on the path.
Path = list[tuple[InnerNode, int]]


class Manifest:
    """A manifest written to ``folder`` by :func:`build_manifest`.

    Attributes:
        root: the digest of the whole dataset; ``None`` if it had no rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Folder(spark, folder)
        if not self.folder.has(_METADATA_FILE):
            raise ArgumentError(f"{folder} holds no finished manifest.")
        metadata = json.loads(self.folder.note(_METADATA_FILE))
        self.root = metadata["root"]
        self.layout = ManifestLayout(**metadata["layout"])

    def audit(self, df: DataFrame) -> DataFrame:
        """Verify ``df`` against the manifest and return one row per recorded leaf.

        ``key``, ``group``, ``leaf``, ``subroot``, ``root`` and ``proof`` come from the manifest.
        ``status`` is ``intact`` if ``df`` contains the row, matching duplicates one to one.
        Otherwise it is ``altered`` if an unrecorded row has the same key (the one with the smallest
        digest is used), or ``missing`` if none does. ``folded_root`` is the root recomputed from
        the matched row and the recorded siblings, or null for a missing row. ``verified`` is true
        if it equals the recorded root.
        """
        mismatches = store(self._differences(df))
        replacements = (
            mismatches.filter("found > recorded")
            .groupBy("name")
            .agg(F.expr("min(leaf) AS new"))
        )
        missing = join_summary(
            mismatches.filter("found < recorded"), replacements, ["name"], "left"
        )
        missing = missing.selectExpr("leaf", "first_place + found AS first_lost", "new")
        leaves = join_summary(self._table("leaves"), missing, ["leaf"], "left")
        leaves = leaves.withColumn(
            "shown", F.expr("if(place >= first_lost, new, leaf)")
        )
        tiles = _tiles(leaves, self.layout, "key", "group", "leaf", "shown")
        audit_cols = named_expressions(
            status="if(shown = leaf, 'intact', nvl2(shown, 'altered', 'missing'))",
            folded_root="folded_root",
            verified="folded_root <=> root",
        )
        proofs = _compute_proofs_and_roots(
            tiles.join(self._table("tiles"), _TILE_KEYS), self.layout
        )
        return proofs.select(
            "key", "group", "leaf", "subroot", "root", "proof", *audit_cols
        )

    def unrecorded(self, df: DataFrame) -> DataFrame:
        """Return the ``key``, ``leaf`` and number of ``copies`` of rows not in the manifest."""
        added = self._differences(df).filter("found > recorded")
        return added.selectExpr("key", "leaf", "found - recorded AS copies")

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Diff this release against a previous one, using only their manifests.

        Returns each ``key`` whose rows differ, its ``gained`` and ``lost`` row counts, and its
        ``change``: ``added``, ``removed``, or ``altered`` if both. Sources with an unchanged
        subroot are filtered out before their leaves are aggregated.
        """
        field_specs = {
            (manifest.layout.key, *manifest.layout.fields)
            for manifest in (self, previous)
        }
        if len(field_specs) > 1:
            raise ArgumentError("The two manifests cover different fields.")

        def get_changed_tree_leaves(
            manifest: Manifest, other: Manifest, sign: int
        ) -> DataFrame:
            changed_trees = manifest._subroots().join(
                other._subroots(), ["tree", "subroot"], "left_anti"
            )
            leaves = join_summary(
                manifest._table("leaves"), changed_trees, ["tree"], "left_semi"
            )
            return leaves.select("key", "leaf", F.lit(sign).alias("sign"))

        combined = get_changed_tree_leaves(self, previous, 1).union(
            get_changed_tree_leaves(previous, self, -1)
        )
        deltas = (
            combined.groupBy("key", "leaf")
            .agg(F.sum("sign").alias("net"))
            .filter("net != 0")
        )
        agg_exprs = named_expressions(
            gained="sum(greatest(net, 0))", lost="sum(greatest(-net, 0))"
        )
        change_type = F.expr(
            "if(lost = 0, 'added', if(gained = 0, 'removed', 'altered'))"
        )
        return deltas.groupBy("key").agg(*agg_exprs).withColumn("change", change_type)

    def _subroots(self) -> DataFrame:
        return self._table("tiles").filter("tile = 0").select("tree", "subroot")

    def _differences(self, df: DataFrame) -> DataFrame:
        """Return the digests whose count in ``df`` (``found``) differs from ``recorded``."""
        combined = self._table("leaves").unionByName(
            _build_leaves(df, self.layout), True
        )
        agg_exprs = named_expressions(
            recorded="count(place)",
            found="count_if(place IS NULL)",
            first_place="min(place)",
        )
        mismatches = (
            combined.groupBy("key", "leaf").agg(*agg_exprs).filter("found != recorded")
        )
        return mismatches.withColumn("name", _length_prefixed("key"))

    def _table(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / name).path)


def build_manifest(
    df: DataFrame, folder: str | None = None, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Build the Merkle manifest of ``df`` and write it to a new ``folder``.

    Null and empty fields hash differently. Null IDs and sources sort first, strings sort in byte
    order, and ties on ID are broken by digest. Each duplicate row gets its own leaf. Columns not in
    ``layout.fields`` are ignored, and an empty DataFrame produces a manifest with no root.
    """
    spark = df.sparkSession
    output_dir = create_output_folder(spark, folder)
    with working_tables(spark) as store_temp:
        digests = store_temp(_build_leaves(df, layout))
        leaves = store(
            _add_node_positions(digests, ["key", "leaf"]), (output_dir / "leaves").path
        )
        tile_paths = _build_paths(
            _compute_tile_roots(leaves, layout), layout, store_temp
        )
        tree_roots = tile_paths.filter("place = 0").selectExpr(
            "tree AS name", "'' AS tree", "top AS digest"
        )
        subroots = store_temp(_add_node_positions(tree_roots, ["name"]))
        subroot_paths = _build_paths(subroots, layout, store_temp).join(
            subroots, "place"
        )
        subroot_paths = subroot_paths.selectExpr(
            "name AS tree", "path AS crown", "top AS root"
        )
        tiles = join_summary(tile_paths, subroot_paths, ["tree"]).selectExpr(
            "tree",
            "place AS tile",
            "concat(path, crown) AS above",
            "top AS subroot",
            "root",
        )
        first_tile = store(tiles, (output_dir / "tiles").path).first()
    output_dir.mark(
        _METADATA_FILE,
        json.dumps({"root": first_tile and first_tile.root, "layout": asdict(layout)}),
    )
    return Manifest(spark, output_dir.path)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf digest and its inclusion proof, without needing the manifest."""

    def hash_parent(digest: Column, step: Column) -> Column:
        children = F.array_insert(step["siblings"], step["slot"] + 1, digest)
        return F.sha2(F.array_join(children, ""), 256)

    return F.aggregate(proof, leaf, hash_parent)


def _length_prefixed(name: str) -> Column:
    """Prefix a value with its byte length so concatenation is unambiguous. Null becomes a dash."""
    value = F.col(name).cast("string")
    return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))


def _build_leaves(df: DataFrame, layout: ManifestLayout) -> DataFrame:
    """Hash rows into leaves. ``tree`` encodes the group as a non-null, order-preserving string."""
    group = F.col(layout.group)
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    return df.select(
        *named_expressions(
            key=F.col(layout.key), group=group, tree=tree, leaf=layout.leaf()
        )
    )


def _add_node_positions(nodes: DataFrame, order_by: list[str]) -> DataFrame:
    """Add each node's zero-based index (``place``) in its tree level, and the level's ``width``."""
    with_counts = sliced_totals(nodes, ["tree"], order_by, {"nodes": "1"})
    return with_counts.select(
        *nodes.columns,
        *named_expressions(place="running_nodes - 1", width="total_nodes"),
    )


def _tiles(nodes: DataFrame, layout: ManifestLayout, *node_cols: str) -> DataFrame:
    """Group nodes into one row per tile, with its bottom-level ``nodes`` sorted by position."""
    tile = F.expr(f"place DIV {layout.tile_width} AS tile")
    sorted_nodes = F.sort_array(F.collect_list(F.struct("place", *node_cols))).alias(
        "nodes"
    )
    return nodes.groupBy("tree", tile).agg(F.max("width").alias("width"), sorted_nodes)


def _parent_level(tiles: DataFrame, layout: ManifestLayout) -> DataFrame:
    width = f"(width - 1) DIV {layout.tile_width} + 1"
    return tiles.select(
        "tree", *named_expressions(place="tile", width=width, digest="top")
    )


def _compute_tile_roots(leaves: DataFrame, layout: ManifestLayout) -> DataFrame:
    def compute_batch(digests: pa.Array, widths: pa.Array) -> dict:
        tiles = zip(digests.to_pylist(), widths.to_pylist())
        return {"top": [_build_tile_levels(*tile, layout)[1] for tile in tiles]}

    tiles = _tiles(leaves, layout, "leaf")
    inputs = [F.col("nodes.leaf"), F.col("width")]
    return _parent_level(
        with_computed_columns(
            tiles, inputs, "top string", compute_batch, _NODES_PER_BATCH
        ),
        layout,
    )


def _build_paths(
    nodes: DataFrame, layout: ManifestLayout, store_temp: Store
) -> DataFrame:
    """Compute each indexed node's proof (``path``) up to the root (``top``) of its tree."""

    def compute_batch(digests: pa.Array, widths: pa.Array) -> dict:
        paths, tile_roots = [], []
        for tile_digests, width in zip(digests.to_pylist(), widths.to_pylist()):
            levels, tile_root = _build_tile_levels(tile_digests, width, layout)
            paths.append(
                [
                    _path_to_proof(_path_to_root(levels, i, layout))
                    for i in range(len(tile_digests))
                ]
            )
            tile_roots.append(tile_root)
        return {"path": paths, "top": tile_roots}

    tiles = _tiles(nodes, layout, "digest")
    inputs = [F.col("nodes.digest"), F.col("width")]
    schema = f"path array<{PROOF_SCHEMA}>, top string"
    tiles = store_temp(
        with_computed_columns(tiles, inputs, schema, compute_batch, _NODES_PER_BATCH)
    )
    explode_expr = "inline(arrays_zip(nodes.place, path)) AS (place, path)"
    paths = tiles.selectExpr(*_TILE_KEYS, "top", explode_expr)
    if tiles.filter("tile > 0").isEmpty():
        return paths.drop("tile")
    parent_paths = _build_paths(_parent_level(tiles, layout), layout, store_temp)
    parent_paths = parent_paths.selectExpr(
        "tree", "place AS tile", "path AS rest", "top"
    )
    joined = paths.drop("top").join(parent_paths, _TILE_KEYS)
    return store_temp(
        joined.selectExpr("tree", "place", "concat(path, rest) AS path", "top")
    )


def _compute_proofs_and_roots(tiles: DataFrame, layout: ManifestLayout) -> DataFrame:
    """Return one row per leaf, with its ``proof`` and the root recomputed from ``shown``."""

    def compute_batch(*columns: pa.Array) -> dict:
        proofs, roots = [], []
        for leaves, observed, width, tile_proof in zip(
            *(column.to_pylist() for column in columns)
        ):
            levels, tile_root = _build_tile_levels(leaves, width, layout)
            shared_path = _proof_to_path(tile_root, tile_proof)
            shared_steps = _path_to_proof(shared_path)
            paths = [_path_to_root(levels, i, layout) for i in range(len(leaves))]
            proofs.append([_path_to_proof(path) + shared_steps for path in paths])
            roots.append(
                [
                    leaf and _hash_along_path(leaf, path + shared_path)
                    for leaf, path in zip(observed, paths)
                ]
            )
        return {"proof": proofs, "folded_root": roots}

    inputs = [F.col(name) for name in ("nodes.leaf", "nodes.shown", "width", "above")]
    schema = f"proof array<{PROOF_SCHEMA}>, folded_root array<string>"
    with_proofs = with_computed_columns(
        tiles, inputs, schema, compute_batch, _NODES_PER_BATCH
    )
    leaves = with_proofs.selectExpr(
        "subroot", "root", "inline(arrays_zip(nodes, proof, folded_root))"
    )
    return leaves.select("*", "nodes.*")


def _build_tile_levels(
    digests: list[str], width: int, layout: ManifestLayout
) -> tuple[list[list[InnerNode]], str]:
    """Build a tile's inner levels from the bottom up and return them with its root digest.

    When a level spans several tiles, the last must reach the same height, even with a single node.
    """
    levels, fan_out = [], layout.fan_out
    while (
        len(digests) > 1
        or width > layout.tile_width
        and len(levels) < layout.tile_levels
    ):
        levels.append(
            [
                InnerNode(digests[i : i + fan_out])
                for i in range(0, len(digests), fan_out)
            ]
        )
        digests = [parent.digest for parent in levels[-1]]
    return levels, digests[0]


def _path_to_root(
    levels: list[list[InnerNode]], index: int, layout: ManifestLayout
) -> Path:
    path = []
    for parents in levels:
        index, slot = divmod(index, layout.fan_out)
        path.append((parents[index], slot))
    return path


def _proof_to_path(digest: str, proof: list[dict]) -> Path:
    """Rebuild the ancestors from a stored proof, so all leaves below can reuse their midstates."""
    path = []
    for step in proof:
        slot, siblings = step["slot"], step["siblings"]
        parent = InnerNode([*siblings[:slot], digest, *siblings[slot:]])
        path.append((parent, slot))
        digest = parent.digest
    return path


def _path_to_proof(path: Path) -> list[tuple[int, list[str]]]:
    return [
        (slot, parent.children[:slot] + parent.children[slot + 1 :])
        for parent, slot in path
    ]


def _hash_along_path(digest: str, path: Path) -> str:
    for parent, slot in path:
        digest = parent.fold(slot, digest)
    return digest
