"""Group exact and near-duplicate documents.

Identical texts are deduplicated into one node. Nodes whose ProbMinHash signatures match on an LSH
band share a bucket, and two nodes in a bucket are linked if their exact probability Jaccard
similarity meets the threshold. A group is a connected component of those links. Buckets of any size
are resolved in four steps, none of which materializes all of their pairs:

1. Compare each member with the bucket's centre. This merges clusters of near duplicates and
   resolves every bucket of size two.
2. Prune nodes with too much weight in shingles unique to their group, as they cannot gain a link.
   This empties buckets whose members only share a common passage.
3. Filter the remaining cross-group pairs in tiles of bounded size, using one bit per register of a
   longer signature. Texts are shuffled only for the pairs that pass, and are requested by block
   when many do.
4. Rebucket the members of buckets too large to tile, such as pages generated from one template.
   This uses wider bands, with enough extra bands to maintain the miss rate.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromargin.errors import ArgumentError
from aeromargin.llm.common.arrays import mix64, utf8_bytes
from aeromargin.llm.common.batches import (
    SLICE_BYTES,
    bounded_slices,
    sanitize_text,
    with_computed_columns,
)
from aeromargin.llm.common.components import connected_components, relabel
from aeromargin.llm.common.prob_minhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
)
from aeromargin.llm.common.storage import (
    Store,
    broadcast_if_small,
    store,
    working_tables,
)

_ROUNDING_TOLERANCE = 1e-9
_STD_DEVIATIONS = 4.5
_FINE_REGISTERS = 1024
_ROWS_PER_BATCH = 256

# A tile that needs more than this many texts from one block requests the whole block instead.
_MAX_NODE_REQUESTS = 16

# Each widening needs three to four times as many bands, so it only pays off for buckets that are
# larger by a similar factor.
_BUCKET_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Each banding pass misses a pair exactly at the threshold with probability at most ``miss_rate``.
    One side of a tile holds about ``tile_nodes`` signatures, or ``tile_bytes`` of text. A bucket is
    rebanded if more than ``crowd`` of its members are outside its largest group.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    registers: int = 128
    miss_rate: float = 1e-4
    tile_bytes: int = 1 << 20
    tile_nodes: int = 2048
    crowd: int = 8192

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.registers) < 1:
            raise ArgumentError(
                "Give a threshold in (0, 1], and at least one word and register."
            )
        if min(self.miss_rate, self.tile_bytes, self.tile_nodes, self.crowd) <= 0:
            raise ArgumentError(
                "The miss rate, the tile sizes and the crowd must be positive."
            )

    @property
    def band_width(self) -> int:
        """Maximum number of registers per band that satisfies the miss rate."""
        widths = range(1, self.registers + 1)
        miss_rates = {
            n: (1 - self.threshold**n) ** (self.registers // n) for n in widths
        }
        return max((n for n in widths if miss_rates[n] <= self.miss_rate), default=1)

    @property
    def least_agreement(self) -> float:
        """Minimum matching registers: 4.5 standard deviations below the mean at the threshold."""
        expected = self.registers * self.threshold
        return expected - _STD_DEVIATIONS * math.sqrt(expected * (1 - self.threshold))

    @property
    def most_distance(self) -> float:
        """Maximum Hamming distance: 4.5 standard deviations above the mean at the threshold.

        On average, half of the mismatched registers also differ in their one-bit hash.
        """
        mismatch_prob = (1 - self.threshold) / 2
        expected = _FINE_REGISTERS * mismatch_prob
        return expected + _STD_DEVIATIONS * math.sqrt(expected * (1 - mismatch_prob))

    @property
    def most_odds(self) -> float:
        """Maximum sum of a linked pair's odds (ratios of unshared to shared shingle weight).

        For texts with odds a and b, the similarity is at most 1 / (1 + a + b).
        """
        return 1 / self.threshold - 1 + 10 * _ROUNDING_TOLERANCE

    def wider_bands(self, level: int) -> np.ndarray:
        """Return the fine register indices for widening ``level``, one row per band.

        Registers are sampled with replacement, so bands are independent given a pair's number of
        matching registers. The miss rate is a sum over that number's binomial distribution.
        """
        width = self.band_width * (level + 1)
        probs = [1 - self.threshold, self.threshold]
        likelihood = np.polynomial.polynomial.polypow(probs, _FINE_REGISTERS)
        miss_rates = 1 - np.linspace(0, 1, _FINE_REGISTERS + 1) ** width

        def meets_miss_rate(bands: int) -> bool:
            return likelihood @ miss_rates**bands <= self.miss_rate

        bands = bisect_left(range(1 << 30), True, lo=1, key=meets_miss_rate)
        return np.random.default_rng(level).integers(
            _FINE_REGISTERS, size=(bands, width)
        )


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Add ``class_id`` (the group's minimum ``doc_id``) and ``class_size`` (its row count).

    Texts with no words, including nulls, form one group. Rows are grouped by text only, so null or
    duplicate ids are allowed, but ``class_id`` is only guaranteed to be distinct if ids are unique.
    """
    groups = _find_duplicate_groups(documents, similarity, text)
    rows = documents.drop("class_id", "class_size")
    return rows.join(groups, _digest(rows[text]) == groups["digest"], "left").select(
        rows["*"],
        F.coalesce(groups["class_id"], rows["doc_id"]).alias("class_id"),
        F.coalesce(groups["class_size"], F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group: the one with the smallest ``doc_id``, nulls last.

    Ties are broken by text digest. Among rows with the same id and text, an arbitrary one is kept.
    """
    groups = _find_duplicate_groups(documents, similarity, text)
    is_representative = groups["leads"] & documents["doc_id"].eqNullSafe(
        groups["class_id"]
    )
    representatives = (
        documents.join(groups, _digest(documents[text]) == groups["digest"], "left")
        .filter(groups["digest"].isNull() | is_representative)
        .select(documents["*"])
    )
    # Duplicate texts can only remain if ids are duplicated, so most corpora skip the final shuffle.
    if documents.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return representatives
    packed = representatives.select(
        _digest(text).alias("digest"), F.struct("*").alias("document")
    )
    return packed.dropDuplicates(["digest"]).select("document.*")


def _digest(text: str | Column) -> Column:
    return F.unhex(F.sha2(sanitize_text(text), 256)).substr(1, 16)


def _find_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig, text: str
) -> DataFrame:
    """Map each ``digest`` in a multi-row group to its class; ``leads`` flags the representative."""
    rows = documents.select(
        "doc_id", _digest(text).alias("digest"), sanitize_text(text).alias("text")
    )
    with working_tables(documents.sparkSession) as keep:
        nodes = keep(_build_nodes(rows, similarity))
        members = keep(_bucket_members(nodes, keep))
        texts = keep(_join_texts(rows, nodes.join(members, "node", "left_semi"), keep))

        members = keep(_with_centres(members, keep))
        components = connected_components(
            _links_to_centres(members, texts, similarity), keep
        )
        non_centres = members.filter("node != centre").selectExpr(
            "band", "node", "node AS label"
        )
        unresolved = _find_unresolved_members(
            keep(relabel(non_centres, "label", components)), texts, similarity, keep
        )

        labelled = nodes.selectExpr("digest", "doc_id", "copies", "node AS label")
        for label_mapping in (
            components,
            *_iter_label_merges(keep(unresolved), texts, similarity, keep),
        ):
            labelled = relabel(labelled, "label", label_mapping)
        return broadcast_if_small(store(_assign_classes(keep(labelled), keep)))


def _salted_signatures(
    texts: pa.Array, similarity: SimilarityConfig, registers: int
) -> np.ndarray:
    """Compute signatures, salted so that a shingle hashes independently in each register."""
    signatures = compute_signatures(
        Shingles.of(texts, similarity.shingle_words), registers
    )
    return mix64(signatures + mix64(np.arange(registers)))


def _build_nodes(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one node per distinct text, with an id, ``bands`` and a byte-per-register ``sketch``."""
    registers = similarity.registers
    width = similarity.band_width

    def compute_sketches(texts: pa.Array) -> dict:
        salted = _salted_signatures(texts, similarity, registers)
        banded = salted[:, : registers - registers % width].reshape(
            len(texts), -1, width
        )
        bands = banded.sum(axis=2).view(np.int64)
        return {"bands": list(bands), "sketch": list(salted.astype(np.int8))}

    schema = "bands array<long>, sketch array<tinyint>"
    sketched = with_computed_columns(rows, [F.col("text")], schema, compute_sketches)
    distinct = sketched.groupBy("digest", "bands", "sketch").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    return distinct.withColumn("node", F.monotonically_increasing_id())


def _bucket_members(nodes: DataFrame, keep: Store) -> DataFrame:
    """Return ``band``, ``node`` and bucket ``size`` for buckets with more than one node."""
    members = nodes.select(F.explode("bands").alias("band"), "node")
    bucket_sizes = (
        members.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return members.join(keep(bucket_sizes), "band")


def _join_texts(rows: DataFrame, nodes: DataFrame, keep: Store) -> DataFrame:
    """Join ``nodes`` to their texts. Other texts are shuffled only if ``nodes`` is too large to broadcast."""
    nodes = keep(nodes)
    node_keys = broadcast_if_small(
        nodes.selectExpr("node", "digest AS wanted", "doc_id AS first_id")
    )
    matched = rows.join(node_keys, F.expr("digest = wanted AND doc_id <=> first_id"))
    texts = matched.select("node", "text").dropDuplicates(["node"])
    with_sizes = texts.withColumn("n_bytes", F.octet_length("text"))
    return with_sizes.join(nodes.select("node", "sketch"), "node")


def _with_centres(members: DataFrame, keep: Store) -> DataFrame:
    """Add each bucket's ``centre``: the member that shares the most bands with other nodes."""
    centrality = members.groupBy("node").agg(F.sum("size").alias("reach"))
    centre = F.max_by("node", F.struct("reach", "node")).alias("centre")
    centres = keep(members.join(centrality, "node").groupBy("band").agg(centre))
    return members.join(centres, "band").select("band", "node", "centre")


def _links_to_centres(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links between members and their centres, joining texts only if the sketches are similar."""

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(
                texts.selectExpr(f"node AS {side}", f"{column} AS of_{side}"), side
            )
        return pairs

    def compute_similarity(*text_arrays: pa.Array) -> dict:
        left, right = (
            Shingles.of(array, similarity.shingle_words) for array in text_arrays
        )
        indices = range(len(text_arrays[0]))
        return {"similarity": [probability_jaccard(left[i], right[i]) for i in indices]}

    pairs = (
        members.filter("node != centre")
        .selectExpr("node AS a", "centre AS b")
        .distinct()
    )
    agreement = F.expr(
        "size(array_remove(zip_with(of_a, of_b, (x, y) -> x = y), false))"
    )
    candidates = join_both_sides(pairs, "sketch").filter(
        agreement >= similarity.least_agreement
    )
    text_cols = [F.col("of_a"), F.col("of_b")]
    with_texts = join_both_sides(candidates.select("a", "b"), "text")
    scored = with_computed_columns(
        with_texts, text_cols, "similarity double", compute_similarity
    )
    return scored.filter(
        F.col("similarity") >= similarity.threshold - _ROUNDING_TOLERANCE
    )


def _find_unresolved_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, keep: Store
) -> DataFrame:
    """Return members of multi-group buckets that may still gain a link.

    Adds ``odds``, the ratio of a node's unshared to shared shingle weight.
    """

    def filter_multi_group_keys(rows: DataFrame, key: str) -> DataFrame:
        key_flags = rows.groupBy(key).agg(
            (F.min("label") < F.max("label")).alias("mixed")
        )
        return rows.join(keep(key_flags.filter("mixed").select(key)), key)

    def extract_shingles(batch: pa.Array) -> dict:
        batch_shingles = Shingles.of(batch, similarity.shingle_words)
        columns = {
            "shingle": batch_shingles.hashes.view(np.int64),
            "weight": batch_shingles.weights,
        }
        return {
            name: pa.ListArray.from_arrays(batch_shingles.offsets, x)
            for name, x in columns.items()
        }

    members = keep(filter_multi_group_keys(members, "band"))
    with_texts = texts.select("node", "text").join(
        members.select("node", "label").distinct(), "node"
    )
    schema = "shingle array<long>, weight array<double>"
    with_shingles = with_computed_columns(
        with_texts, [F.col("text")], schema, extract_shingles
    )
    shingles = with_shingles.select(
        "node", "label", F.inline(F.arrays_zip("shingle", "weight"))
    )
    shared = filter_multi_group_keys(shingles, "shingle")
    odds = shared.groupBy("node").agg((1 / F.sum("weight") - 1).alias("odds"))
    return members.join(odds.filter(F.col("odds") <= similarity.most_odds), "node")


def _iter_label_merges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, keep: Store
) -> Iterator[DataFrame]:
    """Yield label mappings that, applied in order, merge all linked groups in ``members``."""
    nodes = keep(
        _add_fine_sketches(_assign_blocks(members, texts, similarity, keep), similarity)
    )
    members = members.select("band", "node", "label")
    for level in count():
        buckets = keep(_mixed_buckets(members))
        is_oversized = (
            F.col("outsiders") > similarity.crowd * _BUCKET_GROWTH_FACTOR**level
        )
        tileable = members.join(buckets.filter(~is_oversized), "band")
        with_sketches = tileable.join(
            nodes.select("node", "odds", "bits", "block"), "node"
        )
        links = _links_in_tiles(
            _tiles(with_sketches, similarity.tile_nodes), nodes, texts, similarity
        )
        label_mapping = connected_components(links, keep)
        yield label_mapping

        if buckets.filter(is_oversized).isEmpty():
            return
        remaining = members.join(buckets.filter(is_oversized), "band", "left_semi")
        nodes = keep(
            relabel(nodes.join(remaining, "node", "left_semi"), "label", label_mapping)
        )
        members = keep(_reassign_bands(nodes, similarity.wider_bands(level + 1)))


def _assign_blocks(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, keep: Store
) -> DataFrame:
    """Return one row per node with its text and ``block``.

    A block holds nodes with the same ``home`` and is sized to one side of a tile. Texts are compared
    block by block, so each pair is compared once regardless of how many bands it shares. A node's
    ``home`` is the largest group in its largest bucket. That group's own members get separate
    blocks, which are never compared with each other, only with the few blocks of its neighbours.
    """
    buckets = keep(_mixed_buckets(members))
    primary_group = F.max_by("largest", F.struct("size", "band")).alias("home")
    assignments = keep(
        members.join(buckets, "band")
        .groupBy("node", "label", "odds")
        .agg(primary_group)
    )
    nodes = assignments.join(texts, "node").withColumn(
        "home", F.expr("xxhash64(home, home = label)")
    )
    # A node's size estimate covers its text and its share of the tile's candidate pair list.
    n_blocks = F.ceil(F.sum(F.col("n_bytes") + 4096) / similarity.tile_bytes).alias(
        "blocks"
    )
    return nodes.join(keep(nodes.groupBy("home").agg(n_blocks)), "home").selectExpr(
        "node",
        "label",
        "odds",
        "text",
        "xxhash64(home, pmod(xxhash64(node), blocks)) AS block",
    )


def _add_fine_sketches(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace the text with a longer signature: ``fine`` (a byte per register) and its low ``bits``."""

    def compute_fine_sketches(texts: pa.Array) -> dict:
        chunks = (
            texts[start : start + _ROWS_PER_BATCH]
            for start in range(0, len(texts), _ROWS_PER_BATCH)
        )
        salted = (
            _salted_signatures(chunk, similarity, _FINE_REGISTERS) for chunk in chunks
        )
        fine = np.concatenate([registers.astype(np.uint8) for registers in salted])
        columns = {"fine": fine, "bits": np.packbits(fine & 1, axis=1)}
        return {name: [row.tobytes() for row in rows] for name, rows in columns.items()}

    partitioned = nodes.repartition("block")
    return with_computed_columns(
        partitioned, [F.col("text")], "fine binary, bits binary", compute_fine_sketches
    ).drop("text")


def _reassign_bands(nodes: DataFrame, bands: np.ndarray) -> DataFrame:
    """Return ``band``, ``node`` and ``label`` for each node and row of register indices in ``bands``."""

    def compute_band_keys(sketches: pa.Array) -> dict:
        fine = utf8_bytes(sketches)[0].reshape(len(sketches), -1)
        keys = mix64(np.arange(len(bands)))
        for registers in bands.T:
            keys = mix64(keys + fine[:, registers])
        return {"bands": list(keys.view(np.int64))}

    slice_size = max(SLICE_BYTES * _FINE_REGISTERS // (8 * len(bands)), 1)
    banded = with_computed_columns(
        nodes, [F.col("fine")], "bands array<long>", compute_band_keys, slice_size
    )
    return banded.select(F.explode("bands").alias("band"), "node", "label")


def _mixed_buckets(members: DataFrame) -> DataFrame:
    """Return each multi-group bucket's ``size``, ``largest`` group and count of other members (``outsiders``)."""
    groups = members.groupBy("band", "label").count()
    buckets = groups.groupBy("band").agg(
        F.max_by("label", F.struct("count", "label")).alias("largest"),
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return buckets.filter("outsiders > 0")


def _tiles(members: DataFrame, side: int) -> DataFrame:
    """Partition each bucket's comparisons into a grid of tiles.

    Members outside the largest group form the query side (``asks``); all members form the target side.
    """
    grid = {
        "rows": F.ceil(F.col("outsiders") / side),
        "columns": F.ceil(F.col("size") / side),
    }
    query_tiles = """transform(
        if(in_largest, array(), sequence(0, columns - 1)),
        x -> struct(xxhash64(band, pmod(xxhash64(node), rows), x) AS tile, true AS asks))"""
    target_tiles = """transform(
        sequence(0, rows - 1),
        y -> struct(xxhash64(band, y, pmod(xxhash64(node), columns)) AS tile, false AS asks))"""
    with_grid = members.withColumns({**grid, "in_largest": F.expr("label = largest")})
    passthrough_cols = ["node", "label", "odds", "bits", "block", "in_largest"]
    return with_grid.selectExpr(
        *passthrough_cols, f"inline(concat({query_tiles}, {target_tiles}))"
    )


def _links_in_tiles(
    tiles: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough links between labels to connect all groups that match within any of the ``tiles``.

    Each candidate pair requests its nodes in a second tile, keyed by their two blocks. A request's
    ``callee`` is a single node or a whole block, so no band has to enumerate a large group.
    """

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            node = rows["node"].to_numpy()
            block = rows["block"].to_numpy()
            block_idx = np.unique(block, return_inverse=True)[1]
            for a, b, _ in _iter_candidate_pairs(rows, similarity):
                in_order = np.where(
                    block[a] == block[b], node[a] < node[b], block[a] < block[b]
                )
                a, b = np.where(in_order, [a, b], [b, a])
                tile = mix64(block[a].view(np.uint64)).view(np.int64) + block[b]
                for current, other, asks in ((a, b, True), (b, a, False)):
                    unique_idx = np.unique(
                        current * len(rows) + block_idx[other], return_index=True
                    )[1]
                    yield _build_tile_requests(
                        tile[unique_idx],
                        node[current[unique_idx]],
                        block[current[unique_idx]],
                        asks,
                    )

    def find_links(tile: pa.Table) -> pa.Table:
        ordered = tile.sort_by(
            [(name, "ascending") for name in ("block", "node", "asks")]
        )
        return _spanning_links(ordered, similarity)

    ordered = tiles.repartition("tile").sortWithinPartitions(
        "tile", "in_largest", "node", "asks"
    )
    requests = ordered.mapInArrow(
        generate_requests, "tile long, callee long, asks boolean"
    ).distinct()
    node_lookup = nodes.selectExpr("explode(array(node, block)) AS callee", "node")
    requested_nodes = (
        requests.join(node_lookup, "callee").select("tile", "node", "asks").distinct()
    )
    with_texts = nodes["node", "label", "odds", "bits", "block"].join(
        texts["node", "text"], "node"
    )
    return (
        requested_nodes.join(with_texts, "node")
        .groupBy("tile")
        .applyInArrow(find_links, "a long, b long")
    )


def _build_tile_requests(
    tile: np.ndarray, node: np.ndarray, block: np.ndarray, asks: bool
) -> pa.RecordBatch:
    """Build requests for one side of each ``tile``: per node if there are few, otherwise per block."""
    _, first_idx, tile_idx, counts = np.unique_all(tile)
    node_mask = counts[tile_idx] <= _MAX_NODE_REQUESTS
    block_rows = first_idx[counts > _MAX_NODE_REQUESTS]
    tiles = np.append(tile[node_mask], tile[block_rows])
    requested_ids = np.append(node[node_mask], block[block_rows])
    return pa.record_batch(
        {"tile": tiles, "callee": requested_ids, "asks": np.full(len(tiles), asks)}
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``tile`` so that no tile is split across batches."""
    remainder = None
    for batch in filter(len, batches):
        rows = pa.Table.from_batches(
            [*(remainder.to_batches() if remainder else []), batch]
        )
        tile = rows["tile"].to_numpy()
        split_idx = int(np.searchsorted(tile, tile[-1]))
        if split_idx:
            yield rows[:split_idx]
        remainder = rows[split_idx:]
    if remainder:
        yield remainder


def _iter_candidate_pairs(
    rows: pa.Table, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield the row indices and Hamming distance of candidate pairs, in batches of bounded size.

    Rows must be sorted by tile. A query row (``asks``) is only compared with the target rows after
    it, so each pair is counted once.
    """
    tile, asks, label, odds = (
        rows[name].to_numpy() for name in ("tile", "asks", "label", "odds")
    )
    bits = (
        utf8_bytes(rows["bits"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(rows), -1)
    )
    query_idx = np.flatnonzero(asks)
    target_idx = np.flatnonzero(~asks)
    starts = target_idx.searchsorted(query_idx)
    ends = tile[target_idx].searchsorted(tile[query_idx], "right")
    target_bits = np.ascontiguousarray(bits[target_idx].T)
    max_distance = int(similarity.most_distance)
    max_odds = similarity.most_odds

    def iter_pairs_per_query() -> Iterator[np.ndarray]:
        for a, start, end in np.column_stack([query_idx, starts, ends])[
            starts < ends
        ].tolist():
            distance = np.bitwise_count(
                target_bits[:, start:end] ^ bits[a, :, None]
            ).sum(0, np.uint16)
            if len(matches := np.flatnonzero(distance <= max_distance)):
                b = target_idx[start + matches]
                is_candidate = (label[a] != label[b]) & (odds[a] + odds[b] <= max_odds)
                yield np.stack([np.full(len(b), a), b, distance[matches]])[
                    :, is_candidate
                ]

    candidates = iter_pairs_per_query()
    while batch := list(islice(candidates, _ROWS_PER_BATCH)):
        yield np.hstack(batch)


def _spanning_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify candidate pairs by exact similarity, closest first, skipping already merged groups."""
    texts = tile["text"].combine_chunks()
    shingles = []
    for rows in bounded_slices(texts, SLICE_BYTES):
        batch_shingles = Shingles.of(texts[rows], similarity.shingle_words)
        shingles += [batch_shingles[row] for row in range(rows.stop - rows.start)]
    label, links = tile["label"].to_numpy().copy(), []
    pairs = np.hstack(list(_iter_candidate_pairs(tile, similarity)))
    for a, b, _ in pairs.T[np.argsort(pairs[2])].tolist():
        if label[a] != label[b]:
            if (
                probability_jaccard(shingles[a], shingles[b])
                >= similarity.threshold - _ROUNDING_TOLERANCE
            ):
                links.append((label[a], label[b]))
                label[label == label[a]] = label[b]
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _assign_classes(labelled: DataFrame, keep: Store) -> DataFrame:
    representative = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest"))
    classes = labelled.groupBy("label").agg(
        representative["doc_id"].alias("class_id"),
        representative["digest"].alias("leader"),
        F.sum("copies").alias("class_size"),
    )
    grouped = labelled.join(keep(classes.filter("class_size > 1")), "label")
    return grouped.selectExpr(
        "digest", "class_id", "class_size", "digest = leader AS leads"
    )
