"""Build a trie of conversation prefixes to find shared prefixes and measure deduplication savings.

A conversation may be a *fork*, which inherits its first turns from a base conversation. Its full
text is never materialized. Each stored turn gets the fingerprint of the prefix ending at that turn,
and a fork's prefix fingerprints combine those of its base's head and its own suffix.

Prefixes with the same depth and fingerprint form a node. Each prefix references its last stored
turn, and if a node's references differ, the turn contents are compared. Equal fingerprints and
equal last turns imply the same parent, so this verifies that the whole prefixes are equal. On a
hash collision, the trie is rebuilt with a wider fingerprint.

The number of shuffles is independent of the depth, and text is only shuffled for comparison.
"""

import hashlib
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromargin.functions import named_expressions
from aeromargin.llm.common.batches import prepare_workers, sanitize_text
from aeromargin.llm.common.fingerprints import FingerprintScheme
from aeromargin.llm.common.storage import (
    Store,
    broadcast_if_small,
    store,
    working_tables,
)
from aeromargin.operators.joins import join_summary
from aeromargin.operators.ordering import (
    sliced_totals,
    windowed_totals,
    with_row_number,
)
from aeromargin.operators.skew import split_hot_keys

log = logging.getLogger(__name__)

NODE_KEYS = ["conv_id", "depth"]

_TURN_REFERENCE_KEYS = ["turn_conv_id", "turn_place"]
_COUNT_COLUMNS = ["n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"]


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie whose nodes are keyed by their smallest member's ``conv_id`` and their ``depth``.

    Attributes:
        nodes: One row per node, with ``parent_conv_id`` (null at the root); ``n_convs``, the number
            of member conversations, of which ``n_ends`` end here; ``n_children``; ``n_leaves``, the
            number of leaves in its subtree; ``saved_tokens``, the code points saved in its subtree
            by storing each turn once; and a reference to its last turn, which is stored at 1-based
            position ``turn_place`` of ``turn_conv_id``. A subtree includes the node itself.
        endings: One row per conversation (``member``), with its terminal node's key and ``n_ends``.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_last_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null at the root).

        ``turns`` must be the input the trie was built from. The result holds each shared prefix
        once, and the path from a terminal node to the root gives its conversation in reverse order.
        """

        def add_turn_references(
            df: DataFrame, running_totals: Callable[..., DataFrame]
        ) -> DataFrame:
            numbered = running_totals(
                df, ["conv_id"], ["turn", "role", "text"], {"turns": "1"}
            )
            reference_cols = named_expressions(
                turn_conv_id="conv_id", turn_place="running_turns"
            )
            return numbered.select(*reference_cols, "role", "text")

        with_texts = self.nodes.join(
            _apply_per_conversation(_normalize_turns(turns), add_turn_references),
            _TURN_REFERENCE_KEYS,
            "left",
        )
        return with_texts.select(*self.nodes.columns, "role", "text")

    def with_end_digests(self, page_size: int = 10_000) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the ids of conversations ending there.

        The ids are sorted ascending and comma-joined. Lists longer than ``page_size`` are sorted
        and serialized in pages across tasks. SHA-256 cannot be parallelized, so a node's pages are
        then streamed through a single hasher, a few at a time.
        """
        joined_ids = F.array_join(
            F.sort_array(F.collect_list("member")).cast("array<string>"), ","
        )
        fits_one_page = F.col("n_ends") <= page_size
        single_page = self.endings.filter(fits_one_page)
        multi_page = self.endings.filter(~fits_one_page)
        digests = single_page.groupBy(NODE_KEYS).agg(
            F.sha2(joined_ids, 256).alias("ends_sha256")
        )
        if not multi_page.isEmpty():
            prepare_workers(multi_page.sparkSession)
            page = F.expr(f"place DIV {page_size} AS page")
            pages = with_row_number(multi_page, NODE_KEYS, ["member"], "place").groupBy(
                *NODE_KEYS, page
            )
            pages = pages.agg(joined_ids.alias("ids")).repartition(*NODE_KEYS)
            sorted_pages = pages.sortWithinPartitions(*NODE_KEYS, "page")
            schema = "conv_id long, depth long, ends_sha256 string"
            digests = digests.union(sorted_pages.mapInArrow(_digest_pages, schema))
        empty_digest = hashlib.sha256().hexdigest()
        return self.nodes.join(digests, NODE_KEYS, "left").na.fill(
            empty_digest, ["ends_sha256"]
        )


def build_trie(
    turns: DataFrame,
    forks: DataFrame | None = None,
    scheme: FingerprintScheme = FingerprintScheme(),
) -> PrefixTrie:
    """Build the trie of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A row of ``forks`` (``conv_id``, ``base_id``, ``head``) replaces the conversation's first
    ``head`` turns with the base's first ``head`` stored turns, or as many as exist. A null or
    negative ``head`` is treated as 0. If a conversation has several fork rows, the smallest by
    (``base_id``, ``head``) is used.

    Turns are sorted by ``turn`` ascending, nulls first, with ties broken by role and text. Duplicate
    rows count as separate turns. A null role or text is treated as empty, rows with a null
    ``conv_id`` are dropped, and other columns are ignored. If there are no conversations, the trie
    has no nodes. ``turns`` is read more than once.
    """
    turns = _normalize_turns(turns)
    if forks is None:
        forks = turns.limit(0).selectExpr("conv_id", "conv_id AS base_id", "0 AS head")
    while True:
        with working_tables(turns.sparkSession) as keep:
            stored = keep(_stored_prefixes(turns, scheme, keep))
            prefixes = keep(_rebuild_prefixes(stored, forks, scheme, keep))
            groups = keep(_group_by_fingerprint(prefixes, scheme))
            shared = keep(_shared_prefixes(prefixes, groups, scheme))
            if _verify_group_contents(shared, groups, turns, scheme, keep):
                return _summarise(
                    keep(_apply_per_conversation(shared, _subtree_contributions)),
                    groups,
                )
        log.warning(
            "Unequal prefixes share a fingerprint of %d lanes. Adding one", scheme.lanes
        )
        scheme = replace(scheme, lanes=scheme.lanes + 1)


def _normalize_turns(turns: DataFrame) -> DataFrame:
    content_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    return turns.select(F.col("conv_id").cast("long"), "turn", *content_cols).na.drop(
        subset="conv_id"
    )


def _apply_per_conversation(
    df: DataFrame, compute: Callable[..., DataFrame]
) -> DataFrame:
    """Apply ``compute(df, running_totals)``, slicing conversations that are too long for one task."""
    regular_rows, hot_rows = split_hot_keys(df, ["conv_id"])
    result = compute(regular_rows, windowed_totals)
    return (
        result
        if hot_rows is None
        else result.unionByName(compute(hot_rows, sliced_totals))
    )


def _stored_prefixes(
    turns: DataFrame, scheme: FingerprintScheme, keep: Store
) -> DataFrame:
    """Compute each turn's position (``place``), ``n_chars``, and ``own`` and ``prefix`` fingerprints."""
    duplicate_keys = turns.groupBy("conv_id", "turn").count().filter("count > 1")
    duplicate_keys = broadcast_if_small(
        keep(duplicate_keys.selectExpr("conv_id AS tied_id", "turn AS tied_turn"))
    )
    flagged = turns.join(
        duplicate_keys, F.expr("conv_id = tied_id AND turn <=> tied_turn"), "left"
    )
    metadata_cols = named_expressions(
        tie="nvl2(tied_id, struct(role, text), NULL)", n_chars="length(text)"
    )
    hashed = flagged.select(
        "conv_id", "turn", *metadata_cols, *scheme.of_item("role", "text").named("own")
    )
    terms = dict(
        zip(scheme.columns("prefix"), scheme.stored("own", "1").moved("place - 1"))
    )

    def add_prefix_fingerprints(
        df: DataFrame, running_totals: Callable[..., DataFrame]
    ) -> DataFrame:
        numbered = running_totals(df, ["conv_id"], ["turn", "tie"], {"turns": "1"})
        with_positions = numbered.withColumnsRenamed(
            {"running_turns": "place", "total_turns": "n_turns"}
        )
        with_positions = with_positions.drop("turn", "tie")
        weighted = with_positions.select("*", *named_expressions(**terms))
        summed = running_totals(
            weighted, ["conv_id"], ["place"], {name: name for name in terms}
        )
        prefix_exprs = {name: f"int(running_{name} % {scheme.prime})" for name in terms}
        return summed.select(
            *with_positions.columns, *named_expressions(**prefix_exprs)
        )

    return _apply_per_conversation(hashed, add_prefix_fingerprints)


def _resolve_forks(stored: DataFrame, forks: DataFrame) -> DataFrame:
    """Count each conversation's inherited (``taken``), replaced (``skipped``) and total (``end``) turns."""
    lengths = stored.filter("place = 1").select("conv_id", "n_turns")
    min_fork = F.expr(
        "min(struct(bigint(base_id) AS base_id, greatest(head, 0L) AS head)) AS fork"
    )
    unique_forks = forks.na.drop(subset="conv_id").groupBy("conv_id").agg(min_fork)
    unique_forks = unique_forks.selectExpr("bigint(conv_id) AS conv_id", "fork.*")
    bases = lengths.selectExpr("conv_id AS base_id", "n_turns AS base_turns")
    bases = bases.join(unique_forks.select("base_id").distinct(), "base_id")
    unique_forks = join_summary(unique_forks, bases, ["base_id"], "left")
    return (
        lengths.join(unique_forks, "conv_id", "full")
        .na.fill(0, ["n_turns", "head", "base_turns"])
        .select(
            "*",
            *named_expressions(
                taken="least(head, base_turns)", skipped="least(head, n_turns)"
            ),
        )
        .selectExpr(
            "conv_id", "base_id", "taken", "skipped", "taken + n_turns - skipped AS end"
        )
    )


def _rebuild_prefixes(
    stored: DataFrame, forks: DataFrame, scheme: FingerprintScheme, keep: Store
) -> DataFrame:
    """Return one row per conversation and depth, with a fingerprint and turn reference but no text."""
    resolved_forks = keep(_resolve_forks(stored, forks))
    prefix_cols = scheme.columns("prefix")
    stored = stored.withColumnsRenamed(
        dict(zip(["conv_id", "place"], _TURN_REFERENCE_KEYS))
    ).drop("n_turns")

    def select_prefix_as(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "conv_id",
            *named_expressions(**dict(zip(scheme.columns(name), prefix_cols))),
        )

    base_refs = resolved_forks.filter("taken > 0").selectExpr(
        "*", "base_id AS turn_conv_id", "explode(sequence(1, taken)) AS turn_place"
    )
    base_turns = stored.join(
        base_refs.select(_TURN_REFERENCE_KEYS).distinct(), _TURN_REFERENCE_KEYS
    )
    heads = join_summary(base_refs, base_turns, _TURN_REFERENCE_KEYS).withColumn(
        "depth", F.col("turn_place")
    )
    last_skipped = resolved_forks.selectExpr(
        "conv_id", "conv_id AS turn_conv_id", "skipped AS turn_place"
    )
    fork_fingerprints = (
        resolved_forks.join(
            select_prefix_as(heads.filter("depth = taken"), "head"), "conv_id", "left"
        )
        .join(
            select_prefix_as(
                last_skipped.join(stored, _TURN_REFERENCE_KEYS), "skipped"
            ),
            "conv_id",
            "left",
        )
        .filter("end > taken")
    )
    own_turns = join_summary(
        stored.withColumn("conv_id", F.col("turn_conv_id")),
        fork_fingerprints,
        ["conv_id"],
    )
    suffix = scheme.stored("prefix", "turn_place").after(
        scheme.stored("skipped", "skipped")
    )
    full_prefix = scheme.stored("head", "taken").followed_by(suffix)
    common_cols = [
        "conv_id",
        "end",
        "n_chars",
        *_TURN_REFERENCE_KEYS,
        *scheme.columns("own"),
    ]
    tails = own_turns.filter("turn_place > skipped").select(
        *common_cols,
        F.expr(full_prefix.length).alias("depth"),
        *full_prefix.named("prefix"),
    )
    zero_cols = named_expressions(
        **dict.fromkeys(["depth", "n_chars", *prefix_cols], "0")
    )
    roots = resolved_forks.select("conv_id", "end", *zero_cols)
    return tails.unionByName(heads.select(tails.columns)).unionByName(roots, True)


def _group_by_fingerprint(prefixes: DataFrame, scheme: FingerprintScheme) -> DataFrame:
    """Group prefixes by depth and fingerprint; ``disputed`` flags groups whose turn references differ."""

    def build_mismatch_expr(names: list[str]) -> str:
        return (
            f"({' OR '.join(f'min({name}) != max({name})' for name in names)}) IS TRUE"
        )

    return prefixes.groupBy("depth", *scheme.columns("prefix")).agg(
        *named_expressions(
            owner="min(conv_id)",
            n_convs="count(*)",
            n_ends="count_if(depth = end)",
            disputed=build_mismatch_expr(_TURN_REFERENCE_KEYS),
            mixed=build_mismatch_expr(scheme.columns("own")),
            **{name: f"min({name})" for name in _TURN_REFERENCE_KEYS},
        )
    )


def _shared_prefixes(
    prefixes: DataFrame, groups: DataFrame, scheme: FingerprintScheme
) -> DataFrame:
    """Return the prefixes shared by multiple conversations, joined with their group's aggregates."""
    prefix_cols = scheme.columns("prefix")
    shared = groups.filter("n_convs > 1").drop("mixed", *_TURN_REFERENCE_KEYS)
    return join_summary(prefixes, shared, ["depth", *prefix_cols]).drop(*prefix_cols)


def _verify_group_contents(
    shared: DataFrame,
    groups: DataFrame,
    turns: DataFrame,
    scheme: FingerprintScheme,
    keep: Store,
) -> bool:
    """Return whether the referenced turns within each group have identical role and text."""
    fingerprint_cols = scheme.columns("own")
    keys_to_verify = keep(
        shared.filter("disputed")
        .selectExpr("turn_conv_id AS conv_id", *fingerprint_cols)
        .distinct()
    )
    if keys_to_verify.isEmpty():
        return True
    hashed = turns.select("*", *scheme.of_item("role", "text").named("own"))
    referenced_turns = hashed.join(
        broadcast_if_small(keys_to_verify), keys_to_verify.columns, "left_semi"
    )
    content_counts = (
        referenced_turns.select(*fingerprint_cols, "role", "text")
        .distinct()
        .groupBy(fingerprint_cols)
        .count()
    )
    return (
        groups.filter("mixed").isEmpty()
        and content_counts.filter("count > 1").isEmpty()
    )


def _subtree_contributions(
    shared: DataFrame, running_totals: Callable[..., DataFrame]
) -> DataFrame:
    """Compute each member's contribution to a shared node's subtree totals.

    A node's owner is its member with the smallest id. A conversation's path starts with nodes owned
    by others, and it owns every node from depth ``first_own`` onwards. Each descendant node is thus
    counted once, by its owner, and each deduplicated turn by the non-owner that reuses it.
    """
    measures = {
        "followed": "int(conv_id != owner)",
        "saved": "if(conv_id != owner, n_chars, 0)",
        "overtaken": "int(depth = end AND n_ends < n_convs)",
    }
    return running_totals(shared, ["conv_id"], [F.desc("depth")], measures).select(
        *(
            "conv_id",
            "depth",
            "end",
            "owner",
            "n_convs",
            "n_ends",
            *_TURN_REFERENCE_KEYS,
        ),
        *named_expressions(
            first_own="total_followed",
            saved="running_saved",
            owns_leaf="total_followed <= end AND total_overtaken = 0",
        ),
    )


def _summarise(members: DataFrame, groups: DataFrame) -> PrefixTrie:
    """Aggregate the shared nodes and assemble the trie. A single-member node's subtree never branches."""
    shared = members.groupBy("owner", "depth", "n_convs", "n_ends").agg(
        *named_expressions(
            n_children="count_if(depth + 1 BETWEEN first_own AND end)",
            n_leaves="count_if(owns_leaf)",
            saved_tokens="sum(saved)",
            **{name: f"min_by({name}, conv_id)" for name in _TURN_REFERENCE_KEYS},
        )
    )
    unshared_stats = named_expressions(
        n_children="1 - n_ends", n_leaves="1L", saved_tokens="0L"
    )
    unshared = (
        groups.filter("n_convs = 1").select("*", *unshared_stats).select(shared.columns)
    )
    branch_points = members.filter("depth + 1 = first_own AND depth < end")
    branch_points = branch_points.selectExpr(
        "conv_id", "first_own AS depth", "owner AS left_behind"
    )
    parent = F.expr("if(depth > 0, nvl(left_behind, conv_id), NULL) AS parent_conv_id")
    nodes = (
        shared.union(unshared)
        .withColumnRenamed("owner", "conv_id")
        .join(branch_points, NODE_KEYS, "left")
    )
    unshared_endings = unshared.filter("n_ends = 1").selectExpr(
        "owner AS conv_id", "owner", "depth", "n_ends"
    )
    endings = (
        members.filter("depth = end")
        .select(unshared_endings.columns)
        .union(unshared_endings)
    )
    return PrefixTrie(
        store(nodes.select(*NODE_KEYS, parent, *_COUNT_COLUMNS, *_TURN_REFERENCE_KEYS)),
        store(endings.toDF("member", *NODE_KEYS, "n_ends")),
    )


def _digest_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (conv_id, depth), node_pages in groupby(pages, itemgetter(*NODE_KEYS)):
        hasher = hashlib.sha256(next(node_pages)["ids"].encode())
        for page in node_pages:
            hasher.update(f",{page['ids']}".encode())
        digest = hasher.hexdigest()
        yield pa.record_batch(
            {"conv_id": [conv_id], "depth": [depth], "ends_sha256": [digest]}
        )
