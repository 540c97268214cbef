"""Score texts with an n-gram language model represented as a weighted backoff automaton.

Contexts are the automaton's states and n-grams are its arcs. When a state has no arc for the next
word, a failure arc backs off to the shorter context and applies the backoff weight (Allauzen et
al., 2003). Each text is scored in one pass that tracks the state and sums the log probabilities.

The model grows with the corpus, so it is never collected on one machine. The corpus is split into
blocks. An all-reduce aggregates the n-gram counts and returns the global totals to each block,
which then builds only the part of the automaton reachable from its own texts. Nothing is pruned.

Smoothing uses Dirichlet priors (MacKay and Peto, 1995): P(w | h) = (c(hw) + m P(w | h')) /
(c(h) + m), where h' is h without its first word. Like the number of distinct words that follow a
context, the prior mass m grows as a power of c(h). Unigrams use additive smoothing.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from aeromargin.errors import ArgumentError
from aeromargin.llm.common.all_reduce import (
    all_reduce_counts,
    pack,
    read_totals,
    unpack,
)
from aeromargin.llm.common.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    places,
    window_hashes,
)
from aeromargin.llm.common.batches import (
    bounded_slices,
    prepare_workers,
    release_memory,
    sanitize_text,
)
from aeromargin.llm.common.scan import run_automaton
from aeromargin.llm.common.storage import store
from aeromargin.llm.common.words import Words, string_hashes
from aeromargin.session import materialize

_BEGIN, _END, _MARKS = 0, 1, 2
_KEY_BITS = 64
_BLOCK_SCHEMA = (
    "block long, hashes binary, tokens binary, lengths binary, learned binary, "
    "n_tokens long, train_tokens long"
)
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class SmoothingConfig:
    """The n-gram order, unigram pseudocount and Dirichlet prior parameters."""

    order: int = 3
    added_count: float = 0.1
    prior_scale: float = 8.0
    prior_power: float = 0.8

    def __post_init__(self):
        if self.order < 1 or min(self.added_count, self.prior_scale) <= 0:
            raise ArgumentError(
                "The order, added count and prior scale must all be positive."
            )

    def prior_mass(self, counts: np.ndarray) -> np.ndarray:
        """Return the weight of the lower-order model for contexts seen ``counts`` times."""
        return self.prior_scale * np.maximum(counts, 1) ** self.prior_power


def score_texts(
    documents: DataFrame,
    train_filter: Column,
    keep: Sequence[str] = ("doc_id",),
    smoothing: SmoothingConfig = SmoothingConfig(),
    text_col: str = "text",
    block_bytes: int = 7 << 20,
) -> DataFrame:
    """Train an n-gram model on the rows matching ``train_filter`` and score every text with it.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended; an empty
    text has only that token. Returns the ``keep`` columns, then ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, and the text's log10 probability under the unigram model
    (``base_score``) and the full model (``score``). Rows are not deduplicated. If the training set
    is empty, both scores are 0.

    Words and n-grams are identified by 64-bit hashes, regardless of corpus size.
    """
    prepare_workers(documents.sparkSession)
    input_df = documents.select(
        sanitize_text(text_col).alias("text"),
        F.coalesce(train_filter, F.lit(False)).alias("learned"),
        F.struct(*keep).alias("kept"),
    )
    passthrough_type = input_df.schema["kept"].dataType.toNullable()
    schema = StructType.fromDDL(_BLOCK_SCHEMA).add("kept", ArrayType(passthrough_type))
    blocks = store(
        input_df.mapInArrow(
            lambda batches: _split_into_blocks(batches, block_bytes, schema), schema
        )
    )
    token_totals = blocks.agg(F.sum("n_tokens"), F.sum("train_tokens")).first()
    total_tokens, train_tokens = (total or 0 for total in token_totals)

    # Size each shard to about one full block's n-grams, assuming six bytes of text per token.
    n_shards = max(math.ceil(6 * total_tokens / block_bytes), 1)
    count_dfs = [
        _count_ngrams(blocks, order, n_shards)
        for order in range(1, smoothing.order + 1)
    ]
    # The vocabulary size includes the begin token, whose slot is used for the unknown word.
    vocab_size = count_dfs[0].agg(F.sum("credited")).first()[0] or 1
    model = _ModelParams(smoothing, train_tokens, vocab_size)

    def score_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        scores = model.score(
            _Block.read(block.drop_columns("kept").to_pylist()[0]), totals
        )
        release_memory()
        return pa.table({**scores, "kept": pc.list_flatten(block["kept"])})

    score_schema = StructType.fromDDL(_SCORE_SCHEMA)
    cogrouped = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, count_dfs).groupBy("block")
    )
    scored_df = cogrouped.applyInArrow(
        score_block, StructType(list(score_schema)).add("kept", passthrough_type)
    )
    passthrough_cols = [
        name
        for name in passthrough_type.names
        if name.lower() not in score_schema.names
    ]
    return scored_df.select(
        *(F.col("kept")[name].alias(name) for name in passthrough_cols),
        *score_schema.names,
    )


@dataclass(frozen=True)
class _Block:
    """Texts encoded as token IDs, including begin and end tokens, with a hash for each ID."""

    hashes: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray
    learned: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, train_mask: np.ndarray) -> "_Block":
        words = Words.of(pc.ascii_lower(texts))
        # Assign IDs by descending frequency, then ascending hash, so IDs and hashes compress well.
        hashes = string_hashes(words.vocabulary)
        frequency_order = np.lexsort(
            (hashes, -np.bincount(words.ids, minlength=len(hashes)))
        )
        hashes = np.append(mix64(np.arange(_MARKS)), hashes[frequency_order])
        offsets = lengths_to_offsets(np.diff(words.offsets) + _MARKS)
        tokens = np.full(offsets[-1], _END, np.int32)
        tokens[offsets[:-1]] = _BEGIN
        word_positions = (
            np.arange(len(words.ids))
            + _MARKS * offsets_to_segment_ids(words.offsets)
            + 1
        )
        tokens[word_positions] = np.argsort(frequency_order)[words.ids] + _MARKS
        return cls(hashes, tokens, offsets, train_mask)

    @classmethod
    def read(cls, row: dict) -> "_Block":
        tokens, lengths = (
            unpack(row[name]).astype(np.int32) for name in ("tokens", "lengths")
        )
        hashes = np.cumsum(unpack(row["hashes"]))
        return cls(
            hashes, tokens, lengths_to_offsets(lengths), unpack(row["learned"]) > 0
        )

    def as_row(self) -> dict:
        lengths = np.diff(self.offsets)
        return {
            "hashes": pack(np.diff(self.hashes, prepend=np.uint64(0))),
            "tokens": pack(self.tokens),
            "lengths": pack(lengths),
            "learned": pack(self.learned),
            "n_tokens": (lengths - 1).sum(),
            "train_tokens": (lengths - 1)[self.learned].sum(),
        }

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys, and each n-gram's end position and key index."""
        ends = np.flatnonzero(places(self.offsets) >= order - 1)
        keys = window_hashes(self.hashes[self.tokens], order)[ends - (order - 1)]
        keys, key_indices = np.unique(keys, return_inverse=True)
        return keys, ends, key_indices


@dataclass(frozen=True)
class _Automaton:
    """Arcs keyed by ``state << 32 | token``, plus failure arcs. State 0 is the empty context."""

    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and log10 weights.

        Follows failure arcs until a state has an arc for the token, which state 0 always does.
        """
        states, weights = states.copy(), np.zeros(len(states))
        arc_indices = self.arcs.get_indexer(states << 32 | tokens)
        while len(unmatched := np.flatnonzero(arc_indices < 0)):
            weights[unmatched] += self.failure_weights[states[unmatched]]
            states[unmatched] = self.failure_targets[states[unmatched]]
            arc_indices[unmatched] = self.arcs.get_indexer(
                states[unmatched] << 32 | tokens[unmatched]
            )
        return self.arc_targets[arc_indices], weights + self.arc_weights[arc_indices]


@dataclass(frozen=True)
class _ModelParams:
    """Global model parameters that each block needs in addition to its own n-gram totals."""

    smoothing: SmoothingConfig
    train_tokens: int
    outcomes: int

    def score(self, block: _Block, totals: pa.Table) -> dict:
        automaton, counts = self._automaton(block, totals)
        start_state, _ = automaton.step(np.zeros(1, np.int64), np.array([_BEGIN]))
        starts = block.offsets[:-1]
        ends = block.offsets[1:]
        context_length = self.smoothing.order - 1
        _, scores = run_automaton(
            automaton.step,
            int(start_state[0]),
            block.tokens,
            starts + 1,
            ends,
            run_up=context_length,
        )
        unigram_log_probs = np.log10(self._word_probabilities(counts))
        counts[starts] = unigram_log_probs[starts] = 0
        return {
            "n_tokens": ends - starts - 1,
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), self.train_tokens),
            "base_score": np.add.reduceat(unigram_log_probs, starts),
            "score": scores,
        }

    def _automaton(
        self, block: _Block, totals: pa.Table
    ) -> tuple[_Automaton, np.ndarray]:
        """Return the sub-automaton reachable from the block and each token's training count."""
        arcs = []
        failure_arcs = [(np.zeros(1), np.zeros(1, np.int32))]
        n_states = 1
        # For the previous order: the n-gram ending at each position, and each n-gram's state.
        ngram_ids = np.zeros(len(block.tokens), np.int32)
        states = np.zeros(1, np.int32)
        for order in range(1, self.smoothing.order + 1):
            _, ends, key_indices = block.ngrams(order)
            counts = read_totals(totals.filter(pc.field("order") == order)).astype(
                float
            )
            key_ends = np.empty(len(counts), np.int32)
            key_ends[key_indices] = ends
            context = ngram_ids[key_ends - 1]
            suffix = ngram_ids[key_ends]
            if order == 1:
                token_counts = counts[key_indices]
                probs = self._word_probabilities(counts)
            else:
                probs = (counts + prior[context] * probs[suffix]) / normalizer[context]
            labels = states[context].astype(np.int64) << 32 | block.tokens[key_ends]
            states = states[suffix]
            if order < self.smoothing.order:
                prior = self.smoothing.prior_mass(counts)
                normalizer = counts + prior
                failure_arcs.append((np.log10(prior / normalizer), states))
                states = np.arange(n_states, n_states + len(counts), dtype=np.int32)
                n_states += len(counts)
                ngram_ids[ends] = key_indices
            has_arc = (counts > 0) | (order == 1)
            arcs.append((labels[has_arc], np.log10(probs[has_arc]), states[has_arc]))
        release_memory()
        labels, weights, targets = map(np.concatenate, zip(*arcs))
        backoff = map(np.concatenate, zip(*failure_arcs))
        return _Automaton(pd.Index(labels), weights, targets, *backoff), token_counts

    def _word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        pseudocount = self.smoothing.added_count
        return (counts + pseudocount) / (
            self.train_tokens + pseudocount * self.outcomes
        )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, schema: StructType
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    arrow_schema = to_arrow_schema(schema)
    for batch in batches:
        for row_slice in bounded_slices(batch["text"], block_bytes):
            chunk = batch[row_slice]
            block = _Block.of(
                chunk["text"], chunk["learned"].to_numpy(zero_copy_only=False)
            )
            row = {name: [value] for name, value in block.as_row().items()}
            passthrough = pa.ListArray.from_arrays([0, len(chunk)], chunk["kept"])
            yield pa.record_batch(
                {**row, "block": [next(block_ids)], "kept": passthrough},
                schema=arrow_schema,
            )
        release_memory()


def _count_ngrams(blocks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return the global training counts for each block's n-grams of the given order."""

    def count_block_ngrams(row: dict) -> tuple[np.ndarray, np.ndarray]:
        block = _Block.read(row)
        keys, ends, key_indices = block.ngrams(order)
        train_mask = np.repeat(block.learned, np.diff(block.offsets))[ends]
        return keys, np.bincount(key_indices[train_mask], minlength=len(keys))

    reduced_df = all_reduce_counts(
        blocks.drop("kept"), count_block_ngrams, _KEY_BITS, n_shards
    )
    totals_df = materialize(reduced_df)
    # The shuffled keys use far more disk than the totals, so free them before the next shuffle.
    reduced_df.rdd.cleanShuffleDependencies(blocking=True)
    return totals_df.withColumn("order", F.lit(order))
