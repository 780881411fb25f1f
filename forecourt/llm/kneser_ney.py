"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), one per language.

A model stores integer counts, which take far less space than probabilities. Each n-gram has its own
count, the total count of its extensions, and the number of extensions with a count of 1, 2 and 3+.
Lower orders use continuation counts: the number of distinct preceding words. Each language and
order also has a count-of-counts row with the number of n-grams whose count is 1, 2, 3, 4 and 5+.

Texts are processed in blocks. Each block looks up the counts of its distinct n-grams and computes
probabilities locally, so no executor holds the full model. Sorting dominates the cost, so a block
to be scored dictionary-encodes its n-grams once, on creation, and later steps reuse those labels.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from forecourt.llm import count_table
from forecourt.llm.batches import (
    compress,
    decompress,
    numbered,
    reuse_freed_memory,
    slice_batches,
)
from forecourt.llm.corpus import LARGE_ROWS, group_round_robin
from forecourt.llm.count_table import WIDTH, HotKeyCounts, KeyCounts
from forecourt.llm.hashing import BEGIN, END, extend, hash_words
from forecourt.storage.scratch import (
    materialize,
    create_step_folder,
    materialize_bucketed,
    workspace,
)

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Inputs with more n-grams are split and scored in multiple passes, so only one split's shuffle data
# is on disk at a time. Each pass rereads the input and the model, so the number of passes is
# capped. These settings do not affect results.
GRAMS_PER_PASS = 3_000_000
_MOST_PASSES = 12
_USUAL_WORD_BYTES = 6

# Above this limit, shards share buckets. A task processes a bucket's shards sequentially.
_MOST_BUCKETS = 1 << 15
# Task startup costs as much as scoring a small block, so each task processes several blocks.
_TOKENS_PER_TASK = 2 << 20
_BLOCK_BYTES = 4 << 20
_BLOCK_BITS = 32
_BLOCKS = (
    "block long, doc_ids array<long>, languages array<long>, lengths array<long>, n_tokens long, "
    "vocabulary binary, labels array<binary>, common array<binary>"
)
_SCORES = "doc_id long, language long, n_tokens long, floor double, known double"

_HotKeyLoader = Callable[[], list[HotKeyCounts]]


@dataclass(frozen=True)
class ModelConfig:
    """Settings for n-gram models up to ``order`` that back off to a uniform distribution over
    ``open_vocabulary`` words. That size is fixed so that out-of-vocabulary words are penalized even
    when the training text is short.

    Up to ``2 ** digest_bits`` hot keys (frequent n-grams, about 48 bytes each) are broadcast to the
    scoring tasks. A larger broadcast reduces count table lookups but does not affect results.
    """

    order: int = 3
    open_vocabulary: int = 10_000_000
    digest_bits: int = 20


class Model(NamedTuple):
    """A trained model. ``counts`` is a :mod:`count_table` with one level per n-gram order.

    The table has ``shards`` shards and is bucketed by each shard's ``slot``.
    """

    shape: ModelConfig
    counts: DataFrame
    shards: int
    slot: Column


def train(texts: DataFrame, config: ModelConfig = ModelConfig()) -> Model:
    """Train the models on rows with a non-null ``text`` and a 64-bit ``language`` code.

    Orders are counted from highest to lowest. Each n-gram's total is returned as a receipt to one
    of the blocks that contain it, and that block updates the n-gram's prefix and suffix counts. All
    blocks are on disk at once and are shuffled for every order, so they store only unigram labels.
    """
    folder = create_step_folder(texts.sparkSession)
    with workspace(texts.sparkSession):
        blocks = _Blocks.of(texts.withColumn("doc_id", lit(None).cast("long")), order=1)
        shards = count_table.estimate_task_count(blocks.n_tokens)
        count_dfs, receipts = [], None
        for order in range(config.order, -1, -1):
            totals_df = count_table.aggregate_counts(
                _build_count_updates(blocks, order, receipts, shards), shards
            )
            level_df = materialize(totals_df, **LARGE_ROWS)
            count_dfs.append(level_df.where("block IS NULL"))
            receipts = level_df.where("block IS NOT NULL").drop("keys")
        n_buckets = min(shards, _MOST_BUCKETS)
        slot = count_table.assign_shard_slots(texts.sparkSession, shards, n_buckets)
        counts_df = reduce(DataFrame.union, count_dfs).withColumn("slot", slot)
        bucketed_df = materialize_bucketed(
            counts_df, folder, "slot", n_buckets, **LARGE_ROWS
        )
        return Model(config, bucketed_df, shards, slot)


def compute_log_perplexities(texts: DataFrame, model: Model) -> DataFrame:
    """Return ``language``, ``n_tokens``, ``has_words`` and ``log_perplexity`` per ``doc_id``.

    Log perplexity is the negative mean log10 probability of the words and the end token. It is null
    if there is no model for the language.
    """
    config = model.shape
    hot_keys_per_row = (1 << config.digest_bits) // (model.shards * (config.order + 1))
    digests = count_table.broadcast_hot_keys(
        model.counts, config.order + 1, hot_keys_per_row
    )
    n_tokens = int(
        texts.agg(F.sum(octet_length("text") / _USUAL_WORD_BYTES + 1)).first()[0] or 0
    )
    n_passes = min(n_tokens * config.order // GRAMS_PER_PASS + 1, _MOST_PASSES)
    score_dfs = []
    for pass_idx in range(n_passes):
        with workspace(texts.sparkSession) as persist_result:
            split_df = texts.where(pmod(xxhash64("doc_id"), lit(n_passes)) == pass_idx)
            blocks = _Blocks.of(
                split_df.coalesce(_estimate_task_count(split_df, n_tokens // n_passes)),
                config.order,
                digests,
            )
            score_dfs.append(persist_result(_score_blocks(blocks, model, digests)))

    doc_token_count = F.sum("n_tokens")
    scores_by_doc = reduce(DataFrame.union, score_dfs).groupBy("doc_id")
    return scores_by_doc.agg(
        F.min("language").alias("language"),
        doc_token_count.alias("n_tokens"),
        (F.max("n_tokens") > 1).alias("has_words"),
        (-(min_by("floor", "language") + F.sum("known") / doc_token_count)).alias(
            "log_perplexity"
        ),
    )


def _estimate_task_count(rows: DataFrame, n_tokens: int) -> int:
    return max(
        n_tokens // _TOKENS_PER_TASK + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )


class _Block:
    """A batch of tokenized texts, each consisting of ``BEGIN``, its words and ``END``.

    The keys for an order are those of the n-gram ending at each token, followed by one per text for
    its language's count-of-counts at the next order. The order-0 n-gram key is the language code.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        reuse_freed_memory()
        self.row = row
        self.number = row["block"][0].as_py()
        self.languages = row["languages"][0].values.to_numpy().view(np.uint64)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.n_tokens = row["n_tokens"][0].as_py()
        self.starts = np.cumsum(self.lengths) - self.lengths

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @property
    def words(self) -> np.ndarray:
        """The unigram key of each token."""
        vocabulary = np.frombuffer(self.row["vocabulary"][0].as_buffer(), np.uint64)
        return vocabulary[self.labels(1)[: self.n_tokens]]

    def keys(self, order: int) -> list[np.ndarray]:
        """Return the keys for orders 0 through ``order``."""
        return _keys(self.words, self.languages, self.lengths, order)

    def labels(self, order: int) -> np.ndarray:
        """Return each key's index into the sorted, distinct keys for ``order``."""
        stored_labels = self.row["labels"][0]
        if order > len(stored_labels):
            return numbered(self.keys(order)[order])[1].astype(np.int64)
        if order:
            return decompress(stored_labels[order - 1].as_py()).astype(np.int64)
        language_labels, histogram_labels = (
            numbered(_text_keys(self.languages))[1].astype(np.int64).reshape(2, -1)
        )
        return np.concatenate(
            (np.repeat(language_labels, self.lengths), histogram_labels)
        )

    def common(self, order: int) -> np.ndarray:
        """Return two rows: the hot-key labels for ``order`` and their broadcast table indices."""
        deltas = decompress(self.row["common"][0][order].as_py())
        return np.cumsum(deltas.reshape(2, -1), axis=1, dtype=np.int64)


class _Blocks(NamedTuple):
    """A materialized DataFrame, ``rows``, with one :class:`_Block` per row."""

    rows: DataFrame
    n_tasks: int
    n_tokens: int
    turn: Column

    @classmethod
    def of(
        cls, texts: DataFrame, order: int, digests: _HotKeyLoader = list
    ) -> "_Blocks":
        """Build blocks that store labels up to ``order`` and hot-key matches in ``digests``."""
        encode = partial(_encode, order=order, digests=digests)
        encoded_df = texts.select("doc_id", "language", "text").mapInArrow(
            encode, _BLOCKS
        )
        blocks_df = materialize(encoded_df, **LARGE_ROWS)
        partition_id = shiftright("block", _BLOCK_BITS)
        block_idx = col("block") % 2**_BLOCK_BITS
        stats = blocks_df.agg(
            count("*"), F.sum("n_tokens"), F.max(partition_id) + 1
        ).first()
        n_blocks, n_tokens, n_partitions = (value or 0 for value in stats)
        return cls(
            blocks_df,
            min(n_blocks, _estimate_task_count(blocks_df, n_tokens)),
            n_tokens,
            block_idx * n_partitions + partition_id,
        )

    def each(self, step: Callable[[_Block], pa.Table], schema: str) -> DataFrame:
        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(batch.num_rows):
                    yield from step(_Block(batch.slice(row_idx, 1))).to_batches()

        return self.rows.mapInArrow(map_blocks, schema)

    def each_with(
        self,
        responses_df: DataFrame,
        step: Callable[[_Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        blocks = group_round_robin(self.rows, "block", self.turn, self.n_tasks)
        cogrouped = blocks.cogroup(
            group_round_robin(responses_df, "block", self.turn, self.n_tasks)
        )
        return cogrouped.applyInArrow(
            lambda row, responses: step(_Block(row), responses), schema
        )


def _encode(
    batches: Iterator[pa.RecordBatch], order: int, digests: _HotKeyLoader
) -> Iterator[pa.RecordBatch]:
    reuse_freed_memory()
    for block_idx, batch in enumerate(slice_batches(batches, _BLOCK_BYTES)):
        tokens = hash_words(batch["text"]).prepended(BEGIN).appended(END)
        languages = batch["language"].to_numpy().view(np.uint64)
        unigrams = extend(np.repeat(languages, tokens.lengths), tokens.values)
        keys = [
            _text_keys(languages),
            *_keys(unigrams, languages, tokens.lengths, order)[1:],
        ]
        distinct_keys, labels = zip(*map(numbered, keys))
        encoded_hot_keys = list(map(_encode_hot_keys, distinct_keys, digests()))
        list_offsets = [0, batch.num_rows]
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << _BLOCK_BITS | block_idx],
                "doc_ids": pa.ListArray.from_arrays(list_offsets, batch["doc_id"]),
                "languages": pa.ListArray.from_arrays(list_offsets, batch["language"]),
                "lengths": [tokens.lengths],
                "n_tokens": [len(unigrams)],
                "vocabulary": [distinct_keys[1].tobytes()],
                "labels": [list(map(compress, labels[1:]))],
                "common": pa.array([encoded_hot_keys], pa.list_(pa.binary())),
            }
        )


def _keys(
    unigrams: np.ndarray, languages: np.ndarray, lengths: np.ndarray, order: int
) -> list[np.ndarray]:
    """Compute a block's keys for orders 0 through ``order`` from its unigram keys.

    N-grams that would start before their text are left-padded with ``BEGIN``.
    """
    starts = np.cumsum(lengths) - lengths
    ngrams = [np.repeat(languages, lengths), unigrams]
    for _ in range(1, order):
        ngrams.append(extend(_lag_tokens(ngrams[-1], starts), unigrams))
    return [
        np.concatenate((ngrams[n], _count_of_counts_keys(languages, n + 1)))
        for n in range(order + 1)
    ]


def _text_keys(languages: np.ndarray) -> np.ndarray:
    """Return the order-0 keys, with one language key per text instead of one per token."""
    return np.concatenate((languages, _count_of_counts_keys(languages, 1)))


def _count_of_counts_keys(languages: np.ndarray, order: int) -> np.ndarray:
    return extend(languages, END + np.uint64(order))


def _encode_hot_keys(keys: np.ndarray, digest: HotKeyCounts) -> bytes:
    hot_idx = digest.keys.find(keys)
    hot_labels = np.flatnonzero(hot_idx >= 0)
    return compress(np.diff([hot_labels, hot_idx[hot_labels]], prepend=0))


def _distinct_keys(keys: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct keys, using their labels to avoid another sort."""
    distinct_keys = np.empty(labels.max() + 1, np.uint64)
    distinct_keys[labels] = keys
    return distinct_keys


def _get_rare_labels(n_labels: int, common: np.ndarray) -> np.ndarray:
    """Return the labels that are not in ``common``, in ascending order."""
    is_rare = np.ones(n_labels, bool)
    is_rare[common] = False
    return np.flatnonzero(is_rare)


def _lag_tokens(token_values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Lag the values by one token within each text. A text's first token keeps its own value."""
    lagged = np.roll(token_values, 1)
    lagged[starts] = token_values[starts]
    return lagged


def _build_count_updates(
    blocks: _Blocks, order: int, receipts: DataFrame | None, shards: int
) -> DataFrame:
    """Build the count updates for ``order``, using the ``receipts`` from ``order + 1``, if any."""

    def build_updates(
        block: _Block, block_receipts: pa.Table | None = None
    ) -> pa.Table:
        labels = block.labels(order)
        keys = _distinct_keys(block.keys(order)[order], labels)
        counts = np.zeros((len(keys), WIDTH), np.int64)
        if block_receipts is None:
            np.add.at(
                counts[:, 0], np.delete(labels[: block.n_tokens], block.starts), 1
            )
        else:
            _add_adjusted_counts(
                counts,
                block,
                labels,
                *_get_owned_ngrams(block, order + 1, block_receipts),
            )
        return count_table.build_count_updates(
            block.number, order, KeyCounts(keys, counts), shards
        )

    if receipts is None:
        return blocks.each(build_updates, count_table.COUNTS)
    return blocks.each_with(receipts, build_updates, count_table.COUNTS)


def _get_owned_ngrams(
    block: _Block, order: int, receipts: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return one end position and the total count for each n-gram in the block's ``receipts``."""
    owned_labels, totals = count_table.extract_counts(receipts, order)
    labels = block.labels(order)
    positions = np.empty(labels.max() + 1, np.int64)
    positions[labels] = np.arange(len(labels))
    ends = positions[owned_labels]
    is_ngram = ends < block.n_tokens
    return ends[is_ngram], totals[:, 0][is_ngram]


def _add_adjusted_counts(
    counts: np.ndarray,
    block: _Block,
    labels: np.ndarray,
    ends: np.ndarray,
    totals: np.ndarray,
) -> None:
    """Update ``counts`` in place from the ``totals`` of the next higher order.

    Adds continuation counts, context statistics and the count-of-counts histogram.
    """
    flat_counts = counts.reshape(-1)
    row_offsets = labels * WIDTH
    context_offsets = row_offsets[ends - 1]
    histogram_offsets = row_offsets[block.n_tokens + block.owners[ends]]
    np.add.at(flat_counts, row_offsets[ends], 1)
    np.add.at(flat_counts, context_offsets + 1, totals)
    np.add.at(flat_counts, context_offsets + np.minimum(totals, 3) + 1, 1)
    np.add.at(flat_counts, histogram_offsets + np.minimum(totals, WIDTH) - 1, 1)


def _score_blocks(blocks: _Blocks, model: Model, digests: _HotKeyLoader) -> DataFrame:
    """Return each text's log10 probability as a per-token ``floor`` and a ``known`` n-gram gain."""
    config, shards = model.shape, model.shards

    def build_requests(block: _Block) -> pa.Table:
        requests = []
        for order, keys in enumerate(block.keys(config.order)):
            distinct_keys = _distinct_keys(keys, block.labels(order))
            rare_keys = distinct_keys[
                _get_rare_labels(len(distinct_keys), block.common(order)[0])
            ]
            requests.append(
                count_table.build_lookup_requests(
                    block.number, order, rare_keys, shards
                )
            )
        return pa.concat_tables(requests)

    def score_block(block: _Block, responses: pa.Table) -> pa.Table:
        counts_by_order = (
            _resolve_counts(block, order, digest, responses)
            for order, digest in enumerate(digests())
        )
        id_columns = {
            name: block.row[f"{name}s"][0].values for name in ("doc_id", "language")
        }
        return pa.table(
            id_columns | _score_texts(block, counts_by_order, config.open_vocabulary)
        )

    requests_df = blocks.each(build_requests, count_table.QUESTIONS).withColumn(
        "slot", model.slot
    )
    responses_df = count_table.lookup_counts(
        requests_df, model.counts, shards, blocks.n_tokens
    )
    return blocks._replace(rows=blocks.rows.drop("vocabulary")).each_with(
        responses_df, score_block, _SCORES
    )


def _resolve_counts(
    block: _Block, order: int, digest: HotKeyCounts, responses: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of the broadcast and fetched counts for ``order``, and each key's row index.

    Unknown keys map to a shared row of zeros.
    """
    labels, (hot_labels, hot_idx) = block.labels(order), block.common(order)
    matched_idx, fetched_counts = count_table.extract_counts(responses, order)
    counts = np.concatenate(
        (np.zeros((1, WIDTH), np.int64), digest.counts.take(hot_idx, 0), fetched_counts)
    )
    row_idx = np.zeros(labels.max() + 1, np.int32)
    row_idx[
        np.concatenate(
            (hot_labels, _get_rare_labels(len(row_idx), hot_labels)[matched_idx])
        )
    ] = np.arange(1, len(counts))
    return counts, row_idx[labels].astype(np.int64)


def _score_texts(
    block: _Block,
    counts_by_order: Iterator[tuple[np.ndarray, np.ndarray]],
    vocabulary: int,
) -> dict:
    """Score a block's texts from the :func:`_resolve_counts` output for each order, starting at 0.

    Discounts are applied once per distinct known n-gram rather than once per token. The floor is
    the unigram probability of an out-of-vocabulary word. It is read from ``BEGIN``, which is
    treated as such a word at order 1.
    """
    n_tokens = block.n_tokens
    starts = block.starts
    token_text_idx = block.owners

    def map_rows_to_texts(rows: np.ndarray, n_rows: int) -> np.ndarray:
        text_idx = np.zeros(n_rows, np.int64)
        text_idx[rows[:n_tokens]] = token_text_idx
        return text_idx

    counts, rows = next(counts_by_order)
    text_idx, has_no_model = (
        map_rows_to_texts(rows, len(counts)),
        counts[rows[starts], 1] == 0,
    )
    probs = np.full(n_tokens, 1 / vocabulary)
    for order, order_counts in enumerate(counts_by_order, 1):
        discounts = _compute_discounts(counts[rows[n_tokens:]])
        context_rows = _lag_tokens(rows[:n_tokens], starts)
        _, total, *extension_counts = counts.T
        # A context with no observed extensions leaves the lower-order probabilities unchanged.
        backoff_mass = sum(
            discounts[:, k][text_idx] * n for k, n in enumerate(extension_counts, 1)
        ) + (total == 0)
        counts, rows = order_counts
        text_idx, ngram_counts = map_rows_to_texts(rows, len(counts)), counts[:, 0]
        discounted_counts = (
            ngram_counts - discounts[text_idx, np.minimum(ngram_counts, 3)]
        )
        probs *= backoff_mass[context_rows]
        probs += discounted_counts[rows[:n_tokens]]
        probs /= np.maximum(total, 1.0)[context_rows]
        if order == 1:
            floor_probs = probs[starts]

    log_gains = np.log10(probs / np.repeat(floor_probs, block.lengths))
    log_gains[starts] = 0
    return {
        "n_tokens": block.lengths - 1,
        "floor": pa.array(np.log10(floor_probs), mask=has_no_model),
        "known": np.add.reduceat(log_gains, starts),
    }


def _compute_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from each count-of-counts row."""
    k = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        y = count_of_counts[:, :1] / (
            count_of_counts[:, :1] + 2 * count_of_counts[:, 1:2]
        )
        estimates = k - (k + 1) * y * (count_of_counts[:, 1:4] / count_of_counts[:, :3])
    is_valid = ((estimates > 0) & (estimates < k)).all(axis=1, keepdims=True)
    return np.insert(np.where(is_valid, estimates, FALLBACK_DISCOUNTS), 0, 0, axis=1)
