"""Score every document with an n-gram model trained on the corpus itself.

The model retains every training n-gram, so it grows with the corpus and is never loaded onto a
single executor. Documents are processed in blocks. Each block fetches the global counts of its
n-grams, builds the reachable part of the automaton, and scores its texts in a single pass.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    shiftright,
    spark_partition_id,
)

from forecourt.llm import shared_counts
from forecourt.llm.automaton import build_automaton, iter_ngrams
from forecourt.llm.batches import (
    ascending,
    compress,
    decompress,
    numbered,
    slice_batches,
)
from forecourt.llm.corpus import LARGE_ROWS, group_round_robin, select_texts
from forecourt.llm.hashing import END, hash_words
from forecourt.session import fixed_shuffle_width
from forecourt.storage.scratch import materialize, workspace

_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, "
    "n_tokens long, train_tokens long, vocabulary binary, labels binary"
)
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)
_BLOCK_BITS = 32
_SHARD_TOKENS = 1 << 20


def score_documents(
    documents: DataFrame,
    held_out: Column,
    prior_strengths: Sequence[float] = (1000.0, 100.0),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Train on the ``documents`` that are not ``held_out``, then score all documents.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Each output
    row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), the
    corpus-wide ``train_tokens``, and two log10 probabilities of the text: ``base_score`` from a
    unigram model with add-0.5 smoothing, and ``score`` from the full model.

    ``prior_strengths`` has one smoothing value per order above 1: the count at which a context gets
    the same weight as its backoff context. Words and n-grams are identified by 64-bit hashes.

    A null or empty text has only the end token, and a null ``held_out`` is treated as false. Every
    row is counted and scored, even if its ``doc_id`` is null or duplicated. With no training text,
    both scores are 0. Texts are never truncated, and empty input produces empty output. Other
    columns are ignored.
    """
    if not all(strength > 0 for strength in prior_strengths):
        raise ValueError("strengths must be positive")
    spark = documents.sparkSession
    texts_df = select_texts(
        documents,
        coalesce(held_out, lit(False)).alias("held_out"),
        spark_partition_id().alias("partition"),
    )
    with workspace(spark) as persist_result:
        blocks_df = materialize(_build_blocks(texts_df, block_bytes), **LARGE_ROWS)
        partition_id = shiftright("block", _BLOCK_BITS)
        block_idx = col("block") % 2**_BLOCK_BITS
        agg_exprs = (
            count("*"),
            F.max(partition_id) + 1,
            F.sum("n_tokens"),
            F.sum("train_tokens"),
        )
        n_blocks, n_partitions, n_tokens, train_tokens = (
            n or 0 for n in blocks_df.agg(*agg_exprs).first()
        )
        target_shards = max(n_tokens // _SHARD_TOKENS, fixed_shuffle_width(spark))
        shards, *later_rounds = shared_counts.plan_rounds(target_shards)

        # Process orders sequentially so that only one order's keys are on disk at a time.
        count_dfs = []
        for order in range(len(prior_strengths) + 1, 0, -1):
            requests_df = _build_count_requests(blocks_df, order, shards)
            responses_df = shared_counts.resolve_count_requests(
                requests_df, n_blocks, shards, finer=later_rounds
            )
            count_dfs.append(
                materialize(responses_df, **LARGE_ROWS).withColumn("order", lit(order))
            )
        vocab_size = count_dfs[-1].agg(F.sum("n_counted")).first()[0] or 0

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return _score_block(
                block, responses, train_tokens, vocab_size, prior_strengths
            )

        def group_by_block(df: DataFrame) -> GroupedData:
            return group_round_robin(
                df, "block", block_idx * n_partitions + partition_id, n_blocks
            )

        cogrouped = group_by_block(blocks_df).cogroup(
            group_by_block(reduce(DataFrame.union, count_dfs))
        )
        return persist_result(cogrouped.applyInArrow(score_block, _SCORE_SCHEMA))


def _build_blocks(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    """Split the texts into blocks and dictionary-encode their tokens.

    ``labels`` index into a per-block ``vocabulary`` sorted by descending frequency.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_idx, batch in enumerate(slice_batches(batches, block_bytes)):
            tokens = hash_words(batch["text"]).appended(END)
            token_stream = np.append(END, tokens.values)
            vocabulary, labels = numbered(token_stream)
            frequency_order = ascending(len(labels) - np.bincount(labels))[1]
            held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            list_offsets = [0, batch.num_rows]
            yield pa.record_batch(
                {
                    "block": [batch["partition"][0].as_py() << _BLOCK_BITS | block_idx],
                    "doc_ids": pa.ListArray.from_arrays(list_offsets, batch["doc_id"]),
                    "held_out": pa.ListArray.from_arrays(
                        list_offsets, batch["held_out"]
                    ),
                    "lengths": [tokens.lengths],
                    "n_tokens": [len(tokens.values)],
                    "train_tokens": [tokens.lengths[~held_out].sum()],
                    "vocabulary": [vocabulary[frequency_order].tobytes()],
                    "labels": [
                        compress(
                            ascending(frequency_order)[1].astype(np.uint32)[labels]
                        )
                    ],
                }
            )

    return texts_df.mapInArrow(encode, _BLOCK_SCHEMA)


def _decode_block(block: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted word hashes and each token's index into them."""
    vocabulary = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)
    sorted_vocabulary, ranks = numbered(vocabulary)
    return sorted_vocabulary, ranks[decompress(block["labels"][0].as_py())]


def _build_count_requests(blocks_df: DataFrame, order: int, shards: int) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            vocabulary, labels = _decode_block(block)
            *_, ngrams = iter_ngrams(vocabulary[labels], order)
            is_train = np.repeat(
                np.invert(block["held_out"][0].as_py()), block["lengths"][0].as_py()
            )
            keys, key_idx = numbered(ngrams.keys) if order > 1 else (vocabulary, labels)
            counts = np.bincount(
                key_idx[np.append(False, is_train)[ngrams.ends]], minlength=len(keys)
            )
            yield shared_counts.build_count_requests(
                block["block"][0].as_py(), keys, counts, shards
            )

    return blocks_df.drop("doc_ids").mapInArrow(count_ngrams, shared_counts.QUESTIONS)


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    train_tokens: int,
    vocab_size: int,
    prior_strengths: Sequence[float],
) -> pa.Table:
    vocabulary, labels = _decode_block(block)
    counts = [
        shared_counts.extract_totals(
            responses.filter(pc.equal(responses["order"], order))
        )
        for order in range(1, len(prior_strengths) + 2)
    ]
    unigram_probs = (counts[0] + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
    automaton = build_automaton(
        vocabulary, labels, unigram_probs, counts, prior_strengths
    )
    lengths = block["lengths"][0].values.to_numpy()

    def sum_by_text(token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values[1:], np.cumsum(lengths) - lengths)

    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "held_out": block["held_out"][0].values,
            "n_tokens": lengths,
            "n_known": sum_by_text(np.sign(counts[0])[labels]),
            "train_tokens": np.full(len(lengths), train_tokens),
            "base_score": sum_by_text(np.log10(unigram_probs)[labels]),
            "score": sum_by_text(automaton.traverse(labels)),
        }
    )
