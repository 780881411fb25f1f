"""A store of token ids in ascending ``doc_id`` order, compressed with one grammar per shard.

``<folder>/shards`` is a Parquet table with one row per shard of whole documents:

- ``shard``: an id that increases monotonically in document order
- ``first_doc_id``, ``last_doc_id``, ``n_tokens``: shard statistics for data skipping
- ``doc_ids``, ``doc_tokens``: the id and token count of each document
- ``terminals``, ``rules``, ``expansion_lengths``, ``sequence``: the fields of the shard's
  :class:`~forecourt.llm.grammar.Grammar`, with arrays serialized by
  :func:`~forecourt.llm.batches.compress`

``<folder>/index`` maps each ``shard`` to its ``shard_start`` and ``shard_stop`` offsets in the
global token stream. It is written last, so its presence marks the store as complete.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.batches import (
    Ragged,
    compress,
    decompress,
    reuse_freed_memory,
    slice_batches,
)
from forecourt.llm.corpus import (
    LARGE_ROWS,
    PathLike,
    count_below,
    compute_id_range_bounds,
    cache_per_worker,
    select_texts,
)
from forecourt.llm.grammar import Grammar, build_grammar
from forecourt.llm.token_ids import Encoder, Vocabulary
from forecourt.operators.ordering import running_sum, with_window_aggregates
from forecourt.storage.paths import SharedPath

_SHARD_SCHEMA = (
    "shard long, first_doc_id long, last_doc_id long, n_tokens long, doc_ids array<long>, "
    "doc_tokens array<long>, terminals long, rules binary, expansion_lengths binary, "
    "sequence binary"
)
_INDEX_SCHEMA = "shard long, shard_start long, shard_stop long"
_GRAMMAR_COLUMNS = ("rules", "expansion_lengths", "sequence")
_SHARD_BITS = 32


def write_token_shards(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: PathLike,
    shard_bytes: int = 2 << 20,
) -> None:
    """Tokenize ``documents`` into a new store, with about ``shard_bytes`` of text per shard.

    Null or empty texts encode to just ``end_id``, and texts longer than ``shard_bytes`` are not
    split. Rows with a duplicate ``doc_id`` are all stored, ordered by text. Rows with a null
    ``doc_id`` cannot be ordered and are dropped. Empty input produces an empty store. Other columns
    are ignored. Fails if the store already exists.
    """
    store = SharedPath(documents.sparkSession, os.fspath(folder))
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))
    get_encoder = cache_per_worker(store.spark, lambda: Encoder(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for batch_idx, batch in enumerate(slice_batches(batches, shard_bytes)):
            ids = get_encoder().encode(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            grammar = build_grammar(ids.values)
            shard = {
                "shard": batch["partition"][0].as_py() << _SHARD_BITS | batch_idx,
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "n_tokens": len(ids.values),
                "doc_ids": doc_ids,
                "doc_tokens": ids.lengths,
                "terminals": grammar.terminals,
                **{name: compress(getattr(grammar, name)) for name in _GRAMMAR_COLUMNS},
            }
            yield pa.RecordBatch.from_pylist([shard], schema)

    texts = select_texts(documents).dropna(subset="doc_id")
    range_bounds = compute_id_range_bounds(texts)
    bucketed = texts.withColumn("partition", count_below(col("doc_id"), range_bounds))
    ordered = bucketed.repartitionById(
        len(range_bounds), "partition"
    ).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, _SHARD_SCHEMA).write.options(**LARGE_ROWS).parquet(
        (store / "shards").uri
    )

    sizes = _read_table(store, "shards", _SHARD_SCHEMA).select("shard", "n_tokens")
    index = with_window_aggregates(
        sizes, [], ["shard"], shard_stop=running_sum("n_tokens")
    )
    index = index.selectExpr(
        "shard", "shard_stop - n_tokens AS shard_start", "shard_stop"
    )
    index.write.parquet((store / "index").uri)


def read_documents(
    spark: SparkSession,
    folder: PathLike,
    min_doc_id: int = -(2**63),
    max_doc_id: int = 2**63 - 1,
) -> DataFrame:
    """Read stored documents (all by default) as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's offset in the global token stream, and ``ids`` holds little-endian
    uint32 values. Given an inclusive ``doc_id`` range, only those documents' symbols are expanded.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_grammars(batches):
            doc_ids = np.array(shard["doc_ids"], np.int64)
            start_idx = np.searchsorted(doc_ids, min_doc_id)
            stop_idx = np.searchsorted(doc_ids, max_doc_id, "right")
            if start_idx >= stop_idx:
                continue
            offsets = np.cumsum([0, *shard["doc_tokens"]])[start_idx : stop_idx + 1]
            ids = Ragged(grammar.expand(offsets[0], offsets[-1]), offsets - offsets[0])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start_idx:stop_idx],
                    "start": shard["shard_start"] + offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }
            )

    overlaps_range = (col("last_doc_id") >= min_doc_id) & (
        col("first_doc_id") <= max_doc_id
    )
    shards = _read_indexed_shards(spark, folder).where(overlaps_range)
    return shards.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: PathLike, start: int, stop: int
) -> DataFrame:
    """Read ``[start, stop)`` of the global token stream as one (``start``, ``ids``) row per shard."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_grammars(batches):
            slice_start = max(start, shard["shard_start"])
            ids = grammar.expand(
                slice_start - shard["shard_start"], stop - shard["shard_start"]
            )
            yield pa.record_batch({"start": [slice_start], "ids": [ids.tobytes()]})

    overlaps_range = (col("shard_stop") > start) & (col("shard_start") < stop)
    index = _read_table(SharedPath(spark, os.fspath(folder)), "index", _INDEX_SCHEMA)
    min_shard, max_shard = (
        index.where(overlaps_range).agg(F.min("shard"), F.max("shard")).first()
    )
    shards = _read_indexed_shards(spark, folder).where(
        col("shard").between(min_shard, max_shard)
    )
    return shards.mapInArrow(decode, "start long, ids binary")


def _read_table(store: SharedPath, name: str, schema: str) -> DataFrame:
    return (store / name).read_parquet(StructType.fromDDL(schema))


def _read_indexed_shards(spark: SparkSession, folder: PathLike) -> DataFrame:
    store = SharedPath(spark, os.fspath(folder))
    return _read_table(store, "shards", _SHARD_SCHEMA).join(
        _read_table(store, "index", _INDEX_SCHEMA), "shard"
    )


def _iter_grammars(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    reuse_freed_memory()
    for batch in batches:
        for row_idx in range(batch.num_rows):
            (shard,) = batch.slice(row_idx, 1).to_pylist()
            rules, lengths, sequence = (
                decompress(shard[name]) for name in _GRAMMAR_COLUMNS
            )
            yield shard, Grammar(
                shard["terminals"], rules.reshape(-1, 2), lengths, sequence
            )
