"""A sharded table of five counts per 64-bit key, updated and queried by blocks of text.

The table has levels, each with its own keys, and is sharded by key range. A block sends each
distinct key once, regardless of frequency, in one row of packed arrays per level and shard.
Responses preserve the key order of the request, so they omit the keys.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from forecourt.llm.batches import (
    Ragged,
    compress,
    decompress,
    numbered,
    reuse_freed_memory,
)
from forecourt.llm.corpus import group_round_robin, cache_per_worker
from forecourt.llm.hashing import HashIndex
from forecourt.llm.shared_counts import pack_counts, unpack_counts

WIDTH = 5
# Approximate number of keys that one task aggregates or looks up at a time.
KEYS_PER_TASK = 1 << 20

# Most counts are 0, so ``counts`` stores only nonzero ones. ``marks`` is a one-byte mask per key.
QUESTIONS = "block long, level int, shard int, keys binary"
COUNTS = f"{QUESTIONS}, marks binary, counts binary"
_ANSWERS = "block long, level int, shard int, marks binary, counts binary"
_BITS = (1 << np.arange(WIDTH)).astype(np.uint8)
_MARKED = np.arange(1 << WIDTH)[:, None] & _BITS > 0
_N_MARKED = bytes(bitmask.bit_count() for bitmask in range(256))


class KeyCounts(NamedTuple):
    """Sorted, distinct ``keys`` with one row of ``counts`` per key."""

    keys: np.ndarray
    counts: np.ndarray


class HotKeyCounts(NamedTuple):
    """A level's most frequent keys with one row of ``counts`` per key."""

    keys: HashIndex
    counts: np.ndarray


def estimate_task_count(keys: int) -> int:
    return keys // KEYS_PER_TASK + 1


def build_lookup_requests(
    block: int, level: int, keys: np.ndarray, shards: int
) -> pa.Table:
    """Build per-shard lookup requests for a block's sorted, distinct ``keys``."""
    shard_min_keys = np.arange(shards, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // shards
    )
    bounds = np.append(np.searchsorted(keys, shard_min_keys), len(keys))
    shard_ids = np.flatnonzero(np.diff(bounds)).astype(np.int32)
    return pa.table(
        {
            "block": np.full(len(shard_ids), block),
            "level": np.full_like(shard_ids, level),
            "shard": shard_ids,
            "keys": Ragged(keys, np.unique(bounds)).to_binary(),
        }
    )


def build_count_updates(
    block: int, level: int, entries: KeyCounts, shards: int
) -> pa.Table:
    """Build per-shard updates that add a block's ``entries`` to the table."""
    requests = build_lookup_requests(block, level, entries.keys, shards)
    offsets = Ragged.from_binary(requests["keys"], np.uint64).offsets
    return pa.table(
        _get_routing_columns(requests)
        | {"keys": requests["keys"]}
        | _pack_count_columns(entries.counts, offsets)
    )


def aggregate_counts(added: DataFrame, shards: int) -> DataFrame:
    """Aggregate one level's updates from :func:`build_count_updates`.

    Return the level's table rows, which have a null ``block``, and one acknowledgment per update.
    Of the blocks that sent a key, exactly one gets the total of that key's first count in its
    acknowledgment.
    """
    return group_round_robin(added, "shard", col("shard"), shards).applyInArrow(
        _aggregate_shard, COUNTS
    )


def assign_shard_slots(spark: SparkSession, shards: int, buckets: int) -> Column:
    """Map each ``shard`` to a slot ID that Spark's hash distributes evenly across the buckets.

    Hashing shard IDs directly would leave some buckets empty and put several shards in others.
    """
    bucket_window = Window.partitionBy(pmod(F.hash("id"), lit(buckets))).orderBy("id")
    candidates = spark.range(16 * shards).withColumn(
        "turn", row_number().over(bucket_window)
    )
    slots = [row.id for row in candidates.orderBy("turn", "id").take(shards)]
    return get(lit(np.array(slots, np.int64)), "shard")


def lookup_counts(
    asked: DataFrame, table: DataFrame, shards: int, keys: int
) -> DataFrame:
    """Return a response for each request from :func:`build_lookup_requests`.

    ``keys`` is the maximum number of requested keys per level. Both inputs have their shard's
    ``slot``, so a table bucketed by it is not shuffled. Shards are replicated, once per group of
    blocks, only when the requests have more keys than the table.
    """
    n_replicas = estimate_task_count(keys // shards)
    if n_replicas == 1:
        cogrouped = asked.groupBy("slot").cogroup(table.groupBy("slot"))
        return cogrouped.applyInArrow(_lookup_shard, _ANSWERS)

    def group_by_replica(rows: DataFrame) -> GroupedData:
        keyed_rows = rows.withColumn(
            "copy", col("team").cast("long") * shards + col("shard")
        )
        return group_round_robin(keyed_rows, "copy", col("copy"), n_replicas * shards)

    asked = asked.withColumn("team", pmod(xxhash64("block"), lit(n_replicas)))
    table = table.withColumn("team", explode(sequence(lit(0), lit(n_replicas - 1))))
    return (
        group_by_replica(asked)
        .cogroup(group_by_replica(table))
        .applyInArrow(_lookup_shard, _ANSWERS)
    )


def extract_counts(responses: pa.Table, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return key indices and nonzero count rows from one block's responses or acknowledgments."""
    rows = _filter_level(responses, level).sort_by("shard")
    marks = Ragged.from_binary(rows["marks"]).values
    nonzero_indices = np.flatnonzero(marks != 0)
    return nonzero_indices, _unpack_count_columns(
        marks.take(nonzero_indices), rows["counts"]
    )


def broadcast_hot_keys(
    table: DataFrame, n_levels: int, keys_per_row: int
) -> Callable[[], list[HotKeyCounts]]:
    """Broadcast each row's highest-count keys and return a getter that lists them by level."""

    def select_hot_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys, counts = _deserialize_entries(row)
            max_counts = np.maximum.reduce(list(counts.T))
            top_indices = np.sort(np.argsort(-max_counts, kind="stable")[:keys_per_row])
            level = {"level": pa.array([row["level"]], pa.int32())}
            yield pa.record_batch(
                level
                | _serialize_entries(KeyCounts(keys[top_indices], counts[top_indices]))
            )

    spark = table.sparkSession
    rows = table.where(lit(keys_per_row > 0)).select("level", "keys", "marks", "counts")
    hot_keys = spark.sparkContext.broadcast(
        rows.mapInArrow(select_hot_keys, rows.schema).toArrow()
    )

    def merge_level(level: int) -> HotKeyCounts:
        empty = KeyCounts(np.zeros(0, np.uint64), np.zeros((0, WIDTH), np.int64))
        shard_entries = map(
            _deserialize_entries, _filter_level(hot_keys.value, level).to_pylist()
        )
        keys, counts = map(np.concatenate, zip(empty, *shard_entries))
        sort_indices = np.argsort(keys, kind="stable")
        downcast = counts.astype(np.min_scalar_type(-1 - counts.max(initial=0)))
        return HotKeyCounts(
            HashIndex(keys[sort_indices]), downcast.take(sort_indices, axis=0)
        )

    return cache_per_worker(
        spark, lambda: [merge_level(level) for level in range(n_levels)]
    )


def _aggregate_shard(added: pa.Table) -> pa.Table:
    reuse_freed_memory()
    update_keys = Ragged.from_binary(added["keys"], np.uint64)
    keys, inverse_indices = numbered(update_keys.values)
    counts = _unpack_count_columns(
        Ragged.from_binary(added["marks"]).values, added["counts"]
    )
    sums = np.zeros((len(keys), WIDTH), np.int64)
    for column in range(WIDTH):
        np.add.at(sums[:, column], inverse_indices, counts[:, column])
    representative_indices = np.empty(len(keys), np.int64)
    representative_indices[inverse_indices] = np.arange(len(inverse_indices))
    counts = np.zeros((len(inverse_indices), 1), np.int64)
    counts[representative_indices, 0] = sums[:, 0]
    acks = pa.table(
        _get_routing_columns(added) | _pack_count_columns(counts, update_keys.offsets)
    )
    routing_columns = _get_routing_columns(added[:1]) | {
        "block": pa.nulls(1, pa.int64())
    }
    shard_row = pa.table(routing_columns | _serialize_entries(KeyCounts(keys, sums)))
    return pa.concat_tables([shard_row, acks], promote_options="default")


def _lookup_shard(asked: pa.Table, stored: pa.Table) -> pa.Table:
    if not asked.num_rows:
        return stored.select(["block", "level", "shard", "marks", "counts"])[:0]
    reuse_freed_memory()
    rows_by_level = {row["level"]: row for row in stored.to_pylist()}
    levels = asked["level"].unique().to_pylist()
    return pa.concat_tables(
        _build_responses(_filter_level(asked, level), rows_by_level.get(level))
        for level in levels
    )


def _build_responses(asked: pa.Table, stored: dict | None) -> pa.Table:
    """Build responses from a level's row in this shard, if any, without unpacking the counts."""
    lookup_keys, offsets = Ragged.from_binary(asked["keys"], np.uint64)
    marks = np.zeros(len(lookup_keys), np.uint8)
    counts = Ragged(marks[:0], np.zeros_like(offsets))
    if stored:
        indices = HashIndex(_deserialize_keys(stored)).find(lookup_keys)
        matches = Ragged(indices, offsets).where(indices >= 0)
        stored_marks, stored_counts = _deserialize_counts(stored)
        marks = np.append(stored_marks, np.uint8(0)).take(indices)
        counts = stored_counts.take(matches.values).joined(matches.offsets)
    count_columns = {
        "marks": Ragged(marks, offsets).to_binary(),
        "counts": counts.to_binary(),
    }
    return pa.table(_get_routing_columns(asked) | count_columns)


def _get_routing_columns(rows: pa.Table) -> dict[str, pa.ChunkedArray]:
    return {name: rows[name] for name in ("block", "level", "shard")}


def _filter_level(rows: pa.Table, level: int) -> pa.Table:
    return rows.filter(rows["level"].to_numpy() == level)


def _pack_count_columns(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Sparse-encode counts as rows starting at the key ``offsets``. Omitted trailing counts are 0."""
    is_nonzero, width = counts != 0, counts.shape[1]
    nonzero_counts = Ragged(counts.reshape(-1), offsets * width).where(is_nonzero)
    marks = Ragged(is_nonzero.view(np.uint8) @ _BITS[:width], offsets)
    return {"marks": marks.to_binary(), "counts": pack_counts(*nonzero_counts)}


def _unpack_count_columns(
    marks: np.ndarray, packed: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    is_nonzero = _MARKED.take(marks, axis=0)
    counts = np.zeros(is_nonzero.size, np.int64)
    counts[np.flatnonzero(is_nonzero)] = unpack_counts(packed)
    return counts.reshape(-1, WIDTH)


def _serialize_entries(entries: KeyCounts) -> dict[str, list[bytes]]:
    """Serialize entries as one compressed row, delta-encoding the sorted keys to save space."""
    deltas = np.diff(entries.keys, prepend=np.uint64(0))
    packed = _pack_count_columns(entries.counts, np.array([0, len(deltas)]))
    frames = {
        name: [zstandard.compress(column[0].as_py(), 1)]
        for name, column in packed.items()
    }
    return {"keys": [compress(deltas.view("<u4").reshape(-1, 2).T)]} | frames


def _deserialize_keys(row: dict) -> np.ndarray:
    return np.cumsum(
        np.stack(decompress(row["keys"]).reshape(2, -1), axis=1).view("<u8")
    )


def _deserialize_counts(row: dict) -> tuple[np.ndarray, Ragged]:
    """Return each key's bitmask and the bytes of its packed counts."""
    marks = zstandard.decompress(row["marks"])
    packed = np.frombuffer(zstandard.decompress(row["counts"]), np.uint8)
    varints = Ragged(packed, np.flatnonzero(np.append(True, packed > 127)))
    nonzero_per_key = np.frombuffer(b"\0" + marks.translate(_N_MARKED), np.uint8)
    return np.frombuffer(marks, np.uint8), varints.joined(
        np.cumsum(nonzero_per_key, dtype=np.int64)
    )


def _deserialize_entries(row: dict) -> KeyCounts:
    marks, counts = (zstandard.decompress(row[name]) for name in ("marks", "counts"))
    return KeyCounts(
        _deserialize_keys(row),
        _unpack_count_columns(np.frombuffer(marks, np.uint8), pa.array([counts])),
    )
