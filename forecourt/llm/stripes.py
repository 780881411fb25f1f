"""Single-pass phrase counting over a corpus using the stripes pattern (Lin and Dyer, 2010).

Stripes are built for each slice of text and shuffled as payloads to the shards that own them. Each
shard sums its stripes element-wise before filtering out rare phrases. Shuffle volume is therefore
linear in the corpus size, regardless of the minimum count.

Each task writes a bounded number of payloads. A corpus that needs more shards uses additional
rounds, in which each task merges some of a shard's payloads and repartitions them into sub-shards.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length, pmod, xxhash64

from forecourt.llm.batches import reuse_freed_memory, slice_batches
from forecourt.llm.corpus import group_round_robin
from forecourt.llm.stripe_table import (
    SHARD_PAYLOAD_SCHEMA,
    STRIPE_SCHEMA,
    filter_frequent_stripes,
    build_stripes,
    merge_stripes,
    phrase_hashes,
    to_shard_payloads,
)
from forecourt.session import fixed_shuffle_width

# Bytes of text whose stripes a task holds in memory at once, on either the map or the reduce side.
SLICE_BYTES = 4 << 20
FAN_OUT = 256

_SAMPLED_BYTES_PER_SHARD = 16 << 10
_MOST_HEAVY_PHRASES = 1 << 20


def count_stripes(texts: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Return stripes for phrases of up to ``max_words`` words seen at least ``min_count`` times.

    ``texts`` must have non-null ``text`` and ``lang`` columns. Each output row has a ``lang``, a
    ``prefix``, its ``total`` count, and a ``next`` map of the words that extend it to a frequent
    phrase. The empty prefix is counted once per word. A common prefix is split across several rows
    with disjoint entries and partial totals that sum to its count.
    """
    size = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    min_shards = -(-size // SLICE_BYTES)
    shard_counts = [FAN_OUT]
    while shard_counts[-1] < min_shards:
        shard_counts.append(
            shard_counts[-1] * min(FAN_OUT, -(-min_shards // shard_counts[-1]))
        )
    heavy_hashes = _sample_heavy_phrases(texts, max_words - 1, size, shard_counts[-1])
    n_tasks = max(min_shards, fixed_shuffle_width(texts.sparkSession))

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for batch in slice_batches(batches, SLICE_BYTES):
            yield to_shard_payloads(
                build_stripes(batch, max_words), heavy_hashes, shard_counts[0]
            )

    def reshard(grouped: GroupedData, n_shards: int) -> DataFrame:
        def merge_and_partition(payloads: pa.Table) -> pa.Table:
            return pa.table(
                to_shard_payloads(merge_stripes(payloads), heavy_hashes, n_shards)
            )

        return grouped.applyInArrow(merge_and_partition, SHARD_PAYLOAD_SCHEMA)

    def merge_and_filter(payloads: pa.Table) -> pa.Table:
        reuse_freed_memory()
        return filter_frequent_stripes(merge_stripes(payloads, min_count), min_count)

    def group_by_salted_shard(payloads: DataFrame, n_shards: int) -> GroupedData:
        n_salts = shard_counts[-1] // n_shards
        salted_key = col("shard") * n_salts + pmod(xxhash64("spellings"), lit(n_salts))
        return group_round_robin(
            payloads.withColumn("bundle", salted_key), "bundle", col("bundle"), n_tasks
        )

    payloads = texts.mapInArrow(build_payloads, SHARD_PAYLOAD_SCHEMA)
    for n_shards, next_shards in zip(shard_counts, shard_counts[1:]):
        payloads = reshard(group_by_salted_shard(payloads, n_shards), next_shards)
    return group_by_salted_shard(payloads, shard_counts[-1]).applyInArrow(
        merge_and_filter, STRIPE_SCHEMA
    )


def _sample_heavy_phrases(
    texts: DataFrame, max_words: int, size: int, n_shards: int
) -> np.ndarray:
    """Return the sorted hashes of phrases occurring at least once per 100 bytes of one shard's text.

    These heavy hitters are only used to mitigate skew, so a sampled top-k list is sufficient.
    """

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            levels = build_stripes(batch, max_words)
            for level, hashes in zip(levels, phrase_hashes(levels)):
                level_counts = pa.record_batch(
                    {"hash": hashes.view(np.int64), "count": level.counts}
                )
                yield level_counts.filter(level.counts > 1)

    sample_bytes = min(size, _SAMPLED_BYTES_PER_SHARD * n_shards)
    counts = texts.sample(sample_bytes / size, seed=0).mapInArrow(
        count_phrases, "hash long, count long"
    )
    totals = counts.groupBy("hash").agg(F.sum("count").alias("count"))
    heavy_hitters = totals.where(100 * col("count") >= sample_bytes / n_shards)
    top_phrases = (
        heavy_hitters.orderBy(desc("count")).limit(_MOST_HEAVY_PHRASES).toArrow()
    )
    return np.sort(top_phrases["hash"].to_numpy().view(np.uint64))
