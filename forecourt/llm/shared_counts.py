"""Distributed aggregation of per-block key counts into corpus-wide totals, without a collect.

Each block sends its local counts to the shards that own the keys, one row of packed arrays per
shard. That row doubles as a request: the shard sums all rows and responds to each with the totals
in the same key order. A key is therefore shuffled once per block, regardless of its frequency.

Block and shard counts both grow with the corpus, so one row per pair would scale quadratically.
Large shard counts therefore use multi-round tree aggregation, where a block only addresses shard
groups. For each group, a team of blocks merges its requests, forwards them to the group's
sub-shards as a single block would, and propagates the totals back to its members.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from forecourt.llm.batches import Ragged, numbered, concat_ranges
from forecourt.llm.corpus import group_round_robin

QUESTIONS = "block long, shard int, keys binary, counts binary"
_ANSWERS = "block long, shard int, totals binary, n_counted long"

# Maximum rows a task receives per shard. Above this, blocks are pre-aggregated in teams.
FAN_IN = 1 << 16
# Maximum rows a block or team emits. Up to this limit, per-row overhead is small relative to the
# keys, whereas an extra round would reshuffle nearly all of them.
FAN_OUT = 1 << 13


def plan_rounds(shards: int) -> list[int]:
    """Return per-round shard counts reaching at least ``shards`` in the fewest equal-fan-out rounds."""
    n_rounds = next(n for n in count(1) if FAN_OUT**n >= shards)
    fan_out = next(n for n in count(1) if n**n_rounds >= shards)
    return [fan_out ** (i + 1) for i in range(n_rounds)]


def build_count_requests(
    block: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Partition a block's sorted, distinct 64-bit ``keys`` into per-shard requests. Counts may be 0."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.int32
    )
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    offsets = np.append(starts, len(keys))
    return pa.record_batch(
        {
            "block": np.full(len(starts), block),
            "shard": shard_ids[starts],
            "keys": Ragged(keys, offsets).to_binary(),
            "counts": pack_counts(counts, offsets),
        }
    )


def resolve_count_requests(
    asked: DataFrame,
    blocks: int,
    shards: int,
    fan_in: int = FAN_IN,
    finer: Sequence[int] = (),
) -> DataFrame:
    """Return one row of ``totals`` per request from about ``blocks`` blocks to ``shards`` shards.

    ``finer`` holds the shard counts of the remaining rounds from :func:`plan_rounds`. Summed over
    all rows, ``n_counted`` is the number of distinct keys with a positive total.
    """
    if blocks <= fan_in and not finer:
        by_shard = group_round_robin(asked, "shard", col("shard"), shards)
        return by_shard.applyInArrow(_resolve_shard, _ANSWERS)
    # Size teams to hold about as many keys as a final shard, with a bounded number of rows per key.
    next_shards, final_shards = (finer[0], finer[-1]) if finer else (shards, shards)
    n_teams = max(final_shards // shards, -(-blocks // fan_in))
    by_team = asked.withColumn("team", pmod(xxhash64("block"), lit(n_teams)))
    by_team = by_team.groupBy("shard", "team")

    def merge_team_requests(requests: pa.Table) -> pa.Table:
        keys, sums, _ = _sum_by_key(requests)
        return pa.table(
            build_count_requests(requests["team"][0].as_py(), keys, sums, next_shards)
        )

    merged_requests = by_team.applyInArrow(merge_team_requests, QUESTIONS)
    responses = resolve_count_requests(
        merged_requests, n_teams, next_shards, fan_in, finer[1:]
    )
    responses = responses.withColumn(
        "group", expr(f"int(shard div {next_shards // shards})")
    )
    return by_team.cogroup(responses.groupBy("group", "block")).applyInArrow(
        _propagate_totals, _ANSWERS
    )


def extract_totals(responses: pa.Table) -> np.ndarray:
    """Return the totals from one block's responses, in key order."""
    return unpack_counts(responses.sort_by("shard")["totals"])


def _sum_by_key(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, Ragged]:
    """Return the distinct keys, their summed counts, and each row's indices into those keys."""
    keys, offsets = Ragged.from_binary(asked["keys"], np.uint64)
    unique_keys, key_indices = numbered(keys)
    sums = np.zeros(len(unique_keys), np.int64)
    np.add.at(sums, key_indices, unpack_counts(asked["counts"]))
    return unique_keys, sums, Ragged(key_indices, offsets)


def _build_responses(
    asked: pa.Table, places: Ragged, totals: np.ndarray, n_counted: int
) -> pa.Table:
    return pa.table(
        {
            "block": asked["block"],
            "shard": asked["shard"],
            "totals": pack_counts(totals[places.values], places.offsets),
            "n_counted": n_counted * (np.arange(asked.num_rows) == 0),
        }
    )


def _resolve_shard(asked: pa.Table) -> pa.Table:
    _, sums, key_indices = _sum_by_key(asked)
    return _build_responses(asked, key_indices, sums, np.count_nonzero(sums))


def _propagate_totals(asked: pa.Table, of_team: pa.Table) -> pa.Table:
    n_counted = of_team["n_counted"].to_numpy().sum()
    return _build_responses(
        asked, _sum_by_key(asked)[2], extract_totals(of_team), n_counted
    )


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode rows of counts as little-endian base-128 varints; the high bit marks the last byte."""
    multibyte = np.flatnonzero(counts > 127)
    n_leading = (np.frexp(counts[multibyte])[1] - 1) // 7
    last_bytes = counts.astype(np.uint8)
    last_bytes[multibyte] = counts[multibyte] >> 7 * n_leading
    count_idx = np.repeat(multibyte, n_leading)
    packed = np.insert(
        last_bytes | 128,
        count_idx,
        counts[count_idx] >> 7 * concat_ranges(0, n_leading) & 127,
    )
    return Ragged(packed, offsets + np.searchsorted(count_idx, offsets)).to_binary()


def unpack_counts(rows: pa.ChunkedArray) -> np.ndarray:
    packed = Ragged.from_binary(rows).values
    ends = np.flatnonzero(packed > 127)
    counts = (packed[ends] & 127).astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    for offset in range(1, widths.max(initial=1)):
        pending = np.flatnonzero(widths > offset)
        counts[pending] = counts[pending] << 7 | packed[ends[pending] - offset]
    return counts
