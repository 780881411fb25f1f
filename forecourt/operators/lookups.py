"""Joins between a large table and a lookup table that may be too large to broadcast.

Each returns the same rows as a plain join at any scale. They only change which rows are shuffled
and how they are partitioned, without relying on adaptive query execution. Broadcasts are bounded
in size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from forecourt.operators.joins import attach
from forecourt.session import broadcast_limit, fixed_shuffle_width, estimate_size_bytes

# A Bloom filter has at most 2^20 blocks of 256 bits. Its false positive rate is 2% with 30 million
# keys and 36% with 100 million.
FILTER_BLOCK_BITS = 20
_WORDS_PER_BLOCK = 4
# Above this key count, most absent keys are false positives and the filter is not worth its scan.
MOST_FILTERED_KEYS = 120_000_000

# Maximum size of a numeric or decimal field in a broadcast row.
_FIELD_BYTES = 24

_PARTS_PER_TASK = 4


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose integer ``key`` may be in ``keys`` and definite non-matches.

    Uses a split-block Bloom filter, in which each key sets one bit in every word of one block. Only
    non-empty blocks are stored, so few keys give a small filter. Too many keys just saturate it
    until every row passes. ``rows`` is scanned once per output and is never shuffled.
    """
    key_hash = f"xxhash64(bigint(`{key}`))"
    block_index = f"shiftright({key_hash}, 32) & {(1 << FILTER_BLOCK_BITS) - 1}"
    masks = {
        f"_word{n}": f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(_WORDS_PER_BLOCK)
    }
    words = [expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items()]
    blocks = broadcast(keys.groupBy(expr(f"{block_index} AS _block")).agg(*words))
    all_bits_set = " AND ".join(
        f"({word} & {mask}) <> 0" for word, mask in masks.items()
    )
    might_contain = expr(f"({block_index}) = _block AND {all_bits_set}")
    return rows.join(blocks, might_contain, "left_semi"), rows.join(
        blocks, might_contain, "left_anti"
    )


def fits_broadcast(table: DataFrame, max_rows: int) -> bool:
    """Return whether a numeric table of up to ``max_rows`` rows fits the broadcast threshold."""
    max_bytes = (max_rows + 1) * len(table.columns) * _FIELD_BYTES
    return max_bytes <= broadcast_limit(table.sparkSession)


def optional_lookup(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join on an integer ``key`` that is null in many of the ``rows``.

    Null keys all hash to one partition, causing skew. These rows are instead shuffled on a
    synthetic key, hashed from ``spread_by``, which the join condition prevents from matching.
    """
    shuffle_key = coalesce(key, xxhash64(spread_by))
    condition = (shuffle_key == col("_key")) & isnotnull(key)
    return rows.join(table.withColumnRenamed(key, "_key"), condition, "left").drop(
        "_key"
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys exceeding a quarter of the average partition, with their salt count ``_parts``.

    There are fewer than four hot keys per shuffle partition, regardless of the row count.
    """
    num_buckets = _PARTS_PER_TASK * fixed_shuffle_width(rows.sparkSession)
    agg_exprs = expr("count(*) AS _rows"), expr("grouping_id() AS _is_total")
    # The grand total is computed with the per-key counts and sorts first, so one top-N has both.
    key_counts = (
        rows.groupingSets([keys, []], *keys).agg(*agg_exprs).orderBy(desc("_rows"))
    )
    return (
        key_counts.limit(num_buckets)
        .selectExpr("collect_list(struct(*)) AS _counts", "max(_rows) AS _total")
        .selectExpr("inline(_counts)", "_total")
        .where(f"_is_total = 0 AND _rows * {num_buckets} > _total")
        .selectExpr(*keys, f"ceil(_rows * {num_buckets} / _total) AS _parts")
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    heavy: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the ``keys`` that are skewed in ``rows``.

    Rows with a hot key, including null, are salted by a hash of ``spread_by``, and that key's rows
    in ``table`` are replicated for each salt. Other keys are joined as usual. Pass the result of
    :func:`find_hot_keys` as ``heavy`` if it can be computed from something cheaper than ``rows``.
    """
    hot_keys = broadcast(find_hot_keys(rows, keys) if heavy is None else heavy)
    num_salts = coalesce("_parts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return attach(df, hot_keys, keys).withColumn("_part", salt).drop("_parts")

    salted = with_salt(rows, pmod(xxhash64(spread_by), num_salts))
    replicated = with_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_part"], how).drop("_part")


def join_dimension(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    like_rows: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join a dimension table with :func:`salted_join`, detecting hot keys from ``like_rows``.

    If Spark auto-broadcasts the table, ``rows`` is not shuffled and skew does not matter. A plain
    join is used in that case, which avoids scanning ``like_rows``.
    """
    if estimate_size_bytes(table) <= broadcast_limit(rows.sparkSession):
        return rows.join(table, key, how)
    return salted_join(
        rows, table, [key], spread_by, how, find_hot_keys(like_rows, [key])
    )
