"""Joins on keys that may be heavily skewed."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from forecourt.session import fixed_shuffle_width
from forecourt.storage.scratch import materialize, materialize_observed


def filter_by_referenced_keys(table: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """Return the rows of a large ``table`` whose ``key`` occurs in ``rows``.

    The keys are materialized first to collect statistics. Their min/max range enables file
    skipping, and Spark broadcasts a small key set, which avoids shuffling the table.
    """
    return ReferencedKeyFilter(rows.select(key), key).pick_from(table, key)


class ReferencedKeyFilter:
    """Filters tables by foreign keys in materialized ``rows``, collecting all ranges in one pass."""

    def __init__(self, rows: DataFrame, *columns: str):
        min_exprs = {f"lowest_{column}": F.min(column) for column in columns}
        max_exprs = {f"highest_{column}": F.max(column) for column in columns}
        self.rows, self._seen = materialize_observed(rows, **min_exprs, **max_exprs)

    def pick_from(self, table: DataFrame, key: str, column: str = "") -> DataFrame:
        """Like :func:`filter_by_referenced_keys`; ``column`` names the foreign key if it differs."""
        column = column or key
        key_range = self._seen[f"lowest_{column}"], self._seen[f"highest_{column}"]
        keys = self.rows.select(col(column).alias(key)).distinct()
        return table.where(col(key).between(*key_range)).join(keys, key, "left_semi")


def with_match_flag(
    rows: DataFrame, table: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` for whether ``key`` exists in ``table``, where it must be unique."""
    joined = rows.join(table.select(key, lit(True).alias(flag)), key, "left")
    return joined.withColumn(flag, col(flag).isNotNull())


def attach(
    rows: DataFrame, per_group: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``per_group``, which has one row per key, using null-safe equality.

    The null-safe comparison also gives each side its own shuffle. Adaptive query execution (AQE)
    needs this to split a hot key, which it cannot do if the join reuses an aggregation's shuffle.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return rows.join(per_group.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row with a join, as a window would put a group in one task."""
    rows = materialize(rows)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return attach(rows, rows.groupBy(*keys).agg(*agg_exprs), keys)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int = 1000,
    like_left: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join that distributes each hot key's matches across tasks.

    AQE balances a join by input size, which helps little when the output is far larger. Here each
    key's cross product is treated as a grid and split into tiles of about ``tile_rows`` rows per
    side. Both inputs are read more than once, so they should be cheap or materialized. If given,
    ``like_left`` is counted instead of ``left`` and should have similar row counts per key.
    """

    def count_bands(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(ceil(count("*") / tile_rows).alias(name))

    left_proxy = left if like_left is None else like_left
    grids = count_bands(left_proxy, "_rows").join(
        count_bands(right, "_columns"), list(keys)
    )
    grids = materialize(grids.where("_rows > 1 OR _columns > 1"))
    tile_keys = [*keys, "_rows_band", "_columns_band"]
    num_partitions = fixed_shuffle_width(left.sparkSession)

    def assign_tiles(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
        hashed_band = pmod(xxhash64(*df.columns), coalesce(axis, lit(1)))
        all_bands = explode(sequence(lit(0), coalesce(other_axis, lit(1)) - 1))
        tiled = attach(df, grids, keys).select(
            *df.columns,
            hashed_band.alias(f"{axis}_band"),
            all_bands.alias(f"{other_axis}_band"),
        )
        # Both sides are already partitioned by tile, so broadcasting either would only add cost.
        return tiled.repartition(num_partitions, *tile_keys).hint("merge")

    joined = assign_tiles(left, "_rows", "_columns").join(
        assign_tiles(right, "_columns", "_rows"), tile_keys
    )
    return joined.drop("_rows_band", "_columns_band")
