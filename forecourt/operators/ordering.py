"""Row numbers and running aggregates over groups of any size.

A window function sends each group to a single task. These operators instead range-partition the
rows into slices, so a large group spans several. Each slice is aggregated independently and then
merged with its carry: the partial aggregate from the group's other slices.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_first,
    exists,
    from_json,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from forecourt.operators.joins import attach
from forecourt.session import fixed_shuffle_width, size_tasks_for
from forecourt.storage.scratch import materialize, materialize_observed

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_POSITION_BITS = 33

_SAMPLES_PER_SLICE = 100


class SortKey(NamedTuple):
    """A column to sort by. Unlike Spark's sort orders, it supports comparison and reversal."""

    name: str
    descending: bool = False
    nulls_last: bool = False

    def sort_order(self, reverse: bool = False) -> Column:
        nulls_first_fn = asc_nulls_first
        nulls_last_fn = asc_nulls_last
        if self.descending != reverse:
            nulls_first_fn = desc_nulls_first
            nulls_last_fn = F.desc_nulls_last
        return (nulls_last_fn if self.nulls_last != reverse else nulls_first_fn)(
            self.name
        )

    def follows(self, other: Column, if_equal: Column) -> Column:
        """Return whether the row's value sorts after ``other``, or ``if_equal`` on a tie."""
        value = col(self.name)
        by_value = value < other if self.descending else value > other
        by_null = (value if self.nulls_last else other).isNull()
        return when(value.eqNullSafe(other), if_equal).otherwise(
            coalesce(by_value, by_null)
        )


Order = Sequence[SortKey | str]


def desc_nulls_last(name: str) -> SortKey:
    return SortKey(name, descending=True, nulls_last=True)


class WindowAggregate(NamedTuple):
    """An aggregate up to the current row, from it onward (``backward``), or over the whole group.

    ``within`` lists additional columns that partition each group into subgroups.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    merge: Callable[[Column, Column], Column]
    whole_group: bool = False
    backward: bool = False
    within: tuple[str, ...] = ()


def running_sum(value: Column | str) -> WindowAggregate:
    """Sum the non-null values up to and including the current row."""
    return WindowAggregate(
        F.sum, value, lambda carry, local: coalesce(carry + local, carry, local)
    )


def running_count() -> WindowAggregate:
    """Number the rows of each group, starting at 1."""
    return running_sum(lit(1))


def running_max(value: Column | str, *within: str) -> WindowAggregate:
    """Take the maximum non-null value up to and including the current row."""
    return WindowAggregate(F.max, value, greatest, within=within)


def remaining_min(value: Column | str, *within: str) -> WindowAggregate:
    """Take the minimum non-null value over the current row and all following rows."""
    return WindowAggregate(F.min, value, least, backward=True, within=within)


def group_sum(value: Column | str) -> WindowAggregate:
    """Sum the non-null values over the current row's whole group."""
    return WindowAggregate(F.sum, value, coalesce, whole_group=True)


def with_window_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Order, **aggregates: WindowAggregate
) -> DataFrame:
    """Add one column per named window aggregate. ``order`` must be unique within each group.

    The rows are shuffled once, directly to their slice's partition. Only groups that contain a
    slice boundary need a carry, so each slice has at most two such groups.
    """
    rows, metrics = materialize_observed(rows, count=F.count("*"))
    num_slices = fixed_shuffle_width(rows.sparkSession)
    sort_keys = _to_sort_keys([*keys, *order])
    bounds = _sample_range_bounds(rows, sort_keys, num_slices, metrics["count"])
    sliced = rows.withColumn(
        "_slice", _count_bounds_before(bounds, sort_keys, num_slices)
    )

    def group_has_bound(index: Column) -> Column:
        bound = get(bounds, index)
        return reduce(
            and_, (bound[key].eqNullSafe(col(key)) for key in keys), lit(True)
        )

    split_groups = sliced.where(
        group_has_bound(col("_slice") - 1) | group_has_bound(col("_slice"))
    )
    partial_df = _aggregate_within_slices(
        sliced.repartitionById(num_slices, "_slice"), keys, order, aggregates
    )
    return _merge_slice_aggregates(
        partial_df, split_groups, keys, aggregates, are_few=True
    ).select(*rows.columns, *aggregates)


def with_segmented_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    segment: Column,
    wanted: Column,
    like_rows: DataFrame | None = None,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Return the ``wanted`` rows of :func:`with_window_aggregates`, using predefined slices.

    This avoids materializing all rows for sampling. ``segment`` splits the large groups: it must be
    non-decreasing in their sort order, and null on every row of the other groups. Unsplit groups
    are fully aggregated in one task, so only their ``wanted`` rows are materialized.

    Each direction and subgrouping needs another sort, so the rows are counted to keep tasks small.
    Pass ``like_rows``, a stored table with at least as many rows, to count that instead.
    """
    is_split = col("_slice").isNotNull()
    sliced = rows.withColumn("_slice", segment).repartition("_slice", *keys)
    with size_tasks_for(rows if like_rows is None else like_rows):
        partial_df = materialize(
            _aggregate_within_slices(sliced, keys, order, aggregates).where(
                is_split | wanted
            )
        )
    merged = _merge_slice_aggregates(
        partial_df, partial_df.where(is_split), keys, aggregates
    )
    return merged.select(*rows.columns, *aggregates).where(wanted)


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number with a single shuffle. ``order`` must be unique per row.

    Partition offsets are computed from just one row count per partition.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _POSITION_BITS)
    position = col("_id") % 2**_POSITION_BITS
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1
    )
    offset = lit(np.fromiter(offsets, np.int64))[partition_id.cast("int")]
    return sorted_df.select((offset + position).alias(name), *rows.columns)


def _to_sort_keys(order: Order) -> list[SortKey]:
    return [SortKey(key) if isinstance(key, str) else key for key in order]


def _sample_range_bounds(
    rows: DataFrame, order: list[SortKey], num_slices: int, row_count: int
) -> Column:
    """Return a constant array of range bounds that split a size-limited sample into equal slices.

    The bounds only affect load balancing: any other bounds would give the same result.
    """
    sample = rows.select([key.name for key in order])
    sample = sample.sample(
        min(_SAMPLES_PER_SLICE * num_slices / max(row_count, 1), 1.0), seed=0
    )
    sorted_sample = sample.repartition(1).sortWithinPartitions(
        [key.sort_order() for key in order]
    )
    json_keys = sorted_sample.select(to_json(struct("*"))).toArrow()[0]
    bounds = [
        json_keys[len(json_keys) * n // num_slices].as_py()
        for n in range(1, num_slices)
        if len(json_keys)
    ]
    return from_json(lit(f"[{','.join(bounds)}]"), ArrayType(sample.schema))


def _count_bounds_before(
    bounds: Column, order: list[SortKey], num_slices: int
) -> Column:
    """Count the bounds that sort before the row, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        def is_after_bound(bound: Column) -> Column:
            follows = lit(False)
            for key in reversed(order):
                follows = key.follows(bound[key.name], if_equal=follows)
            return follows

        probe = F.slice(bounds, count + step, 1)
        return when(exists(probe, is_after_bound), count + step).otherwise(count)

    steps = [1 << bit for bit in reversed(range(num_slices.bit_length()))]
    return F.aggregate(lit(steps), lit(0), advance)


def _aggregate_within_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: dict[str, WindowAggregate],
) -> DataFrame:
    return sliced.withColumns(
        {
            name: spec.aggregate(spec.value).over(
                _build_window_spec(spec, ["_slice", *keys], order, end=0)
            )
            for name, spec in aggregates.items()
        }
    )


def _merge_slice_aggregates(
    partial_df: DataFrame,
    split_groups: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, WindowAggregate],
    are_few: bool = False,
) -> DataFrame:
    """Merge each slice's partial aggregates with the carries from other slices of ``split_groups``.

    Set ``are_few`` to broadcast the carries when few groups are split. The broadcast hint is never
    applied to subgroup (``within``) carries.
    """
    for within in dict.fromkeys(spec.within for spec in aggregates.values()):
        specs = {
            name: spec for name, spec in aggregates.items() if spec.within == within
        }
        slice_keys = ["_slice", *keys, *within]
        totals = [
            spec.aggregate(spec.value).alias(name) for name, spec in specs.items()
        ]
        carries = [
            spec.aggregate(name)
            .over(_build_window_spec(spec, keys, ["_slice"], end=-1))
            .alias(f"_{name}")
            for name, spec in specs.items()
        ]
        carry_df = (
            split_groups.groupBy(slice_keys).agg(*totals).select(*slice_keys, *carries)
        )
        if are_few and not within:
            carry_df = broadcast(carry_df)
        merged = {
            name: spec.merge(col(f"_{name}"), col(name)) for name, spec in specs.items()
        }
        partial_df = attach(partial_df, carry_df, slice_keys).withColumns(merged)
    return partial_df


def _build_window_spec(
    spec: WindowAggregate, keys: Sequence[str], order: Order, end: int
) -> WindowSpec:
    """Build the window, reversing the sort if ``backward``: shrinking frames take quadratic time."""
    sort_orders = [
        key.sort_order(reverse=spec.backward) for key in _to_sort_keys(order)
    ]
    window = Window.partitionBy(*keys, *spec.within).orderBy(*sort_orders)
    frame_end = Window.unboundedFollowing if spec.whole_group else end
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
