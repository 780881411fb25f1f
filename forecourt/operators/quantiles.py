"""Exact quantiles for groups of any size, computed from a cumulative histogram."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from forecourt.operators.ordering import (
    desc_nulls_last,
    group_sum,
    running_sum,
    with_window_aggregates,
)


def cumulative_histogram(
    rows: DataFrame, keys: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Build a cumulative histogram with one row per group and non-null value.

    ``rows_at`` is the value's frequency in the group, ``rows_up_to`` its inclusive cumulative
    frequency in sort order, and ``group_rows`` the group's total count of non-null values.
    """
    counts = (
        rows.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(count("*").alias("rows_at"))
    )
    return with_window_aggregates(
        counts,
        keys,
        [desc_nulls_last(value_col) if descending else value_col],
        rows_up_to=running_sum("rows_at"),
        group_rows=group_sum("rows_at"),
    )


def is_quantile(fraction: Fraction) -> Column:
    """Return whether a histogram row covers the 1-based rank ``ceil(fraction * group_rows)``."""
    if not 0 < fraction <= 1:
        raise ValueError(f"a quantile must be above 0 and at most 1, not {fraction}")
    scaled_rank = col("group_rows") * fraction.numerator
    upper_bound = col("rows_up_to") * fraction.denominator
    lower_bound = upper_bound - col("rows_at") * fraction.denominator
    return (lower_bound < scaled_rank) & (scaled_rank <= upper_bound)
