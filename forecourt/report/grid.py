"""Pivot daily awards into a calendar grid of three goals by 31 days."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, when

from forecourt.rules import MARK, MARKED_PRIZE

GRID_GOALS = ("total", "count", "product")
GRID_DAYS = range(1, 32)


def build_calendar_grid(
    awards: DataFrame, keys: Sequence[str], mark_value: Decimal | None = MARKED_PRIZE
) -> DataFrame:
    """Pivot awards to one row per ``keys``, with columns ``<goal>_01`` to ``<goal>_31``.

    ``awards`` must have a ``day`` of month and a ``<goal>_award`` column per goal. A cell is marked
    if its award equals ``mark_value`` (or is nonzero, if that is None) and is null otherwise. Each
    goal's days are shuffled as a single bitmask and only then expanded into columns.
    """

    def aggregate_day_bitmask(goal: str) -> Column:
        award = col(f"{goal}_award")
        is_marked = award != 0 if mark_value is None else award == mark_value
        return bit_or(when(is_marked, expr("shiftleft(1L, day)"))).alias(f"{goal}_days")

    cell_exprs = [
        f"IF(getbit({goal}_days, {day}) = 1, '{MARK}', NULL) AS {goal}_{day:02}"
        for goal in GRID_GOALS
        for day in GRID_DAYS
    ]
    return (
        awards.groupBy(*keys)
        .agg(*map(aggregate_day_bitmask, GRID_GOALS))
        .selectExpr(*keys, *cell_exprs)
    )
