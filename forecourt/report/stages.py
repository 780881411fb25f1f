"""Report stages downstream of the sales detail, each built only from the previous stage's output.

The final stage, :func:`forecourt.report.grid.build_calendar_grid`, takes the awards as input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofmonth

from forecourt.functions.clock import truncate_to_month
from forecourt.rules import STANDARD_GOALS, Goals
from forecourt.sales.days import Scorecard


def totals_from_detail(
    detail: DataFrame, keys: Sequence[str], goals: Goals = STANDARD_GOALS
) -> DataFrame:
    """Aggregate qualifying lines, tracked volumes and total volume by ``keys`` and day of month.

    ``detail`` must contain ``business_date``, ``product_id``, the net ``quantity`` and the key
    columns, except for ``month_start``, which is derived here along with ``day``.
    """
    date_columns = {
        "month_start": truncate_to_month("business_date"),
        "day": dayofmonth("business_date"),
    }
    measures = Scorecard(goals).measures(quantity="quantity")
    return detail.withColumns(date_columns).groupBy(*keys, "day").agg(*measures)


def awards_from_totals(
    totals: DataFrame, keys: Sequence[str], goals: Goals = STANDARD_GOALS
) -> DataFrame:
    """Compute the three goal awards for each row of ``totals``: the prize if met, otherwise 0."""
    awards = Scorecard(goals).awards()
    return totals.withColumns(awards).select(*keys, "day", *awards, "qualifying_lines")
