"""Chain-wide monthly reports: award grids, per-goal awards and the sales listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, dayofmonth

from forecourt.functions.amounts import litres
from forecourt.functions.clock import truncate_to_month
from forecourt.operators.ordering import with_row_number
from forecourt.report.company import DETAIL_ORDER
from forecourt.report.grid import build_calendar_grid
from forecourt.rules import STANDARD_GOALS, Goals
from forecourt.sales.days import DAY_KEYS, Scorecard, attendant_days
from forecourt.sales.lines import month_lines, raw_prize_lines, with_dimensions
from forecourt.sources.tables import SalesTables, Source, open_tables


def award_grid(
    spark: SparkSession, source: Source, goals: Goals = STANDARD_GOALS
) -> DataFrame:
    """Build the calendar grid per company, month and attendant, marking each prize won."""
    tables = open_tables(spark, source)
    scorecard = Scorecard(goals)
    date_cols = {
        "month_start": truncate_to_month("business_date"),
        "day": dayofmonth("business_date"),
    }
    awards = attendant_days(tables, scorecard).withColumns(
        date_cols | scorecard.awards()
    )
    group_keys = ["company_id", "month_start", "attendant_id", "attendant"]
    return build_calendar_grid(
        awards.join(tables.attendants, "attendant_id"), group_keys, mark_value=None
    )


def count_goal_award(
    spark: SparkSession, source: Source, goals: Goals = STANDARD_GOALS
) -> DataFrame:
    """Return the qualifying line count and its award for each attendant day."""
    return _goal_award(open_tables(spark, source), goals, "count")


def product_goal_award(
    spark: SparkSession, source: Source, goals: Goals = STANDARD_GOALS
) -> DataFrame:
    """Return the highest volume of any tracked fuel and its award for each attendant day."""
    return _goal_award(open_tables(spark, source), goals, "product")


def total_goal_award(
    spark: SparkSession, source: Source, goals: Goals = STANDARD_GOALS
) -> DataFrame:
    """Return the total volume and its award for each attendant day."""
    return _goal_award(open_tables(spark, source), goals, "total")


def sorted_sales_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return all monthly report lines, numbered by company, attendant, category and product.

    Names sort by code point with nulls last, and ``line_id`` breaks ties.
    """
    tables = open_tables(spark, source)
    lines = with_dimensions(month_lines(tables, raw_prize_lines(tables)), tables)
    order_by = [*map(asc_nulls_last, DETAIL_ORDER), "line_id"]
    return with_row_number(lines.select("line_id", *DETAIL_ORDER), order_by, "row_no")


def _goal_award(tables: SalesTables, goals: Goals, goal: str) -> DataFrame:
    scorecard = Scorecard(goals)
    return attendant_days(tables, scorecard).select(
        *DAY_KEYS,
        litres(scorecard.achieved()[goal]).alias("achieved"),
        scorecard.awards()[f"{goal}_award"].alias("award"),
    )
