"""Helpers for goal plan parameters, date ranges and product lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
)

from forecourt.operators.joins import attach
from forecourt.sources.tables import SalesTables

# Plan columns that correspond to the fields of ``Goals``.
GOAL_TERMS = ("min_line_quantity", "count_goal", "product_goal", "total_goal", "prize")


def distinct_plan_products() -> Column:
    """Return a plan's distinct non-null product ids, or an empty array if the list is null."""
    return coalesce(array_distinct(array_compact("product_ids")), array())


def get_dated_plans(tables: SalesTables) -> DataFrame:
    """Return deduplicated plans with a non-null company id and a valid date range."""
    has_valid_range = col("start_date") <= col("end_date")
    return tables.goal_plans.where(
        col("company_id").isNotNull() & has_valid_range
    ).distinct()


def expand_to_covered_dates(
    plans: DataFrame, company_dates: DataFrame, date_col: str
) -> DataFrame:
    """Explode each plan into one row per distinct ``date_col`` of its company within its period.

    This turns range joins on a plan's period into equi-joins. Only dates present in the data are
    generated, which bounds the row count for open-ended plans.
    """
    calendars = company_dates.groupBy("company_id").agg(
        collect_set(date_col).alias("_dates")
    )
    covered_dates = F.filter(
        "_dates", lambda day: day.between(col("start_date"), col("end_date"))
    )
    with_calendar = attach(plans, calendars, ["company_id"], "inner")
    return with_calendar.select(*plans.columns, explode(covered_dates).alias(date_col))


def plan_days(tables: SalesTables) -> DataFrame:
    """Return one row per plan and covered ``business_date`` on which its company had a session."""
    return expand_to_covered_dates(
        get_dated_plans(tables), tables.till_sessions, "business_date"
    )
