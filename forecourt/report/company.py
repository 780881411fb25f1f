"""Incentive report for a single company and period, including its intermediate stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from forecourt.report.grid import build_calendar_grid
from forecourt.report.params import (
    CAMPAIGN_RUN,
    FEBRUARY_RUN,
    JANUARY_RUN,
    ReportParams,
)
from forecourt.report.scope import filter_to_run
from forecourt.report.stages import awards_from_totals, totals_from_detail
from forecourt.sales.lines import with_dimensions
from forecourt.sales.pricing import PRICED_COLUMNS, priced_lines
from forecourt.sales.returns import with_net_amounts
from forecourt.sources.schemas import ADJUSTMENTS
from forecourt.sources.tables import Source, open_tables

DETAIL_COLUMNS = (
    "company_name",
    "category_name",
    "product_id",
    "product_code",
    "product_name",
    "unit",
    "attendant",
    "attendant_id",
    "business_date",
    *PRICED_COLUMNS,
    "line_id",
)
DETAIL_ORDER = ("company_name", "attendant", "category_name", "product_name")


def sales_detail(
    spark: SparkSession,
    source: Source,
    params: ReportParams = JANUARY_RUN,
    ordered: bool = False,
) -> DataFrame:
    """Return a report run's lines with dimension attributes, prices and costs, net of returns.

    ``ordered`` sorts by company, attendant, category and product name.
    """
    tables = filter_to_run(open_tables(spark, source), params, "gross", *ADJUSTMENTS)
    lines = priced_lines(tables.receipt_lines, tables, params.netting)
    detail = with_dimensions(lines, tables).select(*DETAIL_COLUMNS)
    return (
        detail.orderBy(*map(asc_nulls_last, DETAIL_ORDER), "line_id")
        if ordered
        else detail
    )


def daily_totals(
    spark: SparkSession, source: Source, params: ReportParams = CAMPAIGN_RUN
) -> DataFrame:
    """Aggregate qualifying lines and tracked and total volumes per attendant and day of month."""
    tables = filter_to_run(open_tables(spark, source), params)
    detail = (
        with_net_amounts(tables.receipt_lines, tables, net=params.netting)
        .withColumn("quantity", col("net_quantity"))
        .join(
            tables.companies.where(col("company_id") == params.company_id), "company_id"
        )
        .join(tables.attendants, "attendant_id")
    )
    totals = totals_from_detail(
        detail, [*params.row_keys, "company_name"], params.goals
    )
    key_cols = [*params.row_keys, "day", "company_name"]
    return totals.select(*key_cols, *totals.drop(*key_cols).columns)


def daily_awards(
    spark: SparkSession,
    source: Source,
    params: ReportParams = FEBRUARY_RUN,
    ordered: bool = False,
) -> DataFrame:
    """Return each goal's award (the prize or 0) per attendant and day of month with sales.

    ``ordered`` sorts by attendant and day.
    """
    totals = daily_totals(spark, source, params)
    awards = awards_from_totals(
        totals, [*params.row_keys, "company_name"], params.goals
    )
    return (
        awards.orderBy(*map(asc_nulls_last, params.row_keys), "day")
        if ordered
        else awards
    )


def incentive_report(
    spark: SparkSession, source: Source, params: ReportParams = JANUARY_RUN
) -> DataFrame:
    """Build a calendar grid of the days on which each of a company's attendants met each goal.

    Attendants with sales but no prizes get a blank row; those without sales are omitted.
    """
    return build_calendar_grid(
        daily_awards(spark, source, params), params.row_keys, params.mark_value
    )
