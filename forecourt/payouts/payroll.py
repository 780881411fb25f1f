"""Publish the daily award ledger and the monthly payroll export."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from forecourt.functions.amounts import money
from forecourt.functions.clock import in_months, truncate_to_month
from forecourt.operators.ordering import SortKey, running_count, with_window_aggregates
from forecourt.rules import STANDARD_GOALS, Goals
from forecourt.sales.days import DAY_KEYS, Scorecard, attendant_days
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import Output, resolve_output_folder
from forecourt.storage.tables import publish_months


def award_ledger(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    goals: Goals = STANDARD_GOALS,
) -> DataFrame:
    """Write each attendant day's three awards to ``<output>/award_ledger`` and return the table.

    ``row_no`` is the row number within a company, ordered by attendant name, date and attendant id.
    A rerun overwrites the whole ledger.
    """
    tables = open_tables(spark, source)
    scorecard = Scorecard(goals)
    award_cols = scorecard.awards()
    daily_awards = (
        attendant_days(tables, scorecard)
        .withColumns(award_cols)
        .join(tables.attendants, "attendant_id")
        .select(*DAY_KEYS, "attendant", *award_cols)
    )
    order_by = [SortKey("attendant", nulls_last=True), "business_date", "attendant_id"]
    numbered = with_window_aggregates(
        daily_awards, ["company_id"], order_by, row_no=running_count()
    )
    ledger = numbered.withColumn("month_start", truncate_to_month("business_date"))
    return publish_months(
        ledger, resolve_output_folder(spark, output) / "award_ledger"
    ).drop("month_start")


def monthly_payouts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    months: Sequence[date] | None = None,
    goals: Goals = STANDARD_GOALS,
) -> DataFrame:
    """Export each attendant's prizes per company and month to ``<output>/monthly_payouts``.

    The table is partitioned by month. If ``months`` is given, only the partitions containing those
    dates are overwritten; otherwise all are. Returns the full table.
    """
    tables = open_tables(spark, source).booked_in(months)
    if months is not None:
        receipt_filter = in_months("issued_at", months)
        line_filter = in_months("sold_at", months)
        tables = tables.where(receipts=receipt_filter, receipt_lines=line_filter)
    scorecard = Scorecard(goals)
    group_keys = ["company_id", "attendant_id", "month_start"]
    aggregates = {
        "days_worked": count("*"),
        **{
            f"{goal}_days": count_if(is_met) for goal, is_met in scorecard.met().items()
        },
        "payout": money(F.sum(scorecard.goals_met()) * goals.prize),
    }
    payouts = (
        attendant_days(tables, scorecard)
        .withColumn("month_start", truncate_to_month("business_date"))
        .groupBy(group_keys)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .join(tables.attendants, "attendant_id")
        .select(*group_keys, "attendant", *aggregates)
    )
    return publish_months(
        payouts, resolve_output_folder(spark, output) / "monthly_payouts", months
    )
