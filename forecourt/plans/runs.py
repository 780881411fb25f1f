"""Run the report for every goal plan in a single pass over the sales data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    count,
    dayofmonth,
    greatest,
    least,
    struct,
    to_date,
)

from forecourt.functions.amounts import from_millilitres, millilitres, money
from forecourt.operators.joins import attach, tiled_join
from forecourt.plans.periods import GOAL_TERMS, plan_days
from forecourt.report.grid import build_calendar_grid
from forecourt.rules import MARKED_PRIZE, Goals
from forecourt.sales.days import DAY_KEYS, Scorecard, netted_prize_lines
from forecourt.sales.lines import live_lines
from forecourt.sources.tables import SalesTables, Source, open_tables
from forecourt.storage.scratch import materialize

_STATION_DAY = ["company_id", "business_date"]


def plan_payouts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the goals met and payout per plan and attendant, using each plan's parameters.

    Goals are evaluated per attendant id and business date. Any prize amount is paid, and
    overlapping plans pay independently.
    """
    tables = open_tables(spark, source)
    scorecard = _plan_scorecard()
    return (
        _aggregate_plan_days(tables, scorecard)
        .groupBy("plan_id", "attendant_id", "prize")
        .agg(F.sum(scorecard.goals_met()).alias("goals_met"))
        .join(tables.attendants, "attendant_id", "left_semi")
        .withColumn("payout", money(col("goals_met") * col("prize")))
        .select("plan_id", "attendant_id", "goals_met", "payout")
    )


def plan_award_grids(
    spark: SparkSession, source: Source, mark_any_prize: bool = False
) -> DataFrame:
    """Build the ``incentive_report`` grid for every plan, using each plan's parameters.

    As in that report, rows with the same attendant name and day of month are aggregated together.
    A plan whose prize differs from ``MARKED_PRIZE`` has a blank grid unless ``mark_any_prize`` is
    set.
    """
    tables = open_tables(spark, source)
    scorecard = _plan_scorecard()
    awards = (
        _aggregate_plan_days(tables, scorecard)
        .join(tables.attendants, "attendant_id")
        .groupBy(
            "plan_id",
            *GOAL_TERMS,
            "attendant",
            dayofmonth("business_date").alias("day"),
        )
        .agg(*scorecard.pooled_measures())
        .withColumns(scorecard.awards())
    )
    return build_calendar_grid(
        awards, ["plan_id", "attendant"], None if mark_any_prize else MARKED_PRIZE
    )


def _plan_scorecard() -> Scorecard:
    return Scorecard(Goals(**{name: col(name) for name in GOAL_TERMS}))


def _aggregate_plan_days(tables: SalesTables, scorecard: Scorecard) -> DataFrame:
    """Compute measures per attendant day and covering plan, excluding plans of unknown companies.

    Lines are pre-aggregated, so each day joins a plan as a single row and its measures are computed
    within that row. Only skewed station days, with many sessions or plans, are split into tiles.
    """
    plans = materialize(
        plan_days(tables).join(tables.companies, "company_id", "left_semi")
    )
    daily_sales = _aggregate_daily_sales(tables, plans)
    joined = tiled_join(
        daily_sales, plans, _STATION_DAY, like_left=tables.till_sessions
    )
    eligible_sales = F.expr(
        """filter(sales, sale -> start_date <= sale.first_date AND sale.last_date <= end_date
                                 AND array_contains(product_ids, sale.product_id))"""
    )

    def sum_over_sales(expr: str) -> Column:
        merge_lambda = f"(total, sale) -> coalesce(total + {expr}, total, {expr})"
        return F.expr(f"aggregate(sales, bigint(NULL), {merge_lambda})")

    volume_exprs = {
        f"volume_{label}": f"IF(sale.product_id = {product_id}, sale.millilitres, 0)"
        for label, product_id in scorecard.goals.tracked_products.items()
    } | {"total_volume": "sale.millilitres"}
    measures = {
        name: from_millilitres(sum_over_sales(expr))
        for name, expr in volume_exprs.items()
    }
    measures["qualifying_lines"] = sum_over_sales(
        "IF(sale.band >= min_line_quantity, sale.lines, 0)"
    )
    return (
        joined.withColumn("sales", eligible_sales)
        .where("size(sales) > 0")
        .withColumns(measures)
    )


def _aggregate_daily_sales(tables: SalesTables, plans: DataFrame) -> DataFrame:
    """Pre-aggregate each attendant day's lines into a ``sales`` array at the grain its plans need.

    Lines are grouped by product, the earlier and later date of ``issued_at`` and ``sold_at``, and
    ``band``: the highest ``min_line_quantity`` of that day's plans that the net quantity reaches.
    """
    thresholds = plans.groupBy(_STATION_DAY).agg(
        collect_set("min_line_quantity").alias("minimums")
    )
    sessions = attach(tables.till_sessions, thresholds, _STATION_DAY, "inner")
    thresholds_met = F.filter(
        "minimums", lambda threshold: threshold <= col("net_quantity")
    )
    group_cols = {
        "product_id": col("product_id"),
        "first_date": to_date(least("issued_at", "sold_at")),
        "last_date": to_date(greatest("issued_at", "sold_at")),
        "band": array_max(thresholds_met),
    }
    volume = F.sum(millilitres("net_quantity")).alias("millilitres")
    return (
        live_lines(tables.replace(till_sessions=sessions), netted_prize_lines(tables))
        .dropna(subset=["issued_at", "sold_at"])
        .withColumns(group_cols)
        .groupBy(*DAY_KEYS, *group_cols)
        .agg(count("*").alias("lines"), volume)
        .groupBy(*DAY_KEYS)
        .agg(collect_list(struct(*group_cols, "lines", "millilitres")).alias("sales"))
    )
