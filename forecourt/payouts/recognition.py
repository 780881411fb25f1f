"""Attendant performance reports: rankings, award streaks and goal attainment."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from forecourt.functions.amounts import litres, sum_litres
from forecourt.operators.joins import attach
from forecourt.operators.ordering import (
    desc_nulls_last,
    group_sum,
    running_count,
    running_sum,
    with_window_aggregates,
    with_segmented_window_aggregates,
)
from forecourt.rules import STANDARD_GOALS, Goals
from forecourt.sales.days import (
    DAY_KEYS,
    Scorecard,
    attendant_days,
    netted_month_lines,
    explode_goals,
)
from forecourt.sales.lines import filter_registered
from forecourt.sales.stretches import sale_time_bucket, with_time_bucket_sizes
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import materialize


def attendant_leaderboard(
    spark: SparkSession, source: Source, places: int = 3
) -> DataFrame:
    """Return the top attendants by fuel volume per company and month, with their chain-wide rank.

    Ties share a rank, so a company may list more than ``places`` attendants.
    """
    tables = open_tables(spark, source)
    group_keys = ["company_id", "month_start", "attendant_id"]
    lines = netted_month_lines(tables).dropna(subset="net_quantity")
    volumes = lines.groupBy(group_keys).agg(sum_litres("net_quantity").alias("volume"))
    numbered = with_window_aggregates(
        filter_registered(volumes, tables),
        ["month_start"],
        [desc_nulls_last("volume"), "company_id", "attendant_id"],
        position=running_count(),
    )
    numbered = materialize(numbered)
    tie_keys = ["month_start", "volume"]
    chain_ranks = numbered.groupBy(tie_keys).agg(F.min("position").alias("chain_place"))
    # Spark pushes the rank filter below the shuffle, so even a large company shuffles few rows.
    rank = F.rank().over(
        Window.partitionBy("company_id", "month_start").orderBy(desc("volume"))
    )
    top_ranked = numbered.withColumn("place", rank).where(col("place") <= places)
    leaderboard = attach(top_ranked, chain_ranks, tie_keys, "inner").join(
        tables.attendants, "attendant_id"
    )
    return leaderboard.select(
        *group_keys, "attendant", "volume", "place", "chain_place"
    )


def award_streaks(
    spark: SparkSession,
    source: Source,
    min_days: int = 3,
    goals: Goals = STANDARD_GOALS,
) -> DataFrame:
    """Return streaks of consecutive working days with a prize, per company and attendant.

    Days off do not break a streak. Each window partition has at most one row per date.
    """
    scorecard = Scorecard(goals)
    attendant_window = Window.partitionBy("company_id", "attendant_id").orderBy(
        "business_date"
    )
    return (
        attendant_days(open_tables(spark, source), scorecard)
        .withColumn("won", scorecard.goals_met())
        .withColumn("misses_so_far", count_if(col("won") == 0).over(attendant_window))
        .where("won > 0")
        .groupBy("company_id", "attendant_id", "misses_so_far")
        .agg(
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            count("*").alias("streak_days"),
            F.sum("won").alias("goals_met"),
        )
        .where(col("streak_days") >= min_days)
        .drop("misses_so_far")
    )


def near_miss_days(
    spark: SparkSession,
    source: Source,
    min_share: Decimal = Decimal("0.85"),
    goals: Goals = STANDARD_GOALS,
) -> DataFrame:
    """Return missed daily goals where the attendant reached at least ``min_share`` of the target."""
    scorecard = Scorecard(goals)
    goal_metrics = explode_goals(
        achieved={goal: litres(value) for goal, value in scorecard.achieved().items()},
        target={goal: litres(value) for goal, value in scorecard.targets().items()},
    )
    achieved = col("achieved")
    target = col("target")
    return (
        attendant_days(open_tables(spark, source), scorecard)
        .select(*DAY_KEYS, goal_metrics)
        .where((achieved < target) & (achieved >= target * min_share))
        .select(
            *DAY_KEYS, "goal", "achieved", litres(target - achieved).alias("shortfall")
        )
    )


def goal_reached_times(
    spark: SparkSession, source: Source, goals: Goals = STANDARD_GOALS
) -> DataFrame:
    """Return the first line of each attendant day whose running volume reaches the total goal.

    ``kept`` flags whether the goal was still met at the end of the day, since negative net
    quantities can reduce the running volume.
    """
    tables = with_time_bucket_sizes(open_tables(spark, source))
    order_by = ["sold_at", "line_id"]
    lines_at_goal = with_segmented_window_aggregates(
        netted_month_lines(tables).select(
            *DAY_KEYS, *order_by, "net_quantity", "stretch_minutes"
        ),
        DAY_KEYS,
        order_by,
        sale_time_bucket(),
        wanted=col("volume") >= goals.total_goal,
        like_rows=tables.receipt_lines,
        volume=running_sum("net_quantity"),
        final_volume=group_sum("net_quantity"),
        lines_needed=running_count(),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DAY_KEYS).orderBy("lines_needed")
    )
    return filter_registered(
        lines_at_goal.withColumn("turn", row_number).where("turn = 1"), tables
    ).select(
        *DAY_KEYS,
        "line_id",
        col("sold_at").alias("reached_at"),
        litres("volume").alias("running_volume"),
        "lines_needed",
        (col("final_volume") >= goals.total_goal).alias("kept"),
    )
