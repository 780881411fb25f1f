"""Cost reporting for the incentive scheme, and what-if analysis of alternative goals."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from forecourt.functions.amounts import litres, money
from forecourt.functions.clock import truncate_to_month
from forecourt.operators.quantiles import cumulative_histogram, is_quantile
from forecourt.rules import STANDARD_GOALS, Goals
from forecourt.sales.days import GOAL_NAMES, Scorecard, attendant_days, explode_goals
from forecourt.sources.tables import Source, open_tables

CANDIDATE_GOALS = range(50, 1001, 50)


def prize_cost_cube(
    spark: SparkSession, source: Source, goals: Goals = STANDARD_GOALS
) -> DataFrame:
    """Build a cube of prize count, cost and distinct winners by company, month and goal."""
    scorecard = Scorecard(goals)
    return (
        attendant_days(open_tables(spark, source), scorecard)
        .groupBy(
            "company_id",
            truncate_to_month("business_date").alias("month_start"),
            "attendant_id",
        )
        .agg(
            *[
                count_if(is_met).alias(f"{goal}_days")
                for goal, is_met in scorecard.met().items()
            ]
        )
        .select(
            "*", explode_goals(won={goal: col(f"{goal}_days") for goal in GOAL_NAMES})
        )
        .where("won > 0")
        .cube("company_id", "month_start", "goal")
        .agg(
            F.sum("won").alias("prizes"),
            money(F.sum("won") * goals.prize).alias("cost"),
            count_distinct("attendant_id").alias("winners"),
        )
    )


def goal_sensitivity(
    spark: SparkSession,
    source: Source,
    candidates: Sequence[int] = CANDIDATE_GOALS,
    goals: Goals = STANDARD_GOALS,
) -> DataFrame:
    """Compute each company's total-volume prize cost at each candidate goal threshold.

    Candidates are aggregated as columns and unpivoted only after reducing to one row per company.
    """
    thresholds = {
        f"met_{index}": threshold for index, threshold in enumerate(candidates)
    }
    days_met = [
        count_if(col("total_volume") >= thresholds[name]).alias(name)
        for name in thresholds
    ]
    outcomes = [
        struct(
            lit(threshold).alias("total_goal"),
            F.sum("days").alias("attendant_days"),
            F.sum(name).alias("days_met"),
            count_if(col(name) > 0).alias("winners"),
        )
        for name, threshold in thresholds.items()
    ]
    return (
        attendant_days(open_tables(spark, source), Scorecard(goals))
        .groupBy("company_id", "attendant_id")
        .agg(count("*").alias("days"), *days_met)
        .groupBy("company_id")
        .agg(array(*outcomes).alias("outcomes"))
        .select("company_id", inline("outcomes"))
        .withColumn("cost", money(col("days_met") * goals.prize))
    )


def goal_calibration(
    spark: SparkSession,
    source: Source,
    winning_share: Fraction = Fraction(1, 4),
    goals: Goals = STANDARD_GOALS,
) -> DataFrame:
    """Find each goal's highest threshold met on at least ``winning_share`` of a company's days."""
    scorecard = Scorecard(goals)
    achieved = {goal: litres(value) for goal, value in scorecard.achieved().items()}
    days = attendant_days(open_tables(spark, source), scorecard)
    measures = days.select("company_id", explode_goals(achieved=achieved))
    keys = ["company_id", "goal"]
    histogram = cumulative_histogram(measures, keys, "achieved", descending=True)
    return histogram.where(is_quantile(winning_share)).select(
        *keys,
        col("group_rows").alias("attendant_days"),
        col("achieved").alias("suggested_goal"),
        col("rows_up_to").alias("days_met"),
    )
