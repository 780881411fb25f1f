"""Attendant retention, split by whether they met a goal in their first week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    desc,
    least,
    lit,
    product,
    when,
)

from forecourt.functions.flags import holds
from forecourt.rules import STANDARD_GOALS, Goals
from forecourt.sales.days import gross_day_volumes
from forecourt.sources.tables import Source, open_tables


def attendant_retention_curves(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2024, 3, 17),
    first_days: int = 7,
    goals: Goals = STANDARD_GOALS,
) -> DataFrame:
    """Compute Kaplan-Meier retention curves for attendants with and without an early prize.

    An attendant has left if they sold no fuel after ``cutoff``. The others are right-censored at
    ``cutoff`` and count as at risk until then. An ``early_winner`` met the total-volume goal,
    before returns, within their first ``first_days`` days. Only attendants who stayed beyond that
    period are compared, to avoid immortal time bias: longer tenure gives more chances to win. The
    shared login is excluded because it does not represent an individual.
    """
    tables = open_tables(spark, source)
    business_date = col("business_date")
    first_date = F.min(business_date)
    last_date = F.max(business_date)
    first_win_date = F.min(when(col("volume") >= goals.total_goal, business_date))
    tenures = (
        gross_day_volumes(tables)
        .where(col("attendant_id") != tables.codes.shared_login_id)
        .groupBy("attendant_id")
        .agg(
            holds(datediff(first_win_date, first_date) < first_days).alias(
                "early_winner"
            ),
            datediff(least(last_date, lit(cutoff)), first_date).alias("tenure_days"),
            (last_date <= cutoff).alias("has_left"),
        )
    )
    keys = ["early_winner", "tenure_days"]
    has_left = col("has_left")
    outcome_aggs = count_if(has_left).alias("leavers"), count_if(~has_left).alias(
        "stayers"
    )
    counts = (
        tenures.where(col("tenure_days") >= first_days).groupBy(keys).agg(*outcome_aggs)
    )
    # Each cohort's window partition has at most one row per calendar day.
    cohort = Window.partitionBy("early_winner")
    at_risk = F.sum(col("leavers") + col("stayers")).over(
        cohort.orderBy(desc("tenure_days"))
    )
    counts = counts.select(*keys, at_risk.alias("at_risk"), "leavers", "stayers")
    survival_rate = 1 - col("leavers") / col("at_risk")
    return counts.withColumn(
        "retention", product(survival_rate).over(cohort.orderBy("tenure_days"))
    )
