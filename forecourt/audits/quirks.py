"""Measure the impact of three report quirks: pooling by name, return netting and period cutoffs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from forecourt.functions.amounts import sum_litres
from forecourt.functions.clock import truncate_to_month
from forecourt.rules import STANDARD_GOALS, Goals, Netting
from forecourt.sales.days import (
    DAY_KEYS,
    Scorecard,
    attendant_days,
    netted_prize_lines,
    explode_goals,
)
from forecourt.sales.lines import (
    in_business_month,
    live_lines,
    month_lines,
    raw_prize_lines,
    filter_registered,
)
from forecourt.sales.returns import with_net_amounts
from forecourt.sources.tables import Source, open_tables


def namesake_pooling_audit(
    spark: SparkSession, source: Source, goals: Goals = STANDARD_GOALS
) -> DataFrame:
    """Compare goals met separately and pooled for same-name attendants, per company and month."""
    tables = open_tables(spark, source)
    scorecard = Scorecard(goals)
    name_keys = ["company_id", "month_start", "attendant"]
    daily_scores = (
        attendant_days(tables, scorecard)
        .join(tables.attendants, "attendant_id")
        .withColumns(
            {
                "month_start": truncate_to_month("business_date"),
                "own_goals": scorecard.goals_met(),
            }
        )
    )
    subtotals = daily_scores.groupingSets(
        [[*name_keys, "business_date"], [*name_keys, "attendant_id"]],
        *name_keys,
        "business_date",
        "attendant_id"
    ).agg(F.sum("own_goals").alias("own_goals"), *scorecard.pooled_measures())
    is_attendant_row = col("attendant_id").isNotNull()
    return (
        subtotals.groupBy(name_keys)
        .agg(
            count_if(is_attendant_row).alias("person_count"),
            F.sum(when(is_attendant_row, col("own_goals"))).alias("separate_goals"),
            F.sum(when(~is_attendant_row, scorecard.goals_met())).alias("pooled_goals"),
        )
        .where("person_count > 1")
    )


def netting_award_changes(
    spark: SparkSession, source: Source, goals: Goals = STANDARD_GOALS
) -> DataFrame:
    """Find daily goals whose outcome changes when each sale and return is counted only once."""
    tables = open_tables(spark, source)
    per_link_scorecard = Scorecard(goals)
    once_scorecard = Scorecard(goals, "once_")
    lines = raw_prize_lines(tables)
    lines = with_net_amounts(lines, tables, net=Netting.PER_LINK, once=Netting.ONCE)
    changes = (
        month_lines(tables, lines)
        .groupBy(*DAY_KEYS)
        .agg(
            *per_link_scorecard.measures(),
            *once_scorecard.measures(quantity="once_quantity")
        )
        .select(
            *DAY_KEYS,
            explode_goals(
                met_per_link=per_link_scorecard.met(), met_once=once_scorecard.met()
            )
        )
        .where("met_per_link <> met_once")
    )
    return filter_registered(changes, tables)


def period_cutoff_losses(
    spark: SparkSession, source: Source, goals: Goals = STANDARD_GOALS
) -> DataFrame:
    """Find days with lines excluded from every monthly report because their dates span months."""
    tables = open_tables(spark, source)
    lines = (
        live_lines(tables, netted_prize_lines(tables))
        .dropna(subset=["issued_at", "sold_at"])
        .withColumn("kept", in_business_month())
    )

    def sum_volume_if(condition: Column) -> Column:
        return sum_litres(when(condition, col("net_quantity")))

    daily_totals = lines.groupBy(*DAY_KEYS).agg(
        count_if(~col("kept")).alias("lost_lines"),
        sum_volume_if(~col("kept")).alias("lost_volume"),
        sum_volume_if(col("kept")).alias("kept_volume"),
    )
    reported_volume = col("kept_volume")
    total_volume = col("kept_volume") + col("lost_volume")
    is_goal_lost = (reported_volume < goals.total_goal) & (
        total_volume >= goals.total_goal
    )
    losses = daily_totals.where("lost_lines > 0").withColumn(
        "total_goal_lost", is_goal_lost
    )
    return filter_registered(losses, tables)
