"""Data quality checks to run on goal plans before payout."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    transform,
)

from forecourt.functions.flags import any_null, first_matching_label
from forecourt.operators.joins import tiled_join, with_match_flag
from forecourt.plans.periods import (
    GOAL_TERMS,
    get_dated_plans,
    distinct_plan_products,
    expand_to_covered_dates,
)
from forecourt.rules import MARKED_PRIZE
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import materialize

_MAX_DAYS_IN_MONTH = 31


def plan_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Report each plan's first failed check, from nulls to settings that distort the grid."""
    tables = open_tables(spark, source)
    plan_cols = tables.goal_plans.columns
    unknown_product_plans = (
        tables.goal_plans.select(
            "plan_id", explode(distinct_plan_products()).alias("product_id")
        )
        .join(tables.products, "product_id", "left_anti")
        .select("plan_id")
        .distinct()
    )
    plans = (
        tables.goal_plans.groupBy(plan_cols)
        .agg(count("*").alias("copies"))
        .withColumn("product_count", size(distinct_plan_products()))
        .transform(with_match_flag, tables.companies, "company_id", "has_company")
        .transform(
            with_match_flag, unknown_product_plans, "plan_id", "has_unknown_product"
        )
    )
    status = first_matching_label(
        missing_value=any_null(*plan_cols),
        reversed_dates=col("start_date") > col("end_date"),
        unknown_company=~col("has_company"),
        no_products=col("product_count") == 0,
        unknown_product=col("has_unknown_product"),
        bad_amount=least(*GOAL_TERMS) <= 0,
        days_collide=_repeats_a_day_of_month(),
        blank_grid=col("prize") != MARKED_PRIZE,
        otherwise="ok",
    )
    return plans.select("plan_id", "copies", "product_count", status.alias("verdict"))


def plan_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of a company's plans that share a date and a product, and so pay for a sale twice.

    Two periods overlap if and only if one contains the other's start date. Joining on that date
    and a product therefore yields only true overlaps, however many plans a company has.
    """
    tables = open_tables(spark, source)
    plans = get_dated_plans(tables).select(
        "plan_id",
        "company_id",
        "start_date",
        "end_date",
        distinct_plan_products().alias("products"),
    )
    start_dates = plans.select("company_id", col("start_date").alias("overlap_start"))
    coverage = expand_to_covered_dates(plans, start_dates, "overlap_start")
    coverage = materialize(
        coverage.withColumn("product_id", explode("products")).drop("products")
    )

    join_keys = ["company_id", "overlap_start", "product_id"]
    later_plans = coverage.where(col("start_date") == col("overlap_start")).selectExpr(
        *join_keys, "plan_id AS later_id", "end_date AS later_end"
    )
    return (
        tiled_join(coverage, later_plans, join_keys)
        .where("start_date < overlap_start OR plan_id < later_id")
        .groupBy(
            least("plan_id", "later_id").alias("plan_a"),
            greatest("plan_id", "later_id").alias("plan_b"),
            "company_id",
            "overlap_start",
            least("end_date", "later_end").alias("overlap_end"),
        )
        .agg(count("*").cast("int").alias("shared_products"))
    )


def _repeats_a_day_of_month() -> Column:
    """Return whether the period repeats a day of month, which is always true for 32+ days."""
    max_offset = least(datediff("end_date", "start_date"), lit(_MAX_DAYS_IN_MONTH))
    offsets = sequence(lit(0), greatest(max_offset, lit(0)))
    days = transform(offsets, lambda offset: dayofmonth(date_add("start_date", offset)))
    return size(array_distinct(days)) < size(offsets)
