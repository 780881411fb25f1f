"""Station analytics: hourly demand, till session totals, daily sales and shared staff."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    hour,
    isnull,
    sequence,
    to_date,
    weekday,
    when,
)

from forecourt.functions.amounts import share, sum_litres, sum_money
from forecourt.functions.flags import holds
from forecourt.operators.components import connected_components
from forecourt.operators.joins import with_group_aggregates
from forecourt.rules import STANDARD_GOALS, NOT_CANCELLED_FLAG, Goals
from forecourt.sales.lines import fuel_lines, live_lines, standing_lines
from forecourt.sales.pricing import with_adjustments
from forecourt.session import fixed_shuffle_width
from forecourt.sources.tables import Source, open_tables


def hourly_demand_profile(
    spark: SparkSession, source: Source, goals: Goals = STANDARD_GOALS
) -> DataFrame:
    """Aggregate fuel sales by company, weekday (1 is Monday) and hour.

    The result includes the volume sold per attendant-hour.
    """
    time_columns = {
        "sale_date": to_date("sold_at"),
        "day_of_week": weekday("sold_at") + 1,
        "hour_of_day": hour("sold_at"),
    }
    return (
        fuel_lines(open_tables(spark, source))
        .dropna(subset="sold_at")
        .withColumns(time_columns)
        .groupBy("company_id", "day_of_week", "hour_of_day")
        .agg(
            count("*").alias("line_count"),
            count_if(col("quantity") >= goals.min_line_quantity).alias(
                "qualifying_lines"
            ),
            sum_litres("quantity").alias("volume"),
            count_distinct("attendant_id", "sale_date").alias("attendant_hours"),
        )
        .withColumn("volume_per_attendant_hour", share("volume", "attendant_hours"))
    )


def session_closing_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize receipts, cancellations, attendants and takings by till session, before returns."""
    tables = open_tables(spark, source)
    receipt_totals = tables.receipts.groupBy("session_id").agg(
        count("*").alias("receipt_count"),
        count_if(~holds(col("sale_cancelled") == NOT_CANCELLED_FLAG)).alias(
            "void_receipts"
        ),
        F.min("issued_at").alias("first_issued_at"),
        F.max("issued_at").alias("last_issued_at"),
    )
    line_totals = (
        standing_lines(tables, with_adjustments(tables.receipt_lines))
        .groupBy("session_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("attendant_id").alias("attendants"),
            sum_money("revenue").alias("takings"),
            count_if(isnull("revenue")).alias("unpriced_lines"),
        )
    )
    return (
        tables.till_sessions.join(receipt_totals, "session_id", "left")
        .join(line_totals, "session_id", "left")
        .fillna(0, ["receipt_count", "void_receipts", *line_totals.columns])
    )


def company_sales_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily session counts and fuel sales per company, zero-filling inactive dates.

    The date spine spans all of the chain's till sessions. ``idle_days`` is the number of days since
    the company last sold fuel.
    """
    tables = open_tables(spark, source)
    join_keys = ["company_id", "business_date"]
    dates = tables.till_sessions.select(
        sequence(F.min("business_date"), F.max("business_date"))
    )
    companies = tables.companies.repartition(fixed_shuffle_width(spark), "company_id")
    date_spine = companies.withColumn("dates", dates.scalar()).select(
        "company_id", explode("dates").alias("business_date")
    )
    sessions = tables.till_sessions.groupBy(join_keys).agg(
        count("*").alias("session_count")
    )
    sales = (
        fuel_lines(tables)
        .groupBy(join_keys)
        .agg(count("*").alias("line_count"), sum_litres("quantity").alias("volume"))
    )
    sale_date = when(col("line_count") > 0, col("business_date"))
    last_sale = F.max(sale_date).over(
        Window.partitionBy("company_id").orderBy("business_date")
    )
    return (
        date_spine.join(sessions, join_keys, "left")
        .join(sales, join_keys, "left")
        .fillna(0, ["session_count", "line_count", "volume"])
        .withColumn("idle_days", datediff("business_date", last_sale))
    )


def staff_sharing_groups(
    spark: SparkSession, source: Source, min_lines: int = 10
) -> DataFrame:
    """Find connected components of companies that share attendants, directly or transitively.

    An attendant counts as staff at companies where they have at least ``min_lines`` lines. The
    shared login is excluded. Each of an attendant's companies is linked to the one with the lowest
    ID, which connects them without generating every pair.
    """
    tables = open_tables(spark, source)
    staff = (
        live_lines(tables)
        .where(col("attendant_id") != tables.codes.shared_login_id)
        .groupBy("company_id", "attendant_id")
        .count()
        .where(col("count") >= min_lines)
    )
    staff = with_group_aggregates(staff, ["attendant_id"], home_id=F.min("company_id"))
    roots = connected_components(staff.select("company_id", "home_id")).toDF(
        "company_id", "root"
    )
    companies = (
        staff.groupBy("company_id")
        .agg(count_if(col("home_id") == col("company_id")).alias("at_home"))
        .join(roots, "company_id", "left")
        .select(
            "company_id", coalesce("root", "company_id").alias("group_id"), "at_home"
        )
    )
    return with_group_aggregates(
        companies,
        ["group_id"],
        group_companies=count("*"),
        group_attendants=F.sum("at_home"),
    ).drop("at_home")
