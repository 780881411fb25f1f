"""Revenue, cost, discounts and surcharges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    nullifzero,
    struct,
    when,
)

from forecourt.functions.amounts import money, prorate, share, sum_money
from forecourt.operators.ordering import running_max, with_segmented_window_aggregates
from forecourt.sales.lines import live_lines
from forecourt.sales.pricing import with_adjustments, with_cost, zero_if_returned
from forecourt.sales.returns import with_returned_flag
from forecourt.sales.stretches import sale_time_bucket, with_time_bucket_sizes
from forecourt.session import size_tasks_for
from forecourt.sources.schemas import ADJUSTMENTS
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import materialize


def product_margins(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue, cost and margin per company, product and month.

    Amounts include only lines with both revenue and cost. Lines with a return are excluded because
    they have no cost.
    """
    tables = open_tables(spark, source)
    lines = with_returned_flag(with_adjustments(tables.receipt_lines), tables).where(
        "NOT returned"
    )
    has_revenue_and_cost = col("revenue").isNotNull() & col("cost").isNotNull()
    return (
        live_lines(tables, with_cost(lines, tables))
        .groupBy("company_id", "product_id", "month_start")
        .agg(
            count("*").alias("line_count"),
            count_if(has_revenue_and_cost).alias("costed_lines"),
            sum_money(when(has_revenue_and_cost, col("revenue"))).alias("revenue"),
            sum_money(when(has_revenue_and_cost, col("cost"))).alias("cost"),
        )
        .withColumn("margin", money(col("revenue") - col("cost")))
        .withColumn("margin_rate", share("margin", "revenue"))
    )


def adjustment_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each discount and surcharge type per company and month; lines with a return count as 0.

    Adjustments are aggregated as columns and then unpivoted. The eleven adjustment columns make
    rows wide when sorted for the receipts join, so the task count scales with the number of lines.
    """
    tables = open_tables(spark, source)
    lines = zero_if_returned(
        with_returned_flag(tables.receipt_lines, tables), *ADJUSTMENTS
    )
    components = [
        struct(
            lit(name).alias("component"),
            sum_money(nullifzero(name)).alias("amount"),
            count_if(col(name) != 0).alias("adjusted_lines"),
            count_if(isnull(name)).alias("null_lines"),
        )
        for name in ADJUSTMENTS
    ]
    keys = ["company_id", "month_start"]
    totals = (
        live_lines(tables, lines)
        .groupBy(keys)
        .agg(array(*components).alias("components"))
    )
    with size_tasks_for(tables.receipt_lines):
        return materialize(totals.select(*keys, inline("components")))


def carried_forward_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing line costs from the company's latest costed sale of the same product.

    This is an as-of join, implemented as a forward fill in which each costed line is the donor for
    later lines. High-volume companies are split into time buckets, and only the last donor in each
    bucket is carried forward.
    """
    tables = with_time_bucket_sizes(open_tables(spark, source))
    partition_keys = ["company_id", "product_id"]
    lines = (
        live_lines(tables, with_cost(tables.receipt_lines, tables))
        .dropna(subset=["product_id", "sold_at"])
        .where(col("quantity") > 0)
        .select(
            *partition_keys, "sold_at", "line_id", "quantity", "cost", "stretch_minutes"
        )
        .withColumn("uncosted", isnull("cost"))
    )
    costed_line = when(
        ~col("uncosted"), struct("sold_at", "line_id", "quantity", "cost")
    )
    sort_keys = ["sold_at", "uncosted", "line_id"]
    forward_filled = with_segmented_window_aggregates(
        lines,
        partition_keys,
        sort_keys,
        sale_time_bucket(),
        wanted=col("uncosted"),
        like_rows=tables.receipt_lines,
        donor=running_max(costed_line),
    )
    estimated_cost = prorate(col("donor.cost"), col("quantity"), col("donor.quantity"))
    return forward_filled.select(
        "line_id",
        *partition_keys,
        col("donor.line_id").alias("donor_line_id"),
        estimated_cost.alias("estimated_cost"),
    )
