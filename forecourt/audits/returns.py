"""Validate return links and compute product return rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from forecourt.functions.amounts import share, sum_money
from forecourt.functions.clock import duration
from forecourt.functions.flags import holds
from forecourt.operators.joins import attach
from forecourt.sales.lines import live_lines
from forecourt.sales.returns import linked_returns
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import materialize


def return_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List each distinct return link with its occurrence count and data quality flags.

    A link is flagged if its sale line or return is missing, its return is also linked to another
    sale, the sale's returned quantity exceeds the quantity sold, or the return predates the sale.
    """
    tables = open_tables(spark, source)
    links = materialize(linked_returns(tables).drop("returned_amount"))
    targets = links.groupBy("return_line_id").agg(count("line_id").alias("sales"))
    sources = (
        links.groupBy("line_id")
        .agg(F.sum("returned_quantity").alias("came_back"))
        .join(tables.receipt_lines.withColumn("has_sale", lit(True)), "line_id")
    )
    shared_targets = targets.where("return_line_id IS NOT NULL AND sales > 1")
    return attach(
        attach(links, sources, ["line_id"]), shared_targets, ["return_line_id"]
    ).select(
        col("line_id").alias("source_id"),
        col("return_line_id").alias("target_id"),
        "copies",
        isnull("has_sale").alias("source_missing"),
        isnull("has_return").alias("target_missing"),
        isnotnull("sales").alias("target_shared"),
        holds(col("came_back") > col("quantity")).alias("over_returned"),
        holds(col("returned_at") < col("sold_at")).alias("before_sale"),
    )


def return_rates(
    spark: SparkSession, source: Source, within_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute return rates, time to return and returned amounts per product and month of sale."""
    tables = open_tables(spark, source)
    time_to_return = when(
        col("returned_at") >= col("sold_at"), col("returned_at") - col("sold_at")
    )
    # Unlike an outer join, this inner join can split partitions skewed by a line with many returns.
    returns_per_line = (
        linked_returns(tables)
        .where("has_return")
        .join(tables.receipt_lines, "line_id")
        .groupBy("line_id", "has_return")
        .agg(
            F.min(time_to_return).alias("wait"),
            sum_money("returned_amount").alias("amount"),
        )
    )
    return (
        live_lines(
            tables, tables.receipt_lines.join(returns_per_line, "line_id", "left")
        )
        .groupBy("product_id", "month_start")
        .agg(
            count("*").alias("line_count"),
            count("has_return").alias("returned_lines"),
            share(count("has_return"), count("*")).alias("return_rate"),
            *[
                count_if(col("wait") <= duration(days=days)).alias(f"within_{days}d")
                for days in within_days
            ],
            sum_money("amount").alias("returned_amount"),
        )
    )
