"""Reconcile outbound stock movements with the cost charged to sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from forecourt.functions.amounts import money
from forecourt.functions.flags import first_matching_label, is_not_cancelled
from forecourt.sales.returns import with_returned_flag
from forecourt.sources.tables import Source, open_tables


def stock_cost_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how much of each stock movement's value was not charged to a sale.

    Includes movements that are referenced by a line but missing from ``stock_movements``. As in the
    report, every uncancelled line without a return link is charged its movement's full value, so
    ``uncharged_value`` is negative when several such lines share a movement.
    """
    tables = open_tables(spark, source)
    lines = with_returned_flag(
        tables.receipt_lines.dropna(subset="stock_movement_id"), tables
    )
    count_exprs = {
        "line_count": count("*"),
        "standing_lines": count_if(is_not_cancelled()),
        "charged_lines": count_if(is_not_cancelled() & ~col("returned")),
    }
    line_counts = (
        lines.join(tables.receipts, "sale_id", "left")
        .groupBy("stock_movement_id")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    status = first_matching_label(
        no_movement=isnull("is_stored"),
        no_line=col("line_count") == 0,
        cancelled=col("standing_lines") == 0,
        returned=col("charged_lines") == 0,
        shared=col("charged_lines") > 1,
        no_value=isnull("stock_value"),
        otherwise="matched",
    )
    return (
        tables.stock_movements.withColumn("is_stored", lit(True))
        .join(line_counts, "stock_movement_id", "full")
        .fillna(0, list(count_exprs))
        .select(
            "stock_movement_id",
            money("stock_value"),
            "line_count",
            "charged_lines",
            money(F.expr("stock_value * (1 - charged_lines)")).alias("uncharged_value"),
            status.alias("verdict"),
        )
    )
