"""Validate raw sale lines and route them to a clean table or to quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from forecourt.functions.amounts import litres, money
from forecourt.functions.flags import first_matching_label, holds
from forecourt.operators.joins import with_match_flag
from forecourt.rules import CANCELLED_FLAG, NOT_CANCELLED_FLAG
from forecourt.sales.pricing import with_adjustments
from forecourt.sources.tables import SalesTables, Source, open_tables
from forecourt.storage.scratch import Output, resolve_output_folder
from forecourt.storage.tables import PartitionedTable

ACCEPTED = "accepted"


def validated_line_load(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Validate and append new sale lines, then return all stored lines with their verdicts.

    Under ``<output>/lines``, the ``outcome=clean/verdict=accepted`` partition holds valid lines
    with their raw columns, and ``outcome=quarantine`` holds rejected lines along with the verdict.
    A single write populates both, so each line is validated once and lands in exactly one of them.
    """
    outcome = when(col("verdict") == ACCEPTED, "clean").otherwise("quarantine")
    validated = validate_lines(open_tables(spark, source)).withColumn(
        "outcome", outcome
    )
    folder = resolve_output_folder(spark, output) / "lines"
    table = PartitionedTable(folder, validated.schema, "outcome", "verdict")
    table.append(validated.join(table.read(), "line_id", "left_anti"))
    return table.read().select("line_id", "verdict", litres("quantity"), money("gross"))


def validate_lines(tables: SalesTables) -> DataFrame:
    """Add a ``verdict`` to each raw line: its first failed check, or ``accepted``."""
    lines = with_match_flag(
        tables.receipt_lines, tables.products, "product_id", "has_product"
    )
    lines = with_match_flag(lines, tables.receipts, "sale_id", "has_receipt")
    verdict = first_matching_label(
        no_receipt=~col("has_receipt"),
        no_product=~col("has_product"),
        bad_flag=~holds(col("line_cancelled").isin(NOT_CANCELLED_FLAG, CANCELLED_FLAG)),
        no_time=isnull("sold_at"),
        bad_quantity=~holds(col("quantity") > 0),
        missing_amount=isnull("revenue"),
        negative_total=col("revenue") < 0,
        otherwise=ACCEPTED,
    )
    priced = with_adjustments(lines)
    return priced.select(*tables.receipt_lines.columns, verdict.alias("verdict"))
