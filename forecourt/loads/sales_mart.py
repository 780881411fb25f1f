"""Sales mart of all active sale lines, priced and net of returns, for downstream teams."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.rules import Netting
from forecourt.sales.lines import live_lines
from forecourt.sales.pricing import (
    PRICED_COLUMNS,
    with_cost_and_net_amounts,
    with_unit_price,
)
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.scratch import Output, resolve_output_folder
from forecourt.storage.tables import publish_months


def sales_mart_publish(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    months: Sequence[date] | None = None,
    netting: Netting = Netting.PER_LINK,
) -> DataFrame:
    """Publish all products' lines with prices, costs and net amounts to ``<output>/sales_mart``.

    The table is partitioned by month. If ``months`` is set, only the partitions containing those
    dates are overwritten, and only their lines are joined to costs and returns. Returns the full
    table.
    """
    tables = open_tables(spark, source).booked_in(months)
    key_cols = (
        "line_id",
        "month_start",
        "company_id",
        "business_date",
        "product_id",
        "attendant_id",
    )
    lines = live_lines(tables, with_unit_price(tables.receipt_lines))
    mart_df = with_cost_and_net_amounts(lines, tables, netting).select(
        *key_cols, *PRICED_COLUMNS
    )
    return publish_months(
        mart_df, resolve_output_folder(spark, output) / "sales_mart", months
    )
