"""Line-level report calculations for tracing a disputed figure to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from forecourt.functions.flags import (
    any_null,
    first_matching_label,
    holds,
    is_not_cancelled,
)
from forecourt.operators.joins import with_match_flag
from forecourt.operators.lookups import optional_lookup
from forecourt.rules import Netting
from forecourt.sales.days import DAY_KEYS
from forecourt.sales.lines import (
    in_business_month,
    month_lines,
    raw_prize_lines,
    with_attendant,
    with_attendant_flag,
    with_company,
)
from forecourt.sales.pricing import (
    with_adjustments,
    with_cost,
    with_unit_price,
    zero_if_returned,
)
from forecourt.sales.returns import with_net_amounts, with_returned_flag
from forecourt.sources.tables import SalesTables, Source, open_tables


def eligible_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lines eligible for monthly reports, with the attendant day each is credited to."""
    tables = open_tables(spark, source)
    lines = month_lines(tables, raw_prize_lines(tables))
    lines = with_attendant(with_company(lines, tables), tables)
    return lines.select(
        "line_id", "sale_id", *DAY_KEYS, "product_id", "quantity", "gross"
    )


def line_eligibility(spark: SparkSession, source: Source) -> DataFrame:
    """Label each sale line as eligible for monthly reports or with its first exclusion reason."""
    tables = open_tables(spark, source)
    products = (
        tables.products.withColumn("has_product", lit(True))
        .transform(with_match_flag, tables.fuel_products, "product_id", "is_fuel")
        .transform(with_match_flag, tables.measure_units, "unit_id", "has_unit")
    )
    sessions = tables.till_sessions.withColumn("has_session", lit(True)).transform(
        with_match_flag, tables.companies, "company_id", "has_company"
    )
    receipts = tables.receipts.join(sessions, "session_id")
    lines = (
        tables.receipt_lines.join(products, "product_id", "left")
        .transform(with_attendant_flag, tables)
        .transform(optional_lookup, receipts, "sale_id", spread_by="line_id")
    )
    status = first_matching_label(
        no_session=isnull("has_session"),
        no_company=~col("has_company"),
        no_product=isnull("has_product"),
        not_fuel=~col("is_fuel"),
        no_unit=~col("has_unit"),
        no_attendant=~col("has_attendant"),
        cancelled=~holds(is_not_cancelled()),
        no_date=any_null("business_date", "issued_at", "sold_at"),
        outside_month=~in_business_month(),
        otherwise="eligible",
    )
    return lines.select(
        "line_id", "company_id", "business_date", status.alias("verdict")
    )


def net_of_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sale line's net quantity and gross under ``PER_LINK`` and ``ONCE`` netting."""
    tables = open_tables(spark, source)
    lines = with_net_amounts(
        tables.receipt_lines, tables, net=Netting.PER_LINK, once=Netting.ONCE
    )
    return lines.select(
        "line_id",
        col("links").alias("return_links"),
        "net_quantity",
        "net_gross",
        "once_quantity",
        "once_gross",
    )


def line_adjustments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sale line's total discount and total surcharge, both 0 if it has a return."""
    tables = open_tables(spark, source)
    return _with_reported_amounts(
        with_adjustments(tables.receipt_lines), tables, "discount", "surcharge"
    )


def net_unit_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sale line's unit price after discounts and surcharges, 0 if it has a return."""
    tables = open_tables(spark, source)
    return _with_reported_amounts(
        with_unit_price(tables.receipt_lines), tables, "unit_price"
    )


def line_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sale line's stock cost: null without a stock movement, 0 if it has a return."""
    tables = open_tables(spark, source)
    return _with_reported_amounts(
        with_cost(tables.receipt_lines, tables), tables, "cost"
    )


def _with_reported_amounts(
    lines: DataFrame, tables: SalesTables, *amount_cols: str
) -> DataFrame:
    flagged = with_returned_flag(lines, tables).select(
        "line_id", "returned", *amount_cols
    )
    return zero_if_returned(flagged, *amount_cols)
