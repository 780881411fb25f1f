"""Sale line filters, from least to most restrictive.

Each filter starts from all raw lines, or from ``lines`` that are already filtered or enriched.
Apply row-level transformations to that input: the till session join then runs last and co-locates
each shift's lines, so partial aggregation by day or station reduces the data before the shuffle.

All tables except the catalogue grow with the chain, so none has a broadcast hint and Spark chooses
the join strategy from size statistics. For shuffle joins, lines with a skewed company or login key
are distributed across tasks before the dimension join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from forecourt.functions.clock import truncate_to_month
from forecourt.functions.flags import is_not_cancelled
from forecourt.operators.lookups import join_dimension
from forecourt.sources.tables import SalesTables


def standing_lines(tables: SalesTables, lines: DataFrame | None = None) -> DataFrame:
    """Join lines to their receipts and keep the rows where neither is cancelled."""
    return _with_receipts(tables, lines).where(is_not_cancelled())


def station_lines(tables: SalesTables, lines: DataFrame | None = None) -> DataFrame:
    """Join lines, cancelled or not, to receipts and till sessions with a non-null company."""
    sessions = tables.till_sessions.where(col("company_id").isNotNull())
    return _with_receipts(tables, lines).join(sessions, "session_id")


def live_lines(tables: SalesTables, lines: DataFrame | None = None) -> DataFrame:
    """Return uncancelled lines that have a company and a business date, adding ``month_start``."""
    valid_lines = station_lines(tables, lines).where(
        is_not_cancelled() & col("business_date").isNotNull()
    )
    return valid_lines.withColumn("month_start", truncate_to_month("business_date"))


def fuel_lines(tables: SalesTables) -> DataFrame:
    """Return the :func:`live_lines` for fuel products, excluding null quantities."""
    return live_lines(tables, raw_fuel_lines(tables).where(col("quantity").isNotNull()))


def month_lines(tables: SalesTables, lines: DataFrame) -> DataFrame:
    """Return the :func:`live_lines` whose sale and receipt times fall in their business month."""
    return live_lines(tables, lines).where(in_business_month())


def raw_fuel_lines(tables: SalesTables) -> DataFrame:
    """Return the raw lines for fuel products."""
    return tables.receipt_lines.join(tables.fuel_products, "product_id", "left_semi")


def raw_prize_lines(tables: SalesTables) -> DataFrame:
    """Return the raw lines for prize-eligible products: fuels with a known unit of measure."""
    products = tables.fuel_products.join(tables.measure_units, "unit_id", "left_semi")
    return tables.receipt_lines.join(products, "product_id", "left_semi")


def in_business_month() -> Column:
    """Return whether ``sold_at`` and ``issued_at`` both fall in the month of ``business_date``."""
    month = truncate_to_month("business_date")
    return (truncate_to_month("issued_at") == month) & (
        truncate_to_month("sold_at") == month
    )


def filter_registered(df: DataFrame, tables: SalesTables) -> DataFrame:
    """Keep the rows whose company and attendant both exist in the dimension tables.

    When grouping by both ids, apply this filter after the aggregation. That is cheaper than
    filtering the lines and avoids a skewed shuffle on the shared login's key.
    """
    matched_df = df.join(tables.companies, "company_id", "left_semi")
    return matched_df.join(tables.attendants, "attendant_id", "left_semi").select(
        df.columns
    )


def with_company(lines: DataFrame, tables: SalesTables) -> DataFrame:
    """Join lines to their company, detecting hot keys from the till sessions."""
    return join_dimension(
        lines, tables.companies, "company_id", "line_id", tables.till_sessions
    )


def with_attendant(
    lines: DataFrame, tables: SalesTables, how: str = "inner"
) -> DataFrame:
    """Join lines to their attendant, detecting hot keys from the raw lines' ``attendant_id``."""
    attendants = tables.attendants.withColumn("has_attendant", lit(True))
    return join_dimension(
        lines, attendants, "attendant_id", "line_id", tables.receipt_lines, how
    )


def with_attendant_flag(lines: DataFrame, tables: SalesTables) -> DataFrame:
    """Add ``has_attendant``: whether a line's attendant exists."""
    return with_attendant(lines, tables, "left").fillna(False, "has_attendant")


def with_dimensions(lines: DataFrame, tables: SalesTables) -> DataFrame:
    """Join the product, category, unit, company and attendant, dropping unmatched lines."""
    return (
        with_attendant(with_company(lines, tables), tables)
        .join(tables.products, "product_id")
        .join(tables.categories, "category_id")
        .join(tables.measure_units, "unit_id")
    )


def _with_receipts(tables: SalesTables, lines: DataFrame | None) -> DataFrame:
    return (tables.receipt_lines if lines is None else lines).join(
        tables.receipts, "sale_id"
    )
