"""Prices, discounts, surcharges and costs of sale lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from forecourt.functions.amounts import money, price_per_unit
from forecourt.operators.lookups import optional_lookup
from forecourt.rules import Netting
from forecourt.sales.returns import with_net_amounts
from forecourt.sources.schemas import DISCOUNTS, SURCHARGES
from forecourt.sources.tables import SalesTables

PRICED_COLUMNS = ("unit_price", "quantity", "gross", "discount", "surcharge", "cost")


def with_adjustments(lines: DataFrame) -> DataFrame:
    """Add the total ``discount`` and ``surcharge``, and ``revenue`` (gross adjusted for both).

    Each is null if any input is null. Applying this before a join avoids shuffling eleven columns.
    """
    discount = expr(" + ".join(DISCOUNTS))
    surcharge = expr(" + ".join(SURCHARGES))
    adjusted = lines.withColumns(
        {"discount": money(discount), "surcharge": money(surcharge)}
    )
    return adjusted.withColumn("revenue", money(expr("gross - discount + surcharge")))


def with_unit_price(lines: DataFrame) -> DataFrame:
    """Add the adjustments and ``unit_price``, the revenue per unit sold."""
    return with_adjustments(lines).withColumn(
        "unit_price", price_per_unit("revenue", places=3)
    )


def with_cost(lines: DataFrame, tables: SalesTables) -> DataFrame:
    """Add ``cost``: the value of the line's stock movement, or null if there is no match."""
    costs = tables.stock_movements.select(
        "stock_movement_id", money("stock_value").alias("cost")
    )
    return optional_lookup(lines, costs, "stock_movement_id", spread_by="line_id")


def zero_if_returned(lines: DataFrame, *columns: str) -> DataFrame:
    """Set ``columns`` to 0 on lines flagged as ``returned``, including partial returns."""
    return lines.withColumns(
        {name: expr(f"IF(returned, 0, {name})") for name in columns}
    )


def priced_lines(
    lines: DataFrame, tables: SalesTables, netting: Netting = Netting.PER_LINK
) -> DataFrame:
    """Add price and cost columns, and replace ``quantity`` and ``gross`` with their net values."""
    return with_cost_and_net_amounts(with_unit_price(lines), tables, netting)


def with_cost_and_net_amounts(
    lines: DataFrame, tables: SalesTables, netting: Netting = Netting.PER_LINK
) -> DataFrame:
    """Apply the joins of :func:`priced_lines` to lines that were priced before being filtered."""
    return (
        with_net_amounts(lines, tables, net=netting)
        .transform(with_cost, tables)
        .withColumn("returned", col("links") > 0)
        .transform(zero_if_returned, "unit_price", "discount", "surcharge", "cost")
        .withColumns({"quantity": col("net_quantity"), "gross": col("net_gross")})
    )
