"""Exact decimal arithmetic on money and quantities."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, nullif, try_divide


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def money(value: Column | str) -> Column:
    """Cast an amount to the standard output type, with two decimal places."""
    return _to_column(value).cast("decimal(18,2)")


def litres(value: Column | str) -> Column:
    """Cast a quantity to the standard output type, with three decimal places."""
    return _to_column(value).cast("decimal(18,3)")


def cents(value: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return (_to_column(value) * 100).cast("bigint")


def from_cents(value: Column) -> Column:
    return money(value * Decimal("0.01"))


def millilitres(value: Column | str) -> Column:
    """Convert a quantity to integer millilitres (thousandths of a unit)."""
    return (_to_column(value) * 1000).cast("bigint")


def from_millilitres(value: Column) -> Column:
    return litres(value * Decimal("0.001"))


def sum_litres(value: Column | str) -> Column:
    """Return the exact sum of the non-null quantities, or 0 if there are none.

    Values are summed as integer millilitres. A decimal sum widens its type beyond 64 bits, which
    makes it about twice as slow to aggregate and shuffle.
    """
    return from_millilitres(sum_or_zero(millilitres(value)))


def sum_money(value: Column | str) -> Column:
    """Sum the non-null amounts exactly using integer cents, returning 0 if there are none."""
    return from_cents(sum_or_zero(cents(value)))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def price_per_unit(amount: Column | str, places: int) -> Column:
    """Return ``amount / quantity`` rounded half away from zero, or null if the quantity is 0.

    A precision of 17 fits any line's revenue and gives the quotient a scale of 18, which is enough
    to avoid double-rounding errors when it is rounded to ``places``.
    """
    quotient = try_divide(_to_column(amount).cast("decimal(17,2)"), col("quantity"))
    return quotient.try_cast(f"decimal(18,{places})")


def prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return ``amount * numerator / denominator`` as money, rounded once, half away from zero.

    The product's precision is too high for decimal division to retain much scale, so the quotient
    is truncated to tenths of a cent, which cannot change the final rounding.
    """
    tenths_of_cents = call_function(
        "div", amount * numerator * 1000, nullif(denominator, lit(0))
    )
    return money(tenths_of_cents.cast("decimal(19,0)") / 1000)
