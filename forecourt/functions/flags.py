"""Column expressions for cancellation flags, null handling and conditional labels."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from forecourt.rules import NOT_CANCELLED_FLAG


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def any_null(*columns: str) -> Column:
    return reduce(or_, map(isnull, columns))


def is_not_cancelled() -> Column:
    """Check that the line and receipt flags both exactly match ``NOT_CANCELLED_FLAG``."""
    return (col("line_cancelled") == NOT_CANCELLED_FLAG) & (
        col("sale_cancelled") == NOT_CANCELLED_FLAG
    )


def first_matching_label(otherwise: str, **conditions: Column) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none matches."""
    labels = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise))
