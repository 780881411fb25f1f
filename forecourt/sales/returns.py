"""Net sale lines against their returns.

Returns are pre-aggregated to one row per sale line before the join, so the largest table never
fans out or needs re-aggregating. Returns have no date filter: a late one changes a closed period.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    when,
)

from forecourt.functions.amounts import litres, money
from forecourt.operators.lookups import (
    MOST_FILTERED_KEYS,
    fits_broadcast,
    split_by_bloom_filter,
)
from forecourt.rules import Netting
from forecourt.sources.tables import SalesTables


def linked_returns(tables: SalesTables) -> DataFrame:
    """Deduplicate return links and left join the returns, adding ``copies`` and ``has_return``."""
    links = tables.return_links.groupBy("line_id", "return_line_id")
    returns = tables.return_lines.withColumn("has_return", lit(True))
    return links.agg(count("*").alias("copies")).join(returns, "return_line_id", "left")


def transform_linked_lines(
    lines: DataFrame, tables: SalesTables, add_columns: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return all lines, applying ``add_columns`` to those that may have a return link.

    Few lines have one. A Bloom filter on the linked ids lets the rest bypass the transformation and
    any shuffle in it, with nulls in the added columns. The filter allows false positives. If there
    are too many links for it to be selective, all lines are transformed in a single scan.
    """
    if tables.return_link_count > MOST_FILTERED_KEYS:
        return add_columns(lines)
    candidates, unlinked = split_by_bloom_filter(lines, tables.return_links, "line_id")
    candidates = tables.in_sale_buckets(add_columns(candidates))
    return unlinked.unionByName(candidates, allowMissingColumns=True)


def with_link_metrics(
    lines: DataFrame, tables: SalesTables, metrics: DataFrame
) -> DataFrame:
    """Left join ``metrics``, which has one row per linked ``line_id``. Other lines get nulls.

    The metrics are broadcast only if the link count guarantees that they are small enough.
    """
    if fits_broadcast(metrics, tables.return_link_count):
        return lines.join(broadcast(metrics), "line_id", "left")
    return transform_linked_lines(
        lines, tables, lambda df: df.join(metrics, "line_id", "left")
    )


def with_returned_flag(lines: DataFrame, tables: SalesTables) -> DataFrame:
    """Add ``returned``: whether the line has any return link, including an orphaned one."""
    flags = (
        tables.return_links.select("line_id")
        .distinct()
        .withColumn("returned", lit(True))
    )
    flagged = with_link_metrics(lines, tables, flags).fillna(False, "returned")
    return flagged.select(*lines.columns, "returned")


def with_net_amounts(
    lines: DataFrame, tables: SalesTables, **nettings: Netting
) -> DataFrame:
    """Add the number of return ``links``, and ``<name>_quantity`` and ``<name>_gross`` per netting.

    The default is ``net=Netting.PER_LINK``. Lines without return links keep their original values.
    Links with a missing return value are ignored; if all are missing, the net value is null. Values
    are not clamped at zero. Net gross is omitted if ``lines`` has no ``gross`` column.
    """
    nettings = nettings or {"net": Netting.PER_LINK}
    net_columns = [
        cast_fn(net(sold_column, name)).alias(f"{name}_{sold_column}")
        for name in nettings
        for sold_column, cast_fn in (("quantity", litres), ("gross", money))
        if sold_column in lines.columns
    ]
    joined = with_link_metrics(lines, tables, return_totals(tables, **nettings))
    return joined.select(
        *lines.columns, coalesce("links", lit(0)).alias("links"), *net_columns
    )


def return_totals(tables: SalesTables, **nettings: Netting) -> DataFrame:
    """Aggregate the ``links`` count and each netting's :func:`netting_terms` per linked line."""
    terms = [
        term
        for name, netting in nettings.items()
        for sold_column, returned_column in (
            ("quantity", "returned_quantity"),
            ("gross", "returned_amount"),
        )
        for term in netting_terms(sold_column, returned_column, netting, name)
    ]
    return (
        linked_returns(tables)
        .groupBy("line_id")
        .agg(F.sum("copies").alias("links"), *terms)
    )


def netting_terms(
    sold_column: str, returned_column: str, netting: Netting, name: str = "net"
) -> list[Column]:
    """Return aggregates over a line's linked returns: the sale multiplier and returned total."""
    if Netting(netting) is Netting.ONCE:
        multiplier = lit(1)
        returned_total = F.sum(returned_column)
    else:
        multiplier = F.sum(when(isnotnull(returned_column), col("copies")).otherwise(0))
        returned_total = F.sum(col(returned_column) * col("copies"))
    return [
        multiplier.alias(f"{name}_{sold_column}_times"),
        returned_total.alias(f"{name}_{sold_column}_back"),
    ]


def net(sold_column: str, name: str = "net") -> Column:
    """Compute a line's net value. Requires a prior left join with its :func:`netting_terms`."""
    multiplier = f"{name}_{sold_column}_times"
    returned_total = f"{name}_{sold_column}_back"
    return expr(
        f"IF({multiplier} IS NULL, {sold_column}, {sold_column} * {multiplier} - {returned_total})"
    )
