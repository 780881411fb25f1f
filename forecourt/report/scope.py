"""Filter the chain-wide tables to a single company's report run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from forecourt.functions.clock import in_date_range
from forecourt.functions.flags import is_not_cancelled
from forecourt.report.params import ReportParams
from forecourt.sales.days import DAY_KEYS
from forecourt.sales.lines import raw_prize_lines
from forecourt.sources.tables import SalesTables
from forecourt.sources.warehouse import BookingFilter
from forecourt.storage.scratch import materialize

_LINE_COLUMNS = ("line_id", "product_id", "stock_movement_id", *DAY_KEYS, "quantity")


def filter_to_run(
    tables: SalesTables, params: ReportParams, *columns: str
) -> SalesTables:
    """Return the tables with ``receipt_lines`` filtered to the run's uncancelled fuel lines.

    The lines keep their ids, quantity and the given ``columns``, and gain ``company_id``
    and ``business_date``. All predicates are pushed down to the table scans, and warehouse reads
    are pruned to the partitions for the company's bucket and the period's months.

    A run usually covers a tiny fraction of a large chain, which Spark cannot estimate in advance,
    so each step is materialized to get accurate size statistics. Small results are broadcast to
    filter the next large table, which is then scanned but never shuffled.
    """

    def filter_to_period(df: DataFrame, time_column: str) -> DataFrame:
        return df.where(in_date_range(time_column, params.start_date, params.end_date))

    tables = tables.pruned_to(
        BookingFilter(params.company_id, [(params.start_date, params.end_date)])
    )
    sessions = filter_to_period(tables.till_sessions, "business_date")
    sessions = materialize(sessions.where(col("company_id") == params.company_id))
    receipts = materialize(
        filter_to_period(tables.receipts, "issued_at").join(sessions, "session_id")
    )
    lines = materialize(
        filter_to_period(raw_prize_lines(tables), "sold_at")
        .where(col("product_id").isin(list(params.product_ids)))
        .join(receipts, "sale_id")
        .where(is_not_cancelled())
        .select(*_LINE_COLUMNS, *columns)
    )
    links = materialize(
        tables.record_links.where(_is_in("source_id", lines, "line_id"))
    )
    return tables.replace(
        till_sessions=sessions, receipt_lines=lines, record_links=links
    ).where(
        return_lines=_is_in("return_line_id", links, "target_id"),
        stock_movements=_is_in("stock_movement_id", lines, "stock_movement_id"),
        people=_is_in("person_id", lines, "attendant_id"),
    )


def _is_in(key: str, df: DataFrame, column: str) -> Column:
    """Return whether ``key`` occurs in ``column`` of ``df``. Spark runs this as a semi-join."""
    return col(key).isin(df.select(column).distinct())
