"""Load the source tables into the layout defined in :mod:`forecourt.sources.warehouse`."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64

from forecourt.functions.amounts import sum_money
from forecourt.functions.checksums import checksum, row_hash
from forecourt.functions.clock import truncate_to_month
from forecourt.operators.lookups import optional_lookup, split_by_bloom_filter
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import SalesTables, Source, open_tables
from forecourt.sources.warehouse import (
    PARTITION_COLUMNS,
    PARTITION_PARENTS,
    SHARED,
    UNBOOKED,
    Layout,
    Warehouse,
    get_partition_dependencies,
    warehouse_versions,
)
from forecourt.storage.scratch import (
    Output,
    materialize,
    resolve_output_folder,
    workspace,
)
from forecourt.storage.versions import Draft


def warehouse_load(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    layout: Layout = Layout(),
) -> DataFrame:
    """Load all tables into ``<output>/warehouse`` for fast reporting and return control totals.

    All rows are preserved, including those with no matching receipt, session, company or date, so
    batch jobs return the same results from ``SalesTables(Warehouse(spark, output))`` as from the
    source. Control totals (line count and gross per company and month) are read from the warehouse.

    Each load is committed atomically as a new version. Loads are incremental: checksums are
    compared with the previous version, and only changed months of partitioned tables and changed
    unpartitioned tables are written. For example, a late-arriving return rewrites the links and
    returns for the month of the original sale, but no receipt lines.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output)
    table_names = [
        name for name in SCHEMAS if tables.location.stored_schema(name) is not None
    ]
    settings = {
        "layout": asdict(layout),
        "return_link_type": tables.codes.return_link_type,
    }
    with workspace(spark), warehouse_versions(folder).next_version() as draft:
        settings_match = all(
            draft.notes.get(key) == value for key, value in settings.items()
        )
        if not settings_match or draft.tables.keys() != set(table_names):
            draft.tables.clear()
        # Several joins and filters reuse the links, so materialize them to read the source once.
        loader = _Loader(
            tables.transform(record_links=materialize), table_names, layout, draft
        )
        load_order = [
            name for name in PARTITION_PARENTS | SCHEMAS if name in table_names
        ]
        draft.notes.update(
            settings, checksums={name: loader.load(name) for name in load_order}
        )
    return _compute_control_totals(SalesTables(Warehouse(spark, folder.uri)))


class _Loader:
    """Incrementally loads tables into a draft. Partition parents must be loaded first.

    Each table derives its partitions from its parents' stored rows, which avoids repeating the
    joins back to the sessions.
    """

    def __init__(
        self, tables: SalesTables, table_names: list[str], layout: Layout, draft: Draft
    ):
        self._tables = tables
        self._layout = layout
        self._draft = draft
        self._partitioned = {
            name
            for name in PARTITION_PARENTS
            if get_partition_dependencies(name) <= set(table_names)
        }

    def load(self, table: str) -> dict[str, str]:
        """Write the table's changes to the draft and return its checksum per booked month.

        A new table is written in full and checksummed from the written data. For an existing table,
        only keys and hashes are shuffled to detect the changed months.
        """
        df = getattr(self._tables, table)
        if table not in self._draft.tables:
            return _compute_monthly_checksums(
                self._write(table, df).withColumn("hash", row_hash(df))
            )
        checksums = _compute_monthly_checksums(
            self._placed(table, df.withColumn("hash", row_hash(df)))
        )
        differences = checksums.items() ^ self._draft.notes["checksums"][table].items()
        if differences:
            self._write(table, df, {int(month) for month, _ in differences})
        return checksums

    def _write(
        self, table: str, df: DataFrame, months: set[int] | None = None
    ) -> DataFrame:
        if table not in self._partitioned:
            return self._draft.write(table, df)
        partitioned = self._placed(table, df)
        buckets = self._layout.buckets(table)
        output_df = (
            partitioned
            if buckets
            else partitioned.hint("rebalance", *PARTITION_COLUMNS)
        )
        return self._draft.write(table, output_df, PARTITION_COLUMNS, months, buckets)

    def _placed(self, table: str, df: DataFrame) -> DataFrame:
        """Add the table's partition columns, if any, without dropping or duplicating rows."""
        if table not in self._partitioned:
            return df
        if table == "till_sessions":
            partitioned = df.withColumns(self._layout.partition_of_session())
        else:
            partition_lookup = self._homes(table)
            join_key = partition_lookup.columns[0]
            salt_column = next(column for column in df.columns if column != join_key)
            partitioned = optional_lookup(df, partition_lookup, join_key, salt_column)
        return partitioned.fillna(UNBOOKED, PARTITION_COLUMNS)

    def _homes(self, table: str) -> DataFrame:
        """Return a lookup from the table's join key (the first column) to its partition values."""
        if table == "stock_movements":
            return _resolve_partitions(
                self._draft.read("receipt_lines"), "stock_movement_id"
            )
        if table == "record_links":
            lines = self._lines_for(
                self._tables.record_links.selectExpr("source_id AS line_id")
            )
            return lines.select(col("line_id").alias("source_id"), *PARTITION_COLUMNS)
        if table == "return_lines":
            links = self._tables.return_links
            linked_lines = links.distinct().join(self._lines_for(links), "line_id")
            return _resolve_partitions(linked_lines, "return_line_id")
        parent = PARTITION_PARENTS[table]
        return self._draft.read(parent).select(
            SCHEMAS[parent].names[0], *PARTITION_COLUMNS
        )

    def _lines_for(self, links: DataFrame) -> DataFrame:
        """Bloom-filter the stored lines by the links' ``line_id``. False positives may remain."""
        return split_by_bloom_filter(
            self._draft.read("receipt_lines"), links, "line_id"
        )[0]


def _resolve_partitions(referencing_df: DataFrame, key: str) -> DataFrame:
    """Map each ``key`` to its referencing rows' month and bucket, using ``SHARED`` on conflict."""
    partition_exprs = [
        when(F.min(column) == F.max(column), F.min(column))
        .otherwise(SHARED)
        .alias(column)
        for column in PARTITION_COLUMNS
    ]
    return referencing_df.dropna(subset=key).groupBy(key).agg(*partition_exprs)


def _compute_monthly_checksums(df: DataFrame) -> dict[str, str]:
    """Checksum the ``hash`` column per booked month. Unpartitioned rows count as ``UNBOOKED``."""
    month, hashes = lit(UNBOOKED), col("hash")
    if set(PARTITION_COLUMNS) <= set(df.columns):
        # Hash the bucket too: a line must move even if only its session's company has changed.
        month, hashes = col("booked_month"), xxhash64("hash", "company_bucket")
    checksums = df.groupBy(month.alias("month")).agg(checksum(hashes)).collect()
    return {str(month): str(value) for month, value in checksums}


def _compute_control_totals(tables: SalesTables) -> DataFrame:
    """Return the line count and gross per company and month.

    Lines are pre-aggregated by session, so null session IDs collapse to one row before the join.
    """
    session_totals = (
        tables.receipt_lines.join(tables.receipts, "sale_id", "left")
        .groupBy("session_id")
        .agg(count("*").alias("line_count"), sum_money("gross").alias("gross"))
    )
    return (
        session_totals.join(tables.till_sessions, "session_id", "left")
        .groupBy("company_id", truncate_to_month("business_date").alias("month_start"))
        .agg(F.sum("line_count").alias("line_count"), sum_money("gross").alias("gross"))
    )
