"""The point-of-sale tables, partitioned and bucketed to avoid the largest scans and shuffles.

Sessions, receipts and lines are partitioned by month and company bucket. Both values come from the
till session, which determines where a sale is booked regardless of receipt and line timestamps.
Within a partition, receipts and lines are co-bucketed on ``sale_id`` and join without a shuffle.

Stock movements, links and returns inherit the partition of their related lines, so even a late
return is stored under the month of its sale. Every row is stored once: rows that belong to
multiple months or buckets go to a shared partition, which is included when reading any of them.

:func:`forecourt.loads.warehouse_load` writes this layout.
"""

import hashlib
import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, year
from pyspark.sql.types import StructType

from forecourt.sources.locations import conform
from forecourt.storage.paths import SharedPath
from forecourt.storage.versions import BucketSpec, VersionedTables

BOOKED_TABLES = ("till_sessions", "receipts", "receipt_lines")
PARTITION_COLUMNS = ("booked_month", "company_bucket")

# Maps each table to the parent it inherits its partition values from.
PARTITION_PARENTS = {
    "till_sessions": None,
    "receipts": "till_sessions",
    "receipt_lines": "receipts",
    "stock_movements": "receipt_lines",
    "record_links": "receipt_lines",
    "return_lines": "record_links",
}

# Partition value for rows whose business date or company cannot be resolved.
UNBOOKED = 0
# Partition value for rows whose lines span multiple months or company buckets.
SHARED = -1


def get_partition_dependencies(table: str | None) -> set[str]:
    """Return ``table`` and all upstream tables that determine its partition values."""
    return (
        {table} | get_partition_dependencies(PARTITION_PARENTS[table])
        if table
        else set()
    )


@dataclass(frozen=True)
class BookingFilter:
    """A filter on sales by company and business date ranges. None leaves a field unrestricted."""

    company_id: int | None = None
    periods: Sequence[tuple[date, date]] | None = None


@dataclass(frozen=True)
class Layout:
    """Bucket counts. Each month of lines is split into ``company_buckets * sale_buckets`` files.

    Attributes:
        sale_buckets: The number of tasks that join lines with receipts.
        company_buckets: A single-company run reads about ``1 / company_buckets`` of a month's files.
    """

    sale_buckets: int = 8
    company_buckets: int = 4

    def __post_init__(self):
        if min(self.sale_buckets, self.company_buckets) < 1:
            raise ValueError("a layout needs at least one bucket of each kind")

    def buckets(self, table: str) -> BucketSpec | None:
        return (
            BucketSpec("sale_id", self.sale_buckets)
            if table in BOOKED_TABLES[1:]
            else None
        )

    def partition_of_session(self) -> dict[str, Column]:
        month = year("business_date") * 100 + F.month("business_date")
        return dict(zip(PARTITION_COLUMNS, (month, self._bucket_of(col("company_id")))))

    def may_hold(self, booking_filter: BookingFilter) -> Column:
        """Build a partition pruning predicate that keeps every row ``booking_filter`` needs."""
        month, bucket = map(col, PARTITION_COLUMNS)
        month_predicate = lit(booking_filter.periods is None) | (month == SHARED)
        for period in booking_filter.periods or ():
            month_predicate |= month.between(
                *(day.year * 100 + day.month for day in period)
            )
        if booking_filter.company_id is None:
            return month_predicate
        company_bucket = self._bucket_of(lit(booking_filter.company_id))
        return month_predicate & ((bucket == company_bucket) | (bucket == SHARED))

    def _bucket_of(self, company_id: Column) -> Column:
        return pmod(company_id, lit(self.company_buckets)).cast("int")


class Warehouse:
    """A snapshot of the warehouse under ``path``, at the latest or a given version.

    Later loads do not affect it. Spark reads bucketing metadata only from the catalog, so the three
    booked tables are registered on first read as external tables prefixed with ``forecourt_``.
    """

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike, version: int | None = None
    ):
        self.spark = spark
        self.version = warehouse_versions(SharedPath(spark, os.fspath(path))).version(
            version
        )
        if not self.version.number:
            raise FileNotFoundError(f"no warehouse has been loaded into {path}")
        self.layout = Layout(**self.version.notes["layout"])

    def read(
        self, table: str, booking_filter: BookingFilter = BookingFilter()
    ) -> DataFrame:
        """Read the table, pruning partitions that cannot match ``booking_filter``."""
        if not self._is_placed(table):
            return conform(self.version.read(table), table)
        df = (
            self._catalog_table(table)
            if table in BOOKED_TABLES
            else self.version.read(table)
        )
        return conform(df.where(self.layout.may_hold(booking_filter)), table)

    def prunable_tables(self, return_link_type: str) -> set[str]:
        """Return the tables that support partition pruning by a :class:`BookingFilter`.

        Returns are partitioned using one link type, so readers using another need a full scan.
        """
        partitioned = set(filter(self._is_placed, PARTITION_PARENTS))
        link_type_matches = (
            self.version.notes.get("return_link_type") == return_link_type
        )
        return partitioned if link_type_matches else partitioned - {"return_lines"}

    def stream(self, table: str, **options: str) -> DataFrame:
        raise ValueError(
            "a warehouse is loaded by whole months; stream from the tables behind it"
        )

    def stored_schema(self, table: str) -> StructType | None:
        return self.version.schema(table) if table in self.version.tables else None

    def _is_placed(self, table: str) -> bool:
        schema = self.stored_schema(table)
        return schema is not None and set(PARTITION_COLUMNS) <= set(schema.names)

    def _catalog_table(self, table: str) -> DataFrame:
        snapshot_key = json.dumps([self.version.folder.uri, self.version.tables[table]])
        name = f"forecourt_{table}_{hashlib.sha256(snapshot_key.encode()).hexdigest()[:16]}"
        columns = self.version.schema(table).toNullable().toDDL()
        clustering = ""
        if buckets := self.layout.buckets(table):
            clustering = "CLUSTERED BY ({0}) SORTED BY ({0}) INTO {1} BUCKETS".format(
                *buckets
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) {clustering} "
            f"LOCATION {_quote_path(self.version.folder / 'data')}"
        )
        partitions = [
            f"PARTITION ({month}, {bucket}) LOCATION {_quote_path(folder / bucket)}"
            for month, folder in self.version.partitions(table).items()
            for bucket in folder.partitions()
        ]
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
        return self.spark.table(name)


def warehouse_versions(output: SharedPath) -> VersionedTables:
    return VersionedTables(output / "warehouse")


def _quote_path(path: SharedPath) -> str:
    return "'{}'".format(path.absolute_uri.replace("\\", "\\\\").replace("'", "\\'"))
