"""Parquet output tables that support idempotent writes. Each assumes a single writer at a time."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, expr, lit, pmod
from pyspark.sql.types import StructType

from forecourt.storage.paths import SharedPath
from forecourt.storage.scratch import cached, staging_folder

# Consecutive ids share a bucket, so the file count scales with the table size.
_IDS_PER_BUCKET, _BUCKETS = 1000, 256


class PartitionedTable:
    """A Parquet table with Hive-style partitioning."""

    def __init__(
        self, folder: SharedPath, schema: StructType | str, *partition_by: str
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        if not self.folder.exists():
            return self.empty()
        return self.folder.read_parquet(self.schema).select(self.schema.names)

    def read_partition(self, value: str) -> DataFrame:
        """Read one partition, excluding its partition column, without listing the others."""
        column = self.partition_by[0]
        data_schema = StructType(
            [field for field in self.schema if field.name != column]
        )
        return PartitionedTable(self.folder / f"{column}={value}", data_schema).read()

    def empty(self) -> DataFrame:
        """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
        null_columns = dict.fromkeys(self.schema.names, lit(None))
        return self.conform(
            self.folder.spark.range(1).withColumns(null_columns).where(lit(False))
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` and cast them to the table's types."""
        return df.select(
            [col(field.name).cast(field.dataType) for field in self.schema]
        )

    def append(self, df: DataFrame) -> None:
        self.conform(df).write.parquet(self.folder.uri, "append", self.partition_by)

    def replace_partitions(
        self, df: DataFrame, stale_partitions: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any other ``stale_partitions``.

        ``stale_partitions`` contains folder names in the format of :meth:`partition_name`.
        """
        df = self.conform(df)
        stale_partitions = set(stale_partitions)
        observation = Observation()
        if stale_partitions:
            df = df.observe(
                observation, collect_set(self.partition_name()).alias("names")
            )
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder.uri, "overwrite", self.partition_by)
        for name in stale_partitions and stale_partitions.difference(
            observation.get["names"]
        ):
            empty_df = self.empty().drop(*self.partition_by)
            empty_df.write.parquet((self.folder / name).uri, "overwrite")

    def partition_name(self) -> Column:
        """Build each row's relative partition path. Supports date and numeric partition values."""
        return concat_ws(
            "/", *[concat_ws("=", lit(key), key) for key in self.partition_by]
        )


def publish_months(
    df: DataFrame, folder: SharedPath, months: Sequence[date] | None = None
) -> DataFrame:
    """Write ``df`` to a table partitioned by ``month_start`` and return the full stored table.

    If ``months`` is None, overwrite the whole table. Otherwise overwrite only the months of those
    dates. In both cases, an overwritten month with no rows in ``df`` is truncated.
    """
    table = PartitionedTable(folder, df.schema, "month_start")
    stale_partitions = {
        name for name in folder.names() if name.startswith("month_start=")
    }
    if months is not None:
        target_months = sorted({day.replace(day=1) for day in months})
        df = df.where(col("month_start").isin(target_months))
        stale_partitions &= {
            f"month_start={month_start}" for month_start in target_months
        }
    table.replace_partitions(df, stale_partitions)
    return table.read()


class KeyedTable:
    """A table with one row per key that merges each batch of changes exactly once, by batch id.

    Rows are stored in ``<folder>/rows`` as plain Parquet, partitioned by calendar period and by
    buckets of the ``bucket_by`` id. A merge writes only the changed rows to a write-ahead log,
    rewrites the affected buckets, then commits the batch in ``<folder>/applied``. If it fails after
    logging, the next merge replays the log first, so no change is applied twice.

    Keys must be non-null and must include ``partition`` and ``bucket_by``.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: str,
        keys: Sequence[str],
        partition: str,
        bucket_by: str | None = None,
    ):
        self._rows = PartitionedTable(
            folder / "rows", f"{schema}, bucket int", partition, "bucket"
        )
        self._applied = folder / "applied"
        self._staging = folder / "staging"
        self._keys = list(keys)
        self._bucket = pmod(
            expr(f"{bucket_by or 0} div {_IDS_PER_BUCKET}"), lit(_BUCKETS)
        )

    def read(self) -> DataFrame:
        return self._rows.read().drop("bucket")

    def read_touched_by(self, changes_df: DataFrame) -> DataFrame:
        """Read the existing rows that match ``changes_df`` on all key columns it contains.

        Only buckets that can contain a match are scanned.
        """
        if not self._rows.folder.exists():
            return self.read()
        partitions_agg = collect_set(self._rows.partition_name())
        partitions = (
            changes_df.withColumn("bucket", self._bucket).agg(partitions_agg).first()[0]
        )
        existing_df = self._buckets(self._rows, partitions).drop("bucket")
        join_keys = [key for key in self._keys if key in changes_df.columns]
        return existing_df.join(changes_df, join_keys, "left_semi").select(
            existing_df.columns
        )

    def applied_batches(self) -> list[str]:
        self.recover()
        return self._applied.names()

    def has_applied(self, batch_id: str) -> bool:
        self.recover()
        return (self._applied / batch_id).exists()

    def add(self, batch_id: str, changes_df: DataFrame) -> None:
        """Increment each key's measures by the values in ``changes_df``, inserting new keys."""

        def sum_measures(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            sums = [
                F.sum(name).alias(name)
                for name in existing_df.columns
                if name not in self._keys
            ]
            return (
                existing_df.union(new_df.select(existing_df.columns))
                .groupBy(self._keys)
                .agg(*sums)
            )

        self.merge(batch_id, changes_df, sum_measures)

    def upsert(self, batch_id: str, changes_df: DataFrame) -> None:
        """Replace existing rows with matching keys and insert the rest."""
        self.revise(batch_id, self._rows.empty(), changes_df)

    def merge(
        self,
        batch_id: str,
        changes_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the rows matching ``changes_df`` with ``combine(existing_df, changes_df)``."""
        if not self.has_applied(batch_id):
            with cached(changes_df):
                existing_df = self.read_touched_by(changes_df)
                self.revise(batch_id, existing_df, combine(existing_df, changes_df))

    def revise(
        self, batch_id: str, deletes_df: DataFrame, upserts_df: DataFrame
    ) -> None:
        """Delete the rows in ``deletes_df`` and upsert those in ``upserts_df`` as one batch."""
        if self.has_applied(batch_id):
            return

        def build_log_entries(df: DataFrame, is_current: bool) -> DataFrame:
            bucketed_df = self._rows.conform(df.withColumn("bucket", self._bucket))
            return bucketed_df.withColumn("is_current", lit(is_current))

        with staging_folder(self._staging, batch_id) as log:
            build_log_entries(upserts_df, True).union(
                build_log_entries(deletes_df, False)
            ).write.parquet(log.uri, "append")
            (log / "_READY").touch()
            self._publish(batch_id, log)

    def recover(self) -> None:
        """Replay any merge that was fully logged but not committed."""
        for name in self._staging.names():
            batch_id = name.rpartition(".")[0]
            log = self._staging / name
            if (log / "_READY").exists() and not (self._applied / batch_id).exists():
                self._publish(batch_id, log)

    def _publish(self, batch_id: str, log: SharedPath) -> None:
        log_df = log.read_parquet(
            StructType(list(self._rows.schema)).add("is_current", "boolean")
        )
        df = log_df.where("is_current").drop("is_current")
        partitions = []
        if self._rows.folder.exists():
            partitions = log_df.agg(collect_set(self._rows.partition_name())).first()[0]
            existing_df = self._surviving_rows(
                partitions, since=(log / "_READY").modified_at()
            )
            df = df.unionByName(existing_df.join(log_df, self._keys, "left_anti"))
        self._rows.replace_partitions(
            df.hint("rebalance", *self._rows.partition_by), partitions
        )
        (self._applied / batch_id).touch()

    def _surviving_rows(self, partitions: list[str], since: int) -> DataFrame:
        """Read the given partitions, recovering rows from an overwrite interrupted mid-commit.

        If Spark had already deleted a partition, its full replacement is in Spark's staging folder.
        """
        table = self._rows
        df = self._buckets(table, partitions)
        for name in (
            name for name in table.folder.names() if name.startswith(".spark-staging")
        ):
            staged_table = PartitionedTable(
                table.folder / name, table.schema, *table.partition_by
            )
            if (staged_table.folder / "_SUCCESS").modified_at() >= since:
                df = df.union(self._buckets(staged_table, partitions)).dropDuplicates(
                    self._keys
                )
        return df

    @staticmethod
    def _buckets(table: PartitionedTable, partitions: list[str]) -> DataFrame:
        """Read the given partitions without listing the rest of the table."""
        paths = [
            folder.pattern
            for name in partitions
            if (folder := table.folder / name).exists()
        ]
        if not paths:
            return table.empty()
        reader = table.folder.spark.read.schema(table.schema).option(
            "basePath", table.folder.uri
        )
        return reader.parquet(*paths).select(table.schema.names)
