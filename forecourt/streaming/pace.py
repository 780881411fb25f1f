"""Trigger configuration and helpers for reading tables as streams and running queries on them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from forecourt.operators.joins import ReferencedKeyFilter
from forecourt.session import fixed_shuffle_width, session_settings
from forecourt.sources.tables import SalesTables
from forecourt.storage.paths import SharedPath
from forecourt.storage.scratch import workspace

# State is never evicted, so keep it on disk in RocksDB. Explicit session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 1


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming job.

    Attributes:
        interval: Time between micro-batches, such as ``"1 minute"``. If set, the job runs until it
            is stopped. Otherwise it processes all available data and terminates.
        files_per_batch: Maximum number of new files per table in one micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def arriving(self, tables: SalesTables, *names: str) -> SalesTables:
        """Return ``tables`` with the named tables replaced by streaming DataFrames."""
        options = (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )
        return tables.replace(
            **{name: tables.location.stream(name, **options) for name in names}
        )

    def run(self, job_dir: SharedPath, **writers: DataStreamWriter) -> None:
        """Run the named queries concurrently until they terminate, stopping all if one fails."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        running = []
        try:
            with session_settings(job_dir.spark, _stream_settings(job_dir.spark)):
                for name, writer in writers.items():
                    checkpoint = (job_dir / "checkpoints" / name).uri
                    running.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in running:
                query.stop()

    def for_each_batch_of_lines(
        self,
        tables: SalesTables,
        columns: Sequence[str],
        job_dir: SharedPath,
        process_batch: Callable[[str, SalesTables], None],
    ) -> None:
        """Call ``process_batch`` with each micro-batch's ID and the tables filtered to its lines.

        The sale lines include the line ID, sale ID, timestamp and cancellation flag, plus the given
        ``columns``. A batch replayed after a restart has the same ID and the same lines.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with workspace(batch_df.sparkSession):
                process_batch(str(batch_id), _filter_tables_to_batch(tables, batch_df))

        lines = self.arriving(tables, "receipt_lines").receipt_lines
        lines = lines.select(
            "line_id", "sale_id", "sold_at", "line_cancelled", *columns
        )
        self.run(job_dir, lines=lines.writeStream.foreachBatch(run_batch))


CATCH_UP_TRIGGER = TriggerConfig()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings a query captures at startup. Each partition opens its own state stores."""
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_DEFAULTS.items()
    }
    return settings | {"spark.sql.shuffle.partitions": str(fixed_shuffle_width(spark))}


def _filter_tables_to_batch(tables: SalesTables, batch_df: DataFrame) -> SalesTables:
    """Limit the sale lines to this batch, and every growing table to the rows they reference.

    The batch is read once. Tables that supply keys for filtering another are read once, on demand.
    """
    line_filter = ReferencedKeyFilter(
        batch_df, *{"sale_id", "attendant_id", "line_id"}.intersection(batch_df.columns)
    )

    @cache
    def get_receipt_filter() -> ReferencedKeyFilter:
        return ReferencedKeyFilter(
            line_filter.pick_from(batch_tables.receipts, "sale_id"), "session_id"
        )

    @cache
    def get_session_filter() -> ReferencedKeyFilter:
        return ReferencedKeyFilter(
            get_receipt_filter().pick_from(batch_tables.till_sessions, "session_id"),
            "company_id",
        )

    @cache
    def get_link_filter() -> ReferencedKeyFilter:
        return ReferencedKeyFilter(
            line_filter.pick_from(batch_tables.record_links, "source_id", "line_id"),
            "target_id",
        )

    batch_tables = tables.replace(receipt_lines=line_filter.rows)
    return batch_tables.transform(
        receipts=lambda _: get_receipt_filter().rows,
        till_sessions=lambda _: get_session_filter().rows,
        companies=lambda df: get_session_filter().pick_from(df, "company_id"),
        people=lambda df: line_filter.pick_from(df, "person_id", "attendant_id"),
        record_links=lambda _: get_link_filter().rows,
        return_lines=lambda df: get_link_filter().pick_from(
            df, "return_line_id", "target_id"
        ),
    )
