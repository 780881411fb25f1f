"""Streaming jobs that deduplicate record links and match returns to their sales.

Duplicates and matching rows can arrive arbitrarily far apart, so these queries never evict state.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, to_date
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.amounts import litres
from forecourt.functions.flags import any_null
from forecourt.sources.tables import Source, open_tables
from forecourt.storage.paths import SharedPath
from forecourt.storage.scratch import Output, resolve_output_folder
from forecourt.storage.tables import PartitionedTable
from forecourt.streaming.pace import CATCH_UP_TRIGGER, TriggerConfig


def stream_link_dedup(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append deduplicated, complete links to ``<output>/link_dedup/links`` and return them.

    Rows with a null in any column go to ``<output>/link_dedup/quarantine``.
    """
    tables = pace.arriving(open_tables(spark, source), "record_links")
    job_dir = resolve_output_folder(spark, output) / "link_dedup"
    raw_links = tables.record_links
    has_null = any_null(*raw_links.columns)
    is_return = col("link_type") == tables.codes.return_link_type
    links = _deduplicate_stream(raw_links.where(~has_null)).withColumn(
        "is_return", is_return
    )
    pace.run(
        job_dir,
        links=_build_append_writer(links, job_dir / "links"),
        quarantine=_build_append_writer(
            raw_links.where(has_null), job_dir / "quarantine"
        ),
    )
    return PartitionedTable(job_dir / "links", links.schema).read()


def stream_return_matching(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Append each (sale line, return) pair once to ``<output>/return_matching/matches``.

    A pair is written once its sale line, link and return have all arrived. Sale lines make up most
    of the join state, so they are joined last and with few columns.
    """
    stream_names = ("receipt_lines", "record_links", "return_lines")
    tables = pace.arriving(open_tables(spark, source), *stream_names)
    job_dir = resolve_output_folder(spark, output) / "return_matching"
    matches = (
        _deduplicate_stream(tables.return_links.dropna())
        .join(tables.return_lines, "return_line_id")
        .join(tables.receipt_lines, "line_id")
        .select(
            "line_id",
            "return_line_id",
            "attendant_id",
            "product_id",
            litres("returned_quantity"),
            datediff(to_date("returned_at"), to_date("sold_at")).alias("days_later"),
        )
    )
    pace.run(job_dir, matches=_build_append_writer(matches, job_dir / "matches"))
    return PartitionedTable(job_dir / "matches", matches.schema).read()


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Streaming deduplication has no map-side aggregation. A stateless first pass deduplicates each
    Arrow batch before the shuffle, so heavily duplicated rows do not skew a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def _build_append_writer(df: DataFrame, output_dir: SharedPath) -> DataStreamWriter:
    """Build a writer for Spark's file sink, whose commit log guarantees exactly-once output."""
    return df.writeStream.format("parquet").option("path", output_dir.uri)
