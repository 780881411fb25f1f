"""Tests for streaming jobs with out-of-order data, incremental input and mid-batch failures."""

from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from forecourt import Goals, streaming
from forecourt.storage.tables import KeyedTable, PartitionedTable
from forecourt.streaming import sql
from forecourt.streaming.pace import TriggerConfig
from tests.chains import ChainBuilder, write_table
from tests.messy import MessyChainBuilder
from tests.support import Stopped, assert_matches_sql, to_sorted_rows, inject_failure


class IncrementalSource:
    """A messy dataset in which the given tables are written incrementally in interleaved parts."""

    def __init__(self, folder: Path, num_parts: int, *tables: str):
        chain = MessyChainBuilder()
        self.folder, self.parts = folder, num_parts
        self.rows = {table: chain.rows.pop(table) for table in tables}
        chain.write(folder)

    def deliver(self, table: str, part: int) -> None:
        write_table(self.folder, table, self.rows[table][part :: self.parts], part)


def run_with_restart(spark, job, tmp_path: Path, step: str = "replace_partitions"):
    """Process half the lines, inject a failure after a write for the other half, then restart."""
    source = IncrementalSource(tmp_path / "in", 2, "receipt_lines")
    output = tmp_path / "out"
    source.deliver("receipt_lines", 1)
    job(spark, source.folder, output)
    source.deliver("receipt_lines", 0)
    with inject_failure(PartitionedTable, step, after_it=True):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(spark, source.folder, output)
    return job(spark, source.folder, output)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (streaming.stream_daily_awards, sql.STREAM_DAILY_AWARDS),
        (streaming.stream_work_spells, sql.STREAM_WORK_SPELLS),
        (streaming.stream_cancel_bursts, sql.STREAM_CANCEL_BURSTS),
    ],
    ids=["awards", "spells", "bursts"],
)
def test_restarted_stream_processes_rows_exactly_once(spark, tmp_path, job, statement):
    assert_matches_sql(
        run_with_restart(spark, job, tmp_path), tmp_path / "in", statement
    )


def test_late_lines_are_written_to_side_output_once(spark, tmp_path):
    hourly_df = run_with_restart(spark, streaming.stream_hourly_volume, tmp_path)
    assert_matches_sql(hourly_df, tmp_path / "in", sql.STREAM_HOURLY_VOLUME)
    late_ids = to_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/hourly_volume/late_lines")), "line_id"
    )
    assert (
        len(late_ids)
        == len(set(late_ids))
        == sum(count for (count,) in to_sorted_rows(hourly_df, "late_lines"))
    )


def test_restarted_stream_emits_each_alert_once(spark, tmp_path):
    alerts = run_with_restart(
        spark, streaming.stream_count_goal_alerts, tmp_path, step="append"
    )
    even_ids_first_sql = sql.STREAM_COUNT_GOAL_ALERTS.replace(
        "BY line_id", "BY line_id % 2, line_id"
    )
    assert_matches_sql(alerts, tmp_path / "in", even_ids_first_sql)


def test_late_line_merges_two_session_windows(spark, tmp_path):
    chain = ChainBuilder()
    for time in ("08:00", "11:00", "12:30:01", "09:30"):
        chain.sell(1, f"2024-01-10 {time}")
    late_line = chain.rows["receipt_lines"].pop()
    write_table(chain.write(tmp_path), "receipt_lines", [late_line], part=1)
    sessions = streaming.stream_work_spells(
        spark, tmp_path, pace=TriggerConfig(files_per_batch=1)
    )
    assert to_sorted_rows(sessions, "started_at", "line_count") == [
        (datetime(2024, 1, 10, 8), 3),
        (datetime(2024, 1, 10, 12, 30, 1), 1),
    ]


def test_running_stream_reads_receipts_that_arrive_with_new_lines(spark, tmp_path):
    source, chain = tmp_path / "in", ChainBuilder()
    chain.sell(300)
    chain.write(source)
    chain.sell(100)
    original_merge = KeyedTable.merge

    def merge_then_deliver_or_stop(keyed_table, batch_id, *args):
        original_merge(keyed_table, batch_id, *args)
        if batch_id != "0":
            raise Stopped
        for table in ("till_sessions", "receipts", "receipt_lines"):
            write_table(source, table, chain.rows[table][1:], part=1)

    trigger = TriggerConfig(interval="100 milliseconds")
    with patch.object(KeyedTable, "merge", merge_then_deliver_or_stop):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            streaming.stream_daily_awards(spark, source, tmp_path, trigger)
    awards_df = spark.read.parquet(str(tmp_path / "daily_awards" / "board" / "rows"))
    assert to_sorted_rows(awards_df, "total_volume", "payout") == [(400, 3)]


def collect_batch_snapshots(
    spark, job, tmp_path: Path, table: str, chain: ChainBuilder, late: int
) -> list[list]:
    """Return line counts after each of two micro-batches; the second has the last ``late`` lines."""
    source = tmp_path / "in"
    lines = chain.rows["receipt_lines"]
    chain.rows["receipt_lines"] = lines[:-late]
    snapshots, original_revise = [], KeyedTable.revise

    def snapshot_and_deliver(*args):
        original_revise(*args)
        if (tmp_path / table / "applied" / str(len(snapshots))).exists():
            snapshots.append(
                to_sorted_rows(
                    spark.read.parquet(str(tmp_path / table / "rows")), "line_count"
                )
            )
            if len(snapshots) == 2:
                raise Stopped
            write_table(source, "receipt_lines", lines[-late:], part=1)

    with patch.object(KeyedTable, "revise", snapshot_and_deliver):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(
                spark,
                chain.write(source),
                tmp_path,
                TriggerConfig(interval="100 milliseconds"),
            )
    return snapshots


def test_running_stream_emits_then_retracts_cancellation_burst(spark, tmp_path):
    chain = ChainBuilder()
    for time, flag in [("10 23:50", "S")] * 3 + [("11 00:05", "N")] * 3:
        chain.sell(1, f"2024-01-{time}", line_cancelled=flag)
    job = streaming.stream_cancel_bursts
    snapshots = collect_batch_snapshots(
        spark, job, tmp_path, "cancel_bursts/bursts", chain, late=3
    )
    assert snapshots == [[(3,)] * 4, [(3,)]]


def test_running_stream_merges_session_windows_across_midnight(spark, tmp_path):
    chain = ChainBuilder()
    for time in ("09 08:00", "10 23:00", "11 02:00", "11 00:30"):
        chain.sell(1, f"2024-01-{time}")
    job = streaming.stream_work_spells
    snapshots = collect_batch_snapshots(
        spark, job, tmp_path, "work_spells/spells", chain, late=1
    )
    assert snapshots == [[(1,), (1,), (1,)], [(1,), (3,)]]


def test_count_continues_past_goal_so_raised_goal_triggers_alert(spark, tmp_path):
    source, chain = tmp_path / "in", ChainBuilder()
    for _ in range(12):
        chain.sell(20)
    last_line = chain.rows["receipt_lines"].pop()
    streaming.stream_count_goal_alerts(spark, chain.write(source), tmp_path)
    write_table(source, "receipt_lines", [last_line], part=1)
    alerts = streaming.stream_count_goal_alerts(
        spark, source, tmp_path, goals=Goals(count_goal=12)
    )
    assert to_sorted_rows(alerts, "line_id") == [(8,), (12,)]
    counts = spark.read.parquet(str(tmp_path / "count_goal_alerts" / "counts" / "rows"))
    assert to_sorted_rows(counts, "counted") == [(12,)]


def test_links_are_deduplicated_across_restart(spark, tmp_path):
    source = IncrementalSource(tmp_path / "in", 2, "record_links")
    output = tmp_path / "out"
    links = source.rows["record_links"]
    source.deliver("record_links", 0)
    streaming.stream_link_dedup(spark, source.folder, output)
    write_table(source.folder, "record_links", links, part=1)
    deduped_df = streaming.stream_link_dedup(spark, source.folder, output)

    assert_matches_sql(deduped_df, source.folder, sql.STREAM_LINK_DEDUP)
    assert any(output.rglob("*.changelog")), "the state is not kept in RocksDB"
    quarantine = spark.read.parquet(str(output / "link_dedup" / "quarantine"))
    assert quarantine.count() == sum(None in link for link in links + links[::2])


def test_stream_join_retains_unmatched_rows_across_restart(spark, tmp_path):
    tables = ("receipt_lines", "record_links", "return_lines")
    source = IncrementalSource(tmp_path / "in", 2, *tables)
    output = tmp_path / "out"
    for part in (0, 1):
        for table in tables:
            source.deliver(table, part)
        matches = streaming.stream_return_matching(spark, source.folder, output)
    assert_matches_sql(matches, source.folder, sql.STREAM_RETURN_MATCHING)
