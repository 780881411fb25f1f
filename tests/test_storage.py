"""Tests for scratch storage, merge idempotency and recovery from interrupted merges."""

from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from forecourt.session import session_settings
from forecourt.storage.paths import SharedPath
from forecourt.storage.scratch import materialize, get_shared_folder, workspace
from forecourt.storage.tables import KeyedTable, PartitionedTable
from tests.support import (
    NO_BROADCASTS,
    Stopped,
    list_parquet_files,
    create_df,
    to_sorted_rows,
    inject_failure,
)

SCHEMA = "day date, key bigint, amount bigint"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(SharedPath(spark, str(tmp_path)), SCHEMA, ["day", "key"], "day")
    table.add(
        "first",
        create_df(spark, SCHEMA, [(MONDAY, 1, 10), (MONDAY, 2, None), (TUESDAY, 1, 5)]),
    )
    return table


@pytest.fixture
def changes(spark):
    return create_df(spark, SCHEMA, [(MONDAY, 1, 1), (MONDAY, 3, 7)])


EXPECTED_MERGED_ROWS = [
    (MONDAY, 1, 11),
    (MONDAY, 2, None),
    (MONDAY, 3, 7),
    (TUESDAY, 1, 5),
]


def test_add_is_idempotent_and_rewrites_only_affected_partitions(
    table, changes, tmp_path
):
    tuesday_files = list_parquet_files(tmp_path / "rows" / f"day={TUESDAY}")
    table.add("second", changes)
    table.add("second", changes)
    assert to_sorted_rows(table.read()) == EXPECTED_MERGED_ROWS
    assert table.applied_batches() == ["first", "second"]
    assert list_parquet_files(tmp_path / "rows" / f"day={TUESDAY}") == tuesday_files
    assert not list((tmp_path / "staging").iterdir())


def test_upsert_updates_existing_rows_and_inserts_new_rows(table, changes):
    table.upsert("second", changes)
    assert to_sorted_rows(table.read()) == [(MONDAY, 1, 1), *EXPECTED_MERGED_ROWS[1:]]


@pytest.mark.parametrize(
    ("owner", "step", "after_it"),
    [
        (SharedPath, "touch", False),
        (PartitionedTable, "replace_partitions", False),
        (PartitionedTable, "replace_partitions", True),
    ],
)
def test_retried_merge_is_applied_exactly_once(table, changes, owner, step, after_it):
    with inject_failure(owner, step, after_it=after_it), pytest.raises(Stopped):
        table.add("second", changes)
    table.add("second", changes)
    assert to_sorted_rows(table.read()) == EXPECTED_MERGED_ROWS


def test_interrupted_merge_is_completed_before_next_batch(spark, table, changes):
    with inject_failure(
        PartitionedTable, "replace_partitions", after_it=True
    ), pytest.raises(Stopped):
        table.add("second", changes)
    table.add("third", create_df(spark, SCHEMA, [(MONDAY, 1, 100)]))
    table.add("second", changes)
    assert to_sorted_rows(table.read()) == [(MONDAY, 1, 111), *EXPECTED_MERGED_ROWS[1:]]


def test_recover_restores_bucket_after_interrupted_overwrite(table, changes, tmp_path):
    with inject_failure(
        PartitionedTable, "replace_partitions", after_it=True
    ), pytest.raises(Stopped):
        table.add("second", changes)
    # Simulate Spark being killed after deleting a partition but before committing its replacement.
    bucket = f"day={MONDAY}/bucket=0"
    staging_dir = tmp_path / "rows" / ".spark-staging-killed"
    (staging_dir / bucket).parent.mkdir(parents=True)
    (tmp_path / "rows" / bucket).rename(staging_dir / bucket)
    (staging_dir / "_SUCCESS").touch()
    table.recover()
    assert to_sorted_rows(table.read()) == EXPECTED_MERGED_ROWS


def test_revise_rewrites_only_affected_buckets_and_can_empty_them(spark, tmp_path):
    table = KeyedTable(
        SharedPath(spark, str(tmp_path)), SCHEMA, ["day", "key"], "day", "key"
    )
    df = create_df(spark, SCHEMA, [(MONDAY, key, 1) for key in (1, 1001, 2001)])
    table.add("first", df)
    unaffected_files = list_parquet_files(
        tmp_path / "rows" / f"day={MONDAY}" / "bucket=0"
    )
    table.revise(
        "second", df.where("key = 1001"), create_df(spark, SCHEMA, [(MONDAY, 2001, 5)])
    )
    assert to_sorted_rows(table.read()) == [(MONDAY, 1, 1), (MONDAY, 2001, 5)]
    assert unaffected_files <= list_parquet_files(tmp_path)


def test_workspace_cleans_up_everything_except_retained_results(spark):
    initial_entries = set(get_shared_folder(spark).names())
    with workspace(spark) as retain_result:
        with workspace(spark) as retain_intermediate:
            intermediate_df = retain_intermediate(materialize(spark.range(3)))
        result = retain_result(intermediate_df.distinct())
    assert to_sorted_rows(result) == [(0,), (1,), (2,)]
    assert len(set(get_shared_folder(spark).names()) - initial_entries) == 1


def test_materialize_leaves_no_active_stages_when_join_side_is_empty(spark):
    df = spark.range(2, numPartitions=2)
    sleep = "reflect('java.lang.Thread', 'sleep', {}L)"
    empty_df = df.where(f"{sleep.format(100)} = ''")
    slow_df = df.where(f"{sleep.format(4000)} <> ''")
    with session_settings(spark, NO_BROADCASTS), workspace(spark):
        joined_df = materialize(slow_df.join(empty_df, "id"))
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        assert not spark.sparkContext.statusTracker().getActiveStageIds()
        assert joined_df.isEmpty()


def test_workspace_preserves_existing_optimizer_rule_exclusions(spark):
    key = "spark.sql.adaptive.optimizer.excludedRules"
    excluded_rule = "some.Rule"
    with session_settings(spark, {key: excluded_rule}):
        with workspace(spark):
            assert excluded_rule in spark.conf.get(key).split(",")
        assert spark.conf.get(key) == excluded_rule


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(get_shared_folder(spark).uri.removeprefix("file:"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_dir in Path(uri.removeprefix("file://")).parents for uri in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///checkpoints"
    assert get_shared_folder(mock_spark).uri == "hdfs:///checkpoints"
