"""Versioned tables sharing a manifest: reader isolation during writes, failures and conflicts."""

from datetime import date
from unittest.mock import patch

import pytest

from forecourt.report import report_pack_publish
from forecourt.report.pack import compute_control_totals, open_report_packs
from forecourt.storage.paths import SharedPath
from forecourt.storage.versions import Draft, VersionConflict, VersionedTables
from tests.chains import ChainBuilder
from tests.support import (
    Stopped,
    list_parquet_files,
    create_df,
    to_sorted_rows,
    inject_failure,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def store(spark, tmp_path) -> VersionedTables:
    return VersionedTables(SharedPath(spark, str(tmp_path / "with [odd] {name}")))


def publish(
    store: VersionedTables, rows: list[tuple], only: list[int] | None = None
) -> str:
    """Publish (part, value) rows as a new version and return the run's data directory URI."""
    with store.next_version() as draft:
        draft.write(
            "table",
            create_df(store.folder.spark, "part int, value int", rows),
            ["part"],
            only,
        )
    return (store.folder / "data" / draft.run).uri


def test_partitions_are_carried_forward_overwritten_and_cleared(store):
    publish(store, [(1, 10), (2, 20), (3, 30)])
    publish(store, [(2, 21), (1, 11)], only=[2, 3])
    publish(store, [(4, 42)], only=[4])
    publish(store, [])
    assert [
        to_sorted_rows(store.version(number).read("table"))
        for number in store.numbers()
    ] == [
        [(1, 10), (2, 20), (3, 30)],
        [(1, 10), (2, 21)],
        [(1, 10), (2, 21), (4, 42)],
        [],
    ]
    version_3 = store.version(3)
    assert (
        version_3.partition("table", "part=1")
        == store.version(1).partitions("table")["part=1"]
    )
    assert not version_3.partition("table", "part=3").exists()


def test_restores_old_version_and_lists_unused_folders(store):
    v1_dir = publish(store, [(1, 10), (2, 20)])
    v2_dir = publish(store, [(2, 21)], only=[2])
    v3_dir = publish(store, [(5, 50)])
    assert store.unused_folders(2) == []
    assert store.unused_folders(1) == sorted([v1_dir, v2_dir])
    store.restore(2)
    assert to_sorted_rows(store.version().read("table")) == [(1, 10), (2, 21)]
    assert store.unused_folders(1) == [v3_dir]


def test_conflicting_commit_fails_and_leaves_store_unchanged(store):
    with pytest.raises(VersionConflict), store.next_version() as stale_draft:
        stale_draft.notes["writer"] = "slow"
        publish(store, [(1, 10)])
    assert store.numbers() == [1] and store.version().notes == {}


def test_empty_draft_creates_no_version(store):
    with store.next_version():
        pass
    with pytest.raises(LookupError, match="version 0 .* has no table"):
        store.version().read("table")


def test_report_pack_is_published_atomically(spark, tmp_path):
    chain = ChainBuilder()
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for month in (1, 2, 3):
        chain.sell(400, f"2024-0{month}-10 08:00")
    old_totals = to_sorted_rows(
        report_pack_publish(spark, chain.write(input_dir), output_dir)
    )
    packs = open_report_packs(spark, output_dir)
    first_version = packs.version()
    original_files = list_parquet_files(output_dir)

    chain.take_back(1, 100, "2024-04-01 08:00")
    chain.take_back(2, 100, "2024-04-01 08:00")
    chain.rows["receipt_lines"][2]["line_cancelled"] = "S"
    visible_versions, original_write = [], Draft.write

    def write_and_record_version(*args):
        result = original_write(*args)
        visible_versions.append(packs.version())
        return result

    with patch.object(Draft, "write", write_and_record_version), pytest.raises(Stopped):
        with inject_failure(SharedPath, "create_with", after_it=False):
            report_pack_publish(spark, chain.write(input_dir), output_dir)
    assert visible_versions == [first_version] * 4
    assert to_sorted_rows(compute_control_totals(packs.version())) == old_totals

    totals_df = report_pack_publish(
        spark, input_dir, output_dir, months=[date(2024, 2, 15), MARCH]
    )
    new_totals = to_sorted_rows(
        totals_df, "month_start", "totals_volume", "prize_amount", "grid_marks"
    )
    assert new_totals == [(JANUARY, 400, 3, 1), (FEBRUARY, 300, 0, 0)]
    assert packs.numbers() == [1, 2] and original_files < list_parquet_files(output_dir)
    assert to_sorted_rows(compute_control_totals(first_version)) == old_totals
