"""Tests for batch jobs that persist tables: reruns, republished months and failure recovery."""

from datetime import date

import pytest

from forecourt import SalesTables, analytics, loads, payouts, report
from forecourt.loads import sql
from forecourt.report import sql as report_sql
from forecourt.sources.extract import Extract
from forecourt.sources.schemas import SCHEMAS
from forecourt.storage.tables import PartitionedTable
from tests.chains import DIESEL, ChainBuilder
from tests.support import (
    Stopped,
    assert_matches_sql,
    list_parquet_files,
    to_sorted_rows,
    run_sql,
    inject_failure,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def chain() -> ChainBuilder:
    """Build a chain with one sale that meets the total-volume goal in each of three months."""
    chain = ChainBuilder()
    for month in (1, 2, 3):
        chain.sell(400, f"2024-0{month}-10 08:00")
    return chain


def test_each_line_is_loaded_once_into_clean_or_quarantine(spark, chain, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    chain.sell(0)
    loads.validated_line_load(spark, chain.write(source), output)
    chain.sell(5)
    chain.sell(5, line_cancelled="n")
    loads.validated_line_load(spark, chain.write(source), output)

    raw = spark.read.parquet(str(source / "receipt_lines.parquet"))
    clean = spark.read.parquet(str(output / "lines/outcome=clean/verdict=accepted"))
    quarantine = spark.read.parquet(str(output / "lines/outcome=quarantine"))
    assert clean.schema == SCHEMAS["receipt_lines"]
    assert to_sorted_rows(quarantine, "line_id", "verdict") == [
        (4, "bad_quantity"),
        (6, "bad_flag"),
    ]
    assert to_sorted_rows(clean.union(quarantine.drop("verdict"))) == to_sorted_rows(
        raw
    )


@pytest.mark.parametrize(
    ("job", "table", "column", "values"),
    [
        (loads.sales_mart_publish, "sales_mart", "quantity", (400, 300)),
        (payouts.monthly_payouts, "monthly_payouts", "payout", (3, 0)),
    ],
)
def test_republishes_only_requested_months(
    spark, chain, tmp_path, job, table, column, values
):
    source, output = tmp_path / "in", tmp_path / "out"
    job(spark, chain.write(source), output)
    january_files = list_parquet_files(output / table / f"month_start={JANUARY}")

    chain.take_back(1, 100, "2024-04-01 08:00")
    chain.take_back(2, 100, "2024-04-01 08:00")
    chain.rows["receipt_lines"][2]["line_cancelled"] = "S"
    result = job(spark, chain.write(source), output, months=[date(2024, 2, 15), MARCH])

    assert to_sorted_rows(result, "month_start", column) == list(
        zip((JANUARY, FEBRUARY), values)
    )
    assert (
        list_parquet_files(output / table / f"month_start={JANUARY}") == january_files
    )


@pytest.mark.parametrize(
    "job", [loads.sales_mart_publish, payouts.monthly_payouts, payouts.award_ledger]
)
def test_rerun_is_idempotent(spark, messy, tmp_path, job):
    output = tmp_path / "with [odd] {name}"
    initial_rows = to_sorted_rows(job(spark, messy, output))
    assert to_sorted_rows(job(spark, messy, output)) == initial_rows != []


@pytest.mark.parametrize(
    "job",
    [
        analytics.approx_product_reach,
        loads.company_extract_publish,
        loads.daily_volume_upsert,
        loads.sales_mart_publish,
        payouts.award_ledger,
        payouts.late_change_adjustments,
        payouts.monthly_payouts,
        report.report_pack_publish,
    ],
)
def test_rerun_on_changed_sources_matches_fresh_run(spark, chain, tmp_path, job):
    source = tmp_path / "in"
    output = tmp_path / "with [odd] {name}"
    chain.sell(7, loaded_at=None)
    initial_rows = to_sorted_rows(job(spark, chain.write(source), output))

    # Cancel February's only sale, add lines to two batches, and partially return March's sale.
    chain.rows["receipt_lines"][1]["line_cancelled"] = "S"
    chain.sell(400, "2024-01-20 08:00")
    chain.sell(30)
    chain.sell(5, loaded_at=None)
    chain.take_back(3, 1, "2024-04-01 08:00")
    chain.write(source)
    assert (
        to_sorted_rows(job(spark, source, output))
        == to_sorted_rows(job(spark, source))
        != initial_rows
    )


def test_upsert_skips_upload_batches_before_since_date(spark, chain, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    loads.daily_volume_upsert(spark, chain.write(source), output)
    chain.sell(1)
    chain.sell(2, loaded_at="2024-03-31 23:59")
    result = loads.daily_volume_upsert(spark, chain.write(source), output, since=MARCH)
    assert to_sorted_rows(result, "volume", "batches") == [(400, 1), (400, 1), (402, 2)]


def test_paid_amount_is_immutable_for_closed_month(spark, chain, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    payouts.late_change_adjustments(spark, chain.write(source), output, through=JANUARY)
    payouts.late_change_adjustments(spark, source, output)
    for line in chain.rows["receipt_lines"]:
        line["line_cancelled"] = "S"
    result = payouts.late_change_adjustments(spark, chain.write(source), output)
    assert to_sorted_rows(result, "month_start", "paid", "owed") == [(JANUARY, 3, 0)]


def test_upsert_resumes_after_failure_and_applies_batches_exactly_once(
    spark, messy, tmp_path
):
    applied_dir = tmp_path / "daily_volumes" / "applied"
    loads.daily_volume_upsert(spark, messy, tmp_path, through=date(2024, 1, 31))
    assert [path.name for path in applied_dir.glob("2024*")] == ["2024-01-01"]

    with inject_failure(
        PartitionedTable, "replace_partitions", after_it=True
    ), pytest.raises(Stopped):
        loads.daily_volume_upsert(spark, messy, tmp_path)
    loads.daily_volume_upsert(spark, messy, tmp_path)
    files = list_parquet_files(tmp_path)
    result = loads.daily_volume_upsert(spark, messy, tmp_path)
    assert list_parquet_files(tmp_path) == files
    assert_matches_sql(result, messy.location.path, sql.DAILY_VOLUME_UPSERT)


def test_journal_records_each_adjustment_once(spark, chain, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"

    def restate() -> tuple[list, list]:
        result = payouts.late_change_adjustments(
            spark, chain.write(source), output, FEBRUARY
        )
        journal = spark.read.parquet(str(output / "journal"))
        amounts = to_sorted_rows(result, "month_start", "paid", "owed", "adjustment")
        return amounts, to_sorted_rows(journal, "month_start", "adjustment")

    chain.take_back(1, 1, "2024-02-01 00:00")
    chain.take_back(2, 1, "2024-02-29 23:59")
    chain.take_back(3, 1, "2024-04-01 00:00")
    expected_clawback = ([(JANUARY, 3, 0, -3)], [(JANUARY, -3)])
    assert restate() == expected_clawback
    assert restate() == expected_clawback

    chain.sell(1, "2024-01-10 09:00", loaded_at="2024-04-01 08:00")
    chain.sell(1, "2024-02-10 09:00", loaded_at="2024-04-01 08:00")
    assert restate() == (
        [(FEBRUARY, 0, 3, 3)],
        [(JANUARY, -3), (JANUARY, 3), (FEBRUARY, 3)],
    )


def test_company_report_can_be_built_from_extract_alone(spark, messy, tmp_path):
    filtered_tables = messy.where(companies=messy.companies["company_id"] != 2)
    loads.company_extract_publish(spark, filtered_tables, tmp_path)
    extract_tables = SalesTables(Extract(spark, tmp_path, 1))
    assert assert_matches_sql(
        report.sales_detail(spark, extract_tables),
        messy.location.path,
        report_sql.SALES_DETAIL,
    )
    assert to_sorted_rows(
        extract_tables.till_sessions.select("company_id").distinct()
    ) == [(1,)]
    lines_df = spark.read.parquet(extract_tables.location.folder("receipt_lines").uri)
    assert lines_df.schema == SCHEMAS["receipt_lines"]
    assert lines_df.exceptAll(messy.receipt_lines).isEmpty()

    assert SalesTables(Extract(spark, tmp_path, 5)).receipt_lines.isEmpty()
    with pytest.raises(FileNotFoundError, match="company 2"):
        Extract(spark, tmp_path, 2)


def test_small_company_extract_is_stored_as_two_files_in_own_partition(
    spark, chain, tmp_path
):
    output = tmp_path / "out"
    chain.take_back(
        chain.sell(9, company=2, attendant_id=3, stock_movement_id=7), 1, None
    )
    chain.rows["stock_movements"] = [(6, 5), (7, None)]
    chain.rows["record_links"] *= 2
    source = chain.write(tmp_path / "in")
    manifest = loads.company_extract_publish(spark, source, output)
    assert assert_matches_sql(manifest, source, sql.COMPANY_EXTRACT_PUBLISH) == 22
    partition_dirs = sorted(file.parent.name for file in list_parquet_files(output))
    assert partition_dirs == ["extract_of=1"] * 2 + ["extract_of=2"] * 2

    extract = Extract(spark, output, 2)
    ids_by_table = {
        **dict.fromkeys(
            ["till_sessions", "receipts", "receipt_lines", "record_links"], [4]
        ),
        **dict.fromkeys(["measure_units", "return_lines"], [1]),
        "companies": [2],
        "people": [3],
        "stock_movements": [7],
        "products": [DIESEL],
        "categories": [1, 399],
    }
    for table, ids in ids_by_table.items():
        expected = [
            row
            for row in to_sorted_rows(run_sql(source, f"FROM {table}"))
            if row[0] in ids
        ]
        assert to_sorted_rows(extract.read(table)) == expected != []
        assert (
            extract.read(table).schema == extract.stored_schema(table) == SCHEMAS[table]
        )
    assert extract.stored_schema("goal_plans") is None
