"""Tests for the physical plan properties that let jobs scale to large datasets."""

import re
from datetime import date
from unittest.mock import patch

import pytest

from forecourt import audits, loads, payouts, report, streaming
from forecourt.jobs import JOBS
from forecourt.operators.joins import attach
from forecourt.report import sql
from forecourt.session import fixed_shuffle_width, session_settings
from tests.support import (
    NO_BROADCASTS,
    assert_matches_sql,
    assert_scalable,
    get_physical_plan,
)

# These jobs emit a row for each check, even when the input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "incentive_effect_estimate": 4,
    "orphan_references": 12,
    "source_table_audit": 61,
}


def extract_pushed_filters(*plans: str) -> str:
    return " ".join(re.findall("PushedFilters: (.*?), ReadSchema", "\n".join(plans)))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input_with_scalable_plan(spark, empty, written_plans, name):
    result = JOBS[name](spark, empty)
    assert_scalable(*written_plans, get_physical_plan(result))
    assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_grid_pushes_down_filters_and_prunes_monetary_columns(
    spark, sample, written_plans
):
    plan = "\n".join(
        [get_physical_plan(report.incentive_report(spark, sample)), *written_plans]
    )
    pushed_filters = extract_pushed_filters(plan)
    for predicate in (
        "EqualTo(company_id,1)",
        "In(product_id",
        "EqualTo(line_cancelled,N)",
    ):
        assert predicate in pushed_filters
    for time_col in ("business_date", "issued_at", "sold_at"):
        assert f"GreaterThanOrEqual({time_col},2024-01-01" in pushed_filters
    assert not re.search(
        "stock_value|discount|gross", " ".join(re.findall("ReadSchema.*", plan))
    )


@pytest.mark.parametrize("name", ["sales_detail", "incentive_report"])
def test_single_company_report_avoids_sort_merge_join_on_large_dataset(
    spark, samples, written_plans, name
):
    folder = samples / "sf0.1"
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "400k"}):
        result = JOBS[name](spark, folder)
        assert_matches_sql(result, folder, getattr(sql, name.upper()))
    assert not any(
        "SortMergeJoin" in plan for plan in (*written_plans, get_physical_plan(result))
    )


@pytest.mark.parametrize(
    "name", ["sales_mart_publish", "approx_product_reach", "monthly_payouts"]
)
def test_republishing_month_pushes_down_date_filters(spark, messy, written_plans, name):
    JOBS[name](spark, messy, months=[date(2024, 2, 10)])
    assert "GreaterThanOrEqual(business_date,2024-02-01)" in extract_pushed_filters(
        *written_plans
    )
    assert "LessThanOrEqual(business_date,2024-02-29)" in extract_pushed_filters(
        *written_plans
    )


def test_sales_mart_filters_lines_before_joining_returns_and_costs(
    spark, messy, written_plans
):
    with session_settings(spark, NO_BROADCASTS):
        loads.sales_mart_publish(spark, messy, months=[date(2024, 2, 10)])
    top_down_join_keys = re.findall(
        r"SortMergeJoin \[(?:coalesce\()?(\w+)", written_plans[0]
    )
    unlinked_keys = ["session_id", "sale_id"]
    linked_keys = ["line_id", "session_id", "sale_id"]
    assert top_down_join_keys[:6] == ["stock_movement_id", *unlinked_keys, *linked_keys]


def test_upsert_pushes_down_upload_month_filters(spark, messy, written_plans):
    loads.daily_volume_upsert(
        spark, messy, since=date(2024, 2, 5), through=date(2024, 2, 5)
    )
    assert "GreaterThanOrEqual(loaded_at,2024-02-01T" in extract_pushed_filters(
        *written_plans
    )
    assert "LessThan(loaded_at,2024-03-01T" in extract_pushed_filters(*written_plans)


def test_micro_batch_filters_growing_tables_by_join_key(spark, messy, written_plans):
    streaming.stream_daily_awards(spark, messy)
    for key in (
        "sale_id",
        "session_id",
        "company_id",
        "person_id",
        "source_id",
        "return_line_id",
    ):
        assert f"LessThanOrEqual({key}," in extract_pushed_filters(*written_plans)
        assert re.search(rf"Join \[{key}#.* LeftSemi", "\n".join(written_plans))


def test_joining_group_totals_splits_skewed_partitions(spark):
    skew_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 > 0, -1, id) AS key"
    )
    with session_settings(spark, NO_BROADCASTS | skew_conf):
        result = attach(df, df.groupBy("key").count(), ["key"]).selectExpr(
            "sum(id + count)"
        )
        result.collect()
    assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize(
    "job",
    [
        audits.qualifying_line_sample,
        payouts.attendant_leaderboard,
        payouts.goal_reached_times,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, empty, job):
    assert re.search(
        "WindowGroupLimit .* Partial", get_physical_plan(job(spark, empty))
    )


def test_fixed_shuffle_partitions_are_capped_at_core_count_in_local_mode(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert fixed_shuffle_width(spark) == spark.sparkContext.defaultParallelism
        with patch("forecourt.session.is_local", return_value=False):
            assert fixed_shuffle_width(spark) == 2000
