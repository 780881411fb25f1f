"""Test that joins on sparse, null and skewed keys match a plain join and balance task load."""

import pytest
from pyspark.sql.functions import col, when

from forecourt import report
from forecourt.operators import lookups
from forecourt.operators.lookups import (
    salted_join,
    find_hot_keys,
    optional_lookup,
    split_by_bloom_filter,
)
from forecourt.report import sql
from forecourt.sales.lines import with_attendant, with_company
from forecourt.sales.pricing import with_cost
from forecourt.sales.returns import with_returned_flag
from forecourt.session import session_settings
from tests.support import (
    NO_BROADCASTS,
    assert_matches_sql,
    largest_task_share,
    get_physical_plan,
    to_sorted_rows,
    get_shuffle_row_counts,
)


@pytest.fixture(autouse=True)
def unaided_shuffle_joins(spark, many_partitions):
    with session_settings(
        spark, NO_BROADCASTS | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize(
    ("block_bits", "fewest", "most"), [(20, 0, 0), (5, 200, 900), (0, 19_000, 19_001)]
)
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, block_bits, fewest, most
):
    monkeypatch.setattr(lookups, "FILTER_BLOCK_BITS", block_bits)
    df = spark.range(-1, 20_000).selectExpr("nullif(id, -1) AS key")
    keys = spark.range(0, 20_000, 20).selectExpr("int(id) AS key")
    passed, rejected = (
        {key for (key,) in part.collect()}
        for part in split_by_bloom_filter(df, keys, "key")
    )
    assert passed ^ rejected == {None, *range(20_000)}
    assert passed >= set(range(0, 20_000, 20)) and fewest <= len(passed) - 1000 <= most


def test_lines_without_a_return_link_are_not_shuffled(spark, sample):
    net_sales = report.net_of_returns(spark, sample)
    assert (
        0 < max(get_shuffle_row_counts(net_sales)) < 0.05 * sample.receipt_lines.count()
    )


@pytest.mark.parametrize("name", ["net_of_returns", "line_adjustments"])
def test_saturated_bloom_filter_does_not_change_results(
    spark, sample, monkeypatch, name
):
    monkeypatch.setattr(lookups, "FILTER_BLOCK_BITS", 0)
    result = getattr(report, name)(spark, sample)
    row_count = assert_matches_sql(
        result, sample.location.path, getattr(sql, name.upper())
    )
    assert max(get_shuffle_row_counts(result)) > 0.99 * row_count


@pytest.mark.parametrize(
    ("limit", "most_keys", "scans", "is_broadcast"),
    [("10m", 10**6, 1, True), ("100", 10**6, 2, False), ("100", 3, 1, False)],
    ids=["broadcast", "filtered", "shuffled"],
)
def test_link_count_selects_join_strategy_without_changing_results(
    spark, messy, monkeypatch, limit, most_keys, scans, is_broadcast
):
    monkeypatch.setattr("forecourt.sales.returns.MOST_FILTERED_KEYS", most_keys)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        plan = get_physical_plan(
            with_returned_flag(messy.receipt_lines.select("line_id", "sale_id"), messy)
        )
        net_sales = report.net_of_returns(spark, messy)
        assert assert_matches_sql(net_sales, messy.location.path, sql.NET_OF_RETURNS)
    assert plan.count("FileScan parquet [line_id") == scans
    assert ("SortMergeJoin" not in plan) == is_broadcast


def test_hot_key_detection_runs_only_for_shuffled_dimensions(spark, messy):
    lines = messy.receipt_lines.select("attendant_id", "line_id")
    shuffled = with_attendant(lines, messy, "left")
    assert "HashAggregate" in get_physical_plan(shuffled)
    expected = to_sorted_rows(shuffled)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        joined = with_attendant(lines, messy, "left")
        assert "Exchange hashpartitioning" not in get_physical_plan(joined)
        assert to_sorted_rows(joined) == expected


def test_placeholder_for_null_join_key_never_matches(spark):
    df = spark.range(6).selectExpr("id", "nullif(id % 3, 0) AS key")
    lookup = spark.range(6).selectExpr(
        "explode(array(id, xxhash64(id))) AS key", "-id AS value"
    )
    expected = df.join(lookup, "key", "left").select("id", "key", "value")
    assert to_sorted_rows(optional_lookup(df, lookup, "key", "id")) == to_sorted_rows(
        expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    key_expr = (
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 7 WHEN 2 THEN -1 ELSE id END AS key"
    )
    df = spark.range(900).selectExpr(key_expr, "id % 2 AS kind", "id")
    lookup = spark.range(1200).selectExpr(
        "nullif(id div 4, 3) AS key", "id % 2 AS kind", "id AS n"
    )
    join_keys = ["key", "kind"]
    assert {key for key, *_ in find_hot_keys(df, join_keys).collect()} == {None, 7, -1}
    joined = salted_join(df, lookup, join_keys, "id", how)
    assert to_sorted_rows(joined) == to_sorted_rows(df.join(lookup, join_keys, how))


@pytest.mark.parametrize(
    ("step", "column", "hot_value"),
    [
        (with_attendant, "attendant_id", 1),
        (with_company, "company_id", 1),
        (with_cost, "stock_movement_id", None),
    ],
)
def test_hot_key_rows_are_distributed_across_tasks(sample, step, column, hot_value):
    lines = sample.receipt_lines.withColumn("company_id", col("line_id") % 10 + 1)
    is_hot = col("line_id") % 2 == 0
    lines = lines.withColumn(column, when(is_hot, hot_value).otherwise(col(column)))
    company = when(col("session_id") % 2 == 0, 1).otherwise(col("company_id"))
    sessions = sample.till_sessions.withColumn("company_id", company)
    joined = step(lines, sample.replace(receipt_lines=lines, till_sessions=sessions))
    assert largest_task_share(joined) < 0.35
