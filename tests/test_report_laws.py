"""Tests for report invariants that must hold for any sales data, run on the messy dataset."""

from dataclasses import replace
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from forecourt import Goals, Netting
from forecourt.report import daily_totals, incentive_report
from forecourt.report.params import CAMPAIGN_RUN
from tests.support import to_sorted_rows

LITRES = st.decimals(0, 500, places=3)


@pytest.fixture(scope="module")
def totals(spark, messy) -> list[tuple]:
    return to_sorted_rows(daily_totals(spark, messy))


def get_marked_cells(spark, tables, goals: Goals) -> set[tuple]:
    grid = incentive_report(spark, tables, replace(CAMPAIGN_RUN, goals=goals))
    return {
        (name, i)
        for name, *cells in to_sorted_rows(grid)
        for i, cell in enumerate(cells)
        if cell
    }


@pytest.fixture(scope="module")
def standard_marks(spark, messy) -> set[tuple]:
    return get_marked_cells(spark, messy, Goals())


def test_totals_ignore_row_order_and_partitioning(
    spark, messy, totals, many_partitions
):
    fact_tables = ("receipt_lines", "receipts", "record_links")
    shuffled = messy.replace(
        **{name: getattr(messy, name).repartition(5) for name in fact_tables}
    )
    assert to_sorted_rows(daily_totals(spark, shuffled)) == totals


def test_cancelled_lines_do_not_affect_totals(spark, messy, totals):
    cancelled_cols = {"line_id": col("line_id") + 10**6, "line_cancelled": lit("S")}
    lines = messy.receipt_lines.union(messy.receipt_lines.withColumns(cancelled_cols))
    assert (
        to_sorted_rows(daily_totals(spark, messy.replace(receipt_lines=lines)))
        == totals
    )


def test_netting_modes_match_unless_line_has_multiple_links(spark, messy, totals):
    once_params = replace(CAMPAIGN_RUN, netting=Netting.ONCE)
    assert to_sorted_rows(daily_totals(spark, messy, once_params)) != totals

    grouped_links = messy.record_links.groupBy("source_id", "link_type")
    deduped = messy.replace(
        record_links=grouped_links.agg(F.max("target_id").alias("target_id"))
    )
    assert to_sorted_rows(daily_totals(spark, deduped, once_params)) == to_sorted_rows(
        daily_totals(spark, deduped)
    )


@given(st.integers(0, 20), LITRES, LITRES)
def test_raising_goals_never_adds_marks(
    spark, messy, standard_marks, count_delta, product_delta, total_delta
):
    raised_goals = Goals(
        Decimal(20), 8 + count_delta, 120 + product_delta, 400 + total_delta
    )
    assert get_marked_cells(spark, messy, raised_goals) <= standard_marks != set()
