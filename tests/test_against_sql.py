"""Compare every job that has an exact result against its reference SQL statement."""

from importlib import import_module

import pytest

from forecourt import models
from forecourt.jobs import JOBS, PACKAGES
from forecourt.session import session_settings
from tests.support import (
    NO_BROADCASTS,
    assert_matches_sql,
    assert_scalable,
    get_physical_plan,
)

SQL_STATEMENTS = {
    name: statement
    for package in PACKAGES
    if package is not models
    for name in package.__all__
    if (
        statement := getattr(
            import_module(f"{package.__name__}.sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_data(spark, sample, name):
    assert (
        assert_matches_sql(
            JOBS[name](spark, sample), sample.location.path, SQL_STATEMENTS[name]
        )
        > 0
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_messy_data_without_auto_broadcast(
    spark, messy, written_plans, name
):
    with session_settings(spark, NO_BROADCASTS):
        result = JOBS[name](spark, messy)
        assert assert_matches_sql(result, messy.location.path, SQL_STATEMENTS[name]) > 0
        assert_scalable(*written_plans, get_physical_plan(result))


@pytest.mark.parametrize(
    "name",
    ["carried_forward_costs", "goal_reached_times", "unassigned_sales_attribution"],
)
@pytest.mark.parametrize("receipts", [2, 400])
def test_matches_sql_when_high_volume_companies_are_split(
    spark, messy, monkeypatch, name, receipts
):
    monkeypatch.setattr("forecourt.sales.stretches.RECEIPTS_PER_STRETCH", receipts)
    assert_matches_sql(
        JOBS[name](spark, messy), messy.location.path, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize(
    ("name", "options", "default", "changed"),
    [
        ("attendant_leaderboard", {"places": 1}, "place <= 3", "place <= 1"),
        ("award_streaks", {"min_days": 1}, "streak_days >= 3", "streak_days >= 1"),
        ("category_subtree", {"root_id": 600}, "399", "600"),
        ("concurrent_logins", {"minutes": 25}, "10 MINUTES", "25 MINUTES"),
        ("concurrent_logins", {"minutes": 2000}, "10 MINUTES", "2000 MINUTES"),
        (
            "goal_sensitivity",
            {"candidates": [-5, 0, 20]},
            "range(50, 1001, 50)",
            "[-5, 0, 20]",
        ),
        ("staff_sharing_groups", {"min_lines": 70}, ">= 10", ">= 70"),
        ("stream_work_spells", {"gap_minutes": 7}, "90 MINUTES", "7 MINUTES"),
    ],
)
def test_matches_sql_with_non_default_parameters(
    spark, messy, name, options, default, changed
):
    assert default in SQL_STATEMENTS[name]
    statement = SQL_STATEMENTS[name].replace(default, changed)
    result = JOBS[name](spark, messy, **options)
    assert assert_matches_sql(result, messy.location.path, statement) > 0
