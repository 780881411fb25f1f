"""Tests for sales metrics and validations on small datasets with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest

from forecourt import analytics, audits, models, payouts, plans
from tests.chains import ADDITIVE, DIESEL, ETHANOL, REGULAR, SNACK

JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))
SHARED_LOGIN, ANA, BRUNO = 1, 2, 3


def january_date(day: int) -> date:
    return JANUARY.replace(day=day)


def at(day: str, time: str = "08:00") -> str:
    return f"2024-{day} {time}"


def make_plan_row(
    plan_id: int, start: str, end: str, products: list, company=1, prize=3
) -> tuple:
    return (
        plan_id,
        company,
        f"2024-{start}",
        f"2024-{end}",
        products,
        20,
        8,
        120,
        400,
        prize,
    )


def test_detects_single_day_plan_overlap(chain, run):
    chain.rows["goal_plans"] = [
        *[make_plan_row(1, "01-01", "01-10", [DIESEL, ETHANOL, DIESEL, None])] * 2,
        make_plan_row(2, "01-10", "01-20", [None, ETHANOL, DIESEL]),
        make_plan_row(3, "01-21", "01-22", [DIESEL]),
        make_plan_row(4, "01-01", "01-31", [None, SNACK]),
        make_plan_row(5, "01-01", "01-31", [DIESEL], company=2),
    ]
    assert run(plans.plan_overlaps) == [
        (1, 2, 1, january_date(10), january_date(10), 2)
    ]


def test_plan_validation_reports_first_failed_check(chain, run):
    plans_by_verdict = {
        "missing_value": make_plan_row(1, "01-02", "01-01", None),
        "reversed_dates": make_plan_row(2, "01-02", "01-01", [], company=9),
        "unknown_company": make_plan_row(3, "01-01", "01-01", [], company=9),
        "no_products": make_plan_row(4, "01-01", "01-01", [None]),
        "unknown_product": make_plan_row(5, "01-01", "01-01", [DIESEL, 9], prize=0),
        "bad_amount": make_plan_row(6, "01-01", "03-01", [DIESEL], prize=0),
        "days_collide": make_plan_row(7, "02-01", "03-01", [DIESEL], prize=5),
        "blank_grid": make_plan_row(8, "01-31", "02-29", [DIESEL], prize=5),
        "ok": make_plan_row(9, "01-16", "02-15", [DIESEL, DIESEL]),
    }
    chain.rows["goal_plans"] = list(plans_by_verdict.values())
    assert run(plans.plan_validation, "plan_id", "verdict") == list(
        enumerate(plans_by_verdict, 1)
    )


def test_adjustments_and_margins_exclude_returned_lines(chain, run):
    chain.rows["stock_movements"] = [(1, 60)]
    chain.sell(10, discount_auto=25, surcharge_auto=5, stock_movement_id=1)
    chain.sell(10, discount_auto=-1)
    chain.sell(10, discount_auto=None, stock_movement_id=1)
    chain.take_back(chain.sell(10, discount_auto=7, stock_movement_id=1), 1, None)
    components = {row[2]: row[3:] for row in run(analytics.adjustment_breakdown)}
    assert components.pop("discount_auto") == (24, 2, 1)
    assert components.pop("surcharge_auto") == (5, 1, 0)
    assert list(components.values()) == [(0, 0, 0)] * 9
    assert run(analytics.product_margins) == [
        (1, DIESEL, JANUARY, 3, 1, 80, 60, 20, 0.25)
    ]


def test_heavy_seller_min_share_is_inclusive(chain, run):
    for attendant in (ANA, ANA, ANA, BRUNO, BRUNO, SHARED_LOGIN, 8, 9, None):
        chain.sell(1, attendant_id=attendant)
    actual = run(partial(analytics.approx_heavy_sellers, min_share=Fraction(1, 4)))
    assert actual == [(ANA, DIESEL, 3, 8), (BRUNO, DIESEL, 2, 8)]


def test_category_paths_and_sales_rollup(chain, run):
    chain.rows["categories"] += [
        (600, 9, None),
        (601, 600, "B"),
        (602, 602, "C"),
        (603, 602, "D"),
    ]
    assert run(analytics.category_paths)[2:] == [
        (500, "rooted", 1, 2, "All > Shop"),
        (600, "orphaned", 600, 1, ""),
        (601, "orphaned", 600, 2, " > B"),
        (602, "in_cycle", None, None, None),
        (603, "under_cycle", None, None, None),
    ]
    receipt = chain.receipt()
    chain.sell(1, sale_id=receipt)
    chain.sell(2, sale_id=receipt, product_id=SNACK)
    chain.sell(None)
    expected = [(1, 1, 0, 3, 2, 30), (1, 399, 2, 2, 2, 10), (1, 500, 1, 1, 1, 20)]
    assert run(analytics.category_sales_rollup) == expected


def test_sales_calendar_distinguishes_idle_and_closed_days(chain, run):
    chain.sell(5, at("01-10"))
    chain.sell(1, at("01-12"), product_id=SNACK)
    chain.sell(7, at("01-11"), company=2)
    assert [row[2:] for row in run(analytics.company_sales_calendar)] == [
        *[(1, 1, 5, 0), (0, 0, 0, 1), (1, 0, 0, 2)],
        *[(0, 0, 0, None), (1, 1, 7, 0), (0, 0, 0, 1)],
    ]


def test_frequent_pairs_require_min_support_of_three(chain, run):
    rare_baskets = [(DIESEL, ETHANOL), (REGULAR, ETHANOL), (REGULAR, ETHANOL)]
    for basket in [(DIESEL, SNACK, SNACK)] * 3 + rare_baskets:
        receipt = chain.receipt()
        for product in basket:
            chain.sell(1, sale_id=receipt, product_id=product)
    assert run(analytics.frequent_baskets) == [
        (DIESEL, SNACK, None, 3, 0.5, pytest.approx(1.5))
    ]


def test_price_period_ends_when_modal_price_changes(chain, run):
    for day, gross in [
        ("10", "10.01"),
        ("13", "10.02"),
        ("13", 12),
        ("14", 12),
        ("20", "10.02"),
    ]:
        chain.sell(2, at(f"01-{day}"), gross=gross)
    assert [row[2:] for row in run(analytics.fuel_price_periods)] == [
        (january_date(10), january_date(14), Decimal("5.01"), 2),
        (january_date(14), january_date(20), 6, 1),
        (january_date(20), None, Decimal("5.01"), 1),
    ]


def test_hourly_demand_per_active_attendant(chain, run):
    for quantity, sold_at in [
        (20, at("01-10")),
        (19, at("01-10", "08:59")),
        (21, at("01-17")),
    ]:
        chain.sell(quantity, sold_at)
    chain.sell(5, at("01-14", "23:00"), attendant_id=None)
    expected = [(1, 3, 8, 3, 2, 60, 2, 30.0), (1, 7, 23, 1, 0, 5, 0, None)]
    assert run(analytics.hourly_demand_profile) == expected


def test_growth_is_relative_to_previous_calendar_month(chain, run):
    for quantity, day in [(20, "01-31"), (30, "02-01"), (9, "04-01")]:
        chain.sell(quantity, at(day))
    chain.sell(10, at("02-29"), product_id=ETHANOL)
    assert [row[1:] for row in run(analytics.monthly_volume_growth)] == [
        (ETHANOL, FEBRUARY, 10, None, None, 0.25),
        (DIESEL, JANUARY, 20, None, None, 1.0),
        (DIESEL, FEBRUARY, 30, 20, 0.5, 0.75),
        (DIESEL, APRIL, 9, None, None, 1.0),
    ]


def test_rolling_volumes_use_7_and_28_day_windows(chain, run):
    for quantity, day in [
        (1, "01-01"),
        (2, "01-07"),
        (2, "01-08"),
        (8, "01-28"),
        (4, "01-29"),
    ]:
        chain.sell(quantity, at(day), company=quantity % 2 + 1)
    assert [row[3:] for row in run(analytics.rolling_attendant_volume)] == [
        (1, 1, 1, True),
        (3, 3, 2, True),
        (4, 5, 3, False),
        (8, 13, 4, True),
        (12, 16, 4, False),
    ]


def test_session_closing_totals(chain, run):
    chain.sell(10, discount_direct=4)
    chain.rows["receipts"] += [(2, 1, at("01-11", "00:30"), None), (3, 1, None, "N")]
    chain.rows["till_sessions"].append((2, None, None))
    chain.sell(10, sale_id=2)
    chain.sell(10, sale_id=3, attendant_id=BRUNO, surcharge_auto=None)
    time_range = datetime(2024, 1, 10, 8), datetime(2024, 1, 11, 0, 30)
    assert run(analytics.session_closing_totals) == [
        (1, 1, january_date(10), 3, 1, *time_range, 2, 2, 96, 1),
        (2, None, None, 0, 0, None, None, 0, 0, 0, 0),
    ]


def test_staff_sharing_requires_ten_lines_at_each_station(chain, run):
    assignments = [
        (ANA, 4, 10),
        (ANA, 2, 10),
        (BRUNO, 4, 10),
        (BRUNO, 3, 10),
        (BRUNO, 1, 9),
        (7, 1, 10),
    ]
    for attendant, company, line_count in [
        *assignments,
        (SHARED_LOGIN, 1, 10),
        (SHARED_LOGIN, 2, 10),
    ]:
        for _ in range(line_count):
            chain.sell(1, company=company, attendant_id=attendant)
    linked_stations = [(company, 2, 3, 2) for company in (2, 3, 4)]
    assert run(analytics.staff_sharing_groups) == [(1, 1, 1, 1), *linked_stations]


def test_fuel_mix_reports_attendant_and_peer_additive_shares(chain, run):
    for attendant, product, quantity in [
        (2, ADDITIVE, 1),
        (2, REGULAR, 3),
        (3, ADDITIVE, 4),
    ]:
        chain.sell(quantity, attendant_id=attendant, product_id=product)
    chain.sell(9, attendant_id=4, product_id=ETHANOL)
    shares = run(
        analytics.tracked_fuel_mix, "attendant_id", "additive_share", "peer_share"
    )
    assert shares == [(2, 0.25, 1.0), (3, 1.0, 0.25), (4, None, 0.625)]


def test_null_and_orphaned_references_are_counted_separately(chain, run):
    for attendant in (ANA, None, 8, 8, 9):
        chain.sell(1, attendant_id=attendant)
    chain.take_back(77, 1, None)
    actual = {name: tuple(counts) for name, *counts in run(audits.orphan_references)}
    assert actual["receipt_lines.attendant_id"] == (5, 1, 3, 2)
    assert actual["record_links.source_id"] == (1, 0, 1, 1)
    assert actual["goal_plans.company_id"] == (0, 0, 0, 0)


def test_retention_curves_censor_active_attendants_at_cutoff(chain, run):
    # Each attendant's first date, the date on which they sell 400 litres, and their last date.
    timelines = ["03-01 03-07 03-08", "03-07 03-07 03-18", "03-07 03-07 03-17"]
    timelines += ["02-26 02-26 03-31", "03-01 03-08 03-08", "03-11 03-11 03-31"]
    for attendant, days in [(SHARED_LOGIN, timelines[0]), *enumerate(timelines, 2)]:
        for day, quantity in zip(days.split(), (0, 400, 0)):
            chain.sell(quantity, at(day), attendant_id=attendant)
    assert run(analytics.attendant_retention_curves) == [
        (False, 7, 1, 1, 0, 0.0),
        (True, 7, 4, 1, 0, 0.75),
        (True, 10, 3, 1, 1, pytest.approx(0.5)),
        (True, 20, 1, 0, 1, pytest.approx(0.5)),
    ]


def test_leftover_cents_are_allocated_by_largest_remainder_then_line_id(chain, run):
    for _ in range(7):
        chain.sell(20, product_id=ETHANOL)
    chain.sell(261)
    chain.sell(-1)
    expected_cents = {
        "count": [15] * 7 + [195],
        "product": [43] * 6 + [42],
        "total": [15] * 7 + [195],
    }
    assert run(payouts.prize_cost_allocation, "goal", "line_id", "amount") == [
        (goal, line_id, Decimal(share) / 100)
        for goal, shares in expected_cents.items()
        for line_id, share in enumerate(shares, 1)
    ]


def test_station_similarity_depends_only_on_sales_mix(chain, run):
    for company, diesel, snacks in [(1, 3, 1), (2, 300, 100), (3, 5, -2)]:
        chain.sell(diesel, company=company)
        chain.sell(snacks, company=company, product_id=SNACK)
    distance = pytest.approx(2**0.5 / 4)
    assert run(models.comparable_stations) == [
        *[(1, 1, 2, 0), (1, 2, 3, distance), (2, 1, 1, 0), (2, 2, 3, distance)],
        *[(3, 1, 1, distance), (3, 2, 2, distance)],
    ]
