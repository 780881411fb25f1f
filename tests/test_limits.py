"""Boundary tests for the jobs' business rules, with hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

from forecourt import analytics, audits, payouts, plans, report
from forecourt.report.grid import build_calendar_grid
from forecourt.report.stages import awards_from_totals, totals_from_detail
from forecourt.rules import RETURN_LINK_TYPE
from tests.chains import ADDITIVE, DIESEL, ETHANOL, REGULAR, SNACK
from tests.support import to_sorted_rows

JANUARY, DAY = date(2024, 1, 1), date(2024, 1, 10)
ANA, BRUNO = 2, 3


def test_near_miss_range_includes_85_percent_and_excludes_goal(chain, run):
    for day, quantity in enumerate(["339.999", "340", "399.999", "400"], 11):
        chain.sell(quantity, f"2024-01-{day} 08:00")
    for quantity in (20, 20, 20, 20, 22, 20, 20, "19.999"):
        chain.sell(
            quantity, product_id=ETHANOL if len(chain.rows["receipts"]) < 9 else DIESEL
        )
    assert run(payouts.near_miss_days, "goal", "achieved", "shortfall") == [
        ("count", 7, 1),
        ("product", 102, 18),
        ("total", 340, 60),
        ("total", Decimal("399.999"), Decimal("0.001")),
    ]


def test_leaderboard_gives_equal_volumes_the_same_rank(chain, run):
    chain.rows["people"] += [(4, "Caio"), (5, "Dora")]
    for attendant, quantity in enumerate([50, 50, 40, 40, 30], 1):
        chain.sell(quantity, attendant_id=attendant)
    chain.sell(45, company=2)
    actual = run(
        payouts.attendant_leaderboard,
        "company_id",
        "attendant_id",
        "place",
        "chain_place",
    )
    assert actual == [
        (1, 1, 1, 1),
        (1, 2, 1, 1),
        (1, 3, 3, 4),
        (1, 4, 3, 4),
        (2, ANA, 1, 3),
    ]


def test_streak_spans_days_off_and_months_but_resets_on_missed_goal(chain, run):
    for day in ("01-02", "01-03", "01-04", "01-05", "01-31", "02-09"):
        chain.sell(399 if day == "01-04" else 400, f"2024-{day} 08:00")
    assert run(payouts.award_streaks) == [
        (1, ANA, date(2024, 1, 5), date(2024, 2, 9), 3, 3)
    ]


def test_suggested_and_candidate_goal_thresholds_are_inclusive(chain, run):
    for day, quantity in enumerate([500, 300, 300, 100, 50], 11):
        chain.sell(quantity, f"2024-01-{day} 08:00")
    assert run(payouts.goal_calibration)[-1] == (1, "total", 5, 300, 3)
    costs = dict(run(payouts.goal_sensitivity, "total_goal", "cost"))
    assert [costs[goal] for goal in (50, 100, 300, 350, 500, 550)] == [
        15,
        12,
        9,
        3,
        3,
        0,
    ]


def test_goal_reached_times_reports_first_crossing_even_if_total_drops(chain, run):
    for quantity in (399, None, 1, 5, -6):
        chain.sell(quantity)
    for quantity in (-1, 400):
        chain.sell(quantity, attendant_id=BRUNO)
    first_crossing = (3, datetime(2024, 1, 10, 8), 400, 3, False)
    assert run(payouts.goal_reached_times) == [(1, ANA, DAY, *first_crossing)]


def test_all_three_goals_are_met_at_exact_thresholds(chain, run):
    for attendant, last_qty in ((ANA, "20"), (BRUNO, "19.999")):
        for quantity, product in (
            [(20, ETHANOL)] * 5 + [(last_qty, ETHANOL)] + [(140, DIESEL)] * 2
        ):
            chain.sell(quantity, product_id=product, attendant_id=attendant)
    assert run(payouts.monthly_payouts) == [
        (1, ANA, JANUARY, "Ana", 1, 1, 1, 1, 9),
        (1, BRUNO, JANUARY, "Bruno", 1, 0, 0, 0, 0),
    ]
    cube = run(payouts.prize_cost_cube)
    assert len(cube) == 16 and cube[-1] == (None, None, None, 3, 9, 1)


def test_concurrent_login_window_is_ten_minutes_inclusive(chain, run):
    chain.sell(1, "2024-01-10 23:55")
    chain.sell(1, "2024-01-11 00:05", company=2)
    chain.sell(1, "2024-01-11 00:05:00.000001", company=2)
    actual = run(audits.concurrent_logins, "sale_date", "line_count", "clashing_lines")
    assert actual == [(DAY, 1, 1), (date(2024, 1, 11), 2, 1)]


def test_price_outlier_requires_five_lines_and_over_20_percent_deviation(chain, run):
    for gross in ("39.99", "40", "50", "60", "60.01"):
        chain.sell(10, gross=gross)
    for gross in (50, 50, 50, 500):
        chain.sell(10, gross=gross, product_id=ETHANOL)
    assert run(audits.price_outliers, "line_id", "usual_price") == [(1, 5), (5, 5)]


def test_cancellation_outlier_requires_z_score_of_at_least_three(chain, run):
    for company, cancelled in ((1, 27), (2, 26)):
        for attendant, count in ((ANA, cancelled), (BRUNO, 36 - cancelled)):
            for flag in "S" * count + "N" * (36 - count):
                chain.sell(
                    1, company=company, attendant_id=attendant, line_cancelled=flag
                )
    assert run(audits.cancellation_outliers) == [(1, ANA, 36, 27, 0.5, 3.0)]


def test_split_fill_range_is_20_to_22_litres_inclusive(chain, run):
    for quantities in (["19.999", "20", "22", "22.001"], [21] * 3, [21]):
        sale_id = chain.receipt()
        for quantity in quantities:
            chain.sell(quantity, sale_id=sale_id)
    actual = run(audits.split_fill_suspects, "line_count", "volume", "day_extra_lines")
    assert actual == [(2, 42, 3), (3, 63, 3)]


def test_duplicate_receipts_require_the_same_multiset_of_lines(chain, run):
    chain.receipt()
    for sale_id, quantities in enumerate(
        [(5, 5, None), (None, 5, 5), (5, None, None)], 2
    ):
        chain.rows["receipts"].append((sale_id, 1, "2024-01-10 08:00", "N"))
        for quantity in quantities:
            chain.sell(quantity, sale_id=sale_id)
    assert run(audits.double_posted_receipts) == [(3, 2, 1, 3, 100)]


def test_late_arrival_starts_at_one_day_and_one_second(chain, run):
    for load_time in ("10 07:59:59", "10 07:59:59.5", "11 08:00:00.9", "11 08:00:01"):
        chain.sell(1, loaded_at=f"2024-01-{load_time}")
    assert run(audits.late_arrival_profile) == [(1, 4, 1, 1, 0, 86_401, 86_401)]


def test_return_window_upper_bounds_are_inclusive(chain, run):
    for returned_at in (
        "01-10 07:59",
        "01-11 08:00",
        "01-17 08:00",
        "02-09 08:00",
        "02-09 08:01",
    ):
        chain.take_back(chain.sell(5), 1, f"2024-{returned_at}")
    chain.rows["record_links"].append((chain.sell(5), 99, RETURN_LINK_TYPE))
    assert run(audits.return_rates) == [(DIESEL, JANUARY, 6, 5, 5 / 6, 1, 2, 3, 50)]


def test_two_returns_double_count_a_sale_and_can_exceed_its_quantity(chain, run):
    for attendant, returned_qty in ((ANA, 1), (BRUNO, 101)):
        line_id = chain.sell(201, attendant_id=attendant)
        for _ in range(2):
            chain.take_back(line_id, returned_qty, "2024-01-11 08:00")
    assert run(audits.netting_award_changes) == [(1, ANA, DAY, "total", True, False)]
    actual = run(audits.return_link_audit, "source_id", "over_returned")
    assert actual == [(1, False), (1, False), (2, True), (2, True)]


def test_sale_at_midnight_after_month_end_is_a_cutoff_loss(chain, run):
    chain.sell(399, "2024-01-31 23:59:59")
    chain.sell(1, "2024-01-31 23:59:59", sold_at="2024-02-01 00:00")
    assert run(audits.period_cutoff_losses) == [
        (1, ANA, date(2024, 1, 31), 1, 1, 399, True)
    ]


def test_attendants_with_the_same_name_meet_goal_only_when_pooled(chain, run):
    chain.rows["people"] += [(4, "Ana"), (5, "ana")]
    for attendant in (ANA, 4, 5):
        chain.sell(200, attendant_id=attendant)
    assert run(audits.namesake_pooling_audit) == [(1, JANUARY, "Ana", 2, 0, 1)]
    assert run(report.report_pack_publish) == [(1, JANUARY, 3, 600, 2, 600, 3, 2, 1)]


def test_stock_cost_reconciliation_assigns_each_status(chain, run):
    chain.rows["stock_movements"] = [
        (2, 10),
        (3, 10),
        (4, 10),
        (5, 10),
        (6, None),
        (7, -10),
    ]
    for movement in (1, 5, 5, 6, 7, None):
        chain.sell(1, stock_movement_id=movement)
    chain.sell(1, stock_movement_id=3, sale_id=999)
    chain.rows["record_links"].append(
        (chain.sell(1, stock_movement_id=4), None, RETURN_LINK_TYPE)
    )
    assert run(audits.stock_cost_reconciliation) == [
        (1, None, 1, 1, None, "no_movement"),
        (2, 10, 0, 0, 10, "no_line"),
        (3, 10, 1, 0, 10, "cancelled"),
        (4, 10, 1, 0, 10, "returned"),
        (5, 10, 2, 2, -10, "shared"),
        (6, None, 1, 1, None, "no_value"),
        (7, -10, 1, 1, 0, "matched"),
    ]


def test_attendant_attribution_prefers_receipt_and_falls_back_to_session(chain, run):
    chain.receipt()
    chain.rows["receipts"] += [
        (sale_id, 1, "2024-01-10 08:00", "N") for sale_id in (2, 3)
    ]
    for sale_id, attendant, time in [
        (1, BRUNO, "10:00"),
        (2, ANA, "08:00"),
        (1, 1, "08:00"),
        (3, None, "09:00"),
        (3, 99, "08:59:59.5"),
    ]:
        chain.sell(1, f"2024-01-10 {time}", sale_id=sale_id, attendant_id=attendant)
    chain.sell(1, sale_id=1, attendant_id=1, sold_at=None)
    chain.sell(1, attendant_id=1)
    assert [row[3:] for row in run(audits.unassigned_sales_attribution)] == [
        ("shared_login", 1, BRUNO, 7200),
        ("no_attendant", 1, BRUNO, 3600),
        ("unknown_attendant", 2, ANA, 3599),
        *[("shared_login", None, None, None)] * 2,
    ]


def test_abc_classes_change_at_exactly_80_and_95_percent(chain, run):
    for product, gross in (
        (DIESEL, 40),
        (ETHANOL, 40),
        (REGULAR, 15),
        (SNACK, 5),
        (ADDITIVE, 0),
    ):
        chain.sell(1, product_id=product, gross=gross)
    actual = run(analytics.product_abc_classes, "place", "product_id", "abc_class")
    assert actual == [
        (1, ETHANOL, "A"),
        (2, DIESEL, "A"),
        (3, REGULAR, "B"),
        (4, SNACK, "C"),
    ]


def test_cost_is_forward_filled_from_latest_line_across_dates(chain, run):
    chain.rows["stock_movements"] = [(1, 9), (2, "0.05")]
    for day, movement in [
        ("09", None),
        ("10", None),
        ("10", 1),
        ("10", 2),
        ("20", None),
    ]:
        chain.sell(
            2 if movement else 1, f"2024-01-{day} 08:00", stock_movement_id=movement
        )
    actual = run(
        analytics.carried_forward_costs, "line_id", "donor_line_id", "estimated_cost"
    )
    assert actual == [(1, None, None), (2, 4, Decimal("0.03")), (5, 4, Decimal("0.03"))]


def test_overlapping_plans_apply_their_own_minimum_and_dates(chain, run):
    chain.sell(20)
    chain.sell(25, sold_at="2024-01-09 23:59")
    plan_terms = [("09", 20)] * 150 + [("09", "20.001"), ("10", 20), ("09", None)]
    chain.rows["goal_plans"] = [
        (
            plan_id,
            1,
            f"2024-01-{start_day}",
            "2024-01-10",
            [DIESEL],
            min_qty,
            2,
            120,
            45,
            5,
        )
        for plan_id, (start_day, min_qty) in enumerate(plan_terms)
    ]
    assert run(plans.plan_payouts, "plan_id", "payout") == list(
        enumerate([10] * 150 + [5, 0, 5])
    )


def test_calendar_grid_can_be_built_from_saved_sales_detail(spark, messy, tmp_path):
    report.sales_detail(spark, messy).write.parquet(str(tmp_path / "detail"))
    totals = totals_from_detail(
        spark.read.parquet(str(tmp_path / "detail")), ["attendant"]
    )
    grid = build_calendar_grid(awards_from_totals(totals, ["attendant"]), ["attendant"])
    assert (
        to_sorted_rows(grid)
        == to_sorted_rows(report.incentive_report(spark, messy))
        != []
    )
