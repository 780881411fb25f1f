"""Tests for the incentive report, using 28 receipt lines with hand-calculated results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from forecourt import Codes, Goals, Netting, SalesTables, report
from forecourt.analytics import category_subtree
from forecourt.loads import warehouse_load
from forecourt.plans import plan_award_grids
from forecourt.report import daily_awards, daily_totals, incentive_report, sales_detail
from forecourt.report.params import ReportParams
from forecourt.sales.pricing import PRICED_COLUMNS
from forecourt.sources.locations import Folder
from forecourt.sources.schemas import ADJUSTMENTS, SCHEMAS
from forecourt.sources.warehouse import Warehouse
from tests.chains import ADDITIVE, ETHANOL, REGULAR, ChainBuilder
from tests.support import parse_decimals, to_sorted_rows

ANA, BRUNO, CAIO, OTHER_CAIO, DANI, ELI = range(1, 7)
UNTRACKED = 20000
UNLISTED = 20001
UNITLESS = 20002
SHOP = 30000

PARAMS = ReportParams(
    company_id=1,
    start_date=date(2024, 1, 1),
    end_date=date(2024, 1, 31),
    product_ids=[ETHANOL, ADDITIVE, REGULAR, UNTRACKED, UNITLESS, SHOP],
    goals=Goals(count_goal=2, product_goal=Decimal(50), total_goal=Decimal(80)),
)
ANA_EXPECTED_MARKS = (
    "total_02 total_03 total_31 count_01 count_31 product_01 product_31"
)
EXPECTED_GRID = [
    ("Ana", ANA_EXPECTED_MARKS),
    ("Bruno", "product_02 product_31"),
    ("Caio", "count_01 product_01"),
    ("Dani", ""),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> SalesTables:
    chain = ChainBuilder()
    rows = chain.rows
    rows["people"] = list(
        enumerate(["Ana", "Bruno", "Caio", "Caio", "Dani", "Eli"], start=1)
    )
    rows["categories"] += [(400, 399, "Petrol"), (401, 400, "Premium")]
    category_by_product = {ADDITIVE: 401, REGULAR: 400, SHOP: 500}
    rows["products"] = [
        (product, str(product), f"P{product}", category_by_product.get(product, 399), 1)
        for product in (ETHANOL, ADDITIVE, REGULAR, UNTRACKED, UNLISTED, SHOP)
    ] + [(UNITLESS, "20002", "P20002", 399, None)]
    days = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-31", "2024-02-01"]
    rows["till_sessions"] = [(n, 1, day) for n, day in enumerate(days, 1)] + [
        (6, 2, days[0])
    ]
    rows["receipts"] = [
        (1, 1, "2024-01-01 08:00", "N"),
        (2, 2, "2024-01-02 08:00", "N"),
        (3, 3, "2024-01-04 00:30", "N"),
        (4, 4, "2024-01-31 23:50", "N"),
        (5, 4, "2024-02-01 00:10", "N"),
        (6, 5, "2024-02-01 08:00", "N"),
        (7, 6, "2024-01-01 08:00", "N"),
        (8, 1, "2024-01-01 09:00", "S"),
    ]

    def add_line(
        sale_id: int, product: int, attendant: int | None, quantity, **columns
    ) -> None:
        ids = {"sale_id": sale_id, "product_id": product, "attendant_id": attendant}
        chain.sell(quantity, rows["receipts"][sale_id - 1][2], **ids, **columns)

    amounts = "0.01 0.02 0.04 0.08 0.16 0.32 0.64 1.28 2.56 5.12 10.27".split()
    add_line(1, ADDITIVE, ANA, 30)
    add_line(1, ADDITIVE, ANA, 20)
    add_line(2, REGULAR, ANA, 45)
    add_line(2, ETHANOL, ANA, "19.999")
    add_line(2, UNTRACKED, ANA, "15.001")
    add_line(3, UNTRACKED, ANA, 90, discount_auto=None)
    add_line(4, ETHANOL, ANA, 50)
    add_line(4, REGULAR, ANA, 50)
    add_line(1, REGULAR, BRUNO, 60, stock_movement_id=9)
    add_line(2, REGULAR, BRUNO, 40)
    add_line(3, REGULAR, BRUNO, 100)
    add_line(4, REGULAR, BRUNO, 55)
    add_line(1, ETHANOL, CAIO, 25)
    add_line(1, ETHANOL, OTHER_CAIO, 25)
    add_line(
        1, ADDITIVE, DANI, 16, stock_movement_id=15, **dict(zip(ADJUSTMENTS, amounts))
    )
    add_line(2, ADDITIVE, DANI, 30)
    add_line(2, ADDITIVE, DANI, 0)
    # From line_id 18 onward, each line is excluded from January's report for one reason.
    add_line(1, ADDITIVE, ELI, 100, line_cancelled="S")
    add_line(1, ADDITIVE, ELI, 100, line_cancelled=None)
    add_line(8, ADDITIVE, ELI, 100)
    add_line(7, ADDITIVE, ELI, 100)
    add_line(1, UNLISTED, ELI, 100)
    add_line(1, SHOP, ELI, 100)
    add_line(1, UNITLESS, ELI, 100)
    add_line(1, ADDITIVE, None, 100)
    add_line(5, ADDITIVE, ELI, 100, sold_at="2024-01-31 23:59")
    add_line(4, ADDITIVE, ELI, 100, sold_at="2024-02-01 00:00")
    add_line(6, ADDITIVE, ANA, 30)

    rows["stock_movements"] = [(9, 450), (15, 120)]
    return_links = [(9, 1), (10, 2), (10, 3), (11, 99), (16, 4)]
    rows["record_links"] = [(*link, "return") for link in return_links] + [
        (12, 1, "other")
    ]
    rows["return_lines"] = [(1, 15, 150), (2, 10, 100), (3, 5, 50), (4, 30, 300)]
    rows["goal_plans"] = [
        (plan_id, 1, days[0], days[3], PARAMS.product_ids, 20, 2, 50, 80, prize)
        for plan_id, prize in [(1, 3), (1, 3), (2, 5)]
    ]
    folder = chain.write(tmp_path_factory.mktemp("by-hand"))
    return SalesTables(Folder(spark, str(folder)), Codes(return_link_type="return"))


def marks(grid) -> list[tuple]:
    """Return each row's key values followed by the space-separated names of its marked columns."""
    mark_cols = grid.columns[-93:]
    rows = to_sorted_rows(grid)
    assert {value for row in rows for value in row[-93:]} <= {"X", None}
    return [
        (*row[:-93], " ".join(c for c, x in zip(mark_cols, row[-93:]) if x))
        for row in rows
    ]


def build_report_grid(spark, tables, **overrides) -> list[tuple]:
    return marks(incentive_report(spark, tables, replace(PARAMS, **overrides)))


def test_sales_detail_computes_price_cost_and_net_amounts(spark, tables):
    rows = to_sorted_rows(
        sales_detail(spark, tables, PARAMS), "line_id", *PRICED_COLUMNS
    )
    detail = {line_id: tuple(amounts) for line_id, *amounts in rows}
    assert list(detail) == list(range(1, 18))
    assert detail[1] == (10, 30, 300, 0, 0, None)
    assert detail[6] == (None, 90, 900, None, 0, None)
    assert detail[9] == (0, 45, 450, 0, 0, 0)
    assert detail[10] == (0, 65, 650, 0, 0, 0)
    assert detail[11] == (0, None, None, 0, 0, 0)
    assert detail[12] == (10, 55, 550, 0, 0, None)
    assert detail[15] == parse_decimals("11.203 16 160 0.63 19.87 120")
    assert detail[16] == (0, 0, 0, 0, 0, 0)
    assert detail[17] == (None, 0, 0, 0, 0, None)


def test_ordered_detail_sorts_by_attendant_then_category_then_product(spark, tables):
    detail = sales_detail(spark, tables, PARAMS, ordered=True).collect()
    assert [row.line_id for row in detail] == [4, 7, 5, 6, 3, 8, 1, 2, *range(9, 18)]


def test_daily_totals(spark, tables):
    assert to_sorted_rows(daily_totals(spark, tables, PARAMS).drop("company_name")) == [
        ("Ana", 1, 2, 50, 0, 0, 50),
        ("Ana", 2, 1, 0, 45, Decimal("19.999"), 80),
        ("Ana", 3, 1, 0, 0, 0, 90),
        ("Ana", 31, 2, 0, 50, 50, 100),
        ("Bruno", 1, 1, 0, 45, 0, 45),
        ("Bruno", 2, 1, 0, 65, 0, 65),
        ("Bruno", 3, 0, 0, None, 0, None),
        ("Bruno", 31, 1, 0, 55, 0, 55),
        ("Caio", 1, 2, 0, 0, 50, 50),
        ("Dani", 1, 0, 16, 0, 0, 16),
        ("Dani", 2, 0, 0, 0, 0, 0),
    ]


def test_ordered_daily_awards(spark, tables):
    awards = daily_awards(spark, tables, PARAMS, ordered=True)
    assert awards.drop("company_name", "qualifying_lines").collect() == [
        ("Ana", 1, 3, 3, 0),
        ("Ana", 2, 0, 0, 3),
        ("Ana", 3, 0, 0, 3),
        ("Ana", 31, 3, 3, 3),
        ("Bruno", 1, 0, 0, 0),
        ("Bruno", 2, 0, 3, 0),
        ("Bruno", 3, 0, 0, 0),
        ("Bruno", 31, 0, 3, 0),
        ("Caio", 1, 3, 3, 0),
        ("Dani", 1, 0, 0, 0),
        ("Dani", 2, 0, 0, 0),
    ]


def test_grid(spark, tables):
    assert build_report_grid(spark, tables) == EXPECTED_GRID


def test_custom_prize_leaves_grid_blank_unless_mark_value_is_none(spark, tables):
    goals = replace(PARAMS.goals, prize=Decimal(5))
    assert build_report_grid(spark, tables, goals=goals) == [
        (name, "") for name, _ in EXPECTED_GRID
    ]
    assert (
        build_report_grid(spark, tables, goals=goals, mark_value=None) == EXPECTED_GRID
    )


def test_same_day_is_aggregated_across_months_unless_grouped_by_month(spark, tables):
    february = date(2024, 2, 1)
    combined_grid = dict(build_report_grid(spark, tables, end_date=february))
    assert combined_grid["Ana"] == f"total_01 {ANA_EXPECTED_MARKS}"
    assert combined_grid["Eli"] == "total_31 count_31 product_31"
    monthly_grid = build_report_grid(spark, tables, end_date=february, by_month=True)
    assert monthly_grid[:2] == [
        ("Ana", date(2024, 1, 1), ANA_EXPECTED_MARKS),
        ("Ana", february, ""),
    ]


def test_grouping_by_attendant_id_separates_attendants_with_same_name(spark, tables):
    grid = build_report_grid(spark, tables, by_attendant_id=True)
    assert grid[2:4] == [("Caio", CAIO, ""), ("Caio", OTHER_CAIO, "")]


def test_netting_once_removes_award_caused_by_multiple_returns(spark, tables):
    assert (
        dict(build_report_grid(spark, tables, netting=Netting.ONCE))["Bruno"]
        == "product_31"
    )


def test_late_return_changes_closed_period(spark, tables):
    late_link_df = spark.createDataFrame([(12, 2, "return")], SCHEMAS["record_links"])
    updated_tables = tables.replace(
        record_links=tables.record_links.union(late_link_df)
    )
    assert dict(build_report_grid(spark, updated_tables))["Bruno"] == "product_02"


def test_product_goal_uses_configured_tracked_products(spark, tables):
    goals = replace(PARAMS.goals, tracked_products={"diesel": UNTRACKED})
    assert dict(build_report_grid(spark, tables, goals=goals))["Ana"].endswith(
        "count_31 product_03"
    )


def test_empty_scope_returns_no_rows_and_all_columns(spark, tables):
    unknown_category_tables = SalesTables(tables.location, Codes(fuel_category_id=-1))
    for grid in (
        incentive_report(spark, unknown_category_tables, PARAMS),
        incentive_report(spark, tables, replace(PARAMS, product_ids=[])),
    ):
        assert grid.isEmpty() and len(grid.columns) == 94


def test_each_plan_grid_matches_standalone_report(spark, tables):
    blank_rows = [(2, name, "") for name, _ in EXPECTED_GRID]
    assert (
        marks(plan_award_grids(spark, tables))
        == [(1, *row) for row in EXPECTED_GRID] + blank_rows
    )
    marked_rows = [(plan_id, *row) for plan_id in (1, 2) for row in EXPECTED_GRID]
    assert marks(plan_award_grids(spark, tables, mark_any_prize=True)) == marked_rows


def test_warehouse_keeps_overnight_sales_with_their_till_session(
    spark, tables, tmp_path
):
    warehouse_load(spark, tables, tmp_path)
    warehouse = SalesTables(Warehouse(spark, tmp_path), tables.codes)
    february = date(2024, 2, 1)
    assert build_report_grid(spark, warehouse) == EXPECTED_GRID
    assert build_report_grid(
        spark, warehouse, start_date=february, end_date=february
    ) == [("Ana", "")]
    two_month_grid = dict(build_report_grid(spark, warehouse, end_date=february))
    assert two_month_grid["Eli"] == "total_31 count_31 product_31"


def test_category_subtree_returns_fuel_categories(spark, tables):
    assert to_sorted_rows(category_subtree(spark, tables)) == [
        (399, 1, 1),
        (400, 399, 2),
        (401, 400, 3),
    ]


def test_monthly_reports_include_all_companies_months_and_fuels(spark, tables):
    eligible_rows = to_sorted_rows(
        report.eligible_lines(spark, tables), "line_id", "company_id"
    )
    assert eligible_rows == [
        (n, 2 if n == 21 else 1) for n in [*range(1, 18), 21, 22, 28]
    ]
    verdicts = to_sorted_rows(
        report.line_eligibility(spark, tables), "line_id", "verdict"
    )
    assert [verdict for _, verdict in verdicts[16:]] == [
        *[
            "eligible",
            "cancelled",
            "cancelled",
            "cancelled",
            "eligible",
            "eligible",
            "not_fuel",
        ],
        *["no_unit", "no_attendant", "outside_month", "outside_month", "eligible"],
    ]


@pytest.mark.parametrize(
    ("job", "lines"),
    [
        (
            report.line_adjustments,
            {
                6: (False, None, 0),
                9: (True, 0, 0),
                15: (False, *parse_decimals("0.63 19.87")),
            },
        ),
        (
            report.net_unit_price,
            {
                6: (False, None),
                11: (True, 0),
                15: (False, Decimal("11.203")),
                17: (False, None),
            },
        ),
        (
            report.line_cost,
            {1: (False, None), 9: (True, 0), 10: (True, 0), 15: (False, 120)},
        ),
        (
            report.net_of_returns,
            {
                9: (1, 45, 450, 45, 450),
                10: (2, 65, 650, 25, 250),
                11: (1, None, None, None, None),
                12: (0, 55, 550, 55, 550),
            },
        ),
    ],
)
def test_line_level_jobs_return_expected_values(spark, tables, job, lines):
    actual = {row[0]: row[1:] for row in to_sorted_rows(job(spark, tables))}
    assert (
        len(actual) == 28 and {line_id: actual[line_id] for line_id in lines} == lines
    )


@pytest.mark.parametrize(
    ("job", "anas_days"),
    [
        (report.count_goal_award, [(2, 3), (1, 0), (1, 0), (2, 3), (1, 0)]),
        (report.product_goal_award, [(50, 3), (45, 0), (0, 0), (50, 3), (30, 0)]),
        (report.total_goal_award, [(50, 0), (80, 3), (90, 3), (100, 3), (30, 0)]),
    ],
)
def test_single_goal_jobs_return_daily_metric_and_award(spark, tables, job, anas_days):
    daily_rows = to_sorted_rows(
        job(spark, tables, PARAMS.goals).where(f"attendant_id = {ANA}")
    )
    assert [row[-2:] for row in daily_rows] == anas_days


def test_award_grid_groups_by_company_month_and_attendant_id(spark, tables):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert marks(report.award_grid(spark, tables, PARAMS.goals)) == [
        (1, january, ANA, "Ana", ANA_EXPECTED_MARKS),
        (1, january, BRUNO, "Bruno", "product_02 product_31"),
        (1, january, CAIO, "Caio", ""),
        (1, january, OTHER_CAIO, "Caio", ""),
        (1, january, DANI, "Dani", ""),
        (1, january, ELI, "Eli", "total_01"),
        (1, february, ANA, "Ana", ""),
        (2, january, ELI, "Eli", "total_01 product_01"),
    ]


def test_listing_numbers_lines_by_company_attendant_category_and_product(spark, tables):
    rows = to_sorted_rows(
        report.sorted_sales_listing(spark, tables), "row_no", "line_id"
    )
    assert rows == list(
        enumerate([4, 7, 5, 6, 3, 8, 1, 2, 28, *range(9, 18), 22, 21], start=1)
    )
