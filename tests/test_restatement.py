"""Tests comparing incremental restatement of changed days with a full recomputation."""

from datetime import date
from decimal import Decimal

import pytest

from forecourt import Goals
from forecourt.payouts import late_change_adjustments, sql
from forecourt.storage.paths import SharedPath
from forecourt.storage.versions import VersionedTables
from tests.chains import ChainBuilder
from tests.messy import MessyChainBuilder
from tests.support import Stopped, assert_matches_sql, to_sorted_rows, inject_failure

SHARED_LOGIN, ANA, BRUNO = 1, 2, 3


@pytest.fixture
def days(spark, tmp_path) -> VersionedTables:
    return VersionedTables(SharedPath(spark, str(tmp_path / "out" / "restated_days")))


@pytest.fixture
def restate(spark, tmp_path, days):
    """Provide a function that restates a chain, checks it against SQL and lists recomputed days."""

    def run(chain: ChainBuilder) -> list[tuple[int, str]]:
        source = chain.write(tmp_path / "in")
        result = late_change_adjustments(spark, source, tmp_path / "out")
        assert_matches_sql(result, source, sql.LATE_CHANGE_ADJUSTMENTS)
        return [
            (company, f"{day:%m-%d}")
            for company, day in to_sorted_rows(days.version().read("recomputed"))
        ]

    return run


@pytest.fixture
def chain() -> ChainBuilder:
    """Build four days on which each station's attendant and the shared login meet the total goal."""
    chain = ChainBuilder()
    for day in ("01-10", "01-11", "02-10", "02-11"):
        for company, attendant in (
            (1, ANA),
            (1, SHARED_LOGIN),
            (2, BRUNO),
            (2, SHARED_LOGIN),
        ):
            chain.sell(400, f"2024-{day} 08:00", company, attendant_id=attendant)
    return chain


def test_late_return_recomputes_only_affected_day(chain, restate, days):
    assert len(restate(chain)) == 8
    february_partition = days.version().partitions("days")["month_start=2024-02-01"]
    chain.take_back(5, 1, "2024-04-01 08:00")
    assert restate(chain) == [(1, "01-11")]
    assert (
        days.version().partitions("days")["month_start=2024-02-01"]
        == february_partition
    )

    chain.take_back(4, 1, "2024-04-01 08:00")
    with inject_failure(SharedPath, "create_with", after_it=False), pytest.raises(
        Stopped
    ):
        restate(chain)
    assert restate(chain) == [(2, "01-10")]
    restate(chain)
    assert days.numbers() == [1, 2, 3]


def test_detects_source_changes_without_relying_on_load_timestamps(restate):
    chain = MessyChainBuilder(seed=1)
    rows, all_days = chain.rows, restate(chain)
    lines = [line for line in rows["receipt_lines"] if line["quantity"] == 120]
    lines[0]["line_cancelled"], lines[1]["attendant_id"], lines[2]["sale_id"] = (
        "S",
        9,
        700,
    )
    lines[3]["loaded_at"] = "2024-09-01 00:00"
    rows["receipt_lines"].remove(lines[4])
    rows["receipts"][300:310] = [
        (*receipt[:3], "S") for receipt in rows["receipts"][300:305]
    ]
    rows["till_sessions"][40] = (41, 2, date(2024, 1, 2))
    rows["return_lines"][20] = (21, 500, 1, "2024-09-01 00:00")
    del rows["record_links"][50:53], rows["people"][1]
    assert 5 < len(restate(chain)) < len(all_days) / 2


def test_changed_goals_are_applied_to_all_days(spark, chain, tmp_path):
    chain.take_back(1, 1, "2024-04-01 08:00")
    source = chain.write(tmp_path / "in")
    output = tmp_path / "out"
    assert to_sorted_rows(
        late_change_adjustments(spark, source, output), "paid", "owed"
    ) == [(6, 3)]
    goals = Goals(min_line_quantity=Decimal(400), count_goal=1)
    restated = late_change_adjustments(spark, source, output, goals=goals)
    assert to_sorted_rows(restated, "paid", "owed") == [(12, 6)]
