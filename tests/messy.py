"""Synthetic chain data with many nulls, orphaned keys, duplicates, ties and boundary values."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from forecourt.rules import RETURN_LINK_TYPE
from forecourt.sources.schemas import ADJUSTMENTS
from tests.chains import ADDITIVE, ETHANOL, REGULAR, ChainBuilder

DAYS = "01-01 01-16 01-17 01-18 01-31 02-01 02-16 02-20 02-29 03-09 03-10 03-18 05-01".split()
DATES = [date.fromisoformat(f"2024-{day}") for day in DAYS]
QUANTITIES = ["0", "-30", "0.003", "16", "19.999", "22", "60", "120"] + ["20"] * 6
PRICES = ["5", "5", "5", "5.005", "6", "6.01", "4", "0"]
MINUTES_INTO_SHIFT = [0, 10, 15, 25, 30, 60, 150, 241]
UPLOAD_SECONDS = [-0.5, -60, 0, 60, 86_400, 86_400.5, 86_401, 2_000_000]
RETURN_HOURS = [-1, 0, 24, 25, 168, 720, 721]
FREQUENT_CANCELLER_ID = 3


class MessyChainBuilder(ChainBuilder):
    def __init__(self, seed: int = 0):
        super().__init__()
        self.rng = random.Random(seed)
        self.pick = self.rng.choice
        self._add_dimensions()
        self.products = [ETHANOL, ADDITIVE, REGULAR] * 4 + [
            row[0] for row in self.rows["products"]
        ]
        for session_id in range(1, 91):
            self._add_session(session_id)
        for plan_id in range(1, 61):
            self._add_plan(plan_id)

    def dirty(self, value, *bad_values, chance: float = 0.03):
        """Replace ``value`` with null or one of ``bad_values`` with probability ``chance``."""
        return self.pick([None, *bad_values]) if self.rng.random() < chance else value

    def _next_id(self, table: str) -> int:
        return len(self.rows[table]) + 1

    def _add_dimensions(self) -> None:
        rows = self.rows
        rows["companies"] += [(3, "North"), (4, None), (5, "Never open")]
        rows["people"] += [
            (4, "Ana"),
            (5, None),
            (6, None),
            (7, "ana"),
            (8, "Ågot"),
            (9, ""),
        ]
        rows["measure_units"] += [(2, None)]
        deep_branch = [
            (n, n - 1, self.dirty("Level", chance=0.2)) for n in range(400, 420)
        ]
        cycles = [(600, 601, "A"), (601, 600, "B"), (602, 601, "C"), (603, 603, "D")]
        rows["categories"] += [*deep_branch, *cycles, (604, 999, None)]
        rows["products"] += [
            (12580, None, None, 419, 2),
            (12581, "007", "Under a cycle", 602, 1),
            (12582, "007", "No unit", 399, None),
            (12583, "008", "P12576", 401, 1),
            (30001, "009", "No category", 999, 1),
        ]

    def _add_session(self, session_id: int) -> None:
        dirty, pick = self.dirty, self.pick
        day = pick(DATES)
        company = pick([1, 1, 1, 2, 3, 4])
        self.rows["till_sessions"].append((session_id, dirty(company, -1), dirty(day)))
        opened_at = datetime.combine(day, time(pick([1, 2, 23])))
        attendant_ids = [pick([1, 2, 4]), 2 * company + pick([0, 1]), pick([5, 6])]
        for _ in range(pick([0, 5, 20, 30])):
            sale_id, attendant_id = self._next_id("receipts"), pick(attendant_ids)
            issued_at = opened_at + timedelta(minutes=pick(MINUTES_INTO_SHIFT))
            receipt = (dirty(session_id, -1), dirty(issued_at), dirty("N", "S", "n"))
            self.rows["receipts"].append((sale_id, *receipt))
            line_count = pick([0, 1, 2, 5])
            lines = [
                self._add_line(sale_id, issued_at, attendant_id)
                for _ in range(line_count)
            ]
            if self.rng.random() < 0.05:
                self.rows["receipts"].append((sale_id + 1, *receipt))
                for line in reversed(lines):
                    ids = {
                        "line_id": self._next_id("receipt_lines"),
                        "sale_id": sale_id + 1,
                    }
                    self.rows["receipt_lines"].append(line | ids)

    def _add_line(self, sale_id: int, issued_at: datetime, attendant_id: int) -> dict:
        dirty, pick = self.dirty, self.pick
        line_id = self._next_id("receipt_lines")
        quantity = Decimal(pick(QUANTITIES))
        sold_at = issued_at - timedelta(
            minutes=pick([0, 0, 10]), microseconds=pick([0] * 9 + [1])
        )
        cancel_rate = 0.7 if attendant_id == FREQUENT_CANCELLER_ID else 0.03
        line = {
            "line_id": line_id,
            "sale_id": dirty(sale_id, -1),
            "product_id": dirty(pick(self.products), -1),
            "attendant_id": dirty(attendant_id, -1),
            "stock_movement_id": dirty(line_id, -1, 1, chance=0.3),
            "sold_at": dirty(sold_at),
            "line_cancelled": dirty(
                "S" if self.rng.random() < cancel_rate else "N", "n", "N ", ""
            ),
            "quantity": dirty(quantity),
            "gross": dirty(round(quantity * Decimal(pick(PRICES)), 2)),
            **{name: dirty(0, "0.01", "-0.07", 900) for name in ADJUSTMENTS},
            "loaded_at": dirty(sold_at + timedelta(seconds=pick(UPLOAD_SECONDS))),
        }
        self.rows["receipt_lines"].append(line)
        self.rows["stock_movements"].append(
            (line_id, dirty(pick(["0", "-0.05", "0.01", "77.77"])))
        )
        for _ in range(pick([0] * 22 + [1, 1, 2, 4])):
            self._add_return(line_id, sold_at + timedelta(hours=pick(RETURN_HOURS)))
        return line

    def _add_return(self, line_id: int, returned_at: datetime) -> None:
        return_id = self._next_id("return_lines")
        quantity = self.pick([-1, 0, 1, 10, 20, 500])
        values = [
            self.dirty(value, chance=0.1) for value in (quantity, quantity, returned_at)
        ]
        self.rows["return_lines"].append((return_id, *values))
        link = (
            self.dirty(line_id, -1),
            self.dirty(return_id, -1, 1, chance=0.1),
            self.dirty(RETURN_LINK_TYPE, RETURN_LINK_TYPE.upper(), "other", chance=0.1),
        )
        self.rows["record_links"] += [link] * self.pick([1, 1, 1, 2])

    def _add_plan(self, plan_id: int) -> None:
        dirty, pick = self.dirty, self.pick
        start = pick(DATES)
        end = dirty(
            start + timedelta(days=pick([-1, 0, 15, 28, 29, 30, 31, 60])), date.max
        )
        product_ids = dirty(
            self.rng.sample(self.products, 4), [], [None], [ETHANOL, -1], chance=0.2
        )
        terms = [
            dirty(term, 0) for term in (20, pick([2, 8]), 120, 400, pick([3, 3, 5]))
        ]
        plan = (
            plan_id,
            dirty(pick([1, 2, 3]), -1),
            dirty(start),
            end,
            product_ids,
            *terms,
        )
        self.rows["goal_plans"] += [plan] * pick([1, 1, 2])
