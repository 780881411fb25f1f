"""Filter and grouping parameters for a run of the incentive report."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal

from forecourt.rules import MARKED_PRIZE, STANDARD_GOALS, Goals, Netting


@dataclass(frozen=True)
class ReportParams:
    """Parameters for one report run. Each of the last four fields can disable a report quirk.

    Attributes:
        company_id: The company to report on.
        start_date: Inclusive start date, applied to business date, receipt time and line time.
        end_date: Inclusive end date, applied to the same columns.
        product_ids: The products to include. Non-fuel products are ignored.
        goals: The goal thresholds and prize amount.
        netting: How lines with multiple returns are netted.
        mark_value: The award amount that is marked in the grid; any other amount leaves the
            grid blank. None marks every non-zero award.
        by_month: Also group by month instead of combining dates with the same day of month.
        by_attendant_id: Also group by id instead of combining attendants with the same name.
    """

    company_id: int
    start_date: date
    end_date: date
    product_ids: Sequence[int]
    goals: Goals = STANDARD_GOALS
    netting: Netting = Netting.PER_LINK
    mark_value: Decimal | None = MARKED_PRIZE
    by_month: bool = False
    by_attendant_id: bool = False

    @property
    def row_keys(self) -> list[str]:
        """The key columns that identify a grid row."""
        optional_keys = {
            "attendant_id": self.by_attendant_id,
            "month_start": self.by_month,
        }
        return [
            "attendant",
            *[name for name, enabled in optional_keys.items() if enabled],
        ]


# Default parameters for the report jobs.
JANUARY_RUN = ReportParams(
    company_id=1,
    start_date=date(2024, 1, 1),
    end_date=date(2024, 1, 31),
    product_ids=(12576, 12577, 12578, 12579, 12580, 12581, 12582),
)
FEBRUARY_RUN = replace(
    JANUARY_RUN, start_date=date(2024, 2, 1), end_date=date(2024, 2, 29)
)
CAMPAIGN_RUN = replace(
    JANUARY_RUN, start_date=date(2024, 1, 16), end_date=date(2024, 2, 20)
)
