"""Incentive report showing the days on which each attendant met each of the three sales goals."""

from forecourt.report.chain import (
    award_grid,
    count_goal_award,
    product_goal_award,
    sorted_sales_listing,
    total_goal_award,
)
from forecourt.report.company import (
    daily_awards,
    daily_totals,
    incentive_report,
    sales_detail,
)
from forecourt.report.line_trace import (
    eligible_lines,
    line_adjustments,
    line_cost,
    line_eligibility,
    net_of_returns,
    net_unit_price,
)
from forecourt.report.pack import report_pack_publish

__all__ = [
    "award_grid",
    "count_goal_award",
    "daily_awards",
    "daily_totals",
    "eligible_lines",
    "incentive_report",
    "line_adjustments",
    "line_cost",
    "line_eligibility",
    "net_of_returns",
    "net_unit_price",
    "product_goal_award",
    "report_pack_publish",
    "sales_detail",
    "sorted_sales_listing",
    "total_goal_award",
]
