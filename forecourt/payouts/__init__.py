"""Chain-wide prize payouts, restatements and goal calibration."""

from forecourt.payouts.allocation import prize_cost_allocation
from forecourt.payouts.budget import goal_calibration, goal_sensitivity, prize_cost_cube
from forecourt.payouts.payroll import award_ledger, monthly_payouts
from forecourt.payouts.recognition import (
    attendant_leaderboard,
    award_streaks,
    goal_reached_times,
    near_miss_days,
)
from forecourt.payouts.restatement import late_change_adjustments

__all__ = [
    "attendant_leaderboard",
    "award_ledger",
    "award_streaks",
    "goal_calibration",
    "goal_reached_times",
    "goal_sensitivity",
    "late_change_adjustments",
    "monthly_payouts",
    "near_miss_days",
    "prize_cost_allocation",
    "prize_cost_cube",
]
