"""Batch processing of goal plans, each of which defines the nine parameters of a report run."""

from forecourt.plans.checks import plan_overlaps, plan_validation
from forecourt.plans.runs import plan_award_grids, plan_payouts

__all__ = ["plan_award_grids", "plan_overlaps", "plan_payouts", "plan_validation"]
