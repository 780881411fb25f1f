"""Audits for source data quality, known report quirks and attempts to game the sales goals."""

from forecourt.audits.attribution import unassigned_sales_attribution
from forecourt.audits.duplicates import double_posted_receipts, similar_person_names
from forecourt.audits.gaming import (
    cancellation_outliers,
    price_outliers,
    qualifying_line_sample,
    split_fill_suspects,
)
from forecourt.audits.logins import concurrent_logins
from forecourt.audits.quirks import (
    namesake_pooling_audit,
    netting_award_changes,
    period_cutoff_losses,
)
from forecourt.audits.returns import return_link_audit, return_rates
from forecourt.audits.source_data import (
    late_arrival_profile,
    orphan_references,
    source_table_audit,
)
from forecourt.audits.stock import stock_cost_reconciliation

__all__ = [
    "cancellation_outliers",
    "concurrent_logins",
    "double_posted_receipts",
    "late_arrival_profile",
    "namesake_pooling_audit",
    "netting_award_changes",
    "orphan_references",
    "period_cutoff_losses",
    "price_outliers",
    "qualifying_line_sample",
    "return_link_audit",
    "return_rates",
    "similar_person_names",
    "source_table_audit",
    "split_fill_suspects",
    "stock_cost_reconciliation",
    "unassigned_sales_attribution",
]
