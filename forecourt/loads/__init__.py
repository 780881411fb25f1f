"""Batch loads that maintain tables of validated, priced and aggregated sales."""

from forecourt.loads.daily_volumes import daily_volume_upsert
from forecourt.loads.extracts import company_extract_publish
from forecourt.loads.sales_mart import sales_mart_publish
from forecourt.loads.validation import validated_line_load
from forecourt.loads.warehouse import warehouse_load

__all__ = [
    "company_extract_publish",
    "daily_volume_upsert",
    "sales_mart_publish",
    "validated_line_load",
    "warehouse_load",
]
