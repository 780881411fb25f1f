"""Sales metrics by attendant, station, product and category, used to inform goal setting."""

from forecourt.analytics.attendants import rolling_attendant_volume, tracked_fuel_mix
from forecourt.analytics.baskets import frequent_baskets
from forecourt.analytics.categories import (
    category_paths,
    category_sales_rollup,
    category_subtree,
)
from forecourt.analytics.margins import (
    adjustment_breakdown,
    carried_forward_costs,
    product_margins,
)
from forecourt.analytics.products import (
    fuel_price_periods,
    monthly_volume_growth,
    product_abc_classes,
)
from forecourt.analytics.retention import attendant_retention_curves
from forecourt.analytics.stations import (
    company_sales_calendar,
    hourly_demand_profile,
    session_closing_totals,
    staff_sharing_groups,
)
from forecourt.analytics.summaries import (
    approx_fill_quantiles,
    approx_heavy_sellers,
    approx_product_reach,
)

__all__ = [
    "adjustment_breakdown",
    "approx_fill_quantiles",
    "approx_heavy_sellers",
    "approx_product_reach",
    "attendant_retention_curves",
    "carried_forward_costs",
    "category_paths",
    "category_sales_rollup",
    "category_subtree",
    "company_sales_calendar",
    "frequent_baskets",
    "fuel_price_periods",
    "hourly_demand_profile",
    "monthly_volume_growth",
    "product_abc_classes",
    "product_margins",
    "rolling_attendant_volume",
    "session_closing_totals",
    "staff_sharing_groups",
    "tracked_fuel_mix",
]
