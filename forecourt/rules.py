"""Point-of-sale system codes and business rules for the incentive scheme."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from enum import StrEnum

from pyspark.sql import Column

# Codes and ids as the point-of-sale system stores them.
FUEL_CATEGORY_ID = 399
RETURN_LINK_TYPE = "ref_0830_0415_item_nota_fiscal_devolucao"
NOT_CANCELLED_FLAG = "N"
CANCELLED_FLAG = "S"
SHARED_LOGIN_ID = 1

# Fuels with a per-product volume goal: additive petrol, regular petrol and ethanol.
TRACKED_PRODUCTS = {"gca": 12577, "gc": 12578, "et": 12576}

# The only prize amount that the calendar grid marks by default, and the symbol used to mark it.
MARKED_PRIZE = Decimal("3.00")
MARK = "X"

# In litres: the margin above the line minimum within which a fill may have been sized just to
# qualify, and the threshold at which a fill suggests a lorry rather than a car.
NEAR_MINIMUM_MARGIN = Decimal(2)
LARGE_FILL_QUANTITY = Decimal(60)


class Netting(StrEnum):
    """Strategy for netting a sale line that has multiple returns."""

    PER_LINK = "per_link"
    """Sum (sold - returned) over the return links, so k links count the sale k times."""

    ONCE = "once"
    """Subtract each distinct return from the sale once."""


@dataclass(frozen=True)
class Codes:
    """Ids and codes that vary between installations of the point-of-sale software."""

    fuel_category_id: int = FUEL_CATEGORY_ID
    return_link_type: str = RETURN_LINK_TYPE
    shared_login_id: int = SHARED_LOGIN_ID


@dataclass(frozen=True)
class Goals:
    """The three daily goals and the prize for each one met. All thresholds are inclusive.

    A threshold may be a Column to support per-row goals.

    Attributes:
        min_line_quantity: Minimum net quantity for a sale line to qualify.
        count_goal: Minimum number of qualifying lines per day.
        product_goal: Minimum daily volume of any single tracked product.
        total_goal: Minimum daily volume across all products in scope.
        prize: Amount paid per goal per day.
        tracked_products: Mapping of label to product id for fuels eligible for the product goal.
    """

    min_line_quantity: Decimal | Column = Decimal(20)
    count_goal: int | Column = 8
    product_goal: Decimal | Column = Decimal(120)
    total_goal: Decimal | Column = Decimal(400)
    prize: Decimal | Column = Decimal("3.00")
    tracked_products: Mapping[str, int] = field(default_factory=TRACKED_PRODUCTS.copy)


STANDARD_CODES = Codes()
STANDARD_GOALS = Goals()
