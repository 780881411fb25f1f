"""Declared schemas of the point-of-sale tables.

The first column of each table is its primary key, except in ``record_links``, which has none, and
in ``goal_plans``, where a resent plan is an exact duplicate row. All other columns are nullable,
and foreign keys may be orphaned. Timestamps are wall-clock times without a time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DISCOUNTS = (
    "discount_direct",
    "discount_auto",
    "discount_prorated",
    "discount_adjustment_prorated",
    "discount_auto_prorated",
    "discount_loyalty_prorated",
)
SURCHARGES = (
    "surcharge_direct",
    "surcharge_auto",
    "surcharge_prorated",
    "surcharge_adjustment_prorated",
    "surcharge_auto_prorated",
)
ADJUSTMENTS = DISCOUNTS + SURCHARGES

_ID = LongType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()
_AMOUNT = DecimalType(15, 2)
_QUANTITY = DecimalType(15, 3)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "receipt_lines": _build_schema(
        line_id=_ID,
        sale_id=_ID,
        product_id=_ID,
        attendant_id=_ID,
        stock_movement_id=_ID,
        sold_at=_TIME,
        line_cancelled=_TEXT,
        quantity=_QUANTITY,
        gross=_AMOUNT,
        **dict.fromkeys(ADJUSTMENTS, _AMOUNT),
        loaded_at=_TIME,
    ),
    "receipts": _build_schema(
        sale_id=_ID, session_id=_ID, issued_at=_TIME, sale_cancelled=_TEXT
    ),
    "till_sessions": _build_schema(session_id=_ID, company_id=_ID, business_date=_DATE),
    "stock_movements": _build_schema(stock_movement_id=_ID, stock_value=_AMOUNT),
    "record_links": _build_schema(source_id=_ID, target_id=_ID, link_type=_TEXT),
    "return_lines": _build_schema(
        return_line_id=_ID,
        returned_quantity=_QUANTITY,
        returned_amount=_AMOUNT,
        returned_at=_TIME,
    ),
    "people": _build_schema(person_id=_ID, person_name=_TEXT),
    "companies": _build_schema(company_id=_ID, company_name=_TEXT),
    "goal_plans": _build_schema(
        plan_id=_ID,
        company_id=_ID,
        start_date=_DATE,
        end_date=_DATE,
        product_ids=ArrayType(_ID),
        min_line_quantity=_QUANTITY,
        count_goal=IntegerType(),
        product_goal=_QUANTITY,
        total_goal=_QUANTITY,
        prize=_AMOUNT,
    ),
    "products": _build_schema(
        product_id=_ID,
        product_code=_TEXT,
        product_name=_TEXT,
        category_id=_ID,
        unit_id=_ID,
    ),
    "categories": _build_schema(category_id=_ID, parent_id=_ID, category_name=_TEXT),
    "measure_units": _build_schema(unit_id=_ID, unit=_TEXT),
}


def find_schema_errors(table: str, actual_schema: StructType | None) -> list[str]:
    """List mismatches against the table's declared schema. None indicates a missing table."""
    if actual_schema is None:
        return [f"table {table} is missing"]
    actual = {field.name: field.dataType.simpleString() for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        expected = field.dataType.simpleString()
        if field.name not in actual:
            errors.append(f"column {table}.{field.name} is missing")
        elif actual[field.name] != expected:
            errors.append(
                f"column {table}.{field.name} is {actual[field.name]}, not {expected}"
            )
    return errors
