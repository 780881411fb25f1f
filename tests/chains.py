"""Test data builders for small fuel station chains. All names and figures are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.rules import RETURN_LINK_TYPE
from forecourt.sources.schemas import ADJUSTMENTS, SCHEMAS

ETHANOL = 12576
ADDITIVE = 12577
REGULAR = 12578
DIESEL = 12579
SNACK = 30000


def write_table(
    folder: Path, table: str, rows: Iterable[tuple | Mapping], part: int = 0
) -> None:
    """Write one Parquet part file of a table. Dates, timestamps and decimals may be strings."""
    schema = to_arrow_schema(SCHEMAS[table])

    def coerce(value, data_type: pa.DataType):
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return (date if pa.types.is_date(data_type) else datetime).fromisoformat(
                value
            )
        return value

    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    records = [
        {f.name: coerce(row.get(f.name), f.type) for f in schema} for row in row_dicts
    ]
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"part-{part}.parquet"
    )


class ChainBuilder:
    """Builds a chain of two stations, three attendants and a few products. Tests add the sales."""

    def __init__(self):
        self.rows = {table: [] for table in SCHEMAS}
        self.rows["companies"] = [(1, "North"), (2, "South")]
        self.rows["people"] = [(1, "Shared login"), (2, "Ana"), (3, "Bruno")]
        self.rows["measure_units"] = [(1, "L")]
        self.rows["categories"] = [(1, None, "All"), (399, 1, "Fuel"), (500, 1, "Shop")]
        self.rows["products"] = [
            (product, str(product), f"P{product}", 500 if product == SNACK else 399, 1)
            for product in (ETHANOL, ADDITIVE, REGULAR, DIESEL, SNACK)
        ]

    def receipt(
        self, timestamp: str = "2024-01-10 08:00", company: int | None = 1
    ) -> int:
        """Add a receipt in a new till session and return its ID."""
        sale_id = len(self.rows["receipts"]) + 1
        self.rows["till_sessions"].append((sale_id, company, timestamp[:10]))
        self.rows["receipts"].append((sale_id, sale_id, timestamp, "N"))
        return sale_id

    def sell(
        self,
        quantity,
        timestamp: str = "2024-01-10 08:00",
        company: int = 1,
        **overrides,
    ) -> int:
        """Add a sale line and return its ID. Defaults to diesel sold by Ana on a new receipt."""
        line = {
            "line_id": len(self.rows["receipt_lines"]) + 1,
            "sale_id": (
                overrides["sale_id"]
                if "sale_id" in overrides
                else self.receipt(timestamp, company)
            ),
            "product_id": DIESEL,
            "attendant_id": 2,
            "sold_at": timestamp,
            "line_cancelled": "N",
            "quantity": quantity,
            "gross": (
                None if quantity is None else round(Decimal(str(quantity)) * 10, 2)
            ),
            **dict.fromkeys(ADJUSTMENTS, 0),
            "loaded_at": timestamp,
            **overrides,
        }
        self.rows["receipt_lines"].append(line)
        return line["line_id"]

    def take_back(self, line_id: int, quantity, returned_at: str | None) -> None:
        return_id = len(self.rows["return_lines"]) + 1
        self.rows["return_lines"].append(
            (return_id, quantity, quantity * 10, returned_at)
        )
        self.rows["record_links"].append((line_id, return_id, RETURN_LINK_TYPE))

    def write(self, folder: Path) -> Path:
        for table, rows in self.rows.items():
            write_table(folder, table, rows)
        return folder
