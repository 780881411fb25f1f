"""Checksums for detecting inserted, updated or deleted rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, xxhash64
from pyspark.sql.types import ArrayType


def row_hash(df: DataFrame) -> Column:
    """Return a null-aware 64-bit hash of all columns.

    Spark's built-in hash skips nulls, so rows differing only in null position would collide.
    """
    columns = [
        (
            col(field.name).cast("string")
            if isinstance(field.dataType, ArrayType)
            else field.name
        )
        for field in df.schema
    ]
    return xxhash64(*columns, *map(isnull, df.columns))


def checksum(hashes: Column | str) -> Column:
    """Aggregate row hashes into an order-independent checksum that is sensitive to duplicates."""
    hashes = col(hashes) if isinstance(hashes, str) else hashes
    return xxhash64(F.sum(hashes.cast("decimal(20,0)")))
