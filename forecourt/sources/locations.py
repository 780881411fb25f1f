"""Source locations for the point-of-sale tables: a folder of files or a catalog database."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from forecourt.sources.schemas import SCHEMAS
from forecourt.storage.paths import SharedPath

# Fail fast on values that cannot be parsed as their declared type. CSV files have a header and use
# RFC 4180 quoting, so names may contain quotes and line breaks.
TEXT_FORMATS = {
    "json": {"mode": "FAILFAST", "ignoreNullFields": False},
    "csv": {
        "mode": "FAILFAST",
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


class Location(Protocol):
    """Interface for reading source tables by name."""

    def read(self, table: str) -> DataFrame:
        """Read the table as a batch DataFrame with its declared schema."""

    def stream(self, table: str, **options: str) -> DataFrame:
        """Read the table as a streaming DataFrame with its declared schema."""

    def stored_schema(self, table: str) -> StructType | None:
        """Return the table's actual schema, or None if the table is missing.

        Text formats are untyped, so their columns are reported with the declared types.
        """


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` and cast them to their declared types."""
    return df.select([col(field.name).cast(field.dataType) for field in SCHEMAS[table]])


@dataclass(frozen=True)
class Folder:
    """A folder with one ``<table>.<file_format>`` per table, each a file or a folder of files."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def read(self, table: str) -> DataFrame:
        return self._load(self.spark.read.schema(SCHEMAS[table]), table)

    def stream(self, table: str, **options: str) -> DataFrame:
        # The streaming file source requires a folder or a glob, so wrap a single file in a glob.
        name = f"{{{table}}}" if self._path(table).is_file() else table
        return self._load(self.spark.readStream.schema(SCHEMAS[table]), name, **options)

    def stored_schema(self, table: str) -> StructType | None:
        if not self._path(table).exists():
            return None
        inferred = self._load(self.spark.read, table, multiLine=False).schema
        if self.file_format not in TEXT_FORMATS:
            return inferred
        return StructType(
            [field for field in SCHEMAS[table] if field.name in inferred.names]
        )

    def _path(self, table: str) -> SharedPath:
        return SharedPath(self.spark, self.path) / f"{table}.{self.file_format}"

    def _load(
        self, reader: DataFrameReader | DataStreamReader, name: str, **options
    ) -> DataFrame:
        pattern = (
            f"{SharedPath(self.spark, self.path).pattern}/{name}.{self.file_format}"
        )
        options = TEXT_FORMATS.get(self.file_format, {}) | options
        return reader.load(pattern, self.file_format, **options)


@dataclass(frozen=True)
class Database:
    """A catalog database. Its tables keep their partitioning, bucketing and statistics."""

    spark: SparkSession
    name: str

    def read(self, table: str) -> DataFrame:
        return conform(
            self._renamed(self.spark.table(self._stored_name(table)), table), table
        )

    def stream(self, table: str, **options: str) -> DataFrame:
        source_df = self.spark.readStream.options(**options).table(
            self._stored_name(table)
        )
        return conform(self._renamed(source_df, table), table)

    def stored_schema(self, table: str) -> StructType | None:
        if not self.spark.catalog.tableExists(self._stored_name(table)):
            return None
        return self._renamed(self.spark.table(self._stored_name(table)), table).schema

    def _stored_name(self, table: str) -> str:
        return f"{self.name}.{table}"

    def _renamed(self, source_df: DataFrame, table: str) -> DataFrame:
        """Map source column names to the declared names. A no-op unless overridden."""
        return source_df
