"""Per-company table extracts, written by :func:`forecourt.loads.company_extract_publish`."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StructType

from forecourt.sources.schemas import SCHEMAS
from forecourt.storage.paths import SharedPath
from forecourt.storage.tables import PartitionedTable
from forecourt.storage.versions import VersionedTables

# Partition column identifying the company whose extract a row belongs to.
OWNER_COLUMN = "extract_of"

# Per-file overhead dominates for small tables, so only receipt lines get their own files. A
# company's other tables are bundled with one struct column per table; each row populates one.
BUNDLE = "bundle"


class Extract:
    """A company's latest extract under ``path``. Other companies' partitions are never listed."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike, company_id: int):
        self.version = extract_versions(SharedPath(spark, os.fspath(path))).version()
        self.company_id = company_id
        if not self.version.number or not self.folder("companies").exists():
            raise FileNotFoundError(f"{path} holds no extract of company {company_id}")

    def folder(self, table: str) -> SharedPath:
        """Return the company's partition path for ``table``. It exists only if there are files."""
        physical_table = BUNDLE if self._is_bundled(table) else table
        return self.version.partition(
            physical_table, f"{OWNER_COLUMN}={self.company_id}"
        )

    def read(self, table: str) -> DataFrame:
        if not self._is_bundled(table):
            return PartitionedTable(self.folder(table), SCHEMAS[table]).read()
        bundle = PartitionedTable(
            self.folder(table), StructType().add(table, SCHEMAS[table])
        )
        return bundle.read().where(isnotnull(table)).select(f"{table}.*")

    def stream(self, table: str, **options: str) -> DataFrame:
        raise ValueError(
            "an extract is published as a whole; stream from the tables behind it"
        )

    def stored_schema(self, table: str) -> StructType | None:
        return (
            SCHEMAS[table]
            if table in self.version.tables or self._is_bundled(table)
            else None
        )

    def _is_bundled(self, table: str) -> bool:
        return (
            BUNDLE in self.version.tables and table in self.version.schema(BUNDLE).names
        )


def extract_versions(output: SharedPath) -> VersionedTables:
    return VersionedTables(output / "company_extracts")
