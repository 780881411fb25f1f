"""Versioned sets of Parquet tables with atomic multi-table commits.

Each run writes to its own directory, ``data/<run>``, which is invisible to readers until a
manifest, ``manifests/<number>.json``, references it. Readers load the highest-numbered manifest,
so they see a consistent snapshot of all tables even if a write is in progress or has failed. Files
are never modified or deleted, so a version stays readable while later ones are published.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from forecourt.storage.paths import SharedPath


class VersionConflict(RuntimeError):
    """Raised when a concurrent writer has already published the same version number."""


class BucketSpec(NamedTuple):
    """Bucketing layout: ``count`` hash buckets on ``column``, with each file sorted by it."""

    column: str
    count: int


@dataclass(frozen=True)
class Version:
    """A snapshot of all tables, with writer-supplied metadata in ``notes``.

    ``tables`` holds each table's ``schema`` and ``runs``, which maps every run containing its rows
    to that run's active partitions. The latest run comes last and maps to None (all partitions).
    """

    folder: SharedPath
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def read(self, table: str) -> DataFrame:
        schema, run_dfs = self.schema(table), []
        for run, names in self.tables[table]["runs"].items():
            root = self._root(run, table)
            reader = root.spark.read.schema(schema).option("basePath", root.uri)
            paths = [root] if names is None else [root / name for name in names]
            run_dfs.append(
                reader.parquet(*[path.pattern for path in paths]).select(schema.names)
            )
        return reduce(DataFrame.union, run_dfs)

    def partitions(self, table: str) -> dict[str, SharedPath]:
        """Return the path of each top-level partition, keyed by its ``column=value`` name."""
        by_run = self._listed(table).items()
        return {
            name: self._root(run, table) / name
            for run, names in by_run
            for name in names
        }

    def partition(self, table: str, name: str) -> SharedPath:
        """Resolve one partition's path without a directory listing. It may not exist if empty."""
        runs = self._entry(table)["runs"].items()
        owning_run = next(run for run, names in runs if names is None or name in names)
        return self._root(owning_run, table) / name

    def _listed(self, table: str) -> dict[str, list[str]]:
        runs = self.tables[table]["runs"] if table in self.tables else {}
        return {
            run: names or self._root(run, table).partitions()
            for run, names in runs.items()
        }

    def _entry(self, table: str) -> dict:
        if table not in self.tables:
            raise LookupError(
                f"version {self.number} of {self.folder.uri} has no table {table}"
            )
        return self.tables[table]

    def _root(self, run: str, table: str) -> SharedPath:
        return self.folder / "data" / run / table


@dataclass(frozen=True)
class Draft(Version):
    """An uncommitted version, initialized from the latest one and visible only to its writer."""

    run: str = field(default_factory=lambda: uuid.uuid4().hex)

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        only: Collection | None = None,
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows, read back from storage.

        ``only`` limits the overwrite to the given date or numeric values of the first
        ``partition_by`` column. Other partitions carry over from the last version without a copy.
        """
        runs = {}
        if only is not None:
            df = df.where(col(partition_by[0]).isin(list(only)))
            overwritten = {f"{partition_by[0]}={value}" for value in only}
            for run, names in self._listed(table).items():
                if retained := [name for name in names if name not in overwritten]:
                    runs[run] = retained

        root = self._root(self.run, table)
        if buckets is None:
            df.write.parquet(root.uri, "error", list(partition_by))
        else:
            _write_buckets(df, root, partition_by, buckets)
        self.tables[table] = {
            "schema": df.schema.jsonValue(),
            "runs": runs | {self.run: None},
        }
        return root.read_parquet(df.schema).select(df.columns)


class VersionedTables:
    """Manages the table versions stored in a directory."""

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self._manifests = folder / "manifests"

    def numbers(self) -> list[int]:
        stems = (name.removesuffix(".json") for name in self._manifests.names())
        return sorted(int(stem) for stem in stems if stem.isdigit())

    def version(self, number: int | None = None) -> Version:
        """Load the given version, or the latest by default. Version 0 is the empty initial one."""
        number = max(self.numbers(), default=0) if number is None else number
        manifest = json.loads(self._manifest(number).read_text()) if number else {}
        return Version(self.folder, number, **manifest)

    @contextmanager
    def next_version(self) -> Iterator[Draft]:
        """Yield a draft, and publish it if the block modifies it and exits without an error."""
        latest = self.version()
        draft = Draft(
            self.folder, latest.number + 1, dict(latest.tables), dict(latest.notes)
        )
        yield draft
        if (draft.tables, draft.notes) != (latest.tables, latest.notes):
            self._publish(draft, draft.number)

    def restore(self, number: int) -> None:
        """Roll back by republishing an earlier version as the latest."""
        self._publish(self.version(number), self.version().number + 1)

    def unused_folders(self, versions_to_keep: int) -> list[str]:
        """List data directories that no retained version references, for the caller to delete.

        This includes the directories of aborted runs and of any run that is still writing.
        """
        if versions_to_keep < 1:
            raise ValueError("the latest version is always kept")
        retained = [
            self.version(number).tables for number in self.numbers()[-versions_to_keep:]
        ]
        used_runs = {
            run
            for tables in retained
            for table in tables.values()
            for run in table["runs"]
        }
        data_dir = self.folder / "data"
        return [
            (data_dir / run).uri for run in data_dir.names() if run not in used_runs
        ]

    def _manifest(self, number: int) -> SharedPath:
        return self._manifests / f"{number:08}.json"

    def _publish(self, version: Version, number: int) -> None:
        manifest_json = json.dumps({"tables": version.tables, "notes": version.notes})
        if not self._manifest(number).create_with(manifest_json):
            raise VersionConflict(
                f"version {number} of {self.folder.uri} exists already"
            )


def _write_buckets(
    df: DataFrame, folder: SharedPath, partition_by: Sequence[str], buckets: BucketSpec
) -> None:
    """Write bucketed Parquet. Each file's rows go to one task unless Spark splits them for size."""
    bucket_id = pmod(F.hash(buckets.column), lit(buckets.count))
    rebalanced = df.withColumn("_bucket", bucket_id).hint(
        "rebalance", *partition_by, "_bucket"
    )
    writer = rebalanced.drop("_bucket").write.bucketBy(buckets.count, buckets.column)
    # Spark only supports bucketing for catalog tables. Dropping an external table keeps its files.
    temp_table = f"forecourt_{uuid.uuid4().hex}"
    writer = writer.sortBy(buckets.column).partitionBy(*partition_by)
    writer.saveAsTable(temp_table, "parquet", path=folder.absolute_uri)
    df.sparkSession.sql(f"DROP TABLE {temp_table}")
