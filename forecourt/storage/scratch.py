"""Scratch folders and lineage cuts inside the shared folder named by ``spark.checkpoint.dir``.

Only folders that this module has just created under a random name are ever removed.
"""

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forecourt.session import is_local, session_settings
from forecourt.storage.paths import SharedPath

Output = str | os.PathLike | None

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_EXCLUDED_RULES_KEY = "spark.sql.adaptive.optimizer.excludedRules"
_PROPAGATE_EMPTY_RELATION_RULE = (
    "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
)
_workspace: ContextVar[SharedPath | None] = ContextVar("workspace", default=None)


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """Return the session's checkpoint folder. Only local sessions fall back to a temp folder."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return SharedPath(spark, folder or _local_folder())


def create_scratch_folder(spark: SparkSession) -> SharedPath:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = _create_folder(get_shared_folder(spark), "forecourt")
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder


def resolve_output_folder(spark: SparkSession, output: Output) -> SharedPath:
    """Return the job's ``output`` folder, or a new scratch folder for a trial run if it is None."""
    return (
        create_scratch_folder(spark)
        if output is None
        else SharedPath(spark, os.fspath(output))
    )


@contextmanager
def staging_folder(parent: SharedPath, label: str) -> Iterator[SharedPath]:
    """Yield a new ``<label>.<random>`` folder that is deleted on success and kept on failure."""
    folder = _create_folder(parent, label)
    yield folder
    folder.file_system.delete(folder.hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Limit the disk usage of a multi-step job.

    Within the block, each step's shuffle files are deleted as soon as the step finishes. Tables
    written by :func:`materialize` are deleted when the block ends. Use the yielded function to
    materialize results that must outlive the block; it accepts the same Parquet options.
    """
    outer_workspace = _workspace.get()
    with staging_folder(get_shared_folder(spark), "forecourt") as folder:
        folder.file_system.deleteOnExit(folder.hadoop_path)
        token = _workspace.set(folder)
        try:
            with session_settings(spark, _workspace_settings(spark)):
                yield lambda rows, **options: _write_and_reload(
                    rows, outer_workspace, options
                )
        finally:
            _workspace.reset(token)
    folder.file_system.cancelDeleteOnExit(folder.hadoop_path)


def materialize(rows: DataFrame, /, **parquet_options: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins the
    actual data size instead of an estimate.
    """
    return _write_and_reload(rows, _workspace.get(), parquet_options)


def materialize_observed(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return the named aggregates observed during the write."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    materialized_df = materialize(rows.observe(observation, *metrics))
    return materialized_df, observation.get


def create_step_folder(spark: SparkSession) -> SharedPath:
    """Create an empty folder with the same lifetime as a table written by :func:`materialize`."""
    parent = _workspace.get()
    return _create_folder(parent, "step") if parent else create_scratch_folder(spark)


def materialize_bucketed(
    rows: DataFrame,
    folder: SharedPath,
    column: str,
    num_buckets: int,
    /,
    **parquet_options: str,
) -> DataFrame:
    """Write ``rows`` to an empty folder, bucketed by ``column`` so joins on it skip their shuffle.

    Spark supports bucketing only for catalog tables. The catalog entry is dropped as soon as the
    table is opened, leaving its files intact. The catalog cannot read paths containing glob
    characters, so those fall back to unbucketed Parquet.
    """
    spark = rows.sparkSession
    name = f"forecourt_{uuid.uuid4().hex}"
    target = SharedPath(spark, folder.absolute_uri)
    writer = rows.write.options(**parquet_options)
    if target.pattern != target.uri:
        writer.mode("append").parquet(target.uri)
        return target.read_parquet(rows.schema)
    writer.bucketBy(num_buckets, column).saveAsTable(name, "parquet", path=target.uri)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _workspace_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that enable shuffle file cleanup and disable AQE empty relation propagation.

    Otherwise AQE would short-circuit a join as soon as one side is empty. Tasks on the other side
    would keep fetching deleted shuffle files and hold their cores until the fetch times out.
    """
    excluded = {
        *(spark.conf.get(_EXCLUDED_RULES_KEY, None) or "").split(","),
        _PROPAGATE_EMPTY_RELATION_RULE,
    }
    return {
        _SHUFFLE_CLEANUP_KEY: "true",
        _EXCLUDED_RULES_KEY: ",".join(sorted(excluded - {""})),
    }


def _write_and_reload(
    rows: DataFrame, parent: SharedPath | None, options: dict[str, str]
) -> DataFrame:
    folder = (
        _create_folder(parent, "step")
        if parent
        else create_scratch_folder(rows.sparkSession)
    )
    rows.write.options(**options).mode("append").parquet(folder.uri)
    return folder.read_parquet(rows.schema)


@cache
def _local_folder() -> str:
    """Return this process's local fallback for the shared folder, which is deleted on exit."""
    folder = tempfile.mkdtemp(prefix="forecourt-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _create_folder(parent: SharedPath, label: str) -> SharedPath:
    folder = parent / f"{label}.{uuid.uuid4().hex}"
    folder.file_system.mkdirs(folder.hadoop_path)
    return folder
