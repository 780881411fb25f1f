"""Helpers for building DataFrames, comparing results, inspecting plans and injecting failures."""

import re
from collections.abc import Iterable
from contextlib import AbstractContextManager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.sources.schemas import SCHEMAS

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure(
    target: type, method_name: str, after_it: bool
) -> AbstractContextManager:
    """Patch a method to raise :class:`Stopped`, calling the original first if ``after_it`` is true."""
    original = getattr(target, method_name)

    def raise_stopped(*args):
        if after_it:
            original(*args)
        raise Stopped

    return patch.object(target, method_name, raise_stopped)


def parse_decimals(text: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, text.split()))


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df: DataFrame) -> list[float]:
    """Execute the query and return each shuffle's row count, to three significant digits."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return [
        float(n) for n in re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)\)", plan)
    ]


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def assert_scalable(*plans: str) -> None:
    """Assert that no plan uses a Cartesian product, nested loop join or row-at-a-time Python UDF."""
    for plan in plans:
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def list_parquet_files(folder: Path) -> set[Path]:
    """Recursively list the Parquet files in a folder. Every write generates new file names."""
    files = set(folder.rglob("*.parquet"))
    assert files
    return files


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def run_sql(folder: Path, statement: str) -> pa.Table:
    """Run a DuckDB statement over the tables in a folder."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples, sorted by all columns except floating-point and nested ones."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [
        name
        for name in non_float_columns
        if not pa.types.is_nested(table.schema.field(name).type)
    ]
    if sort_keys:
        table = table.sort_by([(name, "ascending") for name in sort_keys])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(result: DataFrame, folder: Path, statement: str) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    actual = result.toArrow()
    expected = run_sql(folder, statement)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
    return actual.num_rows
