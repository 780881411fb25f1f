import os
from collections.abc import Iterator
from pathlib import Path
from unittest.mock import patch

import hypothesis
import pytest
from pyspark.sql import DataFrameWriter

from forecourt.session import build_session, session_settings
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import SalesTables, open_tables
from tests.chains import ChainBuilder, write_table
from tests.messy import MessyChainBuilder
from tests.support import get_physical_plan, to_sorted_rows

# Each example runs Spark jobs, so limit the number of examples and disable the deadline.
hypothesis.settings.register_profile(
    "spark", max_examples=6, deadline=None, database=None, derandomize=True
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # This zone has a DST transition within the sample data, exposing any time zone dependence.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("forecourt-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample chains sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, samples) -> SalesTables:
    """Open a ten-station sample, shared across tests so its category tree is traversed once."""
    return open_tables(spark, samples / "sf0.01")


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> SalesTables:
    return open_tables(
        spark, MessyChainBuilder().write(tmp_path_factory.mktemp("messy"))
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> SalesTables:
    folder = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_table(folder, table, [])
    return open_tables(spark, folder)


@pytest.fixture
def chain() -> ChainBuilder:
    return ChainBuilder()


@pytest.fixture
def run(spark, chain, tmp_path):
    """Return a function that runs a job on the chain's current data.

    The function returns the sorted result rows, optionally limited to the given columns.
    """
    return lambda job, *columns: to_sorted_rows(
        job(spark, chain.write(tmp_path)), *columns
    )


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span partitions as they do on large data."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def written_plans(spark) -> Iterator[list[str]]:
    """Capture the physical plans of all Parquet writes, which a job's result does not expose."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args)

    untruncated_filters = session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    )
    with untruncated_filters, patch.object(DataFrameWriter, "parquet", capture_plan):
        yield plans
