"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from handmill.catalog import JOBS
from handmill.operators.slicing import MIN_SLICE_ROWS_SETTING
from handmill.session import start_session, temporary_settings
from handmill.storage.warehouse import Warehouse
from tests.builders import make_arrow_table
from tests.comparing import collect_sorted_rows
from tests.rough_data import write_empty_tables, write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Start a non-UTC session, since results must not depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        "spark.driver.memory": "6g",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def sliced(spark) -> Iterator[None]:
    """Lower the minimum slice size so small test groups are split like billion-row groups."""
    settings = {MIN_SLICE_ROWS_SETTING: "1", "spark.sql.shuffle.partitions": "16"}
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run_job(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Run a job on input tables given as lists of rows and return its sorted output."""

    def run(job_name: str, **tables: list[dict]) -> list[tuple]:
        for table_name, rows in tables.items():
            pq.write_table(
                make_arrow_table(table_name, rows), tmp_path / f"{table_name}.parquet"
            )
        return collect_sorted_rows(JOBS[job_name](spark, str(tmp_path)))

    return run


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory) -> str:
    """Copy the smallest dataset, adding hot keys, duplicates, ties, nulls and invalid values."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(tiny_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(tiny_dir, output_dir)
    return str(output_dir)
