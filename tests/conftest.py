"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortrank.session import build_session
from cohortrank.storage.warehouse import Warehouse
from tests import hand_records
from tests.builders import LARGE_DATA_SETTINGS, session_settings, write_data_folder
from tests.odd_records import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Skip the optimising JIT compiler: it costs more than it saves on thousands of tiny plans.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def hand_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("hand"), hand_records.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "tables"))


@pytest.fixture
def as_large_data(spark) -> Iterator[None]:
    """Force every operator to use its large-data code path."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["short route", "distributed route"])
def either_route(request) -> None:
    if request.param == "distributed route":
        request.getfixturevalue("as_large_data")
