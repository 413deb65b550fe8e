"""Shared Spark session and dataset fixtures."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from offblock.operators import sequences
from offblock.session import changed_settings, start_session
from offblock.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.support import write_dataset

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # DST starts in this zone on 2026-03-08, which exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.driver.memory": "6g",
    # Thousands of tiny jobs fill the JVM code cache and need neither large pages nor UI history.
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = start_session("local[*,2]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dataset(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dataset(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dataset(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            changed_settings(spark, {key: value})
        )


@pytest.fixture
def cut_small_groups(monkeypatch):
    """Lower the split threshold so that test-sized groups count as too large for one task."""
    monkeypatch.setattr(sequences, "MIN_ROWS_TO_CUT", 1)
