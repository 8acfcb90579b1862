"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from driftmap.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_data_folder

_TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    # Tests run thousands of tiny jobs, which need neither large memory pages nor a long execution history.
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with daylight saving time to expose timestamp conversions through the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", _TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_root() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tables_root) -> str:
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a data folder containing a small edge-case dataset."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def fleet_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Return a data folder combining the sample and edge-case datasets, whose database IDs do not overlap."""
    tables = generate_edge_case_tables(seed=2)
    for name, rows in tables.items():
        rows += pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
    return write_data_folder(tmp_path_factory.mktemp("fleet"), **tables)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
