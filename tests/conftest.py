"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from lotwatch import build_session
from tests.odd_marketplace import generate_edge_case_tables
from tests.support import write_source


@pytest.fixture(scope="session")
def spark():
    # Use a DST time zone other than the marketplace's to expose any reliance on the session zone.
    config = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    with build_session("local[*]", config) as session:
        yield session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the sample data path, at the smallest scale factor sufficient to train the models."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(data_dir) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Write a small marketplace dataset full of nulls, duplicates, ties and boundary values."""
    return write_source(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a source in which every table is empty."""
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def any_source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def source_of(tmp_path_factory):
    """Return a factory that writes a source from per-table rows. Omitted tables are empty."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
