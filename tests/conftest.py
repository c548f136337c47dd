"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import closing

import pytest

from monthwise.session import get_session
from monthwise.storage.folder import Folder
from tests.awkward_tables import make_edge_case_tables
from tests.support import ConcurrentJobRunner, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Use a zone with daylight saving time to expose date logic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = get_session(min(os.cpu_count(), 8), settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, which contains twenty markets with realistic histories."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sf0.01 tables",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write edge-case tables for a few markets with short histories and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    with closing(ConcurrentJobRunner(spark, tmp_path_factory.mktemp)) as runner:
        yield runner


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))
