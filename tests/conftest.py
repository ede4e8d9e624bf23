"""Shared fixtures for the Spark session and the sample table directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from equipanel.session import get_session
from tests.awkward_tables import write_edge_case_tables
from tests.plain_landing import ReferenceLanding

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Disable implicit cross joins so that a join with missing keys fails its test.
    session = get_session(cores=4, conf={"spark.sql.crossJoin.enabled": "false"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory of synthetic tables for about 400 countries."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def plain_landing(sample_tables) -> ReferenceLanding:
    return ReferenceLanding(sample_tables)


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def dense_awkward_tables(tmp_path_factory) -> str:
    """Write edge-case tables with enough rows that many countries have data in every bucket."""
    return write_edge_case_tables(
        tmp_path_factory.mktemp("dense"), seed=1, n_rows=12_000
    )


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable automatic broadcast joins to exercise the code paths for large lookup tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
