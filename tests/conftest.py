"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid

import pytest

from farelake.session import build_session
from farelake.sources.databases import CatalogDatabase
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, to expose any conversion of wall-clock time."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("farelake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


def get_sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Write edge-case tables containing nulls, duplicates, ties and boundary values."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"),
        samples.make_edge_case_trips(),
        samples.make_edge_case_deliveries(),
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Write tables with zones and requests but no trips."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"), [], [])


@pytest.fixture(scope="session")
def zones(spark):
    return samples.create_zones_df(spark)


@pytest.fixture
def new_database(spark, tmp_path):
    """Return a factory that creates empty catalog databases in the test's temp directory."""

    def create_database():
        name = f"db_{uuid.uuid4().hex}"
        return CatalogDatabase(spark, name, str(tmp_path / name))

    return create_database
