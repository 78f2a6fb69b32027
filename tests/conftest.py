"""Shared fixtures for the Spark session and input datasets."""

import pytest
from pyspark.sql import SparkSession

from sellerhouse.session import SPARK_CONF
from tests.odd_shop import generate_edge_case_tables
from tests.small_shop import SMALL_TABLES
from tests.support import LARGE_DATA_CONF, sample_folder, settings, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with midnight DST gaps to expose time zone dependence."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.checkpoint.dir", str(base_dir / "work"))
        .config("spark.driver.memory", "4g")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force shuffle joins and many partitions to simulate running on a cluster."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample():
    """Return the path to a sample dataset of a few thousand realistic orders."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small(tmp_path_factory):
    """Write a dataset of seven orders whose results can be verified by hand."""
    return write_inputs(tmp_path_factory.mktemp("small"), SMALL_TABLES)


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Write edge-case tables with nulls, duplicates, ties, hot keys and extreme values."""
    return write_inputs(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"), {})
