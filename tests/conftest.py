"""Fixtures shared by all tests."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from cartilha.session import SQL_SETTINGS, build_session, forced_settings
from cartilha.sources.stores import CatalogStore, FolderStore
from tests.building import write_edge_case_sources, write_sources

# Reduce the overhead that dominates small jobs: memory allocation, compilation and checksum files.
TEST_SPARK_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xmn1g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m "
        "-XX:TieredStopAtLevel=1 -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "10000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings | SQL_SETTINGS | TEST_SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            forced_settings(spark, {key: value})
        )


@pytest.fixture(scope="session")
def generated():
    """Path to the generated dataset, which has about 34,000 student rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Path to a small edge-case dataset: nulls, duplicates, ties, invalid codes and dirty text."""
    return write_edge_case_sources(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to a dataset in which every source table is empty."""
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated", "awkward"])
def source(request):
    """Parametrize a test over the generated and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    """An empty folder-backed table store."""
    return FolderStore(spark, str(tmp_path / "lake"))


@pytest.fixture
def catalog(spark, tmp_path_factory):
    """A table store backed by an empty namespace in the session catalog."""
    namespace = tmp_path_factory.mktemp("namespace").name
    spark.sql(f"CREATE DATABASE {namespace}")
    return CatalogStore(spark, namespace)


@pytest.fixture(params=["lake", "catalog"])
def store(request):
    """Parametrize a test over empty folder and catalog stores."""
    return request.getfixturevalue(request.param)
