"""Shared fixtures. The Spark session uses a time zone far from UTC to expose time zone dependencies."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from ferrywatch.session import session_builder
from tests.odd_fleet import generate_edge_case_fleet
from tests.support import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """A directory of small tables with many edge-case rows."""
    return write_extracts(tmp_path_factory.mktemp("odd"), **generate_edge_case_fleet())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A directory of empty tables."""
    return write_extracts(tmp_path_factory.mktemp("empty"))
