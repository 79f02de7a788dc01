"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from firstcart.session import SPARK_CONFIG
from tests.builders import write_tables
from tests.tangle import generate_random_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = SPARK_CONFIG | {
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def small_sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def tangled(tmp_path_factory) -> Path:
    """Random data with few keys and boundary timestamps, giving many ties, duplicates and nulls."""
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_random_tables(seed=1)
    )


@pytest.fixture(scope="session")
def null_buyer(tmp_path_factory) -> Path:
    """Like ``tangled``, but includes an online purchase by a card with no account."""
    tables = generate_random_tables(seed=2, null_buyer=True)
    return write_tables(tmp_path_factory.mktemp("null-buyer"), **tables)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    """A dataset with valid offers and all other tables empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_settings = {}

    def set_config(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_config
    for key, value in original_settings.items():
        spark.conf.set(key, value)
