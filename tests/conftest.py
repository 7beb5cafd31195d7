"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from reviewlake import settings
from reviewlake.session import SESSION_SETTINGS, session_defaults
from tests import odd_shop
from tests.builders import write_data_folder

# The tests run thousands of tiny jobs, so the JVM's optimising compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    options = {
        **SESSION_SETTINGS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    with SparkSession.builder.master("local[8,2]").config(
        map=options
    ).getOrCreate() as session:
        session.sparkContext.setLogLevel("FATAL")
        yield session


@pytest.fixture
def set_limit(spark) -> Iterator[Callable[[settings.ConfigLimit, int], None]]:
    """Override a size limit for one test so that small inputs exercise the large-data code path."""
    overridden_keys = []

    def override_limit(limit: settings.ConfigLimit, value: int) -> None:
        overridden_keys.append(limit.key)
        spark.conf.set(limit.key, value)

    yield override_limit
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(set_limit) -> None:
    """Force the large-data code path wherever the library picks a strategy by size."""
    for limit in (
        settings.BROADCAST_BYTES,
        settings.LEXICON_BYTES,
        settings.SMALL_FILE_BYTES,
    ):
        set_limit(limit, 0)
    set_limit(settings.HOT_KEY_ROWS, 20)
    set_limit(settings.BLOCK_ROWS, 8)


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that small test inputs still run as multiple tasks."""
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(samples) -> str:
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(samples) -> str:
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("odd"), **odd_shop.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory in which only the lexicon and sentiment model are populated."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), **odd_shop.FIXED_TABLES)
