"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cobasket import session_builder
from cobasket.execution import settings
from tests.helpers import SMALL_PAIRS

# Thresholds low enough for a few dozen rows to exercise the code paths for large, skewed data.
LONG_BASKET_CONF = {
    settings.LONG_BASKET_ROWS.key: 6,
    settings.LONG_BASKET_PAIRS.key: 0,
    settings.PREFIX_CODES.key: 30,
}
NO_BROADCAST_CONF = {
    settings.BROADCAST_BYTES.key: 0,
    settings.HOT_KEY_ROWS.key: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session that allows two attempts per task, to mimic cluster retries."""
    session = (
        session_builder()
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.leafNodeDefaultParallelism", "3")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def small_export(tmp_path: Path) -> str:
    """Write a CSV file of six small baskets and return its path."""
    path = tmp_path / "small.csv"
    path.write_text(
        "key,item\n" + "".join(f"{key},{item}\n" for key, item in SMALL_PAIRS)
    )
    return str(path)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def long_baskets(configure: Callable[[dict], None]) -> None:
    """Treat every key with more than six rows as a long basket, and some prefixes as large."""
    configure(LONG_BASKET_CONF)


@pytest.fixture(
    params=[{}, LONG_BASKET_CONF, LONG_BASKET_CONF | NO_BROADCAST_CONF],
    ids=["plain", "long", "salted"],
)
def every_path(
    request: pytest.FixtureRequest, configure: Callable[[dict], None]
) -> None:
    """Run a test with the defaults, with long baskets, and with long baskets plus salted joins."""
    configure(request.param)
