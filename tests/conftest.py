from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from holdfast.runtime import SizeThreshold
from holdfast.tracking.registry import ModelRegistry


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.default.parallelism", "4")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the time zone, so test in one with daylight saving time.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def registry(spark: SparkSession, tiny: str) -> ModelRegistry:
    return ModelRegistry(spark, tiny)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def lower(spark: SparkSession) -> Iterator[Callable[[SizeThreshold, int], None]]:
    """Lower a size threshold for one test so that small inputs take the large-data code path."""
    overrides = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

    def set_threshold(threshold: SizeThreshold, value: int) -> None:
        overrides[threshold.setting] = str(value)
        for conf_key, conf_value in overrides.items():
            spark.conf.set(conf_key, conf_value)

    yield set_threshold
    for conf_key in overrides:
        spark.conf.unset(conf_key)


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
