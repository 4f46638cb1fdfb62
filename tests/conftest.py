"""Shared pytest fixtures for the Spark session and test directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from starwharf.session import start_session
from starwharf.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Hundreds of tiny queries run faster without the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark session config for one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(settings) -> None:
    """Disable automatic broadcast joins."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def lose_work(spark: SparkSession) -> Callable:
    """Return a context manager that repeatedly drops shuffle outputs to simulate executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    @contextmanager
    def simulate_executor_loss(every: float) -> Iterator[None]:
        stop_event = Event()

        def drop_shuffle_outputs() -> None:
            while not stop_event.wait(every):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

        thread = Thread(target=drop_shuffle_outputs)
        thread.start()
        try:
            yield
        finally:
            stop_event.set()
            thread.join()

    return simulate_executor_loss
