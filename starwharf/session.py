"""Start a Spark session and run independent Spark actions concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance and memory usage, not results.
DEFAULT_SPARK_CONF = {
    # Recording a Python call site per expression slows the planning of 53-column projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's default configuration, overridden by ``settings``."""
    builder = SparkSession.builder.appName("starwharf")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order.

    The tail of one Spark job then overlaps with the next instead of leaving cores idle. Each
    action inherits the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
