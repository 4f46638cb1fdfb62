"""Shared storage utilities: staging directories, checkpointing and JSON metadata files.

All I/O goes through the session's Hadoop file system, so a path may be local, on HDFS or in
an object store.
"""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starwharf.errors import SharedFolderError
from starwharf.session import is_single_machine

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

# Materializes a DataFrame and returns one backed by the stored result.
Stage = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss.

    Only a local session may leave it unset, in which case a temporary directory is created and
    deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not is_single_machine(spark):
            raise SharedFolderError(
                f"Set {SHARED_DIR_CONF_KEY} to a folder all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="starwharf-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if checkpoint_dir is None or not checkpoint_dir.startswith(
        qualify_path(spark, shared_dir)
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{shared_folder(spark)}/starwharf/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from :func:`make_unique_path` and delete it on exit."""
    path = make_unique_path(spark, purpose)
    try:
        yield path
    finally:
        file_system, hadoop_path = _locate(spark, path)
        file_system.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that executor loss cannot change the result."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`checkpoint`, but use Parquet for column pruning and accurate size statistics."""
    return _materialize_to_parquet(rows, make_unique_path(rows.sparkSession, purpose))


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but delete the staged files on exit."""
    with scratch_folder(rows.sparkSession, purpose) as path:
        yield _materialize_to_parquet(rows, path)


@contextmanager
def staging(purpose: str) -> Iterator[Stage]:
    """Yield a function that stages any number of DataFrames, and delete their files on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows, purpose))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist ``rows`` and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a local or mounted disk."""
    file_system, _ = _locate(spark, path)
    return file_system.getUri().getScheme() == "file"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def ensure_directory(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def write_json(spark: SparkSession, path: str, data: dict[str, Any]) -> None:
    """Write a small JSON file. Dates and decimals are serialized as strings."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(data, default=str, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON file. Return ``None`` if it is missing or invalid, e.g. truncated by a crash."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
