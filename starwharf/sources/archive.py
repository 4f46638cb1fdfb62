"""Restore archived exports, stored as ``(file_name, content)`` rows, to files in a directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    regexp_extract,
    url_decode,
    url_encode,
)

from starwharf import storage
from starwharf.operators.sizing import spread
from starwharf.sources.tables import read_table


def restore_exports(archive: DataFrame, output_dir: str) -> None:
    """Write each archived file to ``output_dir`` from the executors, byte for byte.

    Writes are idempotent: a retried task writes the same bytes to the same paths.
    """
    uri = storage.ensure_directory(archive.sparkSession, output_dir).replace(
        "s3a://", "s3://", 1
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                with file_system.open_output_stream(
                    f"{base}/{name}", compression=None
                ) as file:
                    file.write(content.as_buffer())
            yield batch.select(["name"])

    files = spread(archive).select(
        _sanitise_file_name(col("file_name")).alias("name"), "content"
    )
    files.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


@contextmanager
def restored_exports(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Restore ``order_exports`` from ``data_dir`` to a temporary directory and yield its path."""
    with storage.scratch_folder(spark, "exports") as temp_dir:
        restore_exports(read_table(spark, data_dir, "order_exports"), temp_dir)
        yield temp_dir


def archived_name(restored_name: Column) -> Column:
    """Decode a restored file's name back to its original name in the archive."""
    return url_decode(regexp_extract(restored_name, r"\Aexport-(.*)\.csv\z", 1))


def _sanitise_file_name(name: Column) -> Column:
    """Encode a name to prevent path traversal and stop Spark treating it as hidden or compressed."""
    return format_string("export-%s.csv", url_encode(name))
