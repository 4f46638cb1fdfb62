"""Split CSV files of any size into records, whether uncompressed, gzipped or zipped.

A quote opens a quoted field only at the start of the field; elsewhere it is literal. A line whose
quote is never closed, or is closed mid-field, is flagged as *broken*. It is emitted as its own
record and parsing resumes on the next line, so a malformed line does not affect any other.

All files use the same streaming parser. A large uncompressed file is split into byte ranges, and a
first pass aligns each range to a record boundary. Only those offsets are materialised.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import re
import sys
import zipfile
from collections import deque
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, isnull, lag, lit, sequence, when

from starwharf.operators.sizing import coalesce_scan
from starwharf.storage import materialise, staging

# Pickle this module by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENCODING = "latin-1"

# A quote still open after this many bytes is treated as unclosed. A longer line is flagged as
# broken and emitted in chunks of this size. No text is dropped in either case.
MAX_RECORD_BYTES = 16 * 2**20

_BATCH_BYTES = 2**20
_BATCH_FIELDS = "header string, records array<string>, is_broken array<boolean>"

_QUOTED_PREFIX_PATTERN = rb'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rb'(?:%s"|(?!")[^,]*+)' % _QUOTED_PREFIX_PATTERN
_COMPLETE_RECORD_RE = re.compile(rb"(?:%s,)*+%s" % (_FIELD_PATTERN, _FIELD_PATTERN))
_UNCLOSED_QUOTE_RE = re.compile(
    rb"(?:%s,)*+%s" % (_FIELD_PATTERN, _QUOTED_PREFIX_PATTERN)
)


class _Record(NamedTuple):
    text: bytes
    is_broken: bool
    end: int


def read_record_batches(
    files_df: DataFrame, total_bytes: int, range_bytes: int
) -> DataFrame:
    """Read non-empty records from files listed by ``path`` and ``length``, about 1 MiB per row.

    Each row has the file's ``path`` and ``header``, the ``records`` and their ``is_broken`` flags.
    ``total_bytes`` and ``range_bytes`` only affect how the work is partitioned.
    """
    if total_bytes <= range_bytes:
        ranges_df = coalesce_scan(
            files_df.selectExpr("path", "0 AS start", "bigint(NULL) AS stop"),
            total_bytes,
        )
    else:
        ranges_df = _align_byte_ranges(
            files_df, math.ceil(total_bytes / range_bytes), range_bytes
        )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for file in _iter_csv_files(row["path"]):
                yield from _iter_batches(
                    file, {"path": [row["path"]]}, row["start"], row["stop"]
                )

    return ranges_df.mapInArrow(read_ranges, f"path string, {_BATCH_FIELDS}")


def read_batches_with_digest(files_df: DataFrame) -> DataFrame:
    """Like :func:`read_record_batches`, but read each file in one task and add its SHA-256 ``digest``.

    The last column of ``files_df`` is either a ``path`` or the file's ``content``. The other
    columns are passed through, and every file produces at least one row.
    """
    *metadata_cols, source_col = files_df.columns

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            source = row[source_col][0].as_py()
            with (
                _open(source) if source_col == "path" else io.BytesIO(source)
            ) as raw_file:
                digest = hashlib.file_digest(raw_file, "sha256").hexdigest()
            metadata = {
                **{name: row[name] for name in metadata_cols},
                "digest": [digest],
            }
            for file in (
                _iter_csv_files(source)
                if source_col == "path"
                else [io.BytesIO(source)]
            ):
                yield from _iter_batches(file, metadata)

    metadata_ddl = files_df.drop(source_col).schema.toDDL()
    return files_df.mapInArrow(
        read_files, f"{metadata_ddl}, digest string, {_BATCH_FIELDS}"
    )


def _align_byte_ranges(
    files_df: DataFrame, num_partitions: int, range_bytes: int
) -> DataFrame:
    """Split files into byte ranges, each covering the records that begin in ``[start, stop)``.

    Each range is parsed speculatively, assuming its first full line starts a record. If the
    previous range ended elsewhere, it is rescanned from that offset until all are contiguous.
    """

    def resolve_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                path, range_offset, start, stop, end = row.values()
                if end is None:
                    row["start"], row["end"] = _find_record_boundaries(
                        path, range_offset, start, stop
                    )
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    range_offset = col("first")
    length = col("length")
    should_split = (length > range_bytes) & ~col("path").rlike(r"(?i)\.(gz|zip)\z")
    range_offsets = sequence(
        lit(0), when(should_split, length - 1).otherwise(0), lit(range_bytes)
    )
    ranges_df = files_df.withColumn("first", explode(range_offsets)).select(
        "path",
        "first",
        when(range_offset == 0, range_offset).alias("start"),
        when(should_split, range_offset + range_bytes).alias("stop"),
        when(~should_split, length).alias("end"),
    )
    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism, num_partitions
    )
    previous_end = lag("end", default=0).over(
        Window.partitionBy("path").orderBy("first")
    )
    with staging("export-ranges") as stage:
        while not ranges_df.where(isnull("end")).isEmpty():
            scanned_df = stage(
                ranges_df.repartition(num_partitions).mapInArrow(
                    resolve_boundaries, ranges_df.schema
                )
            )
            ranges_df = scanned_df.withColumns(
                {
                    "start": previous_end,
                    "end": when(col("start") == previous_end, col("end")),
                }
            )
        return materialise(ranges_df, "export-ranges").repartition(num_partitions)


def _find_record_boundaries(
    path: str, range_offset: int, start: int | None, stop: int
) -> tuple[int, int]:
    """Return a range's record-aligned start and end; ``start`` defaults to its first full line."""
    with _open(path) as file:
        if start is None:
            file.seek(range_offset - 1)
            start = range_offset - 1 + len(file.readline(MAX_RECORD_BYTES))
        file.seek(start)
        return start, max(
            (record.end for record in _iter_records(file, start, stop)), default=start
        )


def _iter_batches(
    file: BinaryIO, metadata: dict, start: int = 0, stop: int | None = None
) -> Iterator[pa.RecordBatch]:
    header = next(
        (record for record in _iter_records(file, 0, None) if record.text), None
    )
    start = max(start, header.end) if header else 0
    file.seek(start)

    def to_arrow_batch(records: list[_Record]) -> pa.RecordBatch:
        texts = [record.text.decode(ENCODING) for record in records]
        columns = {
            "header": pa.array([header and header.text.decode(ENCODING)], pa.string()),
            "records": pa.array([texts], pa.list_(pa.string())),
            "is_broken": pa.array(
                [[record.is_broken for record in records]], pa.list_(pa.bool_())
            ),
        }
        return pa.record_batch(metadata | columns)

    buffer = []
    for record in _iter_records(file, start, stop):
        if record.text:
            buffer.append(record)
        if record.end - start >= _BATCH_BYTES:
            yield to_arrow_batch(buffer)
            buffer, start = [], record.end
    yield to_arrow_batch(buffer)


def _iter_records(file: BinaryIO, offset: int, stop: int | None) -> Iterator[_Record]:
    """Yield records that start in ``[offset, stop)``. ``file`` must be positioned at ``offset``."""
    read_ahead: deque[bytes] = deque()

    def read_line() -> bytes:
        return read_ahead.popleft() if read_ahead else file.readline(MAX_RECORD_BYTES)

    is_partial = False
    while (stop is None or offset < stop or is_partial) and (line := read_line()):
        was_partial = is_partial
        is_partial = len(line) == MAX_RECORD_BYTES and not line.endswith(b"\n")
        lines = [line]
        record_bytes = len(line)
        last_line = line
        is_broken = was_partial or is_partial
        while (
            not is_broken
            and b'"' in last_line
            and not _COMPLETE_RECORD_RE.fullmatch(_strip_line_ending(last_line))
        ):
            next_line = read_line() if _UNCLOSED_QUOTE_RE.fullmatch(last_line) else b""
            lines += [next_line] if next_line else []
            record_bytes = record_bytes + len(next_line)
            last_line = b'"' + next_line
            is_broken = not next_line or record_bytes >= MAX_RECORD_BYTES
        if is_broken:
            read_ahead.extendleft(reversed(lines[1:]))
        text = line if is_broken else b"".join(lines)
        offset += len(text)
        yield _Record(
            text if is_partial else _strip_line_ending(text), is_broken, offset
        )


def _strip_line_ending(text: bytes) -> bytes:
    return text.removesuffix(b"\n").removesuffix(b"\r")


def _open(uri: str) -> BinaryIO:
    file_system, path = FileSystem.from_uri(
        quote(uri, "%/:@").replace("s3a://", "s3://", 1)
    )
    return io.BufferedReader(file_system.open_input_file(path), _BATCH_BYTES)


def _iter_csv_files(uri: str) -> Iterator[BinaryIO]:
    """Yield a stream for each CSV in a file or archive, inferring compression from the extension."""
    with _open(uri) as file:
        if uri.lower().endswith(".zip"):
            archive = zipfile.ZipFile(file)
            yield from (
                archive.open(entry)
                for entry in archive.infolist()
                if not entry.is_dir()
            )
        else:
            yield gzip.open(file) if uri.lower().endswith(".gz") else file
