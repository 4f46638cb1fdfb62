"""Read Latin-1 CSV exports as raw strings, mapping columns by header name or by position.

Every reader returns one row per record: ``file_name``, the declared raw columns, and ``problem``,
which is null for a valid record. A malformed record also keeps its raw text in ``record``.

Files are split into records by :mod:`records` rather than ``spark.read.csv``. In multiline mode,
that source reads each file in a single task regardless of size, an unclosed quote consumes the
rest of the file, and mixed LF and CRLF line endings are not preserved.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    from_csv,
    get,
    inline,
    isnotnull,
    lit,
    octet_length,
    replace,
    size,
    substring_index,
    transform,
    url_decode,
    when,
)

from starwharf.functions import csv_text
from starwharf.operators.sizing import estimated_bytes
from starwharf.schemas import RAW_COLUMNS, RAW_SCHEMA
from starwharf.sources.inbox import create_file_stream_reader
from starwharf.sources.records import read_record_batches

# Larger uncompressed files are split across tasks in ranges of this size. Does not affect results.
LARGE_FILE_BYTES = 32 * 2**20

WRONG_FIELD_COUNT = "wrong_field_count"
HEADER_COLLISION = "header_collision"
BROKEN_RECORD = "broken_record"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_PARSER_FIELDS = 20_000
_PARSER_OPTIONS = {
    "escape": '"',
    # This sentinel cannot occur in Latin-1 text, so a quoted empty field stays the empty string.
    "nullValue": "\N{SYMBOL FOR NULL}",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
    "maxColumns": str(_PARSER_FIELDS),
}


def read_by_header(
    spark: SparkSession, folder: str, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Read the declared columns by name, using each file's own header.

    Missing columns and empty fields are null, and unknown columns are dropped. The extra column
    ``clean_header`` lists the column names of the record's source file.
    """
    fields, layout = col("fields"), col("layout")
    error_code = when(layout.has_collision, HEADER_COLLISION).when(
        size(fields) != layout.width, WRONG_FIELD_COUNT
    )
    values = transform(
        layout.positions, lambda pos: csv_text.unquote_field(get(fields, pos))
    )
    columns = [f"values[{index}] AS {name}" for index, name in enumerate(RAW_COLUMNS)]
    return (
        _read_folder_records(spark, folder, large_file_bytes)
        .withColumn("fields", csv_text.fields(col("record")))
        .select(
            _file_name(),
            values.alias("values"),
            *_error_columns(error_code),
            "layout.clean_header",
        )
        .selectExpr("file_name", *columns, "problem", "record", "clean_header")
    )


def read_by_position(
    spark: SparkSession, folder: str, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse each record with the declared all-string schema, ignoring each file's header.

    An unquoted empty field is null and a quoted one is the empty string.
    """
    return _parse_by_position(_read_folder_records(spark, folder, large_file_bytes))


def read_files_by_position(
    files_df: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Like :func:`read_by_position`, for files listed by ``path`` and ``length``."""
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    return _parse_by_position(_read_records(files_df, total_bytes, large_file_bytes))


def stream_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` and ``length`` of each file that arrives in ``folder``."""
    return _select_file_metadata(
        create_file_stream_reader(spark, _FILE_SCHEMA).format("binaryFile").load(folder)
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the exports in a folder as ``(file_name, received_at, path)``."""
    path_col = "_metadata.file_path"
    return _load_export_files(spark, folder).select(
        _file_name(path_col),
        col("modificationTime").alias("received_at"),
        col(path_col).alias("path"),
    )


def _load_export_files(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.format("binaryFile").load(folder)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(
                f"No CSV exports at {folder}: the path is missing."
            ) from None
        raise


def _select_file_metadata(files_df: DataFrame) -> DataFrame:
    return files_df.select(col("_metadata.file_path").alias("path"), "length")


def _read_folder_records(
    spark: SparkSession, folder: str, large_file_bytes: int
) -> DataFrame:
    files_df = _load_export_files(spark, folder)
    return _read_records(
        _select_file_metadata(files_df), estimated_bytes(files_df), large_file_bytes
    )


def _read_records(
    files_df: DataFrame, total_bytes: int, large_file_bytes: int
) -> DataFrame:
    """Read the listed files into ``(path, layout, record, is_broken)`` rows."""
    return (
        read_record_batches(files_df, total_bytes, large_file_bytes)
        .withColumn("names", csv_text.parse_header(col("header")))
        .withColumn("layout", csv_text.layout(col("names")))
        .select("path", "layout", inline(arrays_zip("records", "is_broken")))
        .toDF("path", "layout", "record", "is_broken")
    )


def _parse_by_position(records_df: DataFrame) -> DataFrame:
    # The parser fails beyond maxColumns, so replace such records with a short malformed placeholder.
    record = col("record")
    is_short = octet_length(record) < _PARSER_FIELDS
    is_parseable = ~col("is_broken") & (
        is_short | (size(csv_text.fields(record)) < _PARSER_FIELDS)
    )
    parsed_row = from_csv(
        when(is_parseable, record).otherwise(","),
        f"{RAW_SCHEMA}, malformed string",
        _PARSER_OPTIONS,
    )
    error_code = when(isnotnull("malformed"), WRONG_FIELD_COUNT)
    parsed_df = records_df.select(
        "path", "record", "is_broken", inline(array(parsed_row))
    )
    return parsed_df.select(_file_name(), *RAW_COLUMNS, *_error_columns(error_code))


def _error_columns(error_code: Column) -> list[Column]:
    error_code = when(col("is_broken"), BROKEN_RECORD).otherwise(error_code)
    return [
        error_code.alias("problem"),
        when(error_code.isNotNull(), col("record")).alias("record"),
    ]


def _file_name(uri_col: str = "path") -> Column:
    encoded_name = substring_index(uri_col, "/", -1)
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name")
