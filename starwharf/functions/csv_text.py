"""Parse fields and headers from CSV records stored in a string column.

Spark's CSV source applies one schema to all files it reads. These expressions are for jobs that
need to map fields to columns using each file's own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from starwharf.functions.literals import string_array
from starwharf.schemas import RAW_COLUMNS

# All quantifiers are possessive to avoid backtracking and deep recursion.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes. See :func:`unquote_field`."""
    regex_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))


def unquote_field(field: Column) -> Column:
    """Unquote a field, returning null if empty. Only quoted fields have their quotes unescaped."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )


def snake_case(name: Column) -> Column:
    """``Days for shipping (real)`` as ``days_for_shipping_real``."""
    return lower(array_join(regexp_extract_all(name, lit("[A-Za-z0-9]+"), 0), "_"))


def parse_header(header: Column) -> Column:
    """Parse a header into snake-case column names, or an empty array if the header is null."""
    return coalesce(transform(fields(header), snake_case), array())


def layout(header_names: Column) -> Column:
    """Return a struct describing how a file's header maps to the expected raw columns.

    ``positions`` holds the zero-based field index of each expected column, or -1 if it is missing.
    """
    expected_names = string_array(RAW_COLUMNS)
    positions = transform(
        expected_names,
        lambda name: (array_position(header_names, name) - 1).cast("int"),
    )
    return struct(
        array_join(header_names, ",").alias("clean_header"),
        size(header_names).alias("width"),
        positions.alias("positions"),
        size(array_except(expected_names, header_names)).alias("absent_columns"),
        size(array_except(header_names, expected_names)).alias("unknown_columns"),
        (size(array_distinct(header_names)) < size(header_names)).alias(
            "has_collision"
        ),
    )
