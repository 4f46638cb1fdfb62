"""Parse all clean columns from a raw row at once.

Each parser is applied to an array of the columns of its kind. Repeating the expression for every
column would make codegen produce a method too large for the JVM to compile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr

from starwharf.functions.raw_text import is_present, parse_all_as
from starwharf.schemas import (
    CLEAN_COLUMNS,
    TYPED_COLUMNS,
    CleanColumn,
    group_sources_by_kind,
)

_SOURCES = group_sources_by_kind(CLEAN_COLUMNS)


def add_parsed_columns(raw: DataFrame) -> DataFrame:
    """Add the intermediate arrays of parsed values that this module's other functions require."""
    return raw.withColumns(
        {f"_{kind}": parse_all_as(kind, _SOURCES[kind]) for kind in _SOURCES}
    )


def clean_columns() -> list[Column]:
    """Return all typed and normalised columns, in table order."""
    return [
        expr(f"{_parsed_value_sql(column)} AS {column.name}")
        for column in CLEAN_COLUMNS
    ]


def parse_error_counts() -> list[Column]:
    """Return one aggregate per typed raw column, counting non-missing values that fail to parse."""
    return [
        count_if(expr(f"{_parsed_value_sql(c)} IS NULL") & is_present(c.source)).alias(
            c.source
        )
        for c in TYPED_COLUMNS
    ]


def _parsed_value_sql(column: CleanColumn) -> str:
    return f"_{column.kind}[{_SOURCES[column.kind].index(column.source)}]"
