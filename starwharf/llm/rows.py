"""Helpers to key input rows and pass them through joins without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def document_key(*extra_cols: str) -> Column:
    """Build a join key shared only by duplicates of a document. The struct makes it null-safe."""
    return struct("doc_id", *extra_cols, xxhash64("text").alias("text_hash"))


def pack_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with ``working_cols``."""
    aliased_cols = [column.alias(name) for name, column in working_cols.items()]
    return df.select(struct("*").alias("row"), *aliased_cols)


def unpack_row(packed: DataFrame, *added_cols: str) -> DataFrame:
    """Undo :func:`pack_row`. ``added_cols`` come last and replace any columns of the same name."""
    names = packed.schema["row"].dataType.names
    passthrough_cols = [
        col("row")[name].alias(name) for name in names if name.lower() not in added_cols
    ]
    return packed.select(*passthrough_cols, *added_cols)
