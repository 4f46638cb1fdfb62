"""Put arbitrary names and values into expressions."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(column: str) -> str:
    """A column name as an identifier, whatever characters it has."""
    return "`" + column.replace("`", "``") + "`"


def string_array(texts: Iterable[str]) -> Column:
    """A literal array of strings, in one call to the JVM however long it is."""
    escaped = [text.replace("\\", "\\\\").replace("'", "\\'") for text in texts]
    return expr("array(" + ", ".join(f"'{text}'" for text in escaped) + ")")


def isin_null_safe(column: Column, values: Collection[object]) -> Column:
    """Like ``isin``, but ``None`` among the values matches null."""
    listed = column.isin([value for value in values if value is not None])
    return listed | column.isNull() if None in values else listed
