"""Reshape wide tables into long format for reporting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from starwharf.functions.literals import quoted, string_array

_NUM_COLUMN_GROUPS = 8


def unpivot_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Unpivot to ``(column_name, value)`` rows so that one expression can process many columns.

    The columns are scanned in several groups. With columnar storage no data is read twice, and
    even a single row group is processed by several tasks in parallel.
    """
    names = [quoted(name) for name in columns or df.columns]
    column_groups = [
        names[offset::_NUM_COLUMN_GROUPS]
        for offset in range(min(_NUM_COLUMN_GROUPS, len(names)))
    ]
    return union_all(
        df.unpivot([], group, "column_name", "value") for group in column_groups
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fill_missing_labels(
    summary: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Return exactly one row per label, with null measures for labels missing from ``summary``."""
    all_labels = summary.sparkSession.range(1, numPartitions=1).select(
        explode(string_array(labels)).alias(label_col)
    )
    return all_labels.join(summary, label_col, "left")
