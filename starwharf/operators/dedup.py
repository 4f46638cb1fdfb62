"""Skew-tolerant deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id, when

from starwharf.functions.literals import isin_null_safe


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row of each key. Null keys form one group.

    When a rank filter directly follows its window, Spark also applies it before the shuffle, so
    each task shuffles at most one row per key.
    """
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def flag_first_per_key(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[Column],
    flag_col: str,
    hot_keys: DataFrame,
) -> DataFrame:
    """Keep all rows and add ``flag_col``, which is true only for the first row of each key.

    Rows cannot be dropped before the shuffle, so ``hot_keys``, the bounded result of
    ``joins.find_hot_keys``, are ranked in two stages. Their rows are ranked within each input
    partition, then only the first row from each partition is ranked in a single task. All other
    rows are shuffled once.
    """

    def is_first(*partition_cols: Column | str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(key_col, *partition_cols).orderBy(*order_by)
            )
            == 1
        )

    hot_key_values = [row[key_col] for row in hot_keys.collect()]
    if not hot_key_values:
        return df.withColumn(flag_col, is_first())

    # Unlike a join, a filter is pushed down to the scan, so each branch computes only its own rows.
    is_hot = isin_null_safe(col(key_col), hot_key_values).eqNullSafe(True)
    is_first_in_partition = col(flag_col)
    hot_rows = (
        df.where(is_hot)
        .withColumn("_heat", spark_partition_id())
        .withColumn(flag_col, is_first("_heat"))
        .withColumn(
            flag_col,
            is_first_in_partition
            & is_first(when(~is_first_in_partition, col("_heat"))),
        )
        .drop("_heat")
    )
    return df.where(~is_hot).withColumn(flag_col, is_first()).unionByName(hot_rows)
