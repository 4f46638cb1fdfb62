"""Reconstruct the SCD Type 2 history of a dimension attribute from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, lag, lead, row_number


def build_scd2_history(lines: DataFrame, natural_key: str, attribute: str) -> DataFrame:
    """Return one row per natural key and period in which the attribute value was unchanged.

    Each day uses its most frequent value, with ties broken by the smallest. ``valid_to`` is the
    start of the next period. Lines are pre-aggregated by day to limit skew, so even a hot key has
    only one row per date and value in its window partition.
    """
    window = Window.partitionBy(natural_key).orderBy(
        "order_date", desc("lines"), attribute
    )

    def filter_changes(df: DataFrame, column: str) -> DataFrame:
        has_changed = ~col(column).eqNullSafe(lag(column).over(window))
        return df.withColumn("changed", has_changed).where("changed")

    daily_counts = (
        lines.dropna(subset=[natural_key, attribute])
        .groupBy(natural_key, "order_date", attribute)
        .agg(count("*").alias("lines"))
    )
    daily_modes = filter_changes(daily_counts, "order_date")
    valid_to = lead("order_date").over(window)
    return filter_changes(daily_modes, attribute).select(
        natural_key,
        row_number().over(window).alias("period_no"),
        attribute,
        col("order_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
