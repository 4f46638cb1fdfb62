"""Compute exact quantiles without collecting a group's values in one task.

Spark's exact ``percentile`` collects every distinct value of a group in one buffer. Instead, call
:func:`cumulative_value_counts`, group its result by the same columns and aggregate with
:func:`quantile` or :func:`interpolated_quantile`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from starwharf.operators.running import with_running_totals

# Values are ranked in log-scale buckets, each about 1 / 256 as wide as the values' magnitude.
# Even the largest decimals produce only tens of thousands of buckets per group.
_BUCKETS_PER_LOG_UNIT = 256


def cumulative_value_counts(
    df: DataFrame, value_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Return cumulative counts for each group and distinct non-null ``value`` of ``value_col``.

    ``rows`` is the value's frequency, ``running_rows`` its cumulative frequency and
    ``overall_rows`` the group's total count. ``overall_sum`` is the sum of all the group's values.
    """
    counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*group_by, col(value_col).alias("value"))
        .agg(count("*").alias("rows"))
    )
    measures = {
        "rows": col("rows"),
        "sum": col("value") * col("rows").cast("decimal(19,0)"),
    }
    bucket = expr(f"floor(sign(value) * log1p(abs(value)) * {_BUCKETS_PER_LOG_UNIT})")
    return with_running_totals(counts, measures, ["value"], group_by, ranges=bucket)


def quantile(percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of the group at or below it."""
    meets_threshold = col("running_rows") * 100 >= col("overall_rows") * percent
    return F.min(when(meets_threshold, col("value")))


def interpolated_quantile(percent: int) -> Column:
    """Return the linearly interpolated value at position ``percent / 100 * (n - 1)``."""
    # Positions are scaled by 100 to keep the arithmetic exact.
    position = (col("overall_rows") - 1) * percent
    last_position = (col("running_rows") - 1) * 100
    lower = F.min(when(last_position > position - 100, col("value")))
    upper = F.min(when(last_position >= position, col("value")))
    return lower + (upper - lower) * F.max(position % 100).cast("decimal(2,0)") / 100
