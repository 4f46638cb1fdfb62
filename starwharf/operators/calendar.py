"""Generate continuous calendars and fill gaps in time series."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    row_number,
    sequence,
    when,
)

from starwharf.functions.dates import CALENDAR_ATTRIBUTES
from starwharf.storage import checkpoint

Grain = Literal["day", "week", "month", "year"]


class DateRange(NamedTuple):
    """The first and last day of a calendar."""

    first: Column
    last: Column


def get_date_range(df: DataFrame, date_col: str) -> DateRange:
    """Return the min and max of a date column as scalar subqueries, usable in any DataFrame."""
    return DateRange(df.agg(F.min(date_col)).scalar(), df.agg(F.max(date_col)).scalar())


def calendar(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Return one row of calendar attributes per day from the min to the max of ``date_col``."""
    date_range = df.agg(
        F.min(date_col).alias("first"),
        datediff(F.max(date_col), F.min(date_col)).alias("days"),
    )
    # Generate dates in yearly chunks so that an outlier date cannot create a huge array.
    years = date_range.selectExpr("*", "explode(sequence(0, days, 366)) AS start")
    offsets = years.selectExpr(
        "first", "explode(sequence(start, least(start + 365, days))) AS n"
    )
    return offsets.select(date_add("first", "n").alias("day")).select(
        *[
            derive(col("day")).alias(name)
            for name, derive in CALENDAR_ATTRIBUTES.items()
        ]
    )


def fill_missing_periods(
    df: DataFrame,
    group_by: Sequence[str],
    period_col: str,
    grain: Grain,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Return a row for every group and period, with null measures for missing periods.

    ``df`` must have at most one row per group and ``period_col``, the first day of a ``grain``.
    All periods must lie within ``date_range``, which defaults to the range of ``df``. Each row
    generates its adjacent missing periods, which avoids a join and keeps the result partitioned
    by group.
    """
    if date_range is None:
        df = checkpoint(df)
        date_range = get_date_range(df, period_col)
    measure_cols = [name for name in df.columns if name not in (*group_by, period_col)]

    window = Window.partitionBy(*group_by).orderBy(period_col)
    intervals = df.withColumns(
        {
            "_from": when(row_number().over(window) == 1, date_range.first).otherwise(
                col(period_col)
            ),
            "_to": coalesce(
                date_sub(lead(period_col).over(window), 1), date_range.last
            ),
        }
    )
    periods = explode(sequence("_from", "_to", expr(f"INTERVAL 1 {grain}")))
    is_original_period = col("_period") == col(period_col)
    return intervals.withColumn("_period", periods).select(
        *group_by,
        col("_period").alias(period_col),
        *[when(is_original_period, col(name)).alias(name) for name in measure_cols],
    )
