"""Time-series measures with no gaps, one row per group and calendar period.

Missing periods are filled in: a month without sales still gets a row, so "last month" always
means the previous calendar month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, trunc, year

from starwharf.functions.dates import year_and_month
from starwharf.functions.measures import total_sales
from starwharf.functions.numbers import AMOUNT_TYPE, zero_if_null, safe_divide
from starwharf.operators.calendar import fill_missing_periods
from starwharf.sources.star import StarSchema

ROLLING_MONTHS = 3


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the relative change from ``previous``. A null ``current`` counts as a 100% drop."""
    return safe_divide(zero_if_null(current) - previous, previous)


def compute_year_to_date(
    star: StarSchema, by: Sequence[str] = ("market",)
) -> DataFrame:
    """Compute daily sales and their running total since 1 January."""
    day = col("order_date").alias("full_date")
    daily = star.lines(*by).groupBy(*by, day).agg(total_sales())
    ytd_window = Window.partitionBy(*by, year("full_date")).orderBy("full_date")
    return fill_missing_periods(daily, by, "full_date", "day").withColumn(
        "sales_ytd", F.sum("total_sales").over(ytd_window).cast(AMOUNT_TYPE)
    )


def compute_month_over_month(
    star: StarSchema, by: Sequence[str] = ("order_region",)
) -> DataFrame:
    """Compare each month's sales with the previous calendar month's."""
    monthly = star.lines(*by).groupBy(*by, _month_start()).agg(total_sales())
    previous = lag("total_sales").over(Window.partitionBy(*by).orderBy("month_start"))
    return fill_missing_periods(monthly, by, "month_start", "month").select(
        *by,
        *year_and_month("month_start"),
        "total_sales",
        previous.alias("sales_last_month"),
        growth_rate(col("total_sales"), previous).alias("sales_mom"),
    )


def compute_rolling_daily_mean(
    star: StarSchema, by: Sequence[str] = ("category_name",)
) -> DataFrame:
    """Compute mean sales per day with orders, over a trailing window of three calendar months."""
    monthly = (
        star.lines(*by)
        .groupBy(*by, _month_start())
        .agg(total_sales(), count_distinct("order_date").alias("days"))
    )
    window = (
        Window.partitionBy(*by)
        .orderBy("month_start")
        .rowsBetween(1 - ROLLING_MONTHS, 0)
    )
    days_with_sales = F.sum("days").over(window)
    return fill_missing_periods(monthly, by, "month_start", "month").select(
        *by,
        *year_and_month("month_start"),
        zero_if_null(days_with_sales).cast("int").alias("days_with_sales"),
        safe_divide(F.sum("total_sales").over(window), days_with_sales).alias(
            "sales_rolling_avg"
        ),
    )


def _month_start() -> Column:
    return trunc("order_date", "month").alias("month_start")
