"""Revenue analyses by region and over time.

Unpartitioned windows run on aggregates per region, month or day, so their input size does not
scale with the fact table's row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    date_add,
    date_sub,
    desc,
    greatest,
    isnull,
    lead,
    least,
    row_number,
    struct,
    trunc,
    year,
)

from starwharf.functions.dates import count_days_inclusive
from starwharf.functions.measures import total_profit, total_sales
from starwharf.functions.numbers import (
    mean_percentage,
    safe_divide,
    rounded_mean,
    whole_units,
)
from starwharf.operators.calendar import DateRange, fill_missing_periods
from starwharf.sources.star import StarSchema


def get_revenue_by_region(star: StarSchema) -> DataFrame:
    """Return sales, profit and unweighted mean line margin per region, highest sales first."""
    return (
        star.lines("order_region", matched_only=True)
        .groupBy("order_region")
        .agg(
            whole_units(total_sales()).alias("total_sales"),
            whole_units(total_profit()).alias("total_profit"),
            mean_percentage("profit_margin").alias("avg_margin_pct"),
        )
        .orderBy(desc("total_sales"))
    )


def compute_revenue_shares(star: StarSchema) -> DataFrame:
    """Compute each region's sales rank, share of total sales and cumulative share."""
    rank_window = Window.orderBy(desc("total_sales"), asc_nulls_last("order_region"))
    grand_total = F.sum("total_sales").over(Window.partitionBy())
    regions = star.lines("order_region").groupBy("order_region").agg(total_sales())
    return regions.select(
        "*",
        row_number().over(rank_window).alias("sales_rank"),
        safe_divide(col("total_sales"), grand_total).alias("sales_share"),
        safe_divide(F.sum("total_sales").over(rank_window), grand_total).alias(
            "cumulative_share"
        ),
    )


def margin_spread(star: StarSchema) -> DataFrame:
    """Return the regions with the lowest and highest margins, and the spread between them."""
    # Integer cents are exact as doubles, so floating-point error cannot break ties in margin.
    margin_expr = safe_divide(total_profit() * 100, total_sales() * 100).alias("margin")
    regions = star.lines("order_region").groupBy("order_region").agg(margin_expr)
    margin = col("margin")

    def first_region_by(sort_key: Column) -> Column:
        return F.min(
            struct(sort_key, isnull("order_region"), "order_region")
        ).order_region

    return regions.where(margin.isNotNull()).agg(
        count("*").alias("regions"),
        first_region_by(margin).alias("lowest_region"),
        F.min(margin).alias("lowest_margin"),
        first_region_by(-margin).alias("highest_region"),
        F.max(margin).alias("highest_margin"),
        (F.max(margin) - F.min(margin)).alias("margin_spread"),
    )


def monthly_sales(star: StarSchema) -> DataFrame:
    """Return total sales for each month with order lines, in chronological order."""
    month_columns = ("year", "month", "month_name")
    return (
        star.lines(*month_columns)
        .groupBy(*month_columns)
        .agg(whole_units(total_sales()).alias("monthly_sales"))
        .orderBy("year", "month")
    )


def compute_monthly_moving_average(star: StarSchema) -> DataFrame:
    """Compute monthly sales and a trailing three-month average, skipping months with no lines."""
    window = Window.orderBy("year", "month").rowsBetween(-2, Window.currentRow)
    moving_avg = rounded_mean(
        F.sum("total_sales").over(window), count("*").over(window), 0
    )
    return (
        star.lines("year", "month")
        .groupBy("year", "month")
        .agg(total_sales())
        .select(
            "year",
            "month",
            whole_units(col("total_sales")).alias("sales"),
            moving_avg.alias("sales_3mo_avg"),
        )
        .orderBy("year", "month")
    )


def get_yearly_sales(star: StarSchema) -> DataFrame:
    """Return yearly sales, with sales per covered day to make partial years comparable."""
    yearly_totals = star.fact.groupBy(
        trunc("order_date", "year").alias("new_year")
    ).agg(
        total_sales(),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
    )
    global_window = Window.partitionBy()
    min_date = F.min("first").over(global_window)
    max_date = F.max("last").over(global_window)
    filled_years = fill_missing_periods(
        yearly_totals,
        [],
        "new_year",
        "year",
        DateRange(trunc(min_date, "year"), max_date),
    )

    year_start = col("new_year")
    year_end = date_sub(add_months(year_start, 12), 1)
    covered_days = count_days_inclusive(
        greatest(year_start, min_date), least(year_end, max_date)
    )
    return filled_years.select(
        year(year_start).alias("year"),
        "total_sales",
        covered_days.alias("covered_days"),
        (covered_days == count_days_inclusive(year_start, year_end)).alias(
            "is_complete"
        ),
        safe_divide(col("total_sales"), covered_days).alias("sales_per_day"),
    )


def find_date_gaps(star: StarSchema) -> DataFrame:
    """Find contiguous date ranges with no order lines, such as a month that was never loaded."""
    next_date = lead("order_date").over(Window.orderBy("order_date"))
    return (
        star.fact.select("order_date")
        .distinct()
        .select(
            date_add("order_date", 1).alias("gap_start"),
            date_sub(next_date, 1).alias("gap_end"),
        )
        .withColumn("gap_days", count_days_inclusive(col("gap_start"), col("gap_end")))
        .where(col("gap_days") > 0)
    )
