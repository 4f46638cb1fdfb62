"""Forecast monthly units per category.

The forecast is the expected total units for the calendar month multiplied by the category's
share, which is modelled with a single annual harmonic. Both seasonal components are shrunk
according to their noise, so the forecast for a sparse category stays close to its mean.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    col,
    cos,
    count,
    covar_pop,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    months_between,
    nullif,
    sin,
    trunc,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from starwharf.functions.dates import year_and_month
from starwharf.functions.numbers import zero_if_null, safe_divide
from starwharf.operators.calendar import DateRange, fill_missing_periods, get_date_range
from starwharf.sources.warehouse import Warehouse
from starwharf.storage import checkpoint


def forecast(lines: DataFrame, first_month: date, months: int) -> DataFrame:
    """Forecast ``months`` months from all lines ordered before ``first_month``.

    Each row also includes the actual units and a baseline, the trailing twelve-month mean.
    """
    series = checkpoint(_aggregate_monthly_units(lines, first_month, months))
    offset = col("offset")
    history = series.where(offset < 0)
    seasonality = col("cos_part") * cos(_month_angle()) + col("sin_part") * sin(
        _month_angle()
    )
    expected_units = col("business_units") * (col("mean_share") + seasonality)
    return (
        series.where(offset >= 0)
        .join(_estimate_category_shares(history), "category_name")
        .join(_estimate_total_units(history), "month")
        .select(
            "category_name",
            "year",
            "month",
            col("units").alias("actual_units"),
            "baseline_units",
            F.round(greatest(expected_units, lit(0.0)), 4).alias("forecast_units"),
        )
    )


def backtest_forecast(
    lines: DataFrame, first_month: date, months: int, warehouse: Warehouse
) -> DataFrame:
    """Save a forecast of historical months and report the forecast and baseline absolute errors."""
    forecast_df = warehouse.replace(
        "scores/category_demand", forecast(lines, first_month, months)
    )
    errors = forecast_df.agg(
        *[
            F.sum(F.abs(col(f"{name}_units") - col("actual_units"))).alias(
                f"{name}_error"
            )
            for name in ("forecast", "baseline")
        ]
    )
    warehouse.report("category_demand_model", **errors.first().asDict())
    return forecast_df


def _aggregate_monthly_units(
    lines: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Sum units per category and month, with an ``offset`` in months from ``first_month``.

    Only categories with order lines before ``first_month`` are included.
    """
    start = trunc(lit(first_month), "month")
    month_start = trunc("order_date", "month")
    end = add_months(start, months - 1)
    monthly_units = checkpoint(
        lines.where(isnotnull("category_name") & (month_start <= end))
        .groupBy("category_name", month_start.alias("month_start"))
        .agg(zero_if_null(F.sum("quantity")).alias("units"))
    )
    # The history goes back to the first sale and covers at least the twelve baseline months.
    date_range = DateRange(
        least(
            get_date_range(monthly_units, "month_start").first, add_months(start, -12)
        ),
        end,
    )
    has_prior_sales = isnotnull("units") & (col("month_start") < start)
    return (
        fill_missing_periods(
            monthly_units, ["category_name"], "month_start", "month", date_range
        )
        .withColumn(
            "is_known",
            bool_or(has_prior_sales).over(Window.partitionBy("category_name")),
        )
        .where("is_known")
        .select(
            "category_name",
            *year_and_month("month_start"),
            months_between("month_start", start).cast("int").alias("offset"),
            zero_if_null("units").alias("units"),
        )
    )


def _estimate_total_units(history: DataFrame) -> DataFrame:
    """Estimate total units across all categories for each calendar month."""
    # Treat months with no sales as missing data, since they carry no seasonal information.
    nonzero_units = nullif("units", lit(0.0))
    monthly_stats = (
        history.groupBy("month", "offset")
        .agg(F.sum("units").cast("double").alias("units"))
        .groupBy("month")
        .agg(
            avg(nonzero_units).alias("usual"),
            max_by("units", "offset").alias("latest"),
            try_divide(var_samp(nonzero_units), count(nonzero_units)).alias("noise"),
        )
    )
    year_window = Window.partitionBy()
    seasonal_effect = zero_if_null(
        safe_divide(col("usual"), avg("usual").over(year_window)) - 1
    )
    shrinkage = _shrinkage_factor(
        var_samp("usual").over(year_window), avg("noise").over(year_window)
    )
    level = avg("latest").over(year_window)
    return monthly_stats.select(
        "month", (level * (1 + shrinkage * seasonal_effect)).alias("business_units")
    )


def _estimate_category_shares(history: DataFrame) -> DataFrame:
    """Estimate each category's mean share of monthly units and its annual Fourier coefficients."""
    clipped_units = greatest("units", lit(0))
    share = safe_divide(
        clipped_units, F.sum(clipped_units).over(Window.partitionBy("offset"))
    )
    cos_coef = 2 * covar_pop("share", cos(_month_angle()))
    sin_coef = 2 * covar_pop("share", sin(_month_angle()))
    squared_amplitude = cos_coef**2 + sin_coef**2
    # Expected squared amplitude from noise alone, given a fit of two coefficients and the mean.
    noise = try_divide(
        4 * (var_pop("share") - squared_amplitude / 2), count("share") - 3
    )
    shrinkage = _shrinkage_factor(squared_amplitude, noise)
    trailing_year_units = F.sum(when(col("offset") >= -12, col("units")))
    return (
        history.withColumn("share", share)
        .groupBy("category_name")
        .agg(
            safe_divide(trailing_year_units, lit(12)).alias("baseline_units"),
            avg("share").alias("mean_share"),
            (shrinkage * cos_coef).alias("cos_part"),
            (shrinkage * sin_coef).alias("sin_part"),
        )
    )


def _shrinkage_factor(observed_variance: Column, noise_variance: Column) -> Column:
    """Return the fraction of observed variance not explained by noise, clamped to [0, 1]."""
    return least(
        greatest(1 - try_divide(noise_variance, observed_variance), lit(0.0)), lit(1.0)
    )


def _month_angle() -> Column:
    return col("month") * (2 * math.pi / 12)
