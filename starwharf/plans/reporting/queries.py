"""Reporting queries over the star schema in a data directory or a rebuilt warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starwharf.plans.reporting import (
    cube,
    date_selections,
    pages,
    selection,
    slices,
    time_series,
)
from starwharf.plans.reporting.requests import evaluate_requests
from starwharf.sources.star import StarSchema
from starwharf.sources.tables import read_table
from starwharf.sources.warehouse import Warehouse


def core_measures_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the commercial measures by each reporting dimension."""
    return slices.core_measures(StarSchema.at(spark, data_dir))


def delivery_measures_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the delivery measures by each reporting dimension."""
    return slices.compute_delivery_measures(StarSchema.at(spark, data_dir))


def on_time_status_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time status colour for each region and shipping mode."""
    return slices.build_status_matrix(StarSchema.at(spark, data_dir))


def worst_region_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the region with the lowest on-time rate per year and overall, ignoring small regions."""
    return slices.flag_worst_regions(StarSchema.at(spark, data_dir))


def measure_analysis_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each region's on-time rate between the report and the analysis."""
    return slices.reconcile_on_time(StarSchema.at(spark, data_dir))


def sales_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date sales for each market and day."""
    return time_series.compute_year_to_date(StarSchema.at(spark, data_dir))


def sales_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month sales growth for each region."""
    return time_series.compute_month_over_month(StarSchema.at(spark, data_dir))


def sales_rolling_three_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's average sales per selling day over a rolling three-month window."""
    return time_series.compute_rolling_daily_mean(StarSchema.at(spark, data_dir))


def time_measures_for_any_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time measures for every day, week, month, quarter, year and trailing window."""
    return date_selections.compute_period_measures(StarSchema.at(spark, data_dir))


def measures_for_any_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two predefined requests: the regional scorecard and a weekend loss drill-down."""
    star = StarSchema.at(spark, data_dir)
    scorecard_df = selection.evaluate(
        star, selection.MEASURES, ["year", "order_region"], totals=True
    )
    weekend_losses_df = selection.evaluate(
        star,
        ["total_orders", "total_sales", "total_profit", "profit_margin"],
        by=["department_name", "customer_segment"],
        where={"is_weekend": True, "profit": lambda profit: profit < 0},
        totals=True,
    )
    return scorecard_df.select(lit("scorecard").alias("request"), "*").unionByName(
        weekend_losses_df.withColumn("request", lit("weekend_losses")),
        allowMissingColumns=True,
    )


def report_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every request in the ``report_requests`` table, including totals."""
    return evaluate_requests(
        StarSchema.at(spark, data_dir), read_table(spark, data_dir, "report_requests")
    )


def report_period_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time measures for every date range in the ``report_periods`` table."""
    ranges_df = read_table(spark, data_dir, "report_periods")
    return date_selections.compute_date_range_measures(
        StarSchema.at(spark, data_dir), ranges_df
    )


def measure_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize a cube of the main measures over the five report filter dimensions."""
    cube_df = cube.summary_cube(StarSchema.at(spark, data_dir))
    return Warehouse.at(spark, output).replace("summaries/measure_cube", cube_df)


def executive_page_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the executive page dataset."""
    page_df = pages.build_executive_page(StarSchema.at(spark, data_dir))
    return Warehouse.at(spark, output).replace("pages/executive", page_df)


def delivery_page_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the delivery page dataset."""
    page_df = pages.build_delivery_page(StarSchema.at(spark, data_dir))
    return Warehouse.at(spark, output).replace("pages/delivery", page_df)


def customer_product_page_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the customer and product page dataset."""
    page_df = pages.build_customer_product_page(StarSchema.at(spark, data_dir))
    return Warehouse.at(spark, output).replace("pages/customer_product", page_df)


def report_model_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all fact rows and their dimension attributes to one flat table for reporting tools."""
    return pages.export_model(
        StarSchema.at(spark, data_dir), Warehouse.at(spark, output)
    )
