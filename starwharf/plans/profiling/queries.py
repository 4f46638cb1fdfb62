"""Profiling jobs that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwharf.plans.profiling import approximate, exact
from starwharf.sources.tables import read_table
from starwharf.sources.warehouse import Warehouse


def profile_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's type: integer, number, text or empty."""
    return exact.column_types(read_table(spark, data_dir, "orders_raw"))


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 raw columns with the most missing values."""
    return exact.missing_values(read_table(spark, data_dir, "orders_raw"))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw table's shape and count duplicate rows, order item IDs and order IDs."""
    return exact.duplicates(read_table(spark, data_dir, "orders_raw"))


def profile_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the main raw measures."""
    return exact.numeric_summary(read_table(spark, data_dir, "orders_raw"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw column."""
    return approximate.estimate_cardinality(read_table(spark, data_dir, "orders_raw"))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the main raw measures in a single pass."""
    return approximate.estimate_quartiles(read_table(spark, data_dir, "orders_raw"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer, product and order IDs that occur in at least 1 percent of raw rows."""
    return approximate.find_heavy_hitters(read_table(spark, data_dir, "orders_raw"))


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save monthly sketches per region and roll them up into distinct order and customer counts."""
    sketches = approximate.monthly_sketches(read_table(spark, data_dir, "order_lines"))
    saved_sketches = Warehouse.at(spark, output).replace(
        "summaries/monthly_sketches", sketches
    )
    return approximate.roll_up_distinct_counts(saved_sketches)
