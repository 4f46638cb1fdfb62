"""Jobs that build and validate the star schema from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwharf.plans.gold import build, checks, lookups
from starwharf.schemas import CUSTOMERS, GEOGRAPHY, PRODUCTS, Dimension
from starwharf.sources.star import StarSchema
from starwharf.sources.tables import read_table
from starwharf.sources.warehouse import Warehouse


def gold_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and validate the star schema from typed order lines, and return the fact table."""
    lines = read_table(spark, data_dir, "order_lines")
    warehouse = Warehouse.at(spark, output)
    fact = build.build_star(lines, warehouse)
    checks.record("star_checks", checks.star_checks(lines, warehouse), warehouse)
    return fact


def gold_build_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the star schema from typed order lines, and return its data quality check results."""
    lines = read_table(spark, data_dir, "order_lines")
    warehouse = Warehouse.at(spark, output)
    build.build_star(lines, warehouse)
    return warehouse.replace("gold/build_checks", checks.star_checks(lines, warehouse))


def gold_dim_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the customer dimension with one surrogate key per customer and segment."""
    return _build_and_validate_dimension(spark, data_dir, output, CUSTOMERS)


def gold_dim_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the product dimension with one surrogate key per combination of product attributes."""
    return _build_and_validate_dimension(spark, data_dir, output, PRODUCTS)


def gold_dim_geography(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the geography dimension with one surrogate key per destination."""
    return _build_and_validate_dimension(spark, data_dir, output, GEOGRAPHY)


def gold_dim_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the date dimension with one row per day from the first order date to the last."""
    warehouse = Warehouse.at(spark, output)
    dim_date = build.build_calendar(
        read_table(spark, data_dir, "order_lines"), warehouse
    )
    checks.record(
        "calendar_checks", checks.calendar_checks(dim_date), warehouse, strict=True
    )
    return dim_date


def product_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products whose multiple variants would cause join fan-out in the fact table."""
    return lookups.find_product_fanout(read_table(spark, data_dir, "order_lines"))


def star_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored star schema for orphaned fact rows and unreferenced dimension members."""
    return lookups.count_orphans(StarSchema.at(spark, data_dir))


def _build_and_validate_dimension(
    spark: SparkSession, data_dir: str, output: str | None, dimension: Dimension
) -> DataFrame:
    lines = read_table(spark, data_dir, "order_lines")
    warehouse = Warehouse.at(spark, output)
    dim_df = build.build_dimension(lines, dimension, warehouse)
    key_check = checks.check_primary_keys(
        {f"{dimension.table}_key": (dim_df, dimension.key)}
    )
    checks.record(f"{dimension.table}_checks", key_check, warehouse, strict=True)
    return dim_df
