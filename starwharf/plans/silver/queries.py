"""Entry points that run the clean-layer jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwharf.plans.silver import clean, validation, values, versions
from starwharf.sources.tables import read_table
from starwharf.sources.warehouse import Warehouse


def silver_orders_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the clean table from the raw table."""
    raw = read_table(spark, data_dir, "orders_raw")
    return clean.rebuild_clean_layer(raw, Warehouse.at(spark, output))


def unreadable_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that cannot be parsed as their column's type."""
    return values.unreadable_values(read_table(spark, data_dir, "orders_raw"))


def label_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw spelling of a label to its normalised value."""
    return values.build_spelling_map(read_table(spark, data_dir, "orders_raw"))


def repeated_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether dropping the redundant raw columns loses any data."""
    return values.compare_redundant_columns(read_table(spark, data_dir, "orders_raw"))


def dedup_by_latest_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each line's latest shipment by parsed date and flag where string ordering differs."""
    return versions.get_latest_shipments(read_table(spark, data_dir, "orders_raw"))


def silver_row_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile raw and clean row counts, and quarantine the removed rows."""
    raw = read_table(spark, data_dir, "orders_raw")
    return versions.reconcile_rows(raw, Warehouse.at(spark, output))


def silver_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row data quality summary of the typed lines for sign-off."""
    return validation.summary(read_table(spark, data_dir, "order_lines"))


def delivery_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the typed lines per delivery status."""
    return validation.count_by_delivery_status(
        read_table(spark, data_dir, "order_lines")
    )


def order_grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with more than one customer, date, region or shipping mode."""
    return validation.find_order_conflicts(read_table(spark, data_dir, "order_lines"))


def line_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the typed lines with inconsistent amounts, dates or late delivery flags."""
    return validation.count_rule_violations(read_table(spark, data_dir, "order_lines"))
