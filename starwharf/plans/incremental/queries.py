"""Incremental load jobs that read from a data directory.

Each job writes to its own copy and leaves its inputs unchanged. Reruns with the same
``output`` are idempotent: a load resumes where it stopped and skips completed work.
Input that has changed since the last run is applied as a new load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starwharf.plans.gold import checks
from starwharf.plans.incremental import backfill, star_load
from starwharf.plans.incremental.clean_table import CurrentOrders
from starwharf.plans.incremental.history import build_scd2_history
from starwharf.plans.incremental.restatements import MonthlySummary, changed_lines
from starwharf.plans.silver.clean import clean_orders
from starwharf.schemas import CUSTOMERS, DIMENSIONS
from starwharf.sources.inbox import split_by_arrival_date
from starwharf.sources.increments import dimension_store
from starwharf.sources.star import StarSchema
from starwharf.sources.tables import read_table
from starwharf.sources.warehouse import Warehouse


def silver_incremental_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Clean the raw table once, then upsert the feed into it in batches, in arrival order."""
    orders = CurrentOrders(Warehouse.at(spark, output))
    orders.start_from(clean_orders(read_table(spark, data_dir, "orders_raw")))
    feed = read_table(spark, data_dir, "order_feed")
    for messages in split_by_arrival_date(feed, "received_at", batches):
        orders.load(messages)
    return orders.read()


def dim_customers_stable_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add new members from typed order lines to the customer dimension, keeping existing keys."""
    warehouse = Warehouse.at(spark, output)
    existing = read_table(spark, data_dir, CUSTOMERS.table)
    dimension_store(warehouse, CUSTOMERS).append(existing, batch_id=0)
    lines = read_table(spark, data_dir, "order_lines")
    merged = star_load.extend_dimension(lines, CUSTOMERS, warehouse)
    key_check = checks.check_primary_keys(
        {"dim_customers_key": (merged, CUSTOMERS.key)}
    )
    checks.record("load_checks", key_check, warehouse, strict=True)
    return merged.select(*existing.columns, (col("batch_id") > 0).alias("is_new"))


def star_incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert typed order lines into the stored star schema and return the fact table."""
    warehouse = Warehouse.at(spark, output)
    star_load.copy_star(StarSchema.stored(spark, data_dir), warehouse)
    star_load.load(read_table(spark, data_dir, "order_lines"), warehouse)
    return StarSchema.at(spark, warehouse.root).fact.select(*star_load.FACT_COLUMNS)


def fact_month_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the fact table's missing months from typed order lines and return monthly totals."""
    warehouse = Warehouse.at(spark, output)
    backfill.partition_by_month(read_table(spark, data_dir, "fact_lines"), warehouse)
    dim_dfs = {
        dimension: read_table(spark, data_dir, dimension.table)
        for dimension in DIMENSIONS
    }
    backfill.backfill_months(
        read_table(spark, data_dir, "order_lines"), dim_dfs, warehouse
    )
    return backfill.get_monthly_totals(warehouse)


def monthly_summary_maintenance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise the fact table, then update the summary incrementally from typed order lines."""
    fact = read_table(spark, data_dir, "fact_lines")
    summary = MonthlySummary(Warehouse.at(spark, output))
    summary.start_from(fact)
    summary.load(fact, read_table(spark, data_dir, "order_lines"))
    return summary.read()


def restated_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that loading the typed order lines would make to existing fact rows."""
    fact = read_table(spark, data_dir, "fact_lines")
    return changed_lines(fact, read_table(spark, data_dir, "order_lines"))


def customer_segment_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the SCD Type 2 history of each customer's segment."""
    lines = read_table(spark, data_dir, "order_lines")
    history = build_scd2_history(lines, "customer_id", "customer_segment")
    return Warehouse.at(spark, output).replace("gold/customer_segment_history", history)
