"""End-to-end full and incremental refresh jobs that run on a data directory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starwharf.plans.refresh import rebuild, update
from starwharf.sources.archive import restored_exports
from starwharf.sources.inbox import split_by_arrival_date
from starwharf.sources.star import StarSchema
from starwharf.sources.tables import read_table
from starwharf.sources.warehouse import FACT_TABLE, Warehouse


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild every layer from the archived exports and return the on-time rate by region."""
    with restored_exports(spark, data_dir) as export_dir:
        return rebuild.full_refresh(export_dir, Warehouse.at(spark, output))


def warehouse_resume_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild from the raw table, stop before the fact table, resume and return table stats."""
    raw = read_table(spark, data_dir, "orders_raw")
    warehouse = Warehouse.at(spark, output, run_id=uuid.uuid4().hex)
    rebuild.rebuild_from_raw(raw, warehouse, stop_after="dimensions")
    rebuild.rebuild_from_raw(raw, warehouse)
    return rebuild.get_table_stats(warehouse)


def warehouse_incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Build the warehouse if needed, load the feed incrementally and report by month and region."""
    warehouse = Warehouse.at(spark, output)
    if not warehouse.has(FACT_TABLE):
        rebuild.rebuild_from_raw(read_table(spark, data_dir, "orders_raw"), warehouse)
    feed = read_table(spark, data_dir, "order_feed")
    for messages in split_by_arrival_date(feed, "received_at", loads):
        update.apply_feed(messages, warehouse)
    return update.build_monthly_region_report(StarSchema.built(warehouse))
