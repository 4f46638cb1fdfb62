"""Incrementally update an existing warehouse from the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from starwharf.functions import measures as m
from starwharf.plans.incremental import star_load
from starwharf.plans.incremental.clean_table import MESSAGE_COLUMNS, CurrentOrders
from starwharf.sources.increments import clean_store, get_incremental_warehouse
from starwharf.sources.journal import Journal
from starwharf.sources.star import StarSchema
from starwharf.sources.warehouse import Warehouse


def apply_feed(messages: DataFrame, warehouse: Warehouse) -> None:
    """Merge unprocessed messages into the clean table and load the changes into the star schema.

    Loads are idempotent: they may overlap, repeat or be interrupted. Rejected messages are
    quarantined.
    """
    incremental_warehouse = get_incremental_warehouse(warehouse)
    orders = CurrentOrders(incremental_warehouse, clean_store(warehouse))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        orders.merge(batch, batch_id)
        star_load.load(
            orders.changed_by(batch_id), warehouse, load_id=f"feed-{batch_id}"
        )

    Journal(incremental_warehouse, "feed", apply_batch).load_unseen(
        messages.select(*MESSAGE_COLUMNS), "feed_id"
    )


def build_monthly_region_report(star: StarSchema) -> DataFrame:
    """Aggregate lines, orders, sales and on-time rate by month and region, keeping null regions."""
    group_columns = ("year", "month", "order_region")
    measures = (m.line_count(), m.total_orders(), m.total_sales(), m.on_time_rate())
    return (
        star.lines(*group_columns)
        .groupBy(*group_columns)
        .agg(*measures)
        .orderBy(*map(asc_nulls_last, group_columns))
    )
