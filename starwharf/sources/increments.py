"""Target tables for incremental loads.

In a rebuilt warehouse they store deltas on top of the rebuilt tables, which are neither copied nor
modified. The deltas are scoped to that rebuild, and the next one starts with none. Without a
rebuild, the tables are initialised with a copy of a stored star schema as batch 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starwharf.schemas import FEED_VERSION_COLUMNS, Dimension
from starwharf.sources.sinks import AppendTable, UpsertTable
from starwharf.sources.warehouse import (
    CALENDAR_TABLE,
    CLEAN_TABLE,
    FACT_TABLE,
    Warehouse,
    dimension_table,
)

FACT_KEY = "order_item_id"


def get_incremental_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse for changes since the last rebuild, or ``warehouse`` if never rebuilt."""
    if not warehouse.has(FACT_TABLE):
        return warehouse
    increments_dir = f"increments/{warehouse.completed_at(FACT_TABLE):%Y%m%d-%H%M%S-%f}"
    return Warehouse(warehouse.spark, warehouse.path(increments_dir))


def fact_store(warehouse: Warehouse) -> UpsertTable:
    """Return the current fact table."""
    if not warehouse.has(FACT_TABLE):
        return UpsertTable(warehouse, "star/fact_lines", [FACT_KEY])
    base_df = warehouse.read(FACT_TABLE)
    return UpsertTable(
        get_incremental_warehouse(warehouse), FACT_TABLE, [FACT_KEY], base=base_df
    )


def dimension_store(warehouse: Warehouse, dimension: Dimension) -> AppendTable:
    """Return the current dimension table. Its initial members are batch 0."""
    if not warehouse.has(FACT_TABLE):
        return AppendTable(warehouse, f"star/{dimension.table}", [dimension.key])
    table = dimension_table(dimension)
    return AppendTable(
        get_incremental_warehouse(warehouse),
        table,
        [dimension.key],
        warehouse.read(table),
    )


def calendar_store(warehouse: Warehouse) -> AppendTable:
    """Return the current date dimension of a rebuilt warehouse."""
    base_df = warehouse.read(CALENDAR_TABLE)
    return AppendTable(
        get_incremental_warehouse(warehouse), CALENDAR_TABLE, ["date_key"], base_df
    )


def clean_store(warehouse: Warehouse) -> UpsertTable:
    """Return the current clean table of a rebuilt warehouse, with rows versioned by feed message."""
    base_df = with_initial_version(warehouse.read(CLEAN_TABLE))
    return UpsertTable(
        get_incremental_warehouse(warehouse),
        CLEAN_TABLE,
        [FACT_KEY],
        FEED_VERSION_COLUMNS,
        base_df,
    )


def with_initial_version(clean_df: DataFrame) -> DataFrame:
    """Add null version columns to clean rows, so that any feed message supersedes them."""
    return clean_df.withColumns(
        {
            "sent_at": lit(None).cast("timestamp_ntz"),
            "feed_id": lit(None).cast("bigint"),
        }
    )
