"""Expose warehouse tables as SQL views, such as ``gold.fact_sales``."""

from __future__ import annotations

from functools import partial

from starwharf.functions.literals import quoted
from starwharf.schemas import DIMENSIONS
from starwharf.sources.increments import (
    calendar_store,
    clean_store,
    dimension_store,
    fact_store,
)
from starwharf.sources.warehouse import (
    CALENDAR_TABLE,
    CLEAN_TABLE,
    FACT_TABLE,
    RAW_TABLE,
    Warehouse,
    dimension_table,
)
from starwharf.storage import qualify_path

VIEWS = {
    "bronze.orders_raw": RAW_TABLE,
    "silver.orders_clean": CLEAN_TABLE,
    **{
        f"gold.{dimension.table}": dimension_table(dimension)
        for dimension in DIMENSIONS
    },
    "gold.dim_date": CALENDAR_TABLE,
    "gold.fact_sales": FACT_TABLE,
}

_STORE_FACTORIES = {
    CLEAN_TABLE: clean_store,
    **{dimension_table(d): partial(dimension_store, dimension=d) for d in DIMENSIONS},
    CALENDAR_TABLE: calendar_store,
    FACT_TABLE: fact_store,
}


def register_views(warehouse: Warehouse) -> list[str]:
    """Register complete bronze, silver and gold tables in the session catalog; return their names.

    They are views, so replacing or dropping one never affects the data. Spark refuses to replace
    an existing table with a view. Register them again to pick up later loads.
    """
    spark = warehouse.spark
    root = qualify_path(spark, warehouse.root)
    available_views = {
        view: table for view, table in VIEWS.items() if warehouse.has(table)
    }
    for view, table in available_views.items():
        layer = view.partition(".")[0]
        schema_location = f"{root}/schemas/{layer}"
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION {{home}}",
            home=schema_location,
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {_current_rows_sql(warehouse, table)}"
        )
    return list(available_views)


def _current_rows_sql(warehouse: Warehouse, table: str) -> str:
    """Build a query that merges a rebuilt table with the deltas from all later loads."""
    columns = ", ".join(warehouse.read(table).columns)

    def to_table_ref(path: str) -> str:
        return f"parquet.{quoted(qualify_path(warehouse.spark, path))}"

    store = (
        _STORE_FACTORIES[table](warehouse)
        if table in _STORE_FACTORIES and warehouse.has(FACT_TABLE)
        else None
    )
    snapshot_path, batch_paths = store.folders() if store else (None, [])
    base_query = (
        f"SELECT {columns} FROM {to_table_ref(snapshot_path or warehouse.path(table))}"
    )
    if not batch_paths:
        return base_query
    versioned_cols = ", ".join([columns, *store.version])
    change_queries = [
        f"SELECT {versioned_cols}, {i} AS batch FROM {to_table_ref(path)}"
        for i, path in enumerate(batch_paths)
    ]
    if snapshot_path and store.version:
        # A row compacted into the snapshot may have a higher version than one from a later batch.
        versioned_snapshot = (
            f"{to_table_ref(snapshot_path)} WHERE {store.version[0]} IS NOT NULL"
        )
        change_queries.append(f"SELECT {versioned_cols}, -1 FROM {versioned_snapshot}")
    (key,) = store.key
    newest_first = ", ".join(f"{name} DESC" for name in (*store.version, "batch"))
    return f"""
        WITH changes AS ({" UNION ALL ".join(change_queries)}),
        ranked AS (
            SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {newest_first}) AS age
            FROM changes
        )
        {base_query} ANTI JOIN changes USING ({key})
        UNION ALL SELECT {columns} FROM ranked WHERE age = 1
    """
