"""Rebuild the warehouse layer by layer. Each layer reads the previous layer's output."""

from __future__ import annotations

from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from starwharf.operators.reshape import union_all, fill_missing_labels
from starwharf.plans.analysis.delivery import on_time_by_region
from starwharf.plans.bronze.load import load_by_header
from starwharf.plans.gold import build, checks
from starwharf.plans.silver.clean import rebuild_clean_layer
from starwharf.schemas import DIMENSIONS
from starwharf.session import run_in_parallel
from starwharf.sources.star import StarSchema
from starwharf.sources.warehouse import (
    CALENDAR_TABLE,
    CLEAN_TABLE,
    FACT_TABLE,
    Warehouse,
    dimension_table,
)

Stage = Literal["clean", "dimensions", "fact"]
STAGES = get_args(Stage)

TABLE_KEYS = {
    CLEAN_TABLE: "order_item_id",
    **{dimension_table(dimension): dimension.key for dimension in DIMENSIONS},
    CALENDAR_TABLE: "date_key",
    FACT_TABLE: "order_item_id",
}


def full_refresh(
    export_dir: str,
    warehouse: Warehouse,
    *,
    profile: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Rebuild every layer from a directory of CSV exports and return the on-time rate by region."""
    if warehouse.run_id:
        raise ValueError(
            "A full refresh replaces the raw layer, so it cannot resume a run."
        )
    raw = load_by_header(export_dir, warehouse, profile=profile)
    rebuild_from_raw(raw, warehouse, strict=strict)
    return on_time_by_region(StarSchema.built(warehouse))


def rebuild_from_raw(
    raw: DataFrame,
    warehouse: Warehouse,
    *,
    stop_after: Stage = "fact",
    strict: bool = False,
    by_calendar: bool = False,
) -> None:
    """Build the clean table and star schema from raw rows, leaving the raw data unchanged.

    If the warehouse has a run ID, calling this again after any interruption resumes with the
    incomplete tables. With ``strict``, an unparseable value or failed check raises an error
    instead of only being reported. See ``clean.dedup_sort_order`` for ``by_calendar``.
    """
    if stop_after not in STAGES:
        raise ValueError(f"Unknown stage {stop_after}; choose from {STAGES}.")
    clean_df = rebuild_clean_layer(
        raw, warehouse, strict=strict, by_calendar=by_calendar
    )
    if stop_after == "dimensions":
        build.build_dimensions(clean_df, warehouse)
    elif stop_after == "fact":
        build.build_star(clean_df, warehouse)
        clean_checks = checks.check_primary_keys(
            {"orders_clean_key": (clean_df, TABLE_KEYS[CLEAN_TABLE])}
        )
        star_checks = checks.star_checks(clean_df, warehouse)
        run_in_parallel(
            warehouse.spark,
            lambda: checks.record(
                "clean_checks", clean_checks, warehouse, strict=strict
            ),
            lambda: checks.record("star_checks", star_checks, warehouse, strict=strict),
        )


def get_table_stats(warehouse: Warehouse) -> DataFrame:
    """Return row counts, distinct key counts and sales for the clean and star schema tables."""
    table_names = {table: table.rpartition("/")[2] for table in TABLE_KEYS}

    def read_keys_and_sales(table: str) -> DataFrame:
        sales_columns = ["sales"] if table in (CLEAN_TABLE, FACT_TABLE) else []
        return warehouse.read(table).selectExpr(
            f"'{table_names[table]}' AS table_name",
            f"{TABLE_KEYS[table]} AS key",
            *sales_columns,
        )

    stats = (
        union_all(map(read_keys_and_sales, TABLE_KEYS))
        .groupBy("table_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("key").alias("distinct_keys"),
            F.sum("sales").alias("total_sales"),
        )
    )
    full_stats = fill_missing_labels(stats, "table_name", list(table_names.values()))
    return full_stats.fillna(0, ["row_count", "distinct_keys"])
