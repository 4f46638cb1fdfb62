"""Build the star schema's dimensions and sales fact table from typed order lines."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, year

from starwharf.functions.dates import date_key
from starwharf.functions.line_facts import derived_columns
from starwharf.operators.calendar import calendar
from starwharf.operators.joins import join_lookups
from starwharf.operators.running import with_row_number
from starwharf.schemas import DIMENSIONS, Dimension
from starwharf.session import run_in_parallel
from starwharf.sources.warehouse import (
    CALENDAR_TABLE,
    FACT_PARTITION,
    FACT_TABLE,
    Warehouse,
    dimension_table,
)

# Columns of the sales fact table, in schema order.
FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_key",
    "product_key",
    "geo_key",
    "date_key",
    "quantity",
    "sales",
    "order_item_total",
    "discount",
    "profit",
    "profit_margin",
    "delivery_days",
    "days_ship_real",
    "days_ship_sched",
    "late_delivery_risk",
    "is_late",
    "delivery_status",
    "shipping_mode",
)

# Stored after FACT_COLUMNS: the shipping date (for backlog analyses) and the partition column.
_EXTRA_FACT_COLUMNS = ("shipping_date", FACT_PARTITION)


def add_surrogate_keys(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Assign 1-based keys to distinct members, sorting by all attributes for determinism."""
    sort_order = [asc_nulls_last(name) for name in dimension.attributes]
    return with_row_number(members, dimension.key, sort_order)


def derive_dimension(lines: DataFrame, dimension: Dimension) -> DataFrame:
    """Derive a dimension from the distinct attribute values in ``lines``, including nulls."""
    return add_surrogate_keys(lines.select(*dimension.attributes).distinct(), dimension)


def fact_rows(
    lines: DataFrame, dimension_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Build fact rows by replacing each line's dimension attributes with surrogate keys.

    Unmatched lines are kept with a null key. A line whose product belongs to several categories
    fans out to one row per category, which the build checks then report.
    """
    lookups = [
        (df.select(d.key, *d.match_on), d.match_on) for d, df in dimension_dfs.items()
    ]
    fact = with_fact_columns(join_lookups(lines, lookups, spread_by="order_item_id"))
    return fact.select(*FACT_COLUMNS, *_EXTRA_FACT_COLUMNS)


def with_fact_columns(lines: DataFrame) -> DataFrame:
    """Add the date key, partition column and derived fact columns to typed order lines."""
    date_columns = {
        "date_key": date_key("order_date"),
        FACT_PARTITION: year("order_date"),
    }
    return lines.withColumns(date_columns | derived_columns())


def build_dimension(
    lines: DataFrame, dimension: Dimension, warehouse: Warehouse
) -> DataFrame:
    """Rebuild one surrogate-key dimension table."""
    return warehouse.build(
        dimension_table(dimension), lambda: derive_dimension(lines, dimension)
    )


def build_calendar(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the date dimension with every day from the first order date to the last."""
    return warehouse.build(CALENDAR_TABLE, lambda: calendar(lines))


def build_dimensions(
    lines: DataFrame, warehouse: Warehouse
) -> dict[Dimension, DataFrame]:
    """Rebuild all four dimensions in parallel and return all but the date dimension."""
    tasks = [
        partial(build_dimension, lines, dimension, warehouse)
        for dimension in DIMENSIONS
    ]
    _, *dimension_dfs = run_in_parallel(
        warehouse.spark, partial(build_calendar, lines, warehouse), *tasks
    )
    return dict(zip(DIMENSIONS, dimension_dfs))


def build_star(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild all five star schema tables and return the fact table."""
    dimension_dfs = build_dimensions(lines, warehouse)
    # Range-partition by date so date filters can skip files outside the requested range.
    # Including the line id lets a skewed date be split across several tasks.
    sort_keys = (FACT_PARTITION, "date_key", "order_item_id")
    fact = (
        fact_rows(lines, dimension_dfs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return warehouse.build(FACT_TABLE, lambda: fact, [FACT_PARTITION]).select(
        *FACT_COLUMNS
    )
