"""Backfill missing monthly partitions of a fact table without rewriting existing ones."""

from __future__ import annotations

from collections.abc import Mapping, Set

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit

from starwharf.functions.dates import date_from_key, month_key, year_and_month
from starwharf.functions.measures import line_count, total_sales
from starwharf.plans.incremental.star_load import resolve_dimension_keys
from starwharf.schemas import Dimension
from starwharf.sources.increments import FACT_KEY
from starwharf.sources.warehouse import Warehouse
from starwharf.storage import staged

MONTHLY_FACT_TABLE = "star/fact_lines_by_month"


def partition_by_month(fact: DataFrame, warehouse: Warehouse) -> None:
    """Write a copy of the fact table partitioned by order month, unless one already exists."""
    if not warehouse.has(MONTHLY_FACT_TABLE):
        warehouse.replace(
            MONTHLY_FACT_TABLE,
            _repartition_by_month(fact, backfilled=False),
            ["order_month"],
        )


def backfill_months(
    lines: DataFrame, dim_dfs: Mapping[Dimension, DataFrame], warehouse: Warehouse
) -> None:
    """Write the months in ``lines`` that are missing from the fact table. Dimensions are read-only.

    Lines already stored under another date are skipped. Spark commits a partition directory only
    after all its files are written, so an interrupted run leaves a month missing, never partial.
    """
    fact = warehouse.read(MONTHLY_FACT_TABLE)
    existing_months = {
        row.order_month for row in fact.select("order_month").distinct().collect()
    }
    missing_lines = lines.where(_not_in_months(existing_months))
    with staged(
        resolve_dimension_keys(missing_lines, dim_dfs), "backfill"
    ) as candidates:
        # Semi-join existing keys to the candidates first to avoid shuffling the whole fact table.
        existing_keys = fact.select(FACT_KEY).join(candidates, FACT_KEY, "semi")
        new_rows = _repartition_by_month(
            candidates.join(existing_keys, FACT_KEY, "anti"), backfilled=True
        )
        writer = new_rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("order_month").parquet(warehouse.path(MONTHLY_FACT_TABLE))


def get_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Return the line count, total sales and backfill flag for each stored month."""
    return (
        warehouse.read(MONTHLY_FACT_TABLE)
        .groupBy(*year_and_month("order_date"))
        .agg(line_count(), total_sales(), bool_or("backfilled").alias("backfilled"))
    )


def _not_in_months(months: Set[int]) -> Column:
    """Build a filter excluding the yyyymm ``months``, using date ranges for predicate pushdown."""
    next_months = {
        key + 1 if key % 100 < 12 else (key // 100 + 1) * 100 + 1 for key in months
    }
    day, predicate = col("order_date"), lit(True)
    for start, end in zip(sorted(months - next_months), sorted(next_months - months)):
        predicate &= (day < date_from_key(f"{start}01")) | (
            day >= date_from_key(f"{end}01")
        )
    return predicate


def _repartition_by_month(df: DataFrame, *, backfilled: bool) -> DataFrame:
    """Rebalance by month to avoid small files while still splitting large months across tasks."""
    new_columns = {
        "backfilled": lit(backfilled),
        "order_month": month_key("order_date"),
    }
    return df.withColumns(new_columns).hint("rebalance", "order_month")
