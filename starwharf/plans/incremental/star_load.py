"""Incrementally load typed order lines into a star schema, preserving existing surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from starwharf.functions.numbers import zero_if_null
from starwharf.operators.calendar import calendar
from starwharf.operators.joins import join_null_safe, join_lookups
from starwharf.plans.gold import checks
from starwharf.plans.gold.build import with_fact_columns, add_surrogate_keys
from starwharf.schemas import DIMENSIONS, LINE_VALUE_COLUMNS, Dimension
from starwharf.session import run_in_parallel
from starwharf.sources.increments import (
    FACT_KEY,
    calendar_store,
    dimension_store,
    fact_store,
    get_incremental_warehouse,
)
from starwharf.sources.journal import Journal
from starwharf.sources.star import StarSchema
from starwharf.sources.warehouse import FACT_TABLE, Warehouse

FACT_COLUMNS = (
    FACT_KEY,
    "order_id",
    *[dimension.key for dimension in DIMENSIONS],
    *LINE_VALUE_COLUMNS,
)


def copy_star(star: StarSchema, warehouse: Warehouse) -> None:
    """Validate a star schema's keys and copy it into the warehouse, unless one already exists."""
    if fact_store(warehouse).exists():
        return
    _check_keys(star.fact, {d: star.members(d) for d in DIMENSIONS}, warehouse)
    run_in_parallel(
        warehouse.spark,
        *[
            partial(dimension_store(warehouse, d).append, star.members(d), 0)
            for d in DIMENSIONS
        ],
    )
    fact_store(warehouse).upsert(star.fact.select(*FACT_COLUMNS), 0)


def load(lines: DataFrame, warehouse: Warehouse, load_id: str | None = None) -> None:
    """Load typed lines into the star schema, deduplicating loads by ``load_id`` or by content."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_lines(batch, warehouse, batch_id)

    Journal(get_incremental_warehouse(warehouse), "star", apply_batch).load(
        lines, load_id
    )


def extend_dimension(
    lines: DataFrame, dimension: Dimension, warehouse: Warehouse
) -> DataFrame:
    """Append new members found in ``lines`` and return the full dimension.

    Surrogate keys continue from the current maximum. This is idempotent, so needs no load journal.
    """
    table = dimension_store(warehouse, dimension)
    existing = table.read()
    incoming = lines.select(*dimension.attributes).distinct()
    matched = _get_referenced_members(lines, dimension, existing)
    new_members = add_surrogate_keys(
        join_null_safe(incoming, matched, dimension.attributes, "anti"), dimension
    )
    if not new_members.isEmpty():
        key = col(dimension.key) + zero_if_null(
            existing.agg(F.max(dimension.key)).scalar()
        )
        table.append(new_members.withColumn(dimension.key, key), table.last_batch() + 1)
    return table.read()


def extend_calendar(lines: DataFrame, warehouse: Warehouse) -> None:
    """Extend a rebuilt date dimension to cover the dates in ``lines`` without gaps."""
    table = calendar_store(warehouse)
    existing_dates = table.read().select("full_date")
    required_dates = calendar(
        existing_dates.union(lines.select("order_date")), "full_date"
    )
    new_dates = required_dates.join(existing_dates, "full_date", "anti")
    if not new_dates.isEmpty():
        table.append(new_dates, table.last_batch() + 1)


def resolve_dimension_keys(
    lines: DataFrame, dim_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Look up surrogate keys and return fact rows, dropping lines with a null fact key.

    Lines are joined on all dimension attributes to prevent fan-out. If a dimension contains
    duplicate members, the lowest (oldest) key is used.
    """
    join_keys = {d: f"_{d.key}_member" for d in dim_dfs}
    lookups = [
        (
            _get_referenced_members(lines, d, dim_df)
            .dropna(subset=d.match_on)
            .groupBy(struct(*d.attributes).alias(join_keys[d]))
            .agg(F.min(d.key).alias(d.key)),
            [join_keys[d]],
        )
        for d, dim_df in dim_dfs.items()
    ]
    keyed_lines = lines.where(isnotnull(FACT_KEY)).withColumns(
        {name: struct(*d.attributes) for d, name in join_keys.items()}
    )
    return join_lookups(keyed_lines, lookups, spread_by=FACT_KEY).select(*FACT_COLUMNS)


def upsert_lines(lines: DataFrame, warehouse: Warehouse, batch_id: int) -> DataFrame:
    """Upsert a batch of new and restated lines and return the fact table. Batch ids start at 1.

    Dimensions are written first so that readers never see an orphaned foreign key. Only the keys
    in this batch are validated, since it cannot affect the others.
    """
    last_batch_ids = {d: dimension_store(warehouse, d).last_batch() for d in DIMENSIONS}
    tasks = [partial(extend_dimension, lines, d, warehouse) for d in DIMENSIONS]
    is_rebuilt = warehouse.has(FACT_TABLE)
    if is_rebuilt:
        tasks.append(partial(extend_calendar, lines, warehouse))
    dim_dfs = dict(zip(DIMENSIONS, run_in_parallel(warehouse.spark, *tasks)))
    new_members = {
        d: df.where(col("batch_id") > last_batch_ids[d]) for d, df in dim_dfs.items()
    }
    _check_keys(lines.dropna(subset=FACT_KEY), new_members, warehouse)

    table = fact_store(warehouse)
    fact_rows = resolve_dimension_keys(lines, dim_dfs)
    table.upsert(with_fact_columns(fact_rows) if is_rebuilt else fact_rows, batch_id)
    return table.read()


def _get_referenced_members(
    lines: DataFrame, dimension: Dimension, dim_df: DataFrame
) -> DataFrame:
    """Return the members that match ``lines``, so a small batch avoids shuffling the rest."""
    line_attributes = lines.select(*dimension.attributes).distinct()
    return join_null_safe(dim_df, line_attributes, dimension.attributes, "semi")


def _check_keys(
    fact: DataFrame, dim_dfs: Mapping[Dimension, DataFrame], warehouse: Warehouse
) -> None:
    dim_keys = {f"{d.table}_key": (df, d.key) for d, df in dim_dfs.items()}
    results = checks.check_primary_keys({**dim_keys, "fact_key": (fact, FACT_KEY)})
    checks.record("load_checks", results, warehouse, strict=True)
