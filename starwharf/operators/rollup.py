"""Compute sums and an exact distinct count over many grouping sets at about the cost of one.

Native grouping sets with a distinct count replicate every row once per set before the shuffle.
Sums do not need this, since they can be re-aggregated from the finest grain. A distinct count is
also additive across any column in which the counted id has a single value, and most orders vary
in at most one column. Each id is therefore rolled up only over the columns it varies in, and the
remaining columns are rolled up from partial aggregates.

Column sets are represented as bitmasks, with the first column as the most significant bit.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    row_number,
    when,
)

from starwharf.functions.literals import isin_null_safe
from starwharf.operators.joins import find_hot_keys
from starwharf.operators.reshape import union_all

# Ids with more rows than this are hot keys and are pre-aggregated before the shuffle by id.
MAX_ROWS_PER_ID = 5_000

# Bitmask of the grouping set that includes all columns.
_FINEST = 0


def grouping_mask(columns: Sequence[str], grouping_set: Collection[str]) -> int:
    """Return the bitmask of ``columns`` not in ``grouping_set``, like Spark's ``grouping_id``."""
    return sum(
        bit for name, bit in _column_bits(columns).items() if name not in grouping_set
    )


def aggregate_grouping_sets(
    rows: DataFrame,
    columns: Sequence[str],
    grouping_sets: Collection[Collection[str]],
    sum_exprs: Sequence[Column],
    id_col: str,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Aggregate by each of ``grouping_sets``, which are low-cardinality subsets of ``columns``.

    The result has the set's ``rolled_up`` bitmask, the grouping columns, the additive aggregates
    ``sum_exprs``, and ``distinct_count``, the number of distinct ids in the non-null ``id_col``.

    Rows are shuffled once, by id, unless their id is a hot key. The call eagerly runs a job to find
    hot keys, using ``ids`` if given: a cheaper source of ``id_col``, such as the fact table before
    its joins.
    """
    bits = _column_bits(columns)
    masks = [grouping_mask(columns, grouping_set) for grouping_set in grouping_sets]
    sum_fields = rows.agg(*sum_exprs).schema.fields
    merge_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in sum_fields
    ]
    hot_keys = find_hot_keys(rows if ids is None else ids, [id_col], MAX_ROWS_PER_ID)
    branches = [(rows, sum_exprs)]
    if hot_key_values := [row[id_col] for row in hot_keys.collect()]:
        # The filter is pushed down to the scan, so each branch computes only its own rows.
        is_hot = isin_null_safe(col(id_col), hot_key_values).eqNullSafe(True)
        pre_aggregated = rows.where(is_hot).groupBy(id_col, *columns).agg(*sum_exprs)
        branches = [(rows.where(~is_hot), sum_exprs), (pre_aggregated, merge_exprs)]
    return (
        union_all(
            _partial_aggregate(df, bits, masks, id_col, exprs) for df, exprs in branches
        )
        .groupBy("rolled_up", *columns)
        .agg(*merge_exprs, F.sum("distinct_count").alias("distinct_count"))
    )


def _partial_aggregate(
    rows: DataFrame,
    bits: Mapping[str, int],
    masks: Sequence[int],
    id_col: str,
    sum_exprs: Sequence[Column],
) -> DataFrame:
    """Compute additive partial sums and distinct counts for each grouping set."""
    replicated = _replicate_and_sort(rows, bits, masks, id_col)
    is_first_in_group = expr("_changed IS NULL OR (_changed & ~rolled_up) != 0")
    if _FINEST not in masks:
        # The finest grain can be nearly as large as the input, so skip that shuffle when unneeded.
        grouped = _expand_to_levels(replicated, bits, masks).groupBy("rolled_up", *bits)
        return grouped.agg(
            *sum_exprs, count_if(is_first_in_group).alias("distinct_count")
        )
    finest_groups = replicated.groupBy("_varying", "_done", "_changed", *bits)
    totals = _expand_to_levels(
        finest_groups.agg(*sum_exprs, count("*").alias("_rows")), bits, masks
    )
    return totals.withColumn(
        "distinct_count", when(is_first_in_group, col("_rows")).otherwise(0)
    )


def _replicate_and_sort(
    rows: DataFrame, bits: Mapping[str, int], masks: Sequence[int], id_col: str
) -> DataFrame:
    """Replicate each id's rows per subset of its ``_varying`` columns that a grouping set rolls up.

    ``_done`` is the bitmask of that subset. Within a replica, rows of the same group are adjacent,
    so ``_changed``, the columns that differ from the previous row, identifies the id's first row in
    each group. This holds whether or not the id's last varying column is rolled up, so that column
    needs no replication. Neither do rows that duplicate another row's id and grouping values.
    """
    varying_mask = coalesce(bit_or("_changed").over(Window.partitionBy(id_col)), lit(0))
    subsets_sql = _sql_array(
        [
            _sql_array({mask & varying for mask in masks})
            for varying in range(2 ** len(bits))
        ]
    )
    varying_except_last = expr("_varying & (_varying - 1)")
    is_duplicate = col("_repeats")
    changed_in_replica = _changed_columns_mask(bits, id_col, "_repeats", "_done")
    return (
        rows.withColumn("_changed", _changed_columns_mask(bits, id_col))
        .withColumns({"_repeats": expr("_changed <=> 0"), "_varying": varying_mask})
        .withColumn("_varying", when(is_duplicate, 0).otherwise(varying_except_last))
        .withColumn("_done", explode(expr(f"{subsets_sql}[_varying]")))
        .withColumns(_nullify_rolled_up(bits, "_done"))
        .withColumn("_changed", when(is_duplicate, 0).otherwise(changed_in_replica))
    )


def _changed_columns_mask(bits: Mapping[str, int], *partition_cols: str) -> Column:
    """Return the bitmask of columns that differ from the previous row; null for the first row."""
    window = Window.partitionBy(*partition_cols).orderBy(
        *sorted(bits, key=bits.get, reverse=True)
    )
    changed_mask = sum(
        when(col(name).eqNullSafe(lag(name).over(window)), 0).otherwise(bit)
        for name, bit in bits.items()
    )
    return when(row_number().over(window) > 1, changed_mask)


def _expand_to_levels(
    rows: DataFrame, bits: Mapping[str, int], masks: Sequence[int]
) -> DataFrame:
    """Emit each row once per grouping set whose rolled-up ``_varying`` columns equal ``_done``."""
    return (
        rows.withColumn("rolled_up", explode(expr(_sql_array(masks))))
        .where("(rolled_up & _varying) = _done")
        .withColumns(_nullify_rolled_up(bits, "rolled_up"))
    )


def _column_bits(columns: Sequence[str]) -> dict[str, int]:
    return {name: 2**position for position, name in enumerate(reversed(columns))}


def _nullify_rolled_up(bits: Mapping[str, int], mask: str) -> dict[str, Column]:
    return {
        name: expr(f"if(({mask} & {bit}) = 0, {name}, NULL)")
        for name, bit in bits.items()
    }


def _sql_array(items: Collection[object]) -> str:
    return f"array({', '.join(map(str, items))})"
