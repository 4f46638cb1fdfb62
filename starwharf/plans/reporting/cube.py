"""Precompute the main measures for every combination of report filters."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starwharf.functions import measures as m
from starwharf.operators.rollup import aggregate_grouping_sets
from starwharf.sources.star import StarSchema

FILTER_COLUMNS = (
    "year",
    "market",
    "department_name",
    "customer_segment",
    "shipping_mode",
)


def summary_cube(
    star: StarSchema, filters: Sequence[str] = FILTER_COLUMNS
) -> DataFrame:
    """Aggregate over every grouping set of ``filters``, which should be low-cardinality columns.

    ``rolled_up`` is a bitmask of rolled-up columns, with the first column in the highest bit.
    """
    grouping_sets = [
        subset
        for size in range(len(filters) + 1)
        for subset in combinations(filters, size)
    ]
    additive_measures = [
        m.line_count(),
        m.total_sales(),
        m.total_profit(),
        m.late_lines(),
    ]
    totals = aggregate_grouping_sets(
        star.lines(*filters),
        filters,
        grouping_sets,
        additive_measures,
        "order_id",
        star.fact,
    )
    return totals.select(
        "rolled_up",
        *filters,
        "line_count",
        col("distinct_count").alias("total_orders"),
        "total_sales",
        "total_profit",
        "late_lines",
    )
