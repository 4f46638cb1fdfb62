"""Measures aggregated by the standard report slices.

Unlike the analyses, these keep every order line: rows with a null or unmatched dimension key are
grouped under the null member.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    grouping_id,
    lit,
    struct,
    when,
)

from starwharf.functions import measures as m
from starwharf.functions.numbers import zero_if_null, percentage, safe_divide
from starwharf.operators.joins import join_null_safe
from starwharf.operators.rollup import grouping_mask, aggregate_grouping_sets
from starwharf.plans.analysis.delivery import on_time_by_region
from starwharf.plans.reporting.selection import evaluate
from starwharf.schemas import CUSTOMERS
from starwharf.sources.star import StarSchema

SLICES = (
    "year",
    "market",
    "order_region",
    "customer_segment",
    "category_name",
    "shipping_mode",
)


def core_measures(star: StarSchema, slices: Sequence[str] = SLICES) -> DataFrame:
    """Compute sales, profit, orders, units, margin and average order value overall and by slice."""
    sums = [m.total_sales(), m.total_profit(), m.total_units()]
    grouping_sets = _build_grouping_sets(slices)
    totals_df = aggregate_grouping_sets(
        star.lines(*slices), slices, grouping_sets, sums, "order_id", star.fact
    )
    sales, profit, orders = map(col, ("total_sales", "total_profit", "distinct_count"))
    return totals_df.select(
        *_slice_and_member(slices),
        sales,
        profit,
        orders.alias("total_orders"),
        "total_units",
        safe_divide(profit, sales).alias("profit_margin"),
        safe_divide(sales, orders).alias("avg_order_value"),
    )


def compute_delivery_measures(
    star: StarSchema, slices: Sequence[str] = SLICES
) -> DataFrame:
    """Compute on-time performance, late delivery risk and delivery days overall and by slice.

    If the customer dimension is too large to broadcast, the fact table is pre-aggregated by
    customer before the join.
    """
    deferred_slices = [name for name in slices if name in CUSTOMERS.attributes]
    if deferred_slices and star.is_small(CUSTOMERS, *deferred_slices):
        deferred_slices = []
    direct_slices = [name for name in slices if name not in deferred_slices]
    result_df = _aggregate_by_slice(
        star.lines(*direct_slices),
        _build_grouping_sets(direct_slices),
        [measure() for measure in m.DELIVERY_MEASURES],
    )
    if not deferred_slices:
        return result_df

    partial_aggregates = dict.fromkeys(
        part for measure in m.DELIVERY_MEASURES for part in measure.parts
    )
    subtotals_df = star.fact.groupBy(CUSTOMERS.key).agg(
        *[part() for part in partial_aggregates]
    )
    customers_df = subtotals_df.join(star.members(CUSTOMERS), CUSTOMERS.key, "left")
    measures = [measure.from_parts() for measure in m.DELIVERY_MEASURES]
    return result_df.unionByName(
        _aggregate_by_slice(
            customers_df, _build_grouping_sets(deferred_slices)[1:], measures
        )
    )


def build_status_matrix(star: StarSchema) -> DataFrame:
    """Return the status colour for every combination of region and shipping mode."""
    measures = (m.line_count, m.on_time_rate, m.status_colour)
    aggregated_df = (
        star.lines("order_region")
        .groupBy("order_region", "shipping_mode")
        .agg(struct(*[measure() for measure in measures]).alias("figures"))
    )
    # Fill in missing combinations after aggregation, when only a few dozen rows remain.
    # The struct prevents collect_set from dropping a null shipping mode.
    mode = struct("shipping_mode")
    return (
        aggregated_df.withColumn("modes", collect_set(mode).over(Window.partitionBy()))
        .withColumn("cell", explode("modes"))
        .groupBy("order_region", "cell")
        .agg(F.max(when(col("cell") == mode, col("figures"))).alias("figures"))
        .select("order_region", "cell.shipping_mode", "figures.*")
        .withColumns({measure.name: measure.or_empty() for measure in measures})
    )


def flag_worst_regions(
    star: StarSchema, small_region_orders: int = m.SMALL_REGION_ORDERS
) -> DataFrame:
    """Flag the region with the lowest on-time rate per year and overall (null ``year``)."""
    grouping_sets = [["year", "order_region"], ["order_region"]]
    return (
        star.lines("year", "order_region")
        .groupingSets(grouping_sets, "year", "order_region")
        .agg(m.total_orders(), m.on_time_rate())
        .select("*", m.is_worst_region("year", small_region_orders=small_region_orders))
    )


def reconcile_on_time(star: StarSchema) -> DataFrame:
    """Reconcile the on-time measure with the independently computed regional analysis.

    They differ for lines with no geography, which the measure includes and the analysis excludes.
    """
    measures_df = evaluate(
        star, ["line_count", "on_time_orders", "on_time_rate"], ["order_region"]
    )
    line_count = col("line_count")
    analysis_line_count = zero_if_null("orders")
    rates_match = percentage(col("on_time_orders"), line_count).eqNullSafe(
        col("on_time_pct")
    )
    return join_null_safe(
        measures_df, on_time_by_region(star), ["order_region"], "full"
    ).select(
        "order_region",
        zero_if_null(line_count).alias("measure_lines"),
        analysis_line_count.alias("analysis_lines"),
        col("on_time_rate").alias("measure_rate"),
        col("on_time_pct").alias("analysis_pct"),
        ((zero_if_null(line_count) == analysis_line_count) & rates_match).alias(
            "agrees"
        ),
    )


def _build_grouping_sets(slices: Sequence[str]) -> list[list[str]]:
    return [[], *[[name] for name in slices]]


def _aggregate_by_slice(
    df: DataFrame, grouping_sets: list[list[str]], measures: Sequence[Column]
) -> DataFrame:
    slices = [name for grouping_set in grouping_sets for name in grouping_set]
    totals_df = df.groupingSets(grouping_sets, *slices).agg(
        grouping_id().alias("rolled_up"), *measures
    )
    return totals_df.select(
        *_slice_and_member(slices), *totals_df.columns[-len(measures) :]
    )


def _slice_and_member(slices: Sequence[str]) -> list[Column]:
    """Return each row's grouping column name (or ``total``) and its value as a string."""
    names = [
        when(col("rolled_up") == grouping_mask(slices, [name]), name) for name in slices
    ]
    values = [col(name).cast("string") for name in slices]
    return [
        coalesce(*names, lit("total")).alias("slice_name"),
        coalesce(*values, lit(None).cast("string")).alias("member"),
    ]
