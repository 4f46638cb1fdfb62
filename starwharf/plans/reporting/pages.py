"""Datasets for the three report pages and the denormalized extract for reporting tools."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    grouping,
    lit,
    struct,
    when,
)

from starwharf.functions import measures as m
from starwharf.operators.joins import join_null_safe
from starwharf.operators.reshape import union_all
from starwharf.session import run_in_parallel
from starwharf.sources.star import StarSchema
from starwharf.sources.warehouse import Warehouse, require_row_count

EXTRACT_TABLE = "extracts/report_model"
EXTRACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "date_key",
    "customer_id",
    "customer_segment",
    "product_name",
    "category_name",
    "department_name",
    "market",
    "order_region",
    "order_country",
    "shipping_mode",
    "quantity",
    "sales",
    "profit",
    "delivery_days",
    "is_late",
)


class Chart(NamedTuple):
    """A visual that shows one measure grouped by the ``label`` column."""

    visual: str
    label: str
    measure: m.Measure


def build_executive_page(star: StarSchema) -> DataFrame:
    """Build the KPI cards, sales by year and by region, and profit by category."""
    charts_df = _build_charts(
        star,
        Chart("sales_by_year", "year", m.total_sales),
        Chart("sales_by_region", "order_region", m.total_sales),
        Chart("profit_by_category", "category_name", m.total_profit),
    )
    cards_df = _build_cards(
        star, m.total_sales, m.total_profit, m.total_orders, m.profit_margin
    )
    return cards_df.unionByName(charts_df)


def build_delivery_page(star: StarSchema) -> DataFrame:
    """Build the KPI cards, late rate by shipping mode, on-time rate by region, and worst region."""
    visuals = array(
        lit("on_time_by_region"), when(m.is_worst_region() == 1, "worst_region")
    )
    regions_df = (
        star.lines("order_region")
        .groupBy(col("order_region").alias("member"))
        .agg(m.on_time_rate(), m.total_orders())
        .withColumn("visuals", array_compact(visuals))
        .selectExpr("explode(visuals) AS visual", "member", "on_time_rate AS figure")
    )
    modes_df = _build_charts(star, Chart("late_by_mode", "shipping_mode", m.late_rate))
    cards_df = _build_cards(star, m.on_time_rate, m.late_orders, m.avg_delivery_days)
    return union_all([cards_df, modes_df, regions_df])


def build_customer_product_page(star: StarSchema, top: int = 10) -> DataFrame:
    """Build the tables of top products by profit and of customer segments.

    A distinct order count shuffles order IDs, so products are ranked first and orders are counted
    only for the ``top`` products.
    """
    measures = (
        m.total_sales,
        m.total_profit,
        m.total_units,
        m.total_orders,
        m.avg_order_value,
    )

    def get_member_lines(label_col: str) -> DataFrame:
        return star.lines(label_col).withColumnRenamed(label_col, "member")

    def build_table(visual: str, lines_df: DataFrame) -> DataFrame:
        aggregates = [measure() for measure in measures]
        return lines_df.groupBy(lit(visual).alias("visual"), "member").agg(*aggregates)

    product_lines_df = get_member_lines("product_name")
    top_products_df = (
        product_lines_df.groupBy("member")
        .agg(m.total_profit())
        .orderBy(desc_nulls_last("total_profit"), asc_nulls_last("member"))
        .limit(top)
    )
    top_product_lines_df = join_null_safe(
        product_lines_df, broadcast(top_products_df), ["member"], "semi"
    )
    return build_table("top_products", top_product_lines_df).union(
        build_table("segments", get_member_lines("customer_segment"))
    )


def export_model(star: StarSchema, warehouse: Warehouse) -> DataFrame:
    """Overwrite the denormalized extract; fail if its row count differs from the fact table's."""
    denormalized_df = star.lines(*EXTRACT_COLUMNS).select(*EXTRACT_COLUMNS)
    extract_df, fact_row_count = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(EXTRACT_TABLE, denormalized_df),
        star.fact.count,
    )
    require_row_count(EXTRACT_TABLE, extract_df.count(), fact_row_count)
    warehouse.report("report_model", rows=fact_row_count)
    return extract_df


def _build_cards(star: StarSchema, *measures: m.Measure) -> DataFrame:
    totals_df = star.fact.agg(
        *[measure().cast("double").alias(measure.name) for measure in measures]
    )
    return totals_df.unpivot(
        lit("card").alias("visual"), totals_df.columns, "member", "figure"
    )


def _build_charts(star: StarSchema, *charts: Chart) -> DataFrame:
    """Aggregate several charts in one fact table scan. Each must use a different label column."""
    label_cols = [chart.label for chart in charts]

    def build_data_point(chart: Chart) -> Column:
        row = struct(
            lit(chart.visual).alias("visual"),
            col(chart.label).cast("string").alias("member"),
            chart.measure().cast("double").alias("figure"),
        )
        return when(grouping(chart.label) == 0, row)

    return (
        star.lines(*label_cols)
        .groupingSets([[label_col] for label_col in label_cols], *label_cols)
        .agg(coalesce(*map(build_data_point, charts)).alias("point"))
        .select("point.*")
    )
