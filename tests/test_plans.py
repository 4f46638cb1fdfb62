"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from starwharf.catalog import JOBS
from starwharf.operators.joins import join_lookups
from starwharf.operators.ranges import key_range_filter
from starwharf.operators.rollup import aggregate_grouping_sets
from starwharf.plans.gold.build import build_star
from starwharf.plans.reporting.cube import summary_cube
from starwharf.plans.reporting.selection import evaluate
from starwharf.plans.reporting.slices import core_measures
from starwharf.plans.silver.clean import SOURCE_COLUMNS, clean_orders
from starwharf.sources.sinks import AppendTable
from starwharf.sources.star import StarSchema
from starwharf.sources.tables import read_table
from tests.support import line, rows, table


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys, settings):
    settings("spark.sql.maxMetadataStringLength", 10_000)
    settings("spark.sql.debug.maxToStringFields", 100)

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def test_cleaning_partially_deduplicates_before_single_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(clean_orders(read_table(spark, data_dir, "orders_raw")))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)
    assert get_scanned_columns(plan) == set(SOURCE_COLUMNS)
    assert "Python" not in plan


def test_report_prunes_unused_columns_and_dimensions(spark, data_dir, plan_of):
    plan = plan_of(JOBS["region_on_time_rate"](spark, data_dir))
    required_columns = {
        "geo_key",
        "order_region",
        "days_ship_real",
        "days_ship_sched",
        "late_delivery_risk",
    }
    assert get_scanned_columns(plan) == required_columns
    assert plan.count("BroadcastHashJoin") == 1


def test_calendar_columns_require_no_join(spark, data_dir, plan_of):
    assert "Join" not in plan_of(JOBS["monthly_sales_trend"](spark, data_dir))


def test_top_n_avoids_global_sort(spark, data_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        JOBS["top_products_by_profit"](spark, data_dir)
    )


def test_report_filters_are_pushed_down(spark, data_dir, plan_of):
    filters = {"shipping_mode": "Air", "market": "EAST"}
    plan = plan_of(
        evaluate(StarSchema.at(spark, data_dir), ["total_sales"], where=filters)
    )
    assert "EqualTo(shipping_mode,Air)" in plan
    assert "EqualTo(market,EAST)" in plan


def test_date_filters_prune_partitions_of_built_star(warehouse, plan_of):
    build_star(
        table("order_lines", [line(1), line(2, order_date="2024-01-01")]), warehouse
    )
    year_df = evaluate(
        StarSchema.built(warehouse), ["line_count"], where={"year": 2024}
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*order_year#\d+ = 2024", plan_of(year_df)
    )
    assert rows(year_df) == [(1,)]

    day_df = evaluate(
        StarSchema.built(warehouse), ["line_count"], where={"full_date": "2023-01-05"}
    )
    plan = plan_of(day_df)
    assert re.search(r"PartitionFilters: \[[^]]*order_year#\d+ >= 2023", plan)
    assert "LessThanOrEqual(date_key,20230105)" in plan
    assert rows(day_df) == [(1,)]


def test_month_filter_is_pushed_down_as_date_range_on_stored_star(
    spark, data_dir, plan_of
):
    filters = {"year": 2024, "month": 2}
    plan = plan_of(
        evaluate(StarSchema.at(spark, data_dir), ["total_sales"], where=filters)
    )
    assert "GreaterThanOrEqual(order_date,2024-02-01)" in plan
    assert "LessThanOrEqual(order_date,2024-02-29)" in plan


@pytest.mark.usefixtures("no_broadcast")
def test_dimension_too_large_to_broadcast_uses_salted_join(spark, data_dir, plan_of):
    plan = plan_of(JOBS["segment_order_value"](spark, data_dir))
    assert re.search(r"SortMergeJoin \[customer_key#\w+, _salt", plan)


@pytest.mark.usefixtures("no_broadcast")
def test_sliced_measures_join_customer_dimension_once(spark, data_dir, plan_of):
    plan = plan_of(JOBS["core_measures_by_slice"](spark, data_dir))
    assert len(re.findall(r"SortMergeJoin \[customer_key", plan)) == 1


def test_sliced_measures_do_not_shuffle_cross_slice_subtotals(spark, data_dir, plan_of):
    plan = plan_of(JOBS["core_measures_by_slice"](spark, data_dir))
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == {
        "order_id",
        "rolled_up",
    }


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("measures", [summary_cube, core_measures])
def test_order_counts_share_one_shuffle_across_grouping_sets(
    spark, data_dir, plan_of, measures
):
    plan = plan_of(measures(StarSchema.at(spark, data_dir)))
    assert plan.count("Exchange hashpartitioning(order_id") == 1


def test_only_hot_keys_are_pre_aggregated_before_shuffle(spark, plan_of):
    lines_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -7, id) AS key", "id % 2 AS label"
    )
    totals_df = aggregate_grouping_sets(
        lines_df, ["label"], [[]], [F.count("*").alias("n")], "key"
    )
    _, pre_aggregation_plan = re.split(
        r"HashAggregate\(keys=\[key#\w+, label.*partial_count", plan_of(totals_df)
    )
    assert re.search(r"Filter (?!NOT).*-7", pre_aggregation_plan)
    assert rows(totals_df, "n", "distinct_count") == [(30_000, 20_001)]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("job", ["segment_order_value", "delivery_measures_by_slice"])
def test_lines_are_pre_aggregated_before_joining_large_customer_dimension(
    spark, data_dir, plan_of, job
):
    _, pre_join_plan = plan_of(JOBS[job](spark, data_dir)).split(
        "SortMergeJoin [customer_key"
    )
    assert re.search(r"HashAggregate\(keys=\[customer_key.*partial_sum", pre_join_plan)


def test_fact_files_are_clustered_by_date_and_split_skewed_dates(warehouse, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    days = [f"2023-01-{1 + n % 28:02}" for n in range(200)] + ["2023-01-09"] * 100
    lines = [line(n, order_date=day) for n, day in enumerate(days)]
    fact_df = build_star(table("order_lines", lines), warehouse)
    by_file = fact_df.withColumn("file", input_file_name()).groupBy("file")
    file_stats = rows(
        by_file.agg(F.min("date_key"), F.max("date_key"), F.count("*")).drop("file")
    )
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(file_stats))
    assert max(count for *_, count in file_stats) < 60


def test_broadcast_joins_run_before_shuffle_joins(spark, plan_of):
    lines_df = spark.range(10**9).selectExpr("id", "id AS large", "id AS small")
    lookups = [
        (spark.range(n).toDF(name), [name])
        for name, n in [("large", 10**9), ("small", 9)]
    ]
    plan = plan_of(join_lookups(lines_df, lookups, spread_by="id"))
    assert plan.index("SortMergeJoin [large") < plan.index("BroadcastHashJoin [small")


@pytest.mark.parametrize("history", [200_000, 2_000_000])
def test_key_range_filter_bounds_scanned_rows_regardless_of_history_size(
    spark, warehouse, history
):
    history_table = AppendTable(warehouse, "history", ["id"])
    history_table.append(spark.range(history, numPartitions=2), 0)
    batch_df = spark.range(history - 50, history).union(spark.range(7, 8))
    filtered_df = history_table.read().where(key_range_filter(batch_df, "id"))
    assert len(filtered_df.collect()) == 51
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40_000
