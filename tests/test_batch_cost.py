"""Tests that the bytes read by a small batch stay roughly constant as history grows."""

import re

import pytest
from pyspark.sql.functions import col, lit

from starwharf.plans.incremental import star_load
from starwharf.schemas import CUSTOMERS, DIMENSIONS
from starwharf.sources.star import StarSchema
from starwharf.sources.warehouse import Warehouse
from starwharf.streaming.fulfilment import OrderProgress, OverdueLines
from starwharf.streaming.landing import FeedDedup
from tests.support import line, make_feed_message, star, table

BATCH_ROWS = 50
ID_COLUMNS = ("feed_id", "order_id", "order_item_id")


def replicate_with_ids(table_name, record, ids_df):
    """Replicate ``record`` once per ID in ``ids_df``, using the schema of ``table_name``."""
    template_df = table(table_name, [record])
    template_row = template_df.first()
    return ids_df.select(
        *[
            (col("id") if column in ID_COLUMNS else lit(template_row[column]))
            .cast(dtype)
            .alias(column)
            for column, dtype in template_df.dtypes
        ]
    )


def feed_into(job_type):
    def process_batch(warehouse, ids, batch_id):
        unshipped_message = make_feed_message(
            0, "2023-01-05", 0, shipping_date_dateorders=None
        )
        job = job_type(warehouse)
        job.write_batch(
            job.transform(replicate_with_ids("order_feed", unshipped_message, ids)),
            batch_id,
        )

    return pytest.param(process_batch, id=job_type.name)


def load_into_star(warehouse, ids, batch_id):
    if batch_id == 0:
        fact_df = replicate_with_ids("fact_lines", line(0), ids)
        star_load.copy_star(StarSchema(fact_df, star([]).members), warehouse)
    else:
        star_load.load(replicate_with_ids("order_lines", line(0), ids), warehouse)


@pytest.fixture
def bytes_read(spark, settings):
    """Return a callable reporting total file bytes read. Small Parquet pages keep test data small."""
    settings("parquet.page.row.count.limit", 1000)
    # Hadoop's filesystem statistics do not count vectored reads.
    settings("parquet.hadoop.vectored.io.enabled", False)
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    return lambda: statistics.get("file").getLong("bytesRead")


@pytest.mark.parametrize(
    "take", [*map(feed_into, (FeedDedup, OrderProgress, OverdueLines)), load_into_star]
)
def test_batch_bytes_read_scale_sublinearly_with_history(
    spark, tmp_path, bytes_read, take
):
    def measure_bytes_read(history_size):
        warehouse = Warehouse(spark, f"{tmp_path}/{history_size}")
        take(warehouse, spark.range(history_size, numPartitions=1), 0)
        bytes_before = bytes_read()
        new_ids_df = spark.range(history_size, history_size + BATCH_ROWS, 1, 1)
        existing_ids_df = spark.range(7, 8, 1, 1)
        take(warehouse, new_ids_df.union(existing_ids_df), 1)
        return bytes_read() - bytes_before

    assert measure_bytes_read(200_000) < 2 * measure_bytes_read(20_000)


def test_small_load_filters_customers_with_broadcast_semi_join_before_shuffle(
    spark, capsys
):
    dimension_dfs = {dimension: star([]).members(dimension) for dimension in DIMENSIONS}
    dimension_dfs[CUSTOMERS] = spark.range(10**9).selectExpr(
        "id AS customer_key", "id AS customer_id", "string(id % 3) AS customer_segment"
    )
    star_load.resolve_dimension_keys(
        table("order_lines", [line(1)]), dimension_dfs
    ).explain()
    plan_above_scan, *_ = capsys.readouterr().out.partition("Range (0, 1000000000")
    assert re.search(
        "BroadcastHashJoin .* LeftSemi", plan_above_scan.rpartition("Exchange")[2]
    )
