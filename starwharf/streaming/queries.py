"""Replay the tables in a data directory through the streaming jobs.

Each table is replayed in full, split into ``deliveries`` batches. The stream stops after each
batch and restarts from its checkpoint for the next. Typed lines arrive in shipping date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starwharf.sources import archive, exports
from starwharf.sources.inbox import split_by_arrival_date
from starwharf.sources.tables import read_table
from starwharf.sources.warehouse import Warehouse
from starwharf.streaming.fulfilment import OrderProgress, OverdueLines
from starwharf.streaming.landing import ExportLanding, FeedDedup
from starwharf.streaming.monitors import DailySales, FeedQuality, RegionOnTime


def stream_export_landing(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Ingest the archived exports in arrival order and return record counts per file."""
    job = ExportLanding(Warehouse.at(spark, output))
    inbox_dir = job.warehouse.path(f"inbox/{job.name}")
    files_df = read_table(spark, data_dir, "order_exports")
    for batch_df in split_by_arrival_date(files_df, "received_at", deliveries):
        archive.restore_exports(batch_df, inbox_dir)
        job.catch_up(exports.stream_new_files(spark, inbox_dir))
    return job.read().withColumn("file_name", archive.archived_name(col("file_name")))


def stream_feed_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Deduplicate redelivered feed messages."""
    return FeedDedup(Warehouse.at(spark, output)).replay(
        _read_feed_batches(spark, data_dir, deliveries)
    )


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Maintain daily data quality metrics for delayed and invalid feed messages."""
    return FeedQuality(Warehouse.at(spark, output)).replay(
        _read_feed_batches(spark, data_dir, deliveries)
    )


def stream_order_progress(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Track the fulfilment status of each order in the feed."""
    return OrderProgress(Warehouse.at(spark, output)).replay(
        _read_feed_batches(spark, data_dir, deliveries)
    )


def stream_overdue_lines(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Maintain alerts for order lines in the feed that missed their due date."""
    return OverdueLines(Warehouse.at(spark, output)).replay(
        _read_feed_batches(spark, data_dir, deliveries)
    )


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Maintain daily totals per market from the typed order lines."""
    job = DailySales(Warehouse.at(spark, output))
    lines_df = read_table(spark, data_dir, "order_lines")
    return job.replay(split_by_arrival_date(lines_df, "shipping_date", deliveries))


def stream_region_on_time(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Maintain each region's four-week on-time rate and status colour from the fact table."""
    job = RegionOnTime(
        Warehouse.at(spark, output), read_table(spark, data_dir, "dim_geography")
    )
    lines_df = read_table(spark, data_dir, "fact_lines")
    return job.replay(split_by_arrival_date(lines_df, "shipping_date", deliveries))


def _read_feed_batches(
    spark: SparkSession, data_dir: str, deliveries: int
) -> list[DataFrame]:
    return split_by_arrival_date(
        read_table(spark, data_dir, "order_feed"), "received_at", deliveries
    )
