"""Streaming aggregations. State has one entry per date and dimension value, at any volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
)

from starwharf.functions import measures as m
from starwharf.functions.line_facts import is_late
from starwharf.functions.raw_text import clean_column, get_source_columns
from starwharf.operators.sizing import fits_broadcast
from starwharf.schemas import GEOGRAPHY
from starwharf.sources.sinks import UpsertTable
from starwharf.sources.warehouse import Warehouse
from starwharf.streaming.job import StreamJob

_ON_TIME_COLUMNS = ("order_item_id", "days_ship_real", "days_ship_sched")

# A stream cannot measure skew up front, so salt every key if the dimension cannot be broadcast.
_SALT_BUCKETS_PER_KEY = 64


class StreamingAggregateJob(StreamJob):
    """A streaming aggregate whose changed groups are upserted."""

    key: tuple[str, ...]

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = UpsertTable(warehouse, f"monitors/{self.name}", self.key)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.is_applied(batch_id):
            # Spark commits a retried batch only if its state has been recomputed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class DailySales(StreamingAggregateJob):
    """Aggregate sales, profit, units and late lines by order date and market from typed lines."""

    name = "daily_sales"
    key = ("order_date", "market")
    reads = (*_ON_TIME_COLUMNS, *key, "sales", "profit", "quantity")

    def transform(self, source_df: DataFrame) -> DataFrame:
        return (
            source_df.withColumn("is_late", is_late())
            .groupBy(*self.key)
            .agg(
                m.line_count(),
                m.total_sales(),
                m.total_profit(),
                m.total_units(),
                m.late_lines(),
            )
        )


class RegionOnTime(StreamingAggregateJob):
    """Compute each region's on-time rate from fact lines over four-week sliding windows.

    A new window starts every Monday.
    """

    name = "region_on_time"
    key = ("window_start", "order_region")
    reads = (*_ON_TIME_COLUMNS, "order_date", GEOGRAPHY.key)

    def __init__(self, warehouse: Warehouse, geography_df: DataFrame) -> None:
        super().__init__(warehouse)
        regions_df = geography_df.select(GEOGRAPHY.key, "order_region")
        self.shares = 1 if fits_broadcast(regions_df) else _SALT_BUCKETS_PER_KEY
        salted_df = regions_df.withColumn(
            "salt", explode(sequence(lit(0), lit(self.shares - 1)))
        )
        self.regions = broadcast(salted_df) if self.shares == 1 else salted_df

    def transform(self, source_df: DataFrame) -> DataFrame:
        # Windows align to the Unix epoch, a Thursday; a four-day offset starts them on Monday.
        ordered_at = col("order_date").cast("timestamp_ntz")
        window = F.window(
            ordered_at, "28 days", slideDuration="7 days", startTime="4 days"
        )
        return (
            source_df.withColumn(
                "salt", pmod(F.hash("order_item_id"), lit(self.shares))
            )
            .join(self.regions, [GEOGRAPHY.key, "salt"], "left")
            .select(window.alias("window"), "order_region", is_late().alias("is_late"))
            .groupBy(
                col("window.start").cast("date").alias("window_start"), "order_region"
            )
            .agg(m.line_count(), m.on_time_rate(), m.status_colour())
        )


class FeedQuality(StreamingAggregateJob):
    """Track the raw feed's volume, latency and missing or invalid values by received date."""

    name = "feed_quality"
    key = ("received_date",)
    delayed_after_seconds = 24 * 60 * 60
    required = {
        "no_order_id": "order_id",
        "no_item_id": "order_item_id",
        "no_order_date": "order_date",
        "no_sales": "sales",
    }
    reads = (
        "feed_id",
        "sent_at",
        "received_at",
        *get_source_columns(*required.values()),
    )

    def transform(self, source_df: DataFrame) -> DataFrame:
        flagged_df = source_df.select(
            col("received_at").cast("date").alias("received_date"),
            (col("received_at") - col("sent_at")).cast("decimal(18,6)").alias("delay"),
            *[
                clean_column(name).isNull().alias(null_flag)
                for null_flag, name in self.required.items()
            ],
        )
        return flagged_df.groupBy(*self.key).agg(
            count("*").alias("row_count"),
            count_if(col("delay") > self.delayed_after_seconds).alias("delayed_rows"),
            floor(F.max("delay")).cast("bigint").alias("max_delay_seconds"),
            *[count_if(null_flag).alias(null_flag) for null_flag in self.required],
            count_if(
                ~greatest(*[flagged_df[null_flag] for null_flag in self.required])
            ).alias("usable_rows"),
        )
