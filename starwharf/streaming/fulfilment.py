"""Streaming jobs that track order fulfilment in the feed, from placement to shipment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    date_add,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from starwharf import storage
from starwharf.functions.line_facts import is_late
from starwharf.functions.measures import late_lines, line_count, total_sales
from starwharf.functions.raw_text import clean_column, get_source_columns
from starwharf.operators.dedup import deduplicate_by_key
from starwharf.operators.joins import join_lookups
from starwharf.operators.ranges import key_range_filter
from starwharf.schemas import FEED_VERSION_COLUMNS
from starwharf.sources.sinks import UpsertTable
from starwharf.sources.warehouse import Warehouse
from starwharf.streaming.job import StreamJob

MAX_SCHEDULED_SHIPPING_DAYS = 365


class OrderProgress(StreamJob):
    """Aggregate each order's fulfilment status from the latest version of its lines.

    Lines are stored as table rows rather than as a list in per-order state, so an order of any
    size is distributed across tasks. Only the orders in the current micro-batch are recomputed.
    The table is sorted by order id, so only the matching key ranges are scanned.
    """

    name = "order_progress"
    line_key = ("order_id", "order_item_id")
    typed = (*line_key, "shipping_date", "days_ship_real", "days_ship_sched", "sales")
    reads = (*get_source_columns(*typed), *FEED_VERSION_COLUMNS)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.lines = UpsertTable(
            warehouse, "feed/lines", self.line_key, FEED_VERSION_COLUMNS
        )
        self.orders = UpsertTable(warehouse, "feed/orders", ["order_id"])

    def transform(self, source_df: DataFrame) -> DataFrame:
        return (
            source_df.select(*map(clean_column, self.typed), *FEED_VERSION_COLUMNS)
            .dropna(subset=self.line_key)
            .select(
                *self.line_key,
                *FEED_VERSION_COLUMNS,
                isnotnull("shipping_date").alias("is_shipped"),
                is_late().alias("is_late"),
                "sales",
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with storage.cached(batch_df) as messages_df:
            latest_df = deduplicate_by_key(
                messages_df,
                self.line_key,
                [desc(name) for name in FEED_VERSION_COLUMNS],
            )
            self.lines.upsert(latest_df, batch_id)
            self.orders.upsert(
                self._progress_of(messages_df.select("order_id").distinct()), batch_id
            )

    def read(self) -> DataFrame:
        return self.orders.read()

    def _progress_of(self, order_ids_df: DataFrame) -> DataFrame:
        in_key_range = key_range_filter(order_ids_df, "order_id")

        def filter_to_orders(lines_df: DataFrame) -> DataFrame:
            pruned_df = lines_df.where(in_key_range)
            return join_lookups(
                pruned_df,
                [(order_ids_df, ["order_id"])],
                spread_by="order_item_id",
                how="inner",
            )

        return (
            self.lines.read_part(filter_to_orders)
            .groupBy("order_id")
            .agg(
                line_count(),
                count_if("is_shipped").alias("shipped_lines"),
                late_lines(),
                total_sales(),
                F.max("sent_at").alias("last_sent_at"),
                bool_and("is_shipped").alias("is_complete"),
            )
        )


class OverdueLines(StreamJob):
    """Maintain alerts for order lines that were not reported as shipped by their due date.

    The job uses event time: the as-of date is the latest ``sent_at`` date in the feed. A line
    that is not yet due stays in a watch list until the as-of date passes its due date. An alert
    is retracted if a later message invalidates it.
    """

    name = "overdue_lines"
    typed = ("order_item_id", "order_date", "shipping_date", "days_ship_sched")
    reads = (*get_source_columns(*typed), "sent_at")
    # State has an entry for every line ever seen, so use RocksDB to keep it off the JVM heap.
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.alerts = UpsertTable(warehouse, "feed/overdue_alerts", ["order_item_id"])
        self.watched = UpsertTable(warehouse, "feed/watched_lines", ["order_item_id"])

    def transform(self, source_df: DataFrame) -> DataFrame:
        scheduled_days = col("days_ship_sched")
        sent_date = col("sent_at").cast("date")
        is_shipped = isnotnull("shipping_date")
        is_placement = ~is_shipped & scheduled_days.between(
            0, MAX_SCHEDULED_SHIPPING_DAYS
        )
        due_date = date_add("order_date", scheduled_days.try_cast("int"))
        return (
            source_df.select(*map(clean_column, self.typed), "sent_at")
            .groupBy("order_item_id")
            .agg(
                F.min(when(is_placement, due_date)).alias("due_date"),
                F.min(when(is_shipped, sent_date)).alias("reported_on"),
                F.max(sent_date).alias("last_sent_on"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stage instead of caching: a cache can be recomputed, which would reopen the state store.
        with storage.staged(batch_df, "changed-lines") as lines_df:
            as_of_date = self._today(lines_df, batch_id)
            # Messages with a null order_item_id only advance event time.
            self._judge(
                lines_df.dropna(subset="order_item_id").drop("last_sent_on"),
                as_of_date,
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _judge(self, lines_df: DataFrame, as_of_date: date, batch_id: int) -> None:
        is_past_due = col("due_date") < as_of_date
        is_unreported_or_late = isnull("reported_on") | (
            col("reported_on") > col("due_date")
        )
        if self.watched.exists():
            newly_overdue_df = self.watched.read().where(is_past_due)
            lines_df = lines_df.unionByName(
                newly_overdue_df.join(lines_df, "order_item_id", "anti")
            )
        in_key_range = key_range_filter(lines_df, "order_item_id")
        # Write alerts first: if the job fails between writes, the watch list still has its lines.
        _upsert_or_delete_lines(
            self.alerts,
            lines_df,
            is_unreported_or_late & is_past_due,
            in_key_range,
            batch_id,
        )
        _upsert_or_delete_lines(
            self.watched,
            lines_df,
            is_unreported_or_late & ~is_past_due,
            in_key_range,
            batch_id,
        )

    def _today(self, batch_df: DataFrame, batch_id: int) -> date:
        """Advance and return the as-of date. It is saved per batch so retries get the same date."""
        spark = self.warehouse.spark
        clock_dir = self.warehouse.path("feed/clock")
        previous_state = storage.read_json(
            spark, f"{clock_dir}/{batch_id - 1}.json"
        ) or {"today": None}
        max_event_date = greatest(
            F.max("last_sent_on"), lit(previous_state["today"]).cast("date")
        )
        as_of_date = batch_df.agg(max_event_date).first()[0]
        storage.write_json(spark, f"{clock_dir}/{batch_id}.json", {"today": as_of_date})
        return as_of_date


def _upsert_or_delete_lines(
    table: UpsertTable,
    lines_df: DataFrame,
    should_keep: Column,
    in_key_range: Column,
    batch_id: int,
) -> None:
    """Upsert the lines that match ``should_keep`` and delete the others if they are in the table."""
    should_keep = should_keep.eqNullSafe(True)
    changes_df = lines_df.where(should_keep)
    if table.exists():
        existing_df = table.read_part(lambda df: df.where(in_key_range))
        changes_df = changes_df.unionByName(
            lines_df.where(~should_keep).join(existing_df, table.key, "semi")
        )
    table.upsert(changes_df, batch_id, keep=should_keep)
