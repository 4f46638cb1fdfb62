"""Exactly-once streaming ingestion of CSV exports and feed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit, nullif

from starwharf.operators.ranges import key_range_filter
from starwharf.operators.reshape import union_all
from starwharf.plans.bronze.load import rejected, filter_valid_records
from starwharf.session import run_in_parallel
from starwharf.sources.exports import LARGE_FILE_BYTES, read_files_by_position
from starwharf.sources.sinks import AppendTable
from starwharf.sources.warehouse import Warehouse
from starwharf.storage import cached
from starwharf.streaming.job import StreamJob


class ExportLanding(StreamJob):
    """Append records from ``exports.stream_new_files`` to the raw layer or the quarantine table."""

    name = "export_landing"

    def __init__(
        self, warehouse: Warehouse, large_file_bytes: int = LARGE_FILE_BYTES
    ) -> None:
        super().__init__(warehouse)
        self.large_file_bytes = large_file_bytes
        self.landed = AppendTable(warehouse, "landing/orders_raw")
        self.quarantine = AppendTable(warehouse, "landing/quarantine")

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            read_files_by_position(batch_df, self.large_file_bytes)
        ) as records_df:
            valid_df = filter_valid_records(records_df).drop("problem", "record")
            run_in_parallel(
                records_df.sparkSession,
                lambda: self.landed.append(valid_df, batch_id),
                lambda: self.quarantine.append(rejected(records_df), batch_id),
            )

    def read(self) -> DataFrame:
        """Count landed rows, quarantined rows and distinct landed order ids per file."""
        schema = "file_name string, order_id string, problem string"
        empty_df = self.warehouse.spark.createDataFrame([], schema).limit(0)
        output_dfs = [
            table.read() for table in (self.landed, self.quarantine) if table.exists()
        ]
        records_df = union_all([empty_df, *output_dfs])
        return records_df.groupBy("file_name").agg(
            count_if(isnull("problem")).alias("landed_rows"),
            count("problem").alias("quarantined_rows"),
            count_distinct(nullif("order_id", lit(""))).alias("distinct_order_ids"),
        )


class FeedDedup(StreamJob):
    """Deduplicate feed messages, keeping the first occurrence of each.

    Duplicates can arrive arbitrarily late, so a state store would have to retain every id
    indefinitely. The output table already has these ids, so each batch is anti-joined against it
    instead. The table is sorted by id, so a batch scans only the matching key ranges.
    """

    name = "feed_dedup"
    reads = ("feed_id", "sent_at", "received_at", "order_id", "order_item_id", "sales")

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.messages = AppendTable(warehouse, "feed/messages", ["feed_id"])

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.select(*self.reads)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Duplicates are identical rows, so each task deduplicates map-side before the shuffle.
        new_df = batch_df.distinct()
        if self.messages.exists():
            existing_df = self.messages.read().where(
                key_range_filter(batch_df, "feed_id")
            )
            # Semi-join on the batch's ids first, so a small batch does not shuffle the history.
            new_df = new_df.join(
                existing_df.join(new_df, "feed_id", "semi"), "feed_id", "anti"
            )
        self.messages.append(new_df, batch_id)

    def read(self) -> DataFrame:
        return self.messages.read().drop("batch_id")
