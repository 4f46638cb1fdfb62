"""Base class for streaming jobs: checkpoint recovery, backlog processing and table replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starwharf import storage
from starwharf.operators.reshape import union_all
from starwharf.session import default_settings, is_single_machine
from starwharf.sources.inbox import create_file_stream_reader
from starwharf.sources.sinks import AppendTable
from starwharf.sources.warehouse import Warehouse

# On a local disk, Hadoop spawns several processes for each file that Spark's default checkpoint
# file manager renames. A plain rename is equally atomic there, and Hadoop keeps its own checksums.
_LOCAL_CHECKPOINT_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in one warehouse.

    After a failure, Spark retries the last micro-batch with the same batch id. Table writes are
    idempotent per batch id, which gives exactly-once results. No job sets a watermark: orders are
    corrected long after they were placed, and late-arriving rows must not be dropped.
    """

    name: ClassVar[str]
    # The source columns that the job requires, plus an id that distinguishes rows.
    reads: ClassVar[Sequence[str]] = ("*",)
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.checkpoint = warehouse.path(f"checkpoints/{self.name}")

    @abstractmethod
    def transform(self, source_df: DataFrame) -> DataFrame:
        """Derive the stream of changes from the source stream."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables.

        Every action on ``batch_df`` rereads the source and updates the state again. A stateful
        job must run an action even for an already applied batch, and a job that runs several
        actions should cache the batch.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the output tables."""

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint with trigger interval ``every`` (default: availableNow)."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(source_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
        )
        with self._tuned():
            return writer.start()

    def catch_up(self, source_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        # A file source reads the session config while it runs, not when it starts.
        with self._tuned():
            self.start(source_df).awaitTermination()

    def replay(self, batches: Sequence[DataFrame]) -> DataFrame:
        """Replay static batches through the job, stopping after each, and return the result.

        The inbox table retains all replayed rows. If it already exists, only the rows missing
        from it are replayed, as a single batch, so the input can grow or be split differently
        between runs.
        """
        inbox = AppendTable(self.warehouse, f"inbox/{self.name}")
        pending_batches = [df.select(*self.reads) for df in batches]
        if inbox.exists():
            pending_batches = [
                union_all(pending_batches).exceptAll(inbox.read().drop("batch_id"))
            ]
        for batch_df in pending_batches:
            inbox.append(batch_df, inbox.last_batch() + 1)
            reader = create_file_stream_reader(self.warehouse.spark, batch_df.schema)
            self.catch_up(reader.parquet(inbox.path, recursiveFileLookup=True))
        return self.read()

    def _tuned(self) -> AbstractContextManager[None]:
        spark = self.warehouse.spark
        settings = dict(self.settings)
        if is_single_machine(spark):
            # Adaptive query execution tunes neither state partitions nor file listing parallelism.
            num_cores = str(spark.sparkContext.defaultParallelism)
            settings["spark.sql.shuffle.partitions"] = num_cores
            settings["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = (
                num_cores
            )
            if storage.is_local_path(spark, self.checkpoint):
                settings |= _LOCAL_CHECKPOINT_CONFIG
        return default_settings(spark, settings)
