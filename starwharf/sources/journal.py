"""A write-ahead log of the loads applied to a set of tables.

Each load is written to the journal under the next batch id before it is applied to any table. This
fixes the contents of the batch: after a restart, the same rows are replayed, even if the input has
since grown or is split differently.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, to_json, xxhash64

from starwharf import storage
from starwharf.operators.ranges import key_range_filter
from starwharf.sources.sinks import AppendTable
from starwharf.sources.warehouse import Warehouse


class Journal:
    """Numbers loads from 1 and passes them to ``apply``, which must be idempotent per batch id."""

    def __init__(
        self, warehouse: Warehouse, name: str, apply: Callable[[DataFrame, int], object]
    ) -> None:
        self.loads = AppendTable(warehouse, f"journal/{name}")
        self.apply = apply

    def load(self, df: DataFrame, load_id: str | None = None) -> None:
        """Apply a load, skipping duplicates by ``load_id`` or, if omitted, by content hash."""
        self._finish()
        marker_path = (
            f"{self.loads.path}/_applied/{quote(load_id or fingerprint(df), '')}.json"
        )
        if storage.read_json(df.sparkSession, marker_path) is None:
            storage.write_json(
                df.sparkSession, marker_path, {"batch_id": self._take(df)}
            )

    def load_unseen(self, df: DataFrame, key: str) -> None:
        """Apply the distinct rows whose integer ``key`` is not in any earlier load."""
        self._finish()
        if self.loads.exists():
            df = df.join(
                self.loads.read().where(key_range_filter(df, key)), key, "anti"
            )
        if not df.isEmpty():
            self._take(df.distinct().sortWithinPartitions(key))

    def _take(self, df: DataFrame) -> int:
        batch_id = max(self.loads.last_batch(), 0) + 1
        self.loads.append(df, batch_id)
        self._finish()
        return batch_id

    def _finish(self) -> None:
        """Apply the latest load, unless it is already marked as finished."""
        spark = self.loads.spark
        marker_path = f"{self.loads.path}/_finished.json"
        latest = {"batch_id": self.loads.last_batch()}
        if latest["batch_id"] > 0 and storage.read_json(spark, marker_path) != latest:
            self.apply(self.loads.read_batch(latest["batch_id"]), latest["batch_id"])
            storage.write_json(spark, marker_path, latest)


def fingerprint(df: DataFrame) -> str:
    """Return a content hash of ``df`` that is independent of row order."""
    row_json = to_json(struct("*"))
    hash_sums = [
        F.sum(xxhash64(lit(seed), row_json).cast("decimal(28,0)")) for seed in range(2)
    ]
    return "_".join(map(str, df.agg(count("*"), *hash_sums).first()))
