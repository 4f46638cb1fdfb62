"""Parquet sinks with exactly-once writes, keyed by batch id.

Each batch is written to its own ``batch_id`` partition and then committed. Readers see only
committed batches, a replayed batch is skipped, and a partially written one is overwritten on
retry. A job or stream can therefore be safely restarted at any point. Batch ids increase from 0,
the first batch defines the schema, and a table supports only one writer at a time.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit
from pyspark.sql.types import StructType

from starwharf import storage
from starwharf.errors import IncompleteTableError
from starwharf.operators.dedup import deduplicate_by_key
from starwharf.operators.joins import join_null_safe
from starwharf.operators.reshape import union_all
from starwharf.operators.sizing import estimated_bytes
from starwharf.sources.warehouse import Warehouse

# Compact once there are this many batches and the deltas reach this fraction of the snapshot's
# size. This keeps write amplification to a small factor.
COMPACT_AFTER_BATCHES = 16
COMPACT_AFTER_SHARE = 0.25

# Compact at this many batches regardless of size, before directory listing becomes slow.
MOST_PENDING_BATCHES = 1000


@dataclass(frozen=True)
class _TableState:
    """Committed table metadata. ``batches`` lists those not yet compacted into the snapshot."""

    sequence: int = 0
    last_batch: int = -1
    batches: Sequence[int] = ()
    snapshot: str | None = None
    schema: dict[str, Any] | None = None


class BatchTable(ABC):
    """Batch writes, commit tracking and compaction shared by append and upsert tables.

    A table with a ``key`` is periodically compacted into a snapshot sorted by that key. ``base``
    is an externally stored table that serves as batch 0.
    """

    version: Sequence[str] = ()

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        key: Sequence[str] = (),
        base: DataFrame | None = None,
    ) -> None:
        self.spark = warehouse.spark
        self.path = warehouse.path(table)
        self.key = list(key)
        self.base = base

    def exists(self) -> bool:
        """Return whether any batch has been committed, even an empty one."""
        return self.is_applied(0)

    def is_applied(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch_id <= self.last_batch()

    def last_batch(self) -> int:
        """Return the latest committed batch id, or -1 if there is none."""
        return self._progress().last_batch

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a committed batch."""
        return self._scan(self._progress(), [batch_id]).drop("batch_id", "_kept")

    def folders(self) -> tuple[str | None, list[str]]:
        """Return the snapshot path, if any, and the paths of the batches committed since."""
        state = self._progress()
        snapshot_path = state.snapshot and f"{self.path}/{state.snapshot}"
        return snapshot_path, [
            f"{self.path}/batch_id={batch_id}" for batch_id in state.batches
        ]

    def compact(self) -> str:
        """Compact all batches into one snapshot that any Parquet reader can use; return its path."""
        state = self._progress()
        # Alternate between two directories to avoid overwriting the snapshot being read.
        next_snapshot = "snapshot-b" if state.snapshot == "snapshot-a" else "snapshot-a"
        snapshot_path = f"{self.path}/{next_snapshot}"
        sorted_df = self._current(state).orderBy(*self.key, "batch_id")
        sorted_df.write.mode("overwrite").parquet(snapshot_path)
        self._advance(state, snapshot=next_snapshot, batches=[])
        return snapshot_path

    @abstractmethod
    def _current(self, state: _TableState) -> DataFrame:
        """Merge the base layer and the deltas into the current rows."""

    def _pending(self, state: _TableState) -> Sequence[int]:
        """Return the ids of the delta batches on top of the snapshot, base table or first batch."""
        return state.batches[0 if state.snapshot or self.base is not None else 1 :]

    def _layers(self, state: _TableState) -> list[DataFrame]:
        """Return the base layer, followed by the deltas if there are any."""
        if state.snapshot:
            base_df = self.spark.read.parquet(f"{self.path}/{state.snapshot}")
        elif self.base is not None:
            base_df = self.base.withColumn("batch_id", lit(0).cast("long"))
        else:
            base_df = self._scan(state, state.batches[:1])
        delta_batches = self._pending(state)
        return (
            [base_df, self._scan(state, delta_batches)] if delta_batches else [base_df]
        )

    def _needs_compacting(self, state: _TableState) -> bool:
        num_batches = len(state.batches)
        if not self.key or num_batches < COMPACT_AFTER_BATCHES:
            return False
        base_bytes, delta_bytes = map(estimated_bytes, self._layers(state))
        return (
            delta_bytes >= COMPACT_AFTER_SHARE * base_bytes
            or num_batches >= MOST_PENDING_BATCHES
        )

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        state = self._progress()
        if batch_id <= state.last_batch:
            return
        if self.base is not None:
            rows = rows.select(
                *[col(name).cast(dtype) for name, dtype in self.base.dtypes]
            )
        sorted_df = rows.sortWithinPartitions(*self.key) if self.key else rows
        sorted_df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        batches = [*state.batches, batch_id]
        schema = state.schema or rows.schema.jsonValue()
        state = self._advance(
            state, last_batch=batch_id, batches=batches, schema=schema
        )
        if self._needs_compacting(state):
            self.compact()

    def _scan(self, state: _TableState, batches: Sequence[int]) -> DataFrame:
        if not batches:
            raise IncompleteTableError(f"No batch has been applied to {self.path}.")
        schema = StructType.fromJson(state.schema).add("batch_id", "long")
        batch_paths = [f"{self.path}/batch_id={batch_id}" for batch_id in batches]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*batch_paths)
        )

    def _progress(self) -> _TableState:
        payloads = [
            storage.read_json(self.spark, self._note_path(slot)) for slot in (0, 1)
        ]
        states = [_TableState(**payload) for payload in payloads if payload]
        initial_state = _TableState(last_batch=-1 if self.base is None else 0)
        return max(states, key=lambda state: state.sequence, default=initial_state)

    def _advance(self, state: _TableState, **changes: Any) -> _TableState:
        state = replace(state, sequence=state.sequence + 1, **changes)
        storage.write_json(self.spark, self._note_path(state.sequence), asdict(state))
        return state

    def _note_path(self, sequence: int) -> str:
        """Return the state file path. Two files alternate, so a crash mid-write leaves one intact."""
        return f"{self.path}/_progress-{sequence % 2}.json"


class AppendTable(BatchTable):
    """An append-only table."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it has already been committed."""
        self._write(rows, batch_id)

    def read(self) -> DataFrame:
        """Read all rows, each with the ``batch_id`` that inserted it."""
        return self._current(self._progress())

    def _current(self, state: _TableState) -> DataFrame:
        return union_all(self._layers(state))


class UpsertTable(BatchTable):
    """A merge-on-read table with one row per ``key``, whose write cost scales with batch size.

    Corrections can affect rows of any age, so rewriting the partitions that a batch touches would
    rewrite nearly everything. Instead only the changed rows are written, and reads merge them with
    the latest snapshot. The first batch serves as the snapshot until :meth:`compact` writes one.

    For each key, the row with the highest ``version`` values is kept, with nulls ranked lowest.
    Ties are broken by the latest batch id.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        base: DataFrame | None = None,
    ) -> None:
        flagged_base = None if base is None else base.withColumn("_kept", lit(True))
        super().__init__(warehouse, table, key, flagged_base)
        self.version = list(version)

    def upsert(
        self, changes_df: DataFrame, batch_id: int, keep: Column | None = None
    ) -> None:
        """Upsert the rows of ``changes_df``, which must have unique keys.

        A row for which ``keep`` is not true is a tombstone that deletes its key.
        """
        self._write(
            changes_df.withColumn("_kept", lit(True) if keep is None else keep),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._current(self._progress()).drop("batch_id", "_kept")

    def read_part(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the current rows that ``key_filter`` selects by key. Only these are shuffled."""
        versions_df = key_filter(union_all(self._layers(self._progress())))
        return self._newest(versions_df).where("_kept").drop("batch_id", "_kept")

    def _current(self, state: _TableState) -> DataFrame:
        delta_batches = self._pending(state)
        if not delta_batches:
            return self._layers(state)[0].where("_kept")
        base_df, changes_df = self._layers(state)
        changed_keys_df = changes_df.select(*self.key)
        if self.version:
            versioned_base_df = base_df.dropna(how="all", subset=self.version)
            changes_df = changes_df.unionByName(
                join_null_safe(versioned_base_df, changed_keys_df, self.key, "semi")
            )
        if self.version or len(delta_batches) > 1:
            changes_df = self._newest(changes_df)
        return (
            join_null_safe(base_df, changed_keys_df, self.key, "anti")
            .unionByName(changes_df)
            .where("_kept")
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        newest_first = [desc_nulls_last(name) for name in (*self.version, "batch_id")]
        return deduplicate_by_key(versions_df, self.key, newest_first)
