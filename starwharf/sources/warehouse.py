"""A job's output directory: plain Parquet tables named ``<layer>/<table>``, and run reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwharf import storage
from starwharf.errors import IncompleteTableError, RowCountError
from starwharf.schemas import Dimension

log = logging.getLogger(__name__)

BRONZE_EXPORTS_PATH = "bronze/exports"
RAW_TABLE = f"{BRONZE_EXPORTS_PATH}/table=orders_raw"
CLEAN_TABLE = "silver/orders_clean"
CALENDAR_TABLE = "gold/dim_date"
FACT_TABLE = "gold/fact_sales"
FACT_PARTITION = "order_year"

# Written to a table's directory after its last data file, and deleted when an overwrite starts.
_COMPLETION_MARKER = "_complete.json"


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables under ``root``.

    With a ``run_id`` a job can be resumed: :meth:`build` skips the tables that an earlier
    attempt with the same id completed. Without one, every table is rebuilt.
    """

    spark: SparkSession
    root: str
    run_id: str | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, run_id: str | None = None
    ) -> Warehouse:
        """Open the warehouse at ``root``, or an empty one in shared storage if no root is given."""
        root = root or storage.make_unique_path(spark, "warehouse")
        log.info("writing to %s", root)
        return cls(spark, root.rstrip("/"), run_id)

    def path(self, name: str) -> str:
        """Return the path of a table, model or report."""
        return f"{self.root}/{name}"

    def has(self, table: str) -> bool:
        """Return whether a table has been completely written."""
        return self._note(f"{table}/{_COMPLETION_MARKER}") is not None

    def read(self, table: str) -> DataFrame:
        """Read a table, raising ``IncompleteTableError`` if it has no completion marker."""
        return self._scan(table, StructType.fromJson(self._completion(table)["schema"]))

    def completed_at(self, table: str) -> datetime:
        """Return the time at which a table's last write completed."""
        return datetime.fromisoformat(self._completion(table)["completed_at"])

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and read it back."""
        _overwrite(rows, self.path(table), partition_by)
        return self._mark_complete(table, rows.schema)

    def replace_split(
        self,
        parent_dir: str,
        rows: DataFrame,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> list[DataFrame]:
        """Overwrite several tables in one pass over ``rows`` and read them back.

        The ``table`` column routes each row to an entry of ``columns_by_table``. The tables are
        stored as partitions ``<parent_dir>/table=<name>``; that directory must hold nothing else.
        """
        _overwrite(rows, self.path(parent_dir), ["table"])
        return [
            self._mark_complete(
                f"{parent_dir}/table={name}", rows.select(*columns).schema
            )
            for name, columns in columns_by_table.items()
        ]

    def build(
        self,
        table: str,
        make_rows: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table, unless this run has already completed it."""
        if self.is_built(table):
            log.info("%s is complete in run %s and is kept", table, self.run_id)
            return self.read(table)
        return self.replace(table, make_rows(), partition_by)

    def is_built(self, table: str) -> bool:
        """Return whether an earlier attempt of this run completed the table."""
        return self._is_from_this_run(f"{table}/{_COMPLETION_MARKER}")

    def report(self, name: str, **metrics: Any) -> None:
        """Log run metrics and save them to ``reports/<name>.json``."""
        log.info("%s: %s", name, json.dumps(metrics, default=str, ensure_ascii=False))
        payload = {"run_id": self.run_id, **metrics}
        storage.write_json(self.spark, self.path(f"reports/{name}.json"), payload)

    def read_report(self, name: str) -> dict[str, Any] | None:
        """Return the latest report saved under ``name``, if any."""
        return self._note(f"reports/{name}.json")

    def is_reported(self, name: str) -> bool:
        """Return whether an earlier attempt of this run already wrote the report."""
        return self._is_from_this_run(f"reports/{name}.json")

    def _is_from_this_run(self, relative_path: str) -> bool:
        payload = self._note(relative_path) if self.run_id else None
        return payload is not None and payload["run_id"] == self.run_id

    def _note(self, relative_path: str) -> dict[str, Any] | None:
        return storage.read_json(self.spark, self.path(relative_path))

    def _completion(self, table: str) -> dict[str, Any]:
        marker = self._note(f"{table}/{_COMPLETION_MARKER}")
        if marker is None:
            raise IncompleteTableError(f"No complete table at {self.path(table)}.")
        return marker

    def _mark_complete(self, table: str, schema: StructType) -> DataFrame:
        marker = {
            "run_id": self.run_id,
            "completed_at": datetime.now(UTC),
            "schema": schema.jsonValue(),
        }
        storage.write_json(
            self.spark, self.path(f"{table}/{_COMPLETION_MARKER}"), marker
        )
        return self._scan(table, schema)

    def _scan(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))


def dimension_table(dimension: Dimension) -> str:
    """Return a dimension's table name in the gold layer."""
    return f"gold/{dimension.table}"


def require_row_count(table: str, actual: int, expected: int) -> None:
    """Raise ``RowCountError`` unless a written table has the expected row count."""
    if actual != expected:
        raise RowCountError(f"{table} has {actual} rows, expected {expected}.")


def as_dicts(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a fixed-size summary to the driver as a list of dicts for use in reports."""
    return [row.asDict() for row in summary_df.collect()]


def _overwrite(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite all partitions, even if the session uses dynamic partition overwrite."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
