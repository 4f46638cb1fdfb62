"""Detect restated order lines and incrementally maintain a monthly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc_nulls_last, isnotnull, lit, when

from starwharf.functions.dates import year_and_month
from starwharf.functions.line_facts import is_late
from starwharf.functions.numbers import AMOUNT_TYPE
from starwharf.operators.dedup import deduplicate_by_key
from starwharf.operators.reshape import union_all
from starwharf.schemas import LINE_VALUE_COLUMNS
from starwharf.sources.journal import Journal, fingerprint
from starwharf.sources.sinks import UpsertTable
from starwharf.sources.warehouse import Warehouse

COMPARED_COLUMNS = ("order_id", *LINE_VALUE_COLUMNS)
SUMMARY_KEY = ("year", "month", "shipping_mode")

_SUMMARY_INPUT_COLUMNS = (
    "order_item_id",
    "order_date",
    "shipping_mode",
    "sales",
    "days_ship_real",
    "days_ship_sched",
)


def changed_lines(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the existing lines that ``incoming`` would modify, with the changed column names."""

    def select_compared(lines: DataFrame, alias: str) -> DataFrame:
        return lines.select(
            "order_item_id", *COMPARED_COLUMNS, is_late().alias("late")
        ).alias(alias)

    changed_columns = [
        when(~col(f"old.{name}").eqNullSafe(col(f"new.{name}")), name)
        for name in COMPARED_COLUMNS
    ]
    return (
        select_compared(existing, "old")
        .join(select_compared(incoming, "new"), "order_item_id")
        .select(
            "order_item_id",
            concat_ws(",", *changed_columns).alias("changed_columns"),
            (col("new.sales") - col("old.sales"))
            .cast(AMOUNT_TYPE)
            .alias("sales_change"),
            col("old.late").alias("was_late"),
            col("new.late").alias("is_late"),
        )
        .where(col("changed_columns") != "")
    )


class MonthlySummary:
    """Incrementally maintained line counts, sales and late lines per month and shipping mode.

    ``line_change`` and ``sales_change`` hold each group's net change since the initial load.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = UpsertTable(warehouse, "summaries/monthly", SUMMARY_KEY)
        self.warehouse = warehouse

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialise the summary from a snapshot of lines, unless it is already initialised."""
        self.table.upsert(
            _aggregate_deltas(_compute_deltas(snapshot, sign=1, change=0)), batch_id=0
        )

    def load(
        self, snapshot: DataFrame, incoming: DataFrame, load_id: str | None = None
    ) -> None:
        """Apply a load idempotently. ``snapshot`` holds the lines used to initialise the summary.

        If a line appeared in an earlier load, its most recently loaded version is retracted.
        """

        def apply_batch(batch: DataFrame, batch_id: int) -> None:
            prior_loads = journal.loads.read().where(col("batch_id") < batch_id)
            versions = union_all(
                [snapshot.select(*_SUMMARY_INPUT_COLUMNS), prior_loads]
            )
            restated = versions.join(batch, "order_item_id", "semi")
            latest = deduplicate_by_key(
                restated, ["order_item_id"], [desc_nulls_last("batch_id")]
            )
            self.apply(latest, batch, batch_id)

        journal = Journal(self.warehouse, "monthly_summary", apply_batch)
        journal.load(
            incoming.select(*_SUMMARY_INPUT_COLUMNS), load_id or fingerprint(incoming)
        )

    def apply(self, existing: DataFrame, incoming: DataFrame, batch_id: int) -> None:
        """Add a batch and retract the ``existing`` rows it replaces. Batch ids start at 1."""
        incoming = incoming.where(isnotnull("order_item_id"))
        replaced = existing.join(incoming, "order_item_id", "semi")
        additions = _compute_deltas(incoming, sign=1, change=1)
        retractions = _compute_deltas(replaced, sign=-1, change=-1)
        self.table.upsert(
            _aggregate_deltas(union_all([self.read(), additions, retractions])),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the summary. Groups with no remaining lines are kept with zero totals."""
        return self.table.read()


def _compute_deltas(lines: DataFrame, sign: int, change: int) -> DataFrame:
    return lines.select(
        *year_and_month("order_date"),
        "shipping_mode",
        lit(sign).alias("line_count"),
        (col("sales") * sign).alias("total_sales"),
        (is_late().cast("int") * sign).alias("late_lines"),
        lit(change).alias("line_change"),
        (col("sales") * change).alias("sales_change"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*SUMMARY_KEY).agg(
        F.sum("line_count").alias("line_count"),
        F.sum("total_sales").cast(AMOUNT_TYPE).alias("total_sales"),
        F.sum("late_lines").alias("late_lines"),
        F.sum("line_change").alias("line_change"),
        F.sum("sales_change").cast(AMOUNT_TYPE).alias("sales_change"),
    )
