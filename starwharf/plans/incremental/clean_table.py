"""Incrementally update the clean orders table from the order feed between full rebuilds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, desc, when

from starwharf.functions.line_facts import derived_columns
from starwharf.functions.raw_text import is_parseable
from starwharf.operators.dedup import deduplicate_by_key
from starwharf.operators.ranges import key_range_filter
from starwharf.operators.sizing import spread
from starwharf.plans.silver.clean import LINE_KEY, SOURCE_COLUMNS
from starwharf.plans.silver.readings import clean_columns, add_parsed_columns
from starwharf.schemas import FEED_REQUIRED_COLUMNS, FEED_VERSION_COLUMNS
from starwharf.session import run_in_parallel
from starwharf.sources.increments import with_initial_version
from starwharf.sources.journal import Journal
from starwharf.sources.sinks import AppendTable, UpsertTable
from starwharf.sources.warehouse import Warehouse

# Columns retained from each message. PII columns are excluded.
MESSAGE_COLUMNS = (*FEED_VERSION_COLUMNS, *SOURCE_COLUMNS)


class CurrentOrders:
    """The clean orders table, with each row versioned by the feed message that last updated it."""

    def __init__(self, warehouse: Warehouse, table: UpsertTable | None = None) -> None:
        default_table = UpsertTable(
            warehouse, "silver/orders_current", [LINE_KEY], FEED_VERSION_COLUMNS
        )
        self.table = table or default_table
        self.rejected = AppendTable(warehouse, "silver/rejected_messages")
        self.journal = Journal(warehouse, "orders_current", self.merge)

    def start_from(self, snapshot: DataFrame) -> None:
        """Write the initial snapshot as batch 0, with a version older than any feed message."""
        self.table.upsert(with_initial_version(snapshot), batch_id=0)

    def load(self, messages: DataFrame) -> None:
        """Merge previously unseen messages as the next batch."""
        self.journal.load_unseen(messages.select(*MESSAGE_COLUMNS), "feed_id")

    def merge(self, messages: DataFrame, batch_id: int) -> None:
        """Upsert a batch of raw feed messages. Batch ids start at 1.

        Messages missing a required value are quarantined and not applied. The latest valid
        message for each order line is kept, across both this batch and earlier ones.
        """
        run_in_parallel(
            messages.sparkSession,
            lambda: self.table.upsert(_get_latest_valid_messages(messages), batch_id),
            lambda: self.rejected.append(_get_rejected_messages(messages), batch_id),
        )

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the current rows that were inserted or updated by the given batch."""
        batch = self.table.read_batch(batch_id)
        in_key_range = key_range_filter(batch, LINE_KEY)
        # Initial snapshot rows can never supersede a message, so skip reading them.
        current = self.table.read_part(
            lambda df: df.where(in_key_range).dropna(subset="feed_id")
        )
        return batch.join(current, "feed_id", "semi")

    def read(self) -> DataFrame:
        """Return the current clean rows. ``feed_id`` is null for rows from the initial snapshot."""
        return self.table.read().drop("sent_at")


def _rejection_reason() -> Column:
    """Return ``no_<column>`` for the first missing or unparseable required value, or null."""
    return coalesce(
        *[when(~is_parseable(name), f"no_{name}") for name in FEED_REQUIRED_COLUMNS]
    )


def _get_latest_valid_messages(messages: DataFrame) -> DataFrame:
    valid = add_parsed_columns(spread(messages).where(_rejection_reason().isNull()))
    typed = valid.select(*clean_columns(), *FEED_VERSION_COLUMNS)
    latest = deduplicate_by_key(
        typed, [LINE_KEY], [desc(name) for name in FEED_VERSION_COLUMNS]
    )
    return latest.withColumns(derived_columns())


def _get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages in raw form with a rejection reason, excluding PII columns."""
    reason = _rejection_reason().alias("reason")
    return messages.select(reason, *MESSAGE_COLUMNS).where("reason IS NOT NULL")
