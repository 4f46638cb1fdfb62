"""Build the clean layer from raw strings: typed, normalised, one row per order line."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last

from starwharf.errors import UnparseableValuesError
from starwharf.functions.line_facts import derived_columns
from starwharf.functions.raw_text import is_parseable, null_if_missing
from starwharf.operators.dedup import deduplicate_by_key
from starwharf.operators.sizing import spread
from starwharf.plans.profiling.exact import sample_rows
from starwharf.plans.silver.readings import (
    clean_columns,
    parse_error_counts,
    add_parsed_columns,
)
from starwharf.plans.silver.values import count_parse_errors
from starwharf.schemas import CLEAN_COLUMNS
from starwharf.session import run_in_parallel
from starwharf.sources.warehouse import CLEAN_TABLE, Warehouse, as_dicts

LINE_KEY = "order_item_id"
PREVIEW_COLUMNS = (
    "order_id",
    "order_date",
    "sales",
    "profit",
    "is_late",
    "order_region",
)
SOURCE_COLUMNS = tuple(column.source for column in CLEAN_COLUMNS)


def shipping_text() -> Column:
    """Return the raw shipping date string, used to rank a line's versions for deduplication."""
    return null_if_missing("shipping_date_dateorders").alias("shipping_text")


def dedup_sort_order(*, by_calendar: bool = False) -> list[Column]:
    """Return the sort order for a line's versions, with the version to keep first.

    Shipping dates are compared as strings, so 9/9/2023 ranks above 10/10/2023; published figures
    depend on this. ``by_calendar`` compares them as dates instead, and
    ``versions.get_latest_shipments`` shows where the results differ. The remaining columns are
    tiebreakers, so the result never depends on input row order.
    """
    recency_column = "shipping_date" if by_calendar else "shipping_text"
    sort_columns = dict.fromkeys(
        [recency_column, *[column.name for column in CLEAN_COLUMNS]]
    )
    return [desc_nulls_last(name) for name in sort_columns if name != LINE_KEY]


def clean_orders(
    raw: DataFrame, *, by_calendar: bool = False, tally: Observation | None = None
) -> DataFrame:
    """Parse and deduplicate the lines that have an order id, and add derived columns.

    Order date and sales are checked after deduplication: if the top-ranked version lacks either,
    the line is dropped rather than falling back to a stale version. If given, ``tally`` records
    the raw row count as ``rows`` and the parse error count per column.
    """
    parsed = add_parsed_columns(spread(raw))
    if tally is not None:
        parsed = parsed.observe(
            tally, F.count("*").alias("rows"), *parse_error_counts()
        )
    versions = parsed.where(is_parseable("order_id")).select(
        *clean_columns(), shipping_text()
    )
    return (
        deduplicate_by_key(
            versions, [LINE_KEY], dedup_sort_order(by_calendar=by_calendar)
        )
        .drop("shipping_text")
        .dropna(subset=["order_date", "sales"])
        .withColumns(derived_columns())
    )


def rebuild_clean_layer(
    raw: DataFrame,
    warehouse: Warehouse,
    *,
    strict: bool = False,
    by_calendar: bool = False,
) -> DataFrame:
    """Overwrite the clean table and report its metrics, in one pass over the raw data.

    Unparseable values become null and are counted per column. With ``strict`` they raise
    ``UnparseableValuesError`` instead, before the clean table is modified.
    """
    resumed = warehouse.is_built(CLEAN_TABLE)
    if strict and not resumed:
        if errors := {
            name: count for name, count in count_parse_errors(raw).items() if count
        }:
            raise UnparseableValuesError(f"Unreadable values per column: {errors}")

    observation = Observation()
    build_clean = partial(clean_orders, raw, by_calendar=by_calendar, tally=observation)
    clean = warehouse.build(CLEAN_TABLE, build_clean)
    if resumed and warehouse.is_reported("clean_layer"):
        return clean

    sample = sample_rows(clean, PREVIEW_COLUMNS, 5)
    raw_rows, rows, preview = run_in_parallel(
        warehouse.spark, raw.count, clean.count, lambda: as_dicts(sample)
    )
    # Spark drops observed metrics for a stage with empty output, and double-counts rerun tasks.
    error_counts = observation.get if rows and not resumed else {}
    if error_counts.pop("rows", None) != raw_rows:
        error_counts = count_parse_errors(raw)
    warehouse.report(
        "clean_layer",
        raw_rows=raw_rows,
        rows=rows,
        unreadable_values=error_counts,
        sample=preview,
    )
    return clean
