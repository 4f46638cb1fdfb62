"""Row-level cleaning reports: deduplication outcomes, reconciliation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from starwharf.functions.raw_text import clean_column, is_parseable, parse_as
from starwharf.operators.dedup import flag_first_per_key
from starwharf.operators.joins import find_hot_keys
from starwharf.operators.reshape import union_all, fill_missing_labels
from starwharf.operators.sifting import prefilter_by_keys
from starwharf.operators.sizing import spread
from starwharf.plans.silver.clean import LINE_KEY, shipping_text, dedup_sort_order
from starwharf.plans.silver.readings import clean_columns, add_parsed_columns
from starwharf.schemas import ColumnKind
from starwharf.sources.warehouse import Warehouse
from starwharf.storage import staging

QUARANTINE_TABLE = "silver/removed_rows"
OUTCOMES = ("no_order_id", "duplicate", "no_order_date", "no_sales", "kept")

# Raw values that determine a row's outcome. They are quarantined alongside the typed columns.
_DECIDING_TEXTS = {
    "order_id_text": "order_id",
    "order_item_id_text": "order_item_id",
    "order_date_text": "order_date_dateorders",
    "sales_text": "sales",
}


def get_latest_shipments(raw: DataFrame) -> DataFrame:
    """Return each line's latest version by shipping date, plus the date string ordering selects."""
    sort_columns = ("shipping_date", "order_id", "order_date", "sales")
    lines = (
        spread(raw)
        .select(*map(clean_column, (LINE_KEY, *sort_columns)), shipping_text())
        .where("order_id IS NOT NULL")
        .groupBy(LINE_KEY)
        .agg(
            count("*").alias("versions"),
            F.max(struct(*sort_columns)).alias("latest"),
            F.max("shipping_text").alias("greatest_text"),
        )
    )
    return lines.select(
        LINE_KEY,
        "versions",
        *[
            f"latest.{name}"
            for name in ("order_id", "order_date", "shipping_date", "sales")
        ],
        parse_as(ColumnKind.DATE, "greatest_text").alias("text_rule_date"),
    ).withColumn(
        "rules_differ", ~col("shipping_date").eqNullSafe(col("text_rule_date"))
    )


def classify_rows(raw: DataFrame) -> DataFrame:
    """Parse every raw row and label it with the first cleaning ``outcome`` that applies."""
    raw_columns = [col(source).alias(name) for name, source in _DECIDING_TEXTS.items()]
    versions = add_parsed_columns(spread(raw)).select(
        *clean_columns(), shipping_text(), *raw_columns
    )
    no_order_id = col("order_id").isNull()
    # Sort rows without an order id last, so they never outrank a row that has one.
    sort_order = [no_order_id.asc(), *dedup_sort_order()]
    hot_keys = find_hot_keys(raw.select(clean_column(LINE_KEY)), [LINE_KEY])
    outcome = (
        when(no_order_id, "no_order_id")
        .when(~col("wins"), "duplicate")
        .when(col("order_date").isNull(), "no_order_date")
        .when(col("sales").isNull(), "no_sales")
        .otherwise("kept")
    )
    ranked = flag_first_per_key(versions, LINE_KEY, sort_order, "wins", hot_keys)
    return ranked.withColumn("outcome", outcome).drop("wins")


def reconcile_rows(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine the rows that cleaning removes, and return row counts and sales per outcome.

    Most lines have a single, complete row. These rows are always kept, so they can skip the full
    parse and the deduplication shuffle.
    """
    with staging("reconciliation") as stage:
        candidate_ids = stage(_find_duplicate_or_incomplete_ids(raw))
        outcomes = classify_rows(
            prefilter_by_keys(raw, clean_column(LINE_KEY), candidate_ids, stage)
        )
        removed = warehouse.replace(
            QUARANTINE_TABLE, outcomes.where("outcome != 'kept'")
        )

    # Count every raw row as kept, then subtract each removed row and add it to its own outcome.
    deltas = [
        raw.select(
            lit("kept").alias("outcome"), lit(1).alias("rows"), clean_column("sales")
        ),
        removed.selectExpr("'kept' AS outcome", "-1 AS rows", "-sales AS sales"),
        removed.selectExpr("outcome", "1 AS rows", "sales"),
    ]
    net_rows = F.sum("rows")
    totals = (
        union_all(deltas)
        .groupBy("outcome")
        .agg(
            net_rows.alias("row_count"),
            when(net_rows > 0, F.sum("sales")).alias("total_sales"),
        )
    )
    return fill_missing_labels(totals, "outcome", OUTCOMES).fillna(0, ["row_count"])


def _find_duplicate_or_incomplete_ids(raw: DataFrame) -> DataFrame:
    """Return the ids of lines that are duplicated or lack a valid order id, order date or sales."""
    is_complete = (
        is_parseable("order_id") & is_parseable("order_date") & is_parseable("sales")
    )
    # Incomplete rows have weight 2, so a single sum per line detects both cases.
    return (
        raw.groupBy(clean_column(LINE_KEY))
        .agg(F.sum(when(is_complete, 1).otherwise(2)).alias("weight"))
        .where("weight > 1")
        .select(LINE_KEY)
    )
