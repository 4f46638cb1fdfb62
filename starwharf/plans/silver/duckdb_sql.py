"""DuckDB SQL reference implementations of the clean-layer jobs, used by the tests."""

from starwharf.functions.duckdb_sql import (
    DERIVED_COLUMNS,
    percent,
    is_present,
    parse_as,
    typed,
)
from starwharf.plans.silver.validation import LINE_RULES
from starwharf.schemas import (
    CLEAN_BY_NAME,
    CLEAN_COLUMNS,
    REDUNDANT_COLUMNS,
    ColumnKind,
)

_SHIPPING_TEXT = f"if({is_present('shipping_date_dateorders')}, shipping_date_dateorders, NULL) AS shipping_text"
_TIEBREAK_ORDER = ", ".join(
    f"{column.name} DESC NULLS LAST" for column in CLEAN_COLUMNS
)


def _classify_rows_sql(raw_table: str) -> str:
    return f"""(
        SELECT *, CASE
            WHEN order_id IS NULL THEN 'no_order_id'
            WHEN row_number() OVER versions > 1 THEN 'duplicate'
            WHEN order_date IS NULL THEN 'no_order_date'
            WHEN sales IS NULL THEN 'no_sales'
            ELSE 'kept'
        END AS outcome
        FROM {typed(raw_table, _SHIPPING_TEXT)}
        WINDOW versions AS (
            PARTITION BY order_item_id, order_id IS NULL
            ORDER BY shipping_text DESC NULLS LAST, {_TIEBREAK_ORDER}
        )
    )"""


def build_clean_query(raw_table: str) -> str:
    """Build the query that derives the clean layer from a raw table."""
    columns = f"* EXCLUDE (shipping_text, outcome), {DERIVED_COLUMNS}"
    return (
        f"SELECT {columns} FROM {_classify_rows_sql(raw_table)} WHERE outcome = 'kept'"
    )


SILVER_ORDERS_CLEAN = build_clean_query("orders_raw")

SILVER_ROW_RECONCILIATION = f"""
SELECT o.outcome, count(j.outcome) AS row_count, sum(sales)::DECIMAL(28, 8) AS total_sales
FROM unnest(['no_order_id', 'duplicate', 'no_order_date', 'no_sales', 'kept']) o(outcome)
LEFT JOIN {_classify_rows_sql("orders_raw")} j ON j.outcome = o.outcome
GROUP BY o.outcome
"""

UNREADABLE_VALUE_REPORT = " UNION ALL ".join(f"""
    SELECT '{column.source}' AS column_name,
        '{ColumnKind.INTEGER if column.kind is ColumnKind.FLAG else column.kind}' AS expected_type,
        count(*) FILTER (NOT is_present) AS missing_values,
        count(*) FILTER (is_readable) AS readable_values,
        count(*) FILTER (is_present AND NOT is_readable) AS unreadable_values,
        first(cell ORDER BY repeats DESC, cell) FILTER (is_present AND NOT is_readable)
            AS top_unreadable
    FROM (
        SELECT {column.source} AS cell, {is_present("cell")} AS is_present,
            {parse_as(column.kind, "cell")} IS NOT NULL AS is_readable,
            count(*) OVER (PARTITION BY cell) AS repeats
        FROM orders_raw
    )
    """ for column in CLEAN_COLUMNS if not column.is_label)

LABEL_SPELLING_MAP = " UNION ALL ".join(f"""
    SELECT *, count(*) OVER (PARTITION BY clean_value) AS spellings
    FROM (
        SELECT '{column.source}' AS column_name, {column.source} AS raw_value,
            any_value({parse_as(column.kind, column.source)}) AS clean_value, count(*) AS row_count
        FROM orders_raw WHERE raw_value IS NOT NULL GROUP BY raw_value
    )
    """ for column in CLEAN_COLUMNS if column.is_label)

DEDUP_BY_LATEST_SHIPMENT = f"""
SELECT * EXCLUDE (greatest_text), {parse_as(ColumnKind.DATE, "greatest_text")} AS text_rule_date,
    shipping_date IS DISTINCT FROM text_rule_date AS rules_differ
FROM (
    SELECT order_item_id, count(*) OVER line AS versions,
        order_id, order_date, shipping_date, sales, max(shipping_text) OVER line AS greatest_text
    FROM {typed("orders_raw", _SHIPPING_TEXT)}
    WHERE order_id IS NOT NULL
    WINDOW line AS (PARTITION BY order_item_id)
    QUALIFY 1 = row_number() OVER (
        line ORDER BY shipping_date DESC NULLS LAST, order_id DESC,
            order_date DESC NULLS LAST, sales DESC NULLS LAST
    )
)
"""

SILVER_VALIDATION_SUMMARY = f"""
SELECT count(*) AS row_count,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    {percent("count(*) FILTER (is_late)", "count(*)")} AS late_pct,
    {percent("sum(profit_margin)", "count(profit_margin)")} AS avg_margin_pct,
    count(*) - count(customer_id) AS null_customer_ids,
    count(*) - count(sales) AS null_sales,
    count(DISTINCT order_id) AS distinct_orders,
    count(DISTINCT customer_id) AS distinct_customers,
    count(DISTINCT product_id) AS distinct_products
FROM (SELECT *, {DERIVED_COLUMNS} FROM order_lines)
"""

DELIVERY_STATUS_COUNTS = """
SELECT delivery_status, count(*) AS line_count FROM order_lines GROUP BY ALL ORDER BY 2 DESC
"""

ORDER_GRAIN_CONFLICTS = """
SELECT order_id, count(*) AS line_count,
    count(DISTINCT customer_id) AS customers, count(DISTINCT order_date) AS order_dates,
    count(DISTINCT order_region) AS regions, count(DISTINCT shipping_mode) AS shipping_modes,
    sum(sales)::DECIMAL(28, 2) AS total_sales
FROM order_lines
GROUP BY order_id
HAVING customers > 1 OR order_dates > 1 OR regions > 1 OR shipping_modes > 1
"""

REPEATED_COLUMN_CHECK = " UNION ALL ".join(f"""
    SELECT '{dropped}' AS dropped_column, '{CLEAN_BY_NAME[name].source}' AS kept_column,
        count(*) FILTER (repeat <> {name}) AS conflicting_rows,
        count(repeat) FILTER ({name} IS NULL) AS recoverable_rows, count(*) AS row_count
    FROM {typed("orders_raw", f"{parse_as(CLEAN_BY_NAME[name].kind, dropped)} AS repeat")}
    """ for dropped, name in REDUNDANT_COLUMNS.items())

LINE_RULE_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{name}' AS rule, count(holds) AS checked_lines,
        count(*) FILTER (NOT holds) AS broken_lines,
        coalesce(sum(sales) FILTER (NOT holds), 0)::DECIMAL(28, 2) AS broken_sales
    FROM (
        SELECT sales, {rule} AS holds
        FROM (SELECT * REPLACE (unit_price::DECIMAL(19, 2) AS unit_price) FROM order_lines)
    )
    """ for name, rule in LINE_RULES.items())
