"""DuckDB SQL reference queries for the final state of each incremental load, used by the tests."""

from starwharf.functions.duckdb_sql import DERIVED_COLUMNS, IS_LATE, typed
from starwharf.plans.silver.duckdb_sql import SILVER_ORDERS_CLEAN
from starwharf.schemas import CUSTOMERS, DIMENSIONS, LINE_VALUE_COLUMNS, Dimension


def _merge_dimension_sql(dimension: Dimension) -> str:
    key = dimension.key
    table = dimension.table
    attributes = ", ".join(dimension.attributes)
    order_by = ", ".join(f"{name} NULLS LAST" for name in dimension.attributes)
    return f"""
    SELECT {key}, {attributes}, false AS is_new FROM {table}
    UNION ALL
    SELECT row_number() OVER (ORDER BY {order_by}) + (SELECT coalesce(max({key}), 0) FROM {table}),
        *, true
    FROM (SELECT {attributes} FROM order_lines EXCEPT SELECT {attributes} FROM {table})
    """


def _key_lookup_sql(dimension: Dimension) -> str:
    conditions = [
        f"d.{name} {'=' if name in dimension.match_on else 'IS NOT DISTINCT FROM'} l.{name}"
        for name in dimension.attributes
    ]
    return f"""(
        SELECT min({dimension.key}) FROM ({_merge_dimension_sql(dimension)}) d WHERE {" AND ".join(conditions)}
    ) AS {dimension.key}"""


SILVER_INCREMENTAL_UPSERT = f"""
WITH winners AS (
    SELECT * EXCLUDE (sent_at, feed_id), {DERIVED_COLUMNS}, feed_id
    FROM {typed("order_feed", "sent_at", "feed_id")}
    WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL
        AND order_date IS NOT NULL AND sales IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY sent_at DESC, feed_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM ({SILVER_ORDERS_CLEAN}) ANTI JOIN winners USING (order_item_id)
"""

DIM_CUSTOMERS_STABLE_MERGE = _merge_dimension_sql(CUSTOMERS)

STAR_INCREMENTAL_LOAD = f"""
SELECT * FROM fact_lines ANTI JOIN order_lines USING (order_item_id)
UNION ALL
SELECT order_item_id, order_id, {", ".join(map(_key_lookup_sql, DIMENSIONS))}, {", ".join(LINE_VALUE_COLUMNS)}
FROM order_lines l WHERE order_item_id IS NOT NULL
"""

FACT_MONTH_BACKFILL = """
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
    count(*) AS line_count, sum(sales)::DECIMAL(28, 2) AS total_sales, backfilled
FROM (
    SELECT order_date, sales, false AS backfilled FROM fact_lines
    UNION ALL
    SELECT order_date, sales, true FROM order_lines ANTI JOIN fact_lines USING (order_item_id)
    WHERE order_item_id IS NOT NULL
        AND last_day(order_date) NOT IN (SELECT last_day(order_date) FROM fact_lines)
)
GROUP BY ALL
"""

MONTHLY_SUMMARY_MAINTENANCE = f"""
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, shipping_mode,
    count(*) FILTER (is_after) AS line_count,
    sum(if(is_after, sales, 0))::DECIMAL(28, 2) AS total_sales,
    count(*) FILTER (is_after AND {IS_LATE}) AS late_lines,
    line_count - count(*) FILTER (NOT is_after) AS line_change,
    (total_sales - sum(if(is_after, 0, sales)))::DECIMAL(28, 2) AS sales_change
FROM (
    SELECT *, false AS is_after FROM fact_lines
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM fact_lines ANTI JOIN order_lines USING (order_item_id)
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM order_lines WHERE order_item_id IS NOT NULL
)
GROUP BY 1, 2, 3
"""

_CHANGED = [
    f"if(a.{c} IS DISTINCT FROM b.{c}, '{c}', NULL)"
    for c in ("order_id", *LINE_VALUE_COLUMNS)
]

RESTATED_LINE_AUDIT = f"""
SELECT order_item_id, concat_ws(',', {", ".join(_CHANGED)}) AS changed_columns,
    (b.sales::DECIMAL(28, 2) - a.sales)::DECIMAL(28, 2) AS sales_change,
    a.late AS was_late, b.late AS is_late
FROM (SELECT *, {IS_LATE} AS late FROM fact_lines) a
JOIN (SELECT *, {IS_LATE} AS late FROM order_lines) b USING (order_item_id)
WHERE changed_columns <> ''
"""

CUSTOMER_SEGMENT_HISTORY = """
WITH days AS (
    SELECT customer_id, order_date, customer_segment FROM order_lines
    WHERE customer_id IS NOT NULL AND customer_segment IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, order_date ORDER BY count(*) DESC, customer_segment
    )
), runs AS (
    SELECT customer_id, customer_segment, min(order_date) AS valid_from
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date)
            - row_number() OVER (PARTITION BY customer_id, customer_segment ORDER BY order_date)
            AS run
        FROM days
    )
    GROUP BY customer_id, customer_segment, run
)
SELECT customer_id, (row_number() OVER in_time)::INTEGER AS period_no, customer_segment,
    valid_from, lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM runs
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from)
"""
