"""Batch DuckDB reference queries used by the tests to verify each stream's final result."""

from starwharf.functions.duckdb_sql import (
    IS_LATE,
    DENORMALIZED_LINES,
    status_colour,
    typed,
)
from starwharf.plans.bronze.duckdb_sql import RECORDS
from starwharf.schemas import RAW_COLUMNS

_TYPED_FEED_SQL = typed("order_feed", "feed_id", "sent_at", "received_at")

STREAM_EXPORT_LANDING = f"""
SELECT file_name, count(*) FILTER (fits) AS landed_rows,
    count(*) FILTER (NOT fits) AS quarantined_rows,
    count(DISTINCT nullif(fields[{RAW_COLUMNS.index("order_id") + 1}], '')) FILTER (fits)
        AS distinct_order_ids
FROM (SELECT *, len(fields) = {len(RAW_COLUMNS)} AS fits FROM {RECORDS})
GROUP BY 1
"""

STREAM_FEED_DEDUP = """
SELECT DISTINCT ON (feed_id) feed_id, sent_at, received_at, order_id, order_item_id, sales
FROM order_feed
"""

STREAM_FEED_QUALITY = f"""
SELECT received_at::DATE AS received_date, count(*) AS row_count,
    count(*) FILTER (received_at > sent_at + INTERVAL 24 HOUR) AS delayed_rows,
    floor(max(epoch_us(received_at) - epoch_us(sent_at)) / 1e6)::BIGINT AS max_delay_seconds,
    count(*) - count(order_id) AS no_order_id, count(*) - count(order_item_id) AS no_item_id,
    count(*) - count(order_date) AS no_order_date, count(*) - count(sales) AS no_sales,
    count(sales) FILTER (
        order_id IS NOT NULL AND order_item_id IS NOT NULL AND order_date IS NOT NULL
    ) AS usable_rows
FROM {_TYPED_FEED_SQL} GROUP BY 1
"""

STREAM_ORDER_PROGRESS = f"""
SELECT order_id, count(*) AS line_count, count(shipping_date) AS shipped_lines,
    count(*) FILTER ({IS_LATE}) AS late_lines, sum(sales)::DECIMAL(28, 8) AS total_sales,
    max(sent_at) AS last_sent_at, shipped_lines = line_count AS is_complete
FROM (
    SELECT DISTINCT ON (order_id, order_item_id) * FROM {_TYPED_FEED_SQL}
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    ORDER BY sent_at DESC, feed_id DESC
)
GROUP BY 1
"""

STREAM_OVERDUE_LINES = f"""
SELECT order_item_id,
    min(CASE WHEN shipping_date IS NULL AND days_ship_sched BETWEEN 0 AND 365
        THEN order_date + floor(days_ship_sched)::INTEGER END) AS due_date,
    min(sent_at::DATE) FILTER (shipping_date IS NOT NULL) AS reported_on
FROM {_TYPED_FEED_SQL} WHERE order_item_id IS NOT NULL GROUP BY 1
HAVING due_date < (SELECT max(sent_at)::DATE FROM order_feed)
    AND (reported_on IS NULL OR reported_on > due_date)
"""

STREAM_DAILY_SALES = f"""
SELECT order_date, market, count(*) AS line_count,
    sum(sales)::DECIMAL(28, 2) AS total_sales, sum(profit)::DECIMAL(28, 2) AS total_profit,
    sum(quantity)::DECIMAL(28, 2) AS total_units, count(*) FILTER ({IS_LATE}) AS late_lines
FROM order_lines GROUP BY 1, 2
"""

STREAM_REGION_ON_TIME = f"""
SELECT date_trunc('week', order_date)::DATE - days_back AS window_start, order_region,
    count(*) AS line_count, avg((NOT is_late)::INTEGER) AS on_time_rate,
    {status_colour("on_time_rate")} AS status_colour
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM {DENORMALIZED_LINES})
GROUP BY 1, 2
"""
