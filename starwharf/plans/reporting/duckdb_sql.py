"""DuckDB reference queries used by the tests to verify the measures and report datasets."""

from starwharf.functions.duckdb_sql import (
    DATE_KEY,
    DENORMALIZED_LINES,
    status_colour,
    date_spine,
    safe_divide,
    percent,
)

_DAYS = date_spine("fact_lines")
_MONTHS = f"(SELECT DISTINCT date_trunc('month', day)::DATE AS day FROM {_DAYS})"
_ON_TIME_RATE = "avg((NOT is_late)::INTEGER)"

_SLICED = f"""(
    SELECT *,
        unnest([
            'total', 'year', 'market', 'order_region',
            'customer_segment', 'category_name', 'shipping_mode'
        ]) AS slice_name,
        unnest([
            NULL, year::VARCHAR, market, order_region,
            customer_segment, category_name, shipping_mode
        ]) AS member
    FROM {DENORMALIZED_LINES}
)"""


def _label_date_grid_sql(label_col: str, dates_sql: str) -> str:
    return f"""(
        SELECT label, unnest((SELECT list(day) FROM {dates_sql})) AS day
        FROM (SELECT DISTINCT {label_col} AS label FROM {DENORMALIZED_LINES})
    )"""


CORE_MEASURES_BY_SLICE = f"""
SELECT slice_name, member,
    sum(sales)::DECIMAL(28, 2) AS total_sales, sum(profit)::DECIMAL(28, 2) AS total_profit,
    count(DISTINCT order_id) AS total_orders, sum(quantity)::DECIMAL(28, 2) AS total_units,
    {safe_divide("total_profit", "total_sales")} AS profit_margin,
    {safe_divide("total_sales", "total_orders")} AS avg_order_value
FROM {_SLICED} GROUP BY 1, 2
"""

DELIVERY_MEASURES_BY_SLICE = f"""
SELECT slice_name, member,
    count(*) FILTER (NOT is_late) AS on_time_orders, count(*) FILTER (is_late) AS late_orders,
    {_ON_TIME_RATE} AS on_time_rate, 1 - on_time_rate AS late_rate,
    avg(late_delivery_risk) AS late_risk_rate, avg(delivery_days) AS avg_delivery_days
FROM {_SLICED} GROUP BY 1, 2
"""

ON_TIME_STATUS_COLOUR = f"""
WITH grid AS (
    SELECT region, unnest((SELECT list(DISTINCT shipping_mode) FROM fact_lines)) AS mode
    FROM (SELECT DISTINCT order_region AS region FROM {DENORMALIZED_LINES})
)
SELECT region AS order_region, mode AS shipping_mode, count(is_late) AS line_count,
    {_ON_TIME_RATE} AS on_time_rate, {status_colour("on_time_rate")} AS status_colour
FROM grid LEFT JOIN {DENORMALIZED_LINES} l
    ON l.order_region IS NOT DISTINCT FROM region AND l.shipping_mode IS NOT DISTINCT FROM mode
GROUP BY 1, 2
"""

WORST_REGION_FLAG = f"""
SELECT *, coalesce(
    on_time_rate = min(on_time_rate) FILTER (total_orders > 100) OVER (PARTITION BY year), false
)::INTEGER AS is_worst_region
FROM (
    SELECT selection AS year, order_region, count(DISTINCT order_id) AS total_orders,
        {_ON_TIME_RATE} AS on_time_rate
    FROM (SELECT *, unnest([year, NULL]) AS selection FROM {DENORMALIZED_LINES}) GROUP BY 1, 2
)
"""

MEASURE_ANALYSIS_RECONCILIATION = f"""
SELECT order_region, count(*) AS measure_lines, count(*) FILTER (has_geography) AS analysis_lines,
    {_ON_TIME_RATE} AS measure_rate,
    {percent("count(*) FILTER (has_geography AND NOT is_late)", "analysis_lines")} AS analysis_pct,
    measure_lines = analysis_lines
        AND {percent("count(*) FILTER (NOT is_late)", "count(*)")} = analysis_pct AS agrees
FROM {DENORMALIZED_LINES} GROUP BY 1
"""

SALES_YEAR_TO_DATE = f"""
SELECT label AS market, day AS full_date,
    (sum(amount) FILTER (order_date = day))::DECIMAL(28, 2) AS total_sales,
    sum(amount)::DECIMAL(28, 2) AS sales_ytd
FROM {_label_date_grid_sql("market", _DAYS)}
LEFT JOIN (SELECT market, order_date, sum(sales) AS amount FROM {DENORMALIZED_LINES} GROUP BY 1, 2) l
    ON l.market IS NOT DISTINCT FROM label AND year(order_date) = year(day) AND order_date <= day
GROUP BY 1, 2
"""

SALES_MONTH_OVER_MONTH = f"""
SELECT label AS order_region, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
    (sum(sales) FILTER (order_date >= day))::DECIMAL(28, 2) AS total_sales,
    (sum(sales) FILTER (order_date < day))::DECIMAL(28, 2) AS sales_last_month,
    {safe_divide("coalesce(total_sales, 0) - sales_last_month", "sales_last_month")} AS sales_mom
FROM {_label_date_grid_sql("order_region", _MONTHS)} LEFT JOIN {DENORMALIZED_LINES} l
    ON l.order_region IS NOT DISTINCT FROM label
    AND order_date BETWEEN day - INTERVAL 1 MONTH AND last_day(day)
GROUP BY label, day
"""

SALES_ROLLING_THREE_MONTHS = f"""
SELECT label AS category_name, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
    count(DISTINCT order_date)::INTEGER AS days_with_sales,
    {safe_divide("sum(sales)", "days_with_sales")} AS sales_rolling_avg
FROM {_label_date_grid_sql("category_name", _MONTHS)} LEFT JOIN {DENORMALIZED_LINES} l
    ON l.category_name IS NOT DISTINCT FROM label
    AND order_date BETWEEN day - INTERVAL 2 MONTH AND last_day(day)
GROUP BY label, day
"""

MEASURE_CUBE = f"""
SELECT grouping(year, market, department_name, customer_segment, shipping_mode)::INTEGER
        AS rolled_up,
    year, market, department_name, customer_segment, shipping_mode,
    count(*) AS line_count, count(DISTINCT order_id) AS total_orders,
    sum(sales)::DECIMAL(28, 2) AS total_sales, sum(profit)::DECIMAL(28, 2) AS total_profit,
    count(*) FILTER (is_late) AS late_lines
FROM {DENORMALIZED_LINES}
GROUP BY CUBE (year, market, department_name, customer_segment, shipping_mode)
HAVING line_count > 0
"""

EXECUTIVE_PAGE_REFRESH = f"""
WITH l AS {DENORMALIZED_LINES}
SELECT 'card' AS visual,
    unnest(['total_sales', 'total_profit', 'total_orders', 'profit_margin']) AS member,
    unnest([
        sum(sales), sum(profit), count(DISTINCT order_id), {safe_divide("sum(profit)", "sum(sales)")}
    ]) AS figure
FROM l
UNION ALL SELECT 'sales_by_year', year::VARCHAR, sum(sales) FROM l GROUP BY 2
UNION ALL SELECT 'sales_by_region', order_region, sum(sales) FROM l GROUP BY 2
UNION ALL SELECT 'profit_by_category', category_name, sum(profit) FROM l GROUP BY 2
"""

DELIVERY_PAGE_REFRESH = f"""
WITH l AS {DENORMALIZED_LINES}, regions AS (
    SELECT order_region, {_ON_TIME_RATE} AS rate, count(DISTINCT order_id) AS orders
    FROM l GROUP BY 1
)
SELECT 'card' AS visual,
    unnest(['on_time_rate', 'late_orders', 'avg_delivery_days']) AS member,
    unnest([{_ON_TIME_RATE}, count(*) FILTER (is_late), avg(delivery_days)]) AS figure
FROM l
UNION ALL SELECT 'late_by_mode', shipping_mode, avg(is_late::INTEGER) FROM l GROUP BY 2
UNION ALL SELECT 'on_time_by_region', order_region, rate FROM regions
UNION ALL SELECT 'worst_region', order_region, rate FROM regions
    WHERE rate = (SELECT min(rate) FROM regions WHERE orders > 100)
"""

_MEMBER_FIGURES = f"""
    sum(sales)::DECIMAL(28, 2) AS total_sales, sum(profit)::DECIMAL(28, 2) AS total_profit,
    sum(quantity)::DECIMAL(28, 2) AS total_units, count(DISTINCT order_id) AS total_orders,
    {safe_divide("total_sales", "total_orders")} AS avg_order_value
"""

CUSTOMER_PRODUCT_PAGE_REFRESH = f"""
SELECT 'segments' AS visual, customer_segment AS member, {_MEMBER_FIGURES} FROM {DENORMALIZED_LINES} GROUP BY 2
UNION ALL (
    SELECT 'top_products', product_name, {_MEMBER_FIGURES} FROM {DENORMALIZED_LINES} GROUP BY 2
    ORDER BY total_profit DESC NULLS LAST, product_name NULLS LAST LIMIT 10
)
"""

REPORT_MODEL_EXTRACT = f"""
SELECT order_item_id, order_id, {DATE_KEY} AS date_key, customer_id, customer_segment,
    product_name, category_name, department_name, market, order_region, order_country,
    shipping_mode, quantity, sales, profit, delivery_days, is_late
FROM {DENORMALIZED_LINES}
"""
