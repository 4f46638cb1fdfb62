"""DuckDB SQL reference implementations of the business analyses, used in tests."""

from starwharf.functions.duckdb_sql import (
    DENORMALIZED_LINES,
    date_spine,
    safe_divide,
    percent,
    round_quotient,
)

_DATE_SPINE = date_spine("fact_lines")

REGION_REVENUE_PROFIT = f"""
SELECT order_region,
    {round_quotient("sum(sales)", "1", 0)} AS total_sales,
    {round_quotient("sum(profit)", "1", 0)} AS total_profit,
    {percent("sum(profit_margin)", "count(profit_margin)")} AS avg_margin_pct
FROM {DENORMALIZED_LINES} WHERE has_geography GROUP BY 1 ORDER BY 2 DESC
"""

REGION_REVENUE_SHARE = f"""
SELECT *, (row_number() OVER ranking)::INTEGER AS sales_rank,
    {safe_divide("total_sales", "sum(total_sales) OVER ()")} AS sales_share,
    {safe_divide("sum(total_sales) OVER ranking", "sum(total_sales) OVER ()")} AS cumulative_share
FROM (SELECT order_region, sum(sales)::DECIMAL(28, 2) AS total_sales FROM {DENORMALIZED_LINES} GROUP BY 1)
WINDOW ranking AS (ORDER BY total_sales DESC, order_region NULLS LAST)
"""

REGION_MARGIN_SPREAD = f"""
SELECT count(*) AS regions,
    first(order_region ORDER BY margin, order_region NULLS LAST) AS lowest_region,
    min(margin) AS lowest_margin,
    first(order_region ORDER BY margin DESC, order_region NULLS LAST) AS highest_region,
    max(margin) AS highest_margin,
    highest_margin - lowest_margin AS margin_spread
FROM (
    SELECT order_region, {safe_divide("100 * sum(profit)", "100 * sum(sales)")} AS margin
    FROM {DENORMALIZED_LINES} GROUP BY 1 HAVING margin IS NOT NULL
)
"""

MONTHLY_SALES_TREND = f"""
SELECT year, month, strftime(min(order_date), '%b') AS month_name,
    {round_quotient("sum(sales)", "1", 0)} AS monthly_sales
FROM {DENORMALIZED_LINES} GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_SALES_MOVING_AVERAGE = f"""
WITH months AS (
    SELECT year, month, sum(sales) AS amount, row_number() OVER (ORDER BY year, month) AS place
    FROM {DENORMALIZED_LINES} GROUP BY 1, 2
)
SELECT m.year, m.month, {round_quotient("any_value(m.amount)", "1", 0)} AS sales,
    {round_quotient("sum(near.amount)", "count(*)", 0)} AS sales_3mo_avg
FROM months m JOIN months near ON near.place BETWEEN m.place - 2 AND m.place
GROUP BY 1, 2 ORDER BY 1, 2
"""

YEARLY_SALES_TREND = f"""
SELECT year(day)::INTEGER AS year, sum(sales)::DECIMAL(28, 2) AS total_sales,
    count(DISTINCT day)::INTEGER AS covered_days,
    covered_days = dayofyear(make_date(year(min(day)), 12, 31)) AS is_complete,
    {safe_divide("total_sales", "covered_days")} AS sales_per_day
FROM {_DATE_SPINE} LEFT JOIN fact_lines ON order_date = day
GROUP BY 1
"""

CALENDAR_GAPS = f"""
SELECT min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS gap_days
FROM (
    SELECT day, day - (row_number() OVER (ORDER BY day))::INTEGER AS run
    FROM {_DATE_SPINE} WHERE day NOT IN (SELECT order_date FROM fact_lines)
)
GROUP BY run
"""

REGION_ON_TIME_RATE = f"""
SELECT order_region, count(*) AS orders,
    {percent("count(*) FILTER (NOT is_late)", "count(*)")} AS on_time_pct,
    {percent("sum(late_delivery_risk)", "count(late_delivery_risk)")} AS late_risk_pct
FROM {DENORMALIZED_LINES} WHERE has_geography GROUP BY 1 ORDER BY 3
"""

SHIPPING_MODE_LATENESS = f"""
SELECT shipping_mode, count(*) AS orders,
    {round_quotient("sum(delivery_days)", "count(*)", 1)}::DOUBLE AS avg_delivery_days,
    {percent("count(*) FILTER (is_late)", "count(*)")} AS late_pct
FROM {DENORMALIZED_LINES} GROUP BY 1 ORDER BY 4 DESC
"""

LATENESS_DEFINITION_AGREEMENT = """
SELECT shipping_mode,
    days_ship_real > days_ship_sched AS late_by_days,
    shipping_date - order_date > days_ship_sched AS late_by_dates,
    CASE late_delivery_risk WHEN 1 THEN true WHEN 0 THEN false END AS late_by_flag,
    count(*) AS line_count,
    count(*) / sum(count(*)) OVER (PARTITION BY shipping_mode) AS share_of_mode
FROM fact_lines GROUP BY 1, 2, 3, 4
"""

SHIPPING_PROMISE_CALIBRATION = """
SELECT shipping_mode, days_ship_sched, count(*) AS line_count,
    avg((days_ship_real <= days_ship_sched)::INTEGER) AS on_time_rate,
    min(days_ship_real) FILTER (reached >= 0.5) AS days_for_50,
    min(days_ship_real) FILTER (reached >= 0.9) AS days_for_90,
    min(days_ship_real) FILTER (reached >= 0.95) AS days_for_95
FROM (
    SELECT *, cume_dist() OVER (
        PARTITION BY shipping_mode, days_ship_sched ORDER BY days_ship_real
    ) AS reached
    FROM fact_lines WHERE days_ship_real IS NOT NULL AND days_ship_sched IS NOT NULL
)
GROUP BY 1, 2
"""

REGION_MIX_ADJUSTED_LATENESS = f"""
SELECT order_region, count(*) AS line_count, count(*) FILTER (is_late) AS late_lines,
    fsum(p) AS expected_late,
    {safe_divide("late_lines", "expected_late")} AS late_ratio,
    {safe_divide("late_lines - expected_late", "sqrt(fsum(p * (1 - p)))")} AS z_score,
    count(DISTINCT order_id) > 100 AS enough_orders
FROM (SELECT *, avg(is_late::INTEGER) OVER (PARTITION BY shipping_mode) AS p FROM {DENORMALIZED_LINES})
GROUP BY 1
"""

DELIVERY_TREND_BY_REGION = f"""
SELECT order_region, count(*) AS line_count, avg(is_late::INTEGER) AS late_rate,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    CASE WHEN first_order_date < last_order_date
        THEN 365.25 * regr_slope(is_late::INTEGER, order_date - DATE '2020-01-01')
    END AS late_rate_change_per_year
FROM {DENORMALIZED_LINES} GROUP BY 1
"""

OPEN_LINE_BACKLOG = f"""
WITH open AS (
    SELECT shipping_mode AS mode, day AS open_day, count(*) AS lines, sum(sales) AS amount
    FROM fact_lines
    JOIN {_DATE_SPINE} ON order_date <= day AND day < coalesce(shipping_date, DATE '9999-12-31')
    GROUP BY 1, 2
), grid AS (
    SELECT shipping_mode, unnest((SELECT list(day) FROM {_DATE_SPINE})) AS full_date
    FROM (SELECT DISTINCT shipping_mode FROM fact_lines)
)
SELECT grid.*, coalesce(lines, 0) AS open_lines, coalesce(amount, 0)::DECIMAL(28, 2) AS open_sales
FROM grid LEFT JOIN open ON open_day = full_date AND mode IS NOT DISTINCT FROM shipping_mode
"""

TOP_PRODUCTS_BY_PROFIT = f"""
SELECT product_name, category_name, {round_quotient("sum(profit)", "1", 0)} AS total_profit,
    sum(quantity)::DECIMAL(28, 2) AS units
FROM {DENORMALIZED_LINES} WHERE has_product GROUP BY 1, 2
ORDER BY 3 DESC NULLS FIRST, 1 NULLS LAST, 2 NULLS LAST LIMIT 10
"""

PRODUCT_LEADER_GAP = f"""
WITH products AS (
    SELECT product_name AS name, category_name, sum(profit)::DECIMAL(28, 2) AS earned
    FROM {DENORMALIZED_LINES} WHERE has_product GROUP BY 1, 2 HAVING earned IS NOT NULL
), ranking AS (
    SELECT list(products ORDER BY earned DESC, name NULLS LAST, category_name NULLS LAST) AS best
    FROM products
)
SELECT best[1].name AS leader_name, best[1].earned AS leader_profit,
    best[2].name AS second_name, best[2].earned AS second_profit,
    best[3].name AS third_name, best[3].earned AS third_profit,
    if(second_profit > 0, {safe_divide("leader_profit", "second_profit")} - 1, NULL)
        AS lead_over_second,
    leader_profit > second_profit + third_profit AS beats_next_two
FROM ranking
"""

CATEGORY_PROFIT_RANKING = f"""
WITH categories AS (
    SELECT category_name, sum(sales)::DECIMAL(28, 2) AS total_sales,
        sum(profit)::DECIMAL(28, 2) AS total_profit
    FROM {DENORMALIZED_LINES} GROUP BY 1
)
SELECT *, {safe_divide("total_profit", "(SELECT sum(profit) FROM fact_lines)")} AS profit_share,
    CASE WHEN total_profit IS NOT NULL
        THEN 1 + (SELECT count(*) FROM categories o WHERE o.total_profit > c.total_profit)
    END::INTEGER AS profit_rank
FROM categories c
"""

PRODUCT_WEEKLY_DEMAND = f"""
WITH sold AS (
    SELECT product_id, date_trunc('week', order_date)::DATE AS monday, sum(quantity) AS quantity
    FROM {DENORMALIZED_LINES} WHERE product_id IS NOT NULL GROUP BY 1, 2
), grid AS (
    SELECT product_id, unnest(generate_series(
        min(monday), (SELECT max(order_date) FROM fact_lines), INTERVAL 7 DAY
    ))::DATE AS monday
    FROM sold GROUP BY 1
), weeks AS (
    SELECT grid.*, sold.monday IS NULL AS is_quiet, coalesce(quantity, 0) AS units
    FROM grid LEFT JOIN sold USING (product_id, monday)
)
SELECT product_id, count(*)::INTEGER AS week_count,
    (count(*) FILTER (is_quiet))::INTEGER AS quiet_weeks,
    sum(units)::DECIMAL(28, 2) AS total_units, avg(units)::DOUBLE AS mean_units,
    stddev_samp(units) AS std_units, max(units)::DECIMAL(28, 2) AS peak_units,
    first(monday ORDER BY units DESC, monday) AS peak_week
FROM weeks GROUP BY 1
"""

DISCOUNT_BAND_MARGIN = f"""
SELECT department_name,
    CASE WHEN discount < 0 THEN 0 WHEN discount > sales THEN 100
        ELSE (discount::DECIMAL(38, 2) * 2000)::HUGEINT
            // (sales::DECIMAL(38, 2) * 100)::HUGEINT * 5
    END::INTEGER AS discount_band,
    count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_lines,
    sum(sales)::DECIMAL(28, 2) AS total_sales, sum(profit)::DECIMAL(28, 2) AS total_profit,
    {safe_divide("total_profit", "total_sales")} AS profit_margin
FROM {DENORMALIZED_LINES} WHERE sales > 0 GROUP BY 1, 2
"""

SUSPICIOUS_LOSS_LINES = """
SELECT order_item_id, product_key, sales, profit,
    quantile_disc(profit, 0.25) OVER (PARTITION BY product_key) AS lower_quartile,
    quantile_disc(profit, 0.75) OVER (PARTITION BY product_key) AS upper_quartile
FROM fact_lines WHERE product_key IS NOT NULL AND profit IS NOT NULL
QUALIFY profit < 0 AND profit < lower_quartile - 3 * (upper_quartile - lower_quartile)
"""

SEGMENT_ORDER_VALUE = f"""
SELECT customer_segment, count(DISTINCT order_id) AS orders,
    {round_quotient("sum(sales)", "1", 0)} AS total_sales,
    {round_quotient("sum(sales)", "orders", 2)} AS avg_order_value
FROM {DENORMALIZED_LINES} WHERE has_customer GROUP BY 1 ORDER BY 3 DESC
"""

SEGMENT_VALUE_COMPARISON = f"""
WITH segments AS (
    SELECT segment, count(*) AS n, avg(amount)::DOUBLE AS mean, var_samp(amount) AS spread
    FROM (
        SELECT customer_segment AS segment, sum(sales) AS amount FROM {DENORMALIZED_LINES} GROUP BY 1, order_id
    )
    GROUP BY 1
)
SELECT a.segment AS segment_a, b.segment AS segment_b, a.n AS orders_a, b.n AS orders_b,
    a.mean AS mean_a, b.mean AS mean_b,
    {safe_divide("a.mean - b.mean", "sqrt(a.spread / a.n + b.spread / b.n)")} AS t_value
FROM segments a JOIN segments b ON a.segment < b.segment
"""

CUSTOMER_PROFIT_CONCENTRATION = f"""
SELECT *, row_number() OVER ranking AS profit_rank,
    (sum(total_profit) OVER ranking)::DECIMAL(28, 2) AS cumulative_profit,
    {safe_divide("sum(total_profit) OVER ranking", "sum(total_profit) OVER ()")} AS cumulative_share
FROM (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders,
        sum(coalesce(profit, 0))::DECIMAL(28, 2) AS total_profit
    FROM {DENORMALIZED_LINES} WHERE customer_id IS NOT NULL GROUP BY 1
)
WINDOW ranking AS (ORDER BY total_profit DESC, customer_id)
"""

WHOLE_ORDER_ON_TIME_RATE = f"""
SELECT order_region, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (any_late AND NOT all_late) AS partly_late_orders,
    count(DISTINCT order_id) FILTER (all_late) AS wholly_late_orders,
    count(DISTINCT order_id) FILTER (NOT any_late) / total_orders AS order_on_time_rate,
    avg((NOT is_late)::INTEGER) AS line_on_time_rate
FROM (
    SELECT *, bool_or(is_late) OVER whole AS any_late, bool_and(is_late) OVER whole AS all_late
    FROM {DENORMALIZED_LINES} WINDOW whole AS (PARTITION BY order_region, order_id)
)
GROUP BY order_region
"""

DELIVERY_LANE_REVIEW = f"""
SELECT order_region, order_country, shipping_mode, n AS line_count, late_lines, p AS late_rate,
    round((p + 9 / (2 * n) - 3 * sqrt(p * (1 - p) / n + 9 / (4 * n * n))) / (1 + 9 / n), 6)
        AS late_rate_at_least,
    mode_late_rate, late_rate_at_least > mode_late_rate AS needs_review
FROM (
    SELECT order_region, order_country, shipping_mode, mode_late_rate,
        count(*) AS n, count(*) FILTER (is_late) AS late_lines, avg(is_late::INTEGER) AS p
    FROM (
        SELECT *, avg(is_late::INTEGER) OVER (PARTITION BY shipping_mode) AS mode_late_rate
        FROM {DENORMALIZED_LINES}
    )
    GROUP BY ALL
)
"""
