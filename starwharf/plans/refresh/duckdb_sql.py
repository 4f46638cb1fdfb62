"""DuckDB reference SQL for testing the end-to-end rebuilds."""

from starwharf.functions.duckdb_sql import percent
from starwharf.plans.bronze.duckdb_sql import BRONZE_PROFILE_AND_LOAD
from starwharf.plans.gold.duckdb_sql import build_star_ctes
from starwharf.plans.silver.duckdb_sql import build_clean_query

WAREHOUSE_FULL_REFRESH = f"""
WITH landed AS MATERIALIZED ({BRONZE_PROFILE_AND_LOAD}), {build_star_ctes(build_clean_query("landed"))}
SELECT order_region, count(*) AS orders,
    {percent("count(*) FILTER (NOT is_late)", "count(*)")} AS on_time_pct,
    {percent("sum(late_delivery_risk)", "count(late_delivery_risk)")} AS late_risk_pct
FROM new_fact_sales JOIN new_dim_geography USING (geo_key)
GROUP BY order_region
ORDER BY on_time_pct
"""

WAREHOUSE_RESUME_AFTER_STOP = f"""
WITH {build_star_ctes(build_clean_query("orders_raw"))}
SELECT table_name, row_count, distinct_keys, total_sales::DECIMAL(28, 8) AS total_sales
FROM (
    SELECT 'orders_clean', count(*), count(DISTINCT order_item_id), sum(sales) FROM modelled
    UNION ALL
    SELECT 'fact_sales', count(*), count(DISTINCT order_item_id), sum(sales) FROM new_fact_sales
    UNION ALL
    SELECT 'dim_customers', count(*), count(DISTINCT customer_key), NULL FROM new_dim_customers
    UNION ALL
    SELECT 'dim_products', count(*), count(DISTINCT product_key), NULL FROM new_dim_products
    UNION ALL
    SELECT 'dim_geography', count(*), count(DISTINCT geo_key), NULL FROM new_dim_geography
    UNION ALL
    SELECT 'dim_date', count(*), count(DISTINCT date_key), NULL FROM new_dim_date
) inventory(table_name, row_count, distinct_keys, total_sales)
"""
