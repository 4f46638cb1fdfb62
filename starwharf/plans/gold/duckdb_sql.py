"""DuckDB SQL reference implementations of the star schema jobs, used by the tests."""

from starwharf.functions.duckdb_sql import DATE_KEY, DERIVED_COLUMNS, date_spine
from starwharf.plans.gold.build import FACT_COLUMNS
from starwharf.schemas import DIMENSIONS


def build_star_ctes(lines_sql: str) -> str:
    """Build a ``new_<table>`` CTE per star schema table from order lines with derived columns."""
    dimension_ctes = [f"""new_{d.table} AS (
            SELECT row_number() OVER (
                ORDER BY {", ".join(f"{name} NULLS LAST" for name in d.attributes)}
            ) AS {d.key}, {", ".join(d.attributes)}
            FROM modelled GROUP BY {", ".join(d.attributes)}
        )""" for d in DIMENSIONS]
    lookup_joins = [
        f"LEFT JOIN new_{d.table} USING ({', '.join(d.match_on)})" for d in DIMENSIONS
    ]
    return f"""
    modelled AS MATERIALIZED (SELECT *, {DATE_KEY} AS date_key FROM ({lines_sql})),
    {", ".join(dimension_ctes)},
    new_dim_date AS (
        SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key, day AS full_date,
            year(day)::INTEGER AS year, quarter(day)::INTEGER AS quarter,
            month(day)::INTEGER AS month, strftime(day, '%b') AS month_name,
            weekofyear(day)::INTEGER AS week, strftime(day, '%a') AS day_name,
            day_name IN ('Sat', 'Sun') AS is_weekend
        FROM {date_spine("modelled")}
    ),
    new_fact_sales AS (SELECT {", ".join(FACT_COLUMNS)} FROM modelled {" ".join(lookup_joins)})
    """


_STAR_CTES = f"WITH {build_star_ctes(f'SELECT *, {DERIVED_COLUMNS} FROM order_lines')}"

GOLD_STAR_SCHEMA = f"{_STAR_CTES} SELECT * FROM new_fact_sales"
GOLD_DIM_CUSTOMERS = f"{_STAR_CTES} SELECT * FROM new_dim_customers"
GOLD_DIM_PRODUCTS = f"{_STAR_CTES} SELECT * FROM new_dim_products"
GOLD_DIM_GEOGRAPHY = f"{_STAR_CTES} SELECT * FROM new_dim_geography"
GOLD_DIM_DATE = f"{_STAR_CTES} SELECT * FROM new_dim_date"

_DIMENSION_CHECKS = " ".join(f"""
    UNION ALL SELECT '{d.table}_key', count(*) - count(DISTINCT {d.key}), 0 FROM new_{d.table}
    UNION ALL SELECT 'null_{d.key}', count(*) - count({d.key}), 0 FROM new_fact_sales
    """ for d in DIMENSIONS)

GOLD_BUILD_CHECKS = f"""{_STAR_CTES}
SELECT *, observed = expected AS passed
FROM (
    SELECT 'fact_rows', count(*), (SELECT count(*) FROM order_lines) FROM new_fact_sales
    UNION ALL SELECT 'fact_key', count(*) - count(DISTINCT order_item_id), 0 FROM new_fact_sales
    UNION ALL SELECT 'dim_date_key', count(*) - count(DISTINCT date_key), 0 FROM new_dim_date
    UNION ALL SELECT 'calendar_days', (SELECT count(*) FROM new_dim_date),
        coalesce(max(order_date) - min(order_date) + 1, 0) FROM order_lines
    {_DIMENSION_CHECKS}
) checks(check_name, observed, expected)
"""

PRODUCT_FANOUT_REPORT = """
SELECT product_id, product_name, count(DISTINCT [category_name, department_name]) AS variants,
    count(*) AS line_count, line_count * (variants - 1) AS extra_fact_rows,
    (sum(sales) * (variants - 1))::DECIMAL(28, 2) AS overstated_sales
FROM order_lines
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
GROUP BY product_id, product_name
HAVING variants > 1
"""

STAR_ORPHAN_CHECK = " UNION ALL ".join(f"""
    SELECT '{d.key}' AS key_name, count(d.{d.key}) AS matched_lines,
        count(*) - count(f.{d.key}) AS null_key_lines,
        count(f.{d.key}) - count(d.{d.key}) AS unknown_key_lines,
        coalesce(sum(sales) FILTER (d.{d.key} IS NULL), 0)::DECIMAL(28, 2) AS unmatched_sales,
        (SELECT count(*) FROM {d.table} ANTI JOIN fact_lines USING ({d.key})) AS unused_members
    FROM fact_lines f LEFT JOIN {d.table} d ON f.{d.key} = d.{d.key}
    """ for d in DIMENSIONS)
