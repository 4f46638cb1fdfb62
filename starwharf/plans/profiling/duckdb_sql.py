"""DuckDB reference SQL for testing the exact profiles."""

from starwharf.functions.duckdb_sql import (
    is_number,
    is_present,
    parse_as,
    round_quotient,
)
from starwharf.plans.profiling.exact import KEY_MEASURES
from starwharf.schemas import RAW_COLUMNS, ColumnKind

CELLS = "(FROM orders_raw UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))"

MEASURE_CELLS = f"""(
    SELECT column_name, {parse_as(ColumnKind.NUMBER, "cell")} AS x
    FROM {CELLS} WHERE column_name IN {KEY_MEASURES}
)"""

PROFILE_COLUMN_TYPES = f"""
SELECT column_name,
    list_position({list(RAW_COLUMNS)}, column_name) AS position,
    count(*) FILTER ({is_present("cell")}) AS present_values,
    count({parse_as(ColumnKind.INTEGER, "cell")}) AS integer_values,
    count(*) FILTER ({is_number("cell")}) AS number_values,
    CASE present_values
        WHEN 0 THEN 'empty' WHEN integer_values THEN 'integer' WHEN number_values THEN 'number'
        ELSE 'text'
    END AS inferred_type
FROM {CELLS}
GROUP BY column_name
"""

PROFILE_MISSING_VALUES = f"""
SELECT column_name,
    count(*) FILTER (NOT {is_present("cell")}) AS missing_values,
    100 * missing_values / count(*) AS missing_pct,
    missing_values = count(*) AS all_missing
FROM {CELLS}
GROUP BY column_name
HAVING missing_values > 0
ORDER BY missing_values DESC, column_name
LIMIT 15
"""

PROFILE_DUPLICATES = f"""
WITH alike AS (
    SELECT {", ".join(f"if({is_present(name)}, {name}, NULL) AS {name}" for name in RAW_COLUMNS)}
    FROM orders_raw
)
SELECT count(*) AS row_count, {len(RAW_COLUMNS)} AS column_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM alike)) AS duplicate_rows,
    count(*) - count(DISTINCT [order_item_id]) AS duplicate_item_ids,
    count(*) - count(DISTINCT [order_id]) AS duplicate_order_ids
FROM alike
"""

PROFILE_NUMERIC_SUMMARY = f"""
SELECT column_name, count(x) AS value_count,
    {round_quotient("sum(x)", "count(x)", 2)}::DOUBLE AS mean_value,
    round(stddev_samp(x), 2) AS std_value,
    round(min(x), 2)::DOUBLE AS min_value,
    round(quantile_cont(x::DECIMAL(24, 10), 0.25), 2)::DOUBLE AS p25,
    round(quantile_cont(x::DECIMAL(24, 10), 0.5), 2)::DOUBLE AS p50,
    round(quantile_cont(x::DECIMAL(24, 10), 0.75), 2)::DOUBLE AS p75,
    round(max(x), 2)::DOUBLE AS max_value
FROM {MEASURE_CELLS}
GROUP BY column_name
"""
