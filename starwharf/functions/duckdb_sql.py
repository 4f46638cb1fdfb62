"""DuckDB expressions shared by the ``duckdb_sql`` modules.

Those modules are plain SQL reference implementations of the corresponding Spark jobs. The tests
run both against the input tables and compare the results. No job depends on them.
"""

from __future__ import annotations

from starwharf.schemas import CLEAN_COLUMNS, ColumnKind


def is_present(text: str) -> str:
    """Return SQL that checks that raw text is not null, blank or ``nan``."""
    return f"coalesce(trim({text}, ' ') NOT IN ('', 'nan'), false)"


def strip_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace."""
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def is_number(text: str) -> str:
    """Return SQL that checks whether raw text is numeric, regardless of magnitude."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"regexp_full_match({strip_whitespace(text)}, '{pattern}')"


def parse_as(kind: ColumnKind, text: str) -> str:
    """Return SQL that parses raw text as the given column kind."""
    trimmed = strip_whitespace(text)
    is_integer = f"regexp_full_match({trimmed}, '[+-]?[0-9]+')"
    is_date = (
        rf"regexp_full_match({trimmed}, '\d\d?/\d\d?/\d{{4}} ([01]?\d|2[0-3]):[0-5]\d')"
    )
    label = f"CASE WHEN {is_present(text)} THEN trim({text}, ' ') END"
    tokens = rf"regexp_extract_all({label}, '[\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+')"
    return {
        ColumnKind.INTEGER: f"CASE WHEN {is_integer} THEN try_cast({trimmed} AS BIGINT) END",
        ColumnKind.FLAG: f"CASE WHEN {is_integer} THEN try_cast({trimmed} AS INTEGER) END",
        ColumnKind.NUMBER: f"if({is_number(text)}, try_cast({trimmed} AS DECIMAL(18, 8)), NULL)",
        ColumnKind.DATE: f"CASE WHEN {is_date} THEN try_strptime({trimmed}, '%m/%d/%Y %H:%M')::DATE END",
        ColumnKind.LABEL: label,
        ColumnKind.UPPER_LABEL: f"upper({label})",
        ColumnKind.TITLE_LABEL: f"array_to_string([upper(r[1]) || lower(r[2:]) FOR r IN {tokens}], '')",
    }[kind]


def typed(table: str, *extra_columns: str) -> str:
    """Return a subquery that parses all clean columns from a raw text table."""
    columns = [
        f"{parse_as(c.kind, f't.{c.source}')} AS {c.name}" for c in CLEAN_COLUMNS
    ]
    return f"(SELECT {', '.join([*columns, *extra_columns])} FROM {table} t)"


def round_quotient(numerator: str, positive_denominator: str, scale: int) -> str:
    """Return SQL for a quotient rounded half away from zero, using exact integer arithmetic."""
    dividend, divisor = (
        f"(({value})::DECIMAL(38, 8) * 100000000)::HUGEINT"
        for value in (numerator, positive_denominator)
    )
    scaled_quotient = f"sign({dividend}) * ((abs({dividend}) * {2 * 10**scale} + {divisor}) // nullif(2 * {divisor}, 0))"
    return f"(({scaled_quotient})::DECIMAL(30, 0) * {10**-scale:.{scale}f})::DECIMAL(28, {scale})"


def percent(total: str, count: str) -> str:
    """Return SQL for ``total / count`` as a percentage rounded to one decimal place."""
    return f"{round_quotient(f'100 * {total}', count, 1)}::DOUBLE"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for an unrounded quotient that is null if the denominator is zero."""
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE)"


def status_colour(rate: str) -> str:
    """Return SQL that maps an on-time rate to its status colour."""
    return f"if({rate} >= 0.95, '#2A9D8F', if({rate} >= 0.9, '#E9C46A', '#D64550'))"


def date_spine(table: str) -> str:
    """Return a subquery with one row per ``day`` from the table's first order date to its last."""
    date_series = "generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)"
    return f"(SELECT unnest({date_series})::DATE AS day FROM {table})"


IS_LATE = "coalesce(days_ship_real > days_ship_sched, false)"
DELIVERY_DAYS = "if(shipping_date > order_date, shipping_date - order_date, 0)::INTEGER"
LINE_MARGIN = f"if(order_item_total > 0, {round_quotient('profit', 'order_item_total', 4)}, 0)::DECIMAL(24, 4)"
DATE_KEY = "strftime(order_date, '%Y%m%d')::INTEGER"
DERIVED_COLUMNS = f"{DELIVERY_DAYS} AS delivery_days, {IS_LATE} AS is_late, {LINE_MARGIN} AS profit_margin"

# All fact rows with their dimension attributes. The has_* columns flag which join keys matched.
DENORMALIZED_LINES = f"""(
    SELECT f.*, c.* EXCLUDE (customer_key), p.* EXCLUDE (product_key), g.* EXCLUDE (geo_key),
        c.customer_key IS NOT NULL AS has_customer,
        p.product_key IS NOT NULL AS has_product,
        g.geo_key IS NOT NULL AS has_geography,
        year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, {DERIVED_COLUMNS}
    FROM fact_lines f
    LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
    LEFT JOIN dim_products p ON f.product_key = p.product_key
    LEFT JOIN dim_geography g ON f.geo_key = g.geo_key
)"""
