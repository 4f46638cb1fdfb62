"""Exact data quality profiling for tables of raw string columns.

Each profile accepts any set of string columns and skips expected columns that are absent.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from starwharf.functions.literals import string_array
from starwharf.functions.numbers import zero_if_null, safe_divide, rounded_mean
from starwharf.functions.raw_text import (
    is_integer,
    is_number,
    is_present,
    parse_as,
    hash_row,
    null_if_missing,
)
from starwharf.operators.quantiles import cumulative_value_counts, interpolated_quantile
from starwharf.operators.reshape import unpivot_columns, fill_missing_labels
from starwharf.operators.sizing import spread
from starwharf.schemas import ColumnKind
from starwharf.session import run_in_parallel
from starwharf.sources.warehouse import as_dicts

# Columns included in the numeric summary and in the sample rows, respectively.
KEY_MEASURES = (
    "sales",
    "order_item_total",
    "order_profit_per_order",
    "order_item_quantity",
    "days_for_shipping_real",
)
SAMPLE_COLUMNS = (
    "order_id",
    "order_date_dateorders",
    "category_name",
    "customer_segment",
    "order_region",
    "sales",
    "late_delivery_risk",
)
DUPLICATE_KEYS = {
    "duplicate_item_ids": "order_item_id",
    "duplicate_order_ids": "order_id",
}
QUARTILES = (25, 50, 75)


def get_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the requested columns that exist in ``df``."""
    return [name for name in columns if name in df.columns]


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery. On Parquet, this reads no column data."""
    return df.agg(F.count("*")).scalar()


def column_types(raw: DataFrame) -> DataFrame:
    """Infer each column's type from all its values, and count the values that match each type."""
    present_count, integer_count, number_count = map(
        col, ("present_values", "integer_values", "number_values")
    )
    counts = (
        unpivot_columns(raw)
        .withColumn("is_integer", is_integer("value"))
        .groupBy("column_name")
        .agg(
            count_if(is_present("value")).alias("present_values"),
            count_if("is_integer").alias("integer_values"),
            count_if(col("is_integer") | is_number("value")).alias("number_values"),
        )
    )
    inferred_type = (
        when(present_count == 0, "empty")
        .when(integer_count == present_count, "integer")
        .when(number_count == present_count, "number")
        .otherwise("text")
    )
    position = array_position(string_array(raw.columns), col("column_name")).cast("int")
    return (
        fill_missing_labels(counts, "column_name", raw.columns)
        .fillna(0)
        .select(
            "column_name",
            position.alias("position"),
            present_count,
            integer_count,
            number_count,
            inferred_type.alias("inferred_type"),
        )
    )


def missing_values(raw: DataFrame, top: int = 15) -> DataFrame:
    """Return the ``top`` columns by missing value count, flagging those that are entirely empty."""
    missing_count = col("missing_values")
    total_rows = row_count(raw)
    return (
        unpivot_columns(raw)
        .where(~is_present("value"))
        .groupBy("column_name")
        .agg(F.count("*").alias("missing_values"))
        .withColumns(
            {
                "missing_pct": safe_divide(missing_count * 100, total_rows),
                "all_missing": missing_count == total_rows,
            }
        )
        .orderBy(missing_count.desc(), "column_name")
        .limit(top)
    )


def duplicates(raw: DataFrame) -> DataFrame:
    """Count the table's rows, columns, duplicate rows and duplicate keys.

    All missing values compare as equal. Rows are compared by SHA-256 digest, so only 32 bytes per
    row are shuffled instead of the full table.
    """
    keys = [
        coalesce(null_if_missing(key), lit("")).alias(name)
        for name, key in DUPLICATE_KEYS.items()
        if key in raw.columns
    ]
    hashed_df = spread(raw).select(hash_row(raw.columns).alias("duplicate_rows"), *keys)
    return hashed_df.agg(
        F.count("*").alias("row_count"),
        lit(len(raw.columns)).alias("column_count"),
        *[
            (F.count("*") - count_distinct(name)).alias(name)
            for name in hashed_df.columns
        ],
    )


def unpivot_measures(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)`` rows and parse the values as numbers."""
    return unpivot_columns(raw, columns).withColumn(
        "value", parse_as(ColumnKind.NUMBER, "value")
    )


def numeric_summary(raw: DataFrame, columns: Sequence[str] = KEY_MEASURES) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles to two decimals."""
    columns = get_existing_columns(raw, columns)
    value, count = col("value"), F.sum("rows")
    statistics = {
        "mean_value": rounded_mean(F.max("overall_sum"), count, 2),
        "std_value": _standard_deviation(),
        "min_value": F.min(value),
        **{f"p{percent}": interpolated_quantile(percent) for percent in QUARTILES},
        "max_value": F.max(value),
    }
    summary = (
        cumulative_value_counts(
            unpivot_measures(raw, columns), "value", ["column_name"]
        )
        .groupBy("column_name")
        .agg(
            count.alias("value_count"),
            *[
                F.round(expr, 2).cast("double").alias(name)
                for name, expr in statistics.items()
            ],
        )
    )
    full_summary = fill_missing_labels(summary, "column_name", columns)
    return full_summary.withColumn("value_count", zero_if_null("value_count"))


def sample_rows(df: DataFrame, columns: Sequence[str], limit: int) -> DataFrame:
    """Return up to ``limit`` rows of the requested columns that exist, or of all if none exist."""
    return df.select(*(get_existing_columns(df, columns) or df.columns)).limit(limit)


def profile(raw: DataFrame) -> dict[str, list[dict[str, Any]]]:
    """Run all profiles in parallel for a report. Each has at most one entry per column."""
    profilers = {
        "shape_and_duplicates": duplicates,
        "column_types": column_types,
        "missing_values": missing_values,
        "numeric_summary": numeric_summary,
        "sample": lambda df: sample_rows(df, SAMPLE_COLUMNS, 3),
    }
    if not get_existing_columns(raw, KEY_MEASURES):
        del profilers["numeric_summary"]
    tasks = [
        lambda profiler=profiler: as_dicts(profiler(raw))
        for profiler in profilers.values()
    ]
    return dict(zip(profilers, run_in_parallel(raw.sparkSession, *tasks)))


def _standard_deviation() -> Column:
    """Compute the sample standard deviation from value counts."""
    # Centre on the mean to avoid catastrophic cancellation with large, nearly equal values.
    mean = (col("overall_sum") / col("overall_rows")).cast("decimal(19,8)")
    deviation = (col("value") - mean).cast("double")
    frequency, count = col("rows"), F.sum("rows")
    sum_of_squares = (
        F.sum(frequency * deviation**2) - F.sum(frequency * deviation) ** 2 / count
    )
    stddev = sqrt(try_divide(greatest(sum_of_squares, lit(0.0)), count - 1))
    # Cast to ten decimal places so floating-point error cannot change how an exact tie rounds.
    return stddev.cast("decimal(28,10)")
