"""Approximate profiling with fixed-size sketches, for tables too expensive to profile exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
)

from starwharf.functions.dates import year_and_month
from starwharf.functions.measures import line_count
from starwharf.functions.numbers import zero_if_null
from starwharf.functions.raw_text import is_present, null_if_missing
from starwharf.operators.reshape import unpivot_columns, fill_missing_labels
from starwharf.plans.profiling.exact import (
    KEY_MEASURES,
    QUARTILES,
    get_existing_columns,
    unpivot_measures,
)

# 2**14 HyperLogLog registers keep the standard error below 1 percent and use at most 16 KiB.
SKETCH_BITS = 14

# The relative rank error is at most 1 / RANK_ACCURACY. Sketch size grows linearly with this value,
# and a single task per column merges all partial sketches.
RANK_ACCURACY = 2_500

KEY_COLUMNS = ("customer_id", "product_card_id", "order_id")
_DISTINCT_COUNT_COLUMNS = {"orders": "order_id", "customers": "customer_id"}


def estimate_cardinality(raw: DataFrame) -> DataFrame:
    """Estimate each column's distinct count, to help identify keys, categories and constants."""
    sketch = hll_sketch_agg(col("value").cast("binary"), SKETCH_BITS)
    counts = (
        unpivot_columns(raw)
        .withColumn("value", null_if_missing("value"))
        .groupBy("column_name")
        .agg(
            count("value").alias("present_values"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )
    )
    return fill_missing_labels(counts, "column_name", raw.columns).fillna(0)


def estimate_quartiles(
    raw: DataFrame, columns: Sequence[str] = KEY_MEASURES
) -> DataFrame:
    """Compute each column's exact count, min and max, and approximate, uninterpolated quartiles."""
    columns = get_existing_columns(raw, columns)
    probabilities = [percent / 100 for percent in QUARTILES]
    quartiles = percentile_approx("value", probabilities, RANK_ACCURACY)
    summary = (
        unpivot_measures(raw, columns)
        .withColumn("value", col("value").cast("double"))
        .groupBy("column_name")
        .agg(
            count("value").alias("value_count"),
            F.min("value").alias("min_value"),
            *[
                quartiles[index].alias(f"p{percent}")
                for index, percent in enumerate(QUARTILES)
            ],
            F.max("value").alias("max_value"),
        )
    )
    full_summary = fill_missing_labels(summary, "column_name", columns)
    return full_summary.withColumn("value_count", zero_if_null("value_count"))


def find_heavy_hitters(
    raw: DataFrame, columns: Sequence[str] = KEY_COLUMNS, inverse_support: int = 100
) -> DataFrame:
    """Find values that occur in at least ``1 / inverse_support`` of rows, with estimated counts.

    A frequent-items sketch with ``20 * inverse_support`` counters has an error below a quarter of
    that threshold. Filtering at 75 percent of the threshold therefore keeps every heavy hitter
    and excludes values at or below half the threshold.
    """
    top_k = expr(f"approx_top_k(value, {2 * inverse_support}, {20 * inverse_support})")
    return (
        unpivot_columns(raw, get_existing_columns(raw, columns))
        .groupBy("column_name")
        .agg(count("*").alias("table_rows"), top_k.alias("commonest"))
        .select("*", inline("commonest").alias("key_value", "rows_estimate"))
        .where(col("rows_estimate") * inverse_support >= 0.75 * col("table_rows"))
        .where(is_present("key_value"))
        .drop("table_rows", "commonest")
    )


def monthly_sketches(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and HLL sketches of order and customer IDs by region and month."""
    return lines.groupBy("order_region", *year_and_month("order_date")).agg(
        line_count(),
        *[
            hll_sketch_agg(id_column, SKETCH_BITS).alias(name)
            for name, id_column in _DISTINCT_COUNT_COLUMNS.items()
        ],
    )


def roll_up_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and year-to-date distinct counts from :func:`monthly_sketches` output."""
    ytd_window = Window.partitionBy("order_region", "year").orderBy("month")
    ytd_sketches = {
        name: hll_union_agg(name).over(ytd_window) for name in _DISTINCT_COUNT_COLUMNS
    }
    return sketches.select(
        "order_region",
        "year",
        "month",
        "line_count",
        *[
            hll_sketch_estimate(name).alias(f"{name}_estimate")
            for name in _DISTINCT_COUNT_COLUMNS
        ],
        *[
            hll_sketch_estimate(ytd_sketches[name]).alias(f"{name}_ytd_estimate")
            for name in ytd_sketches
        ],
    )
