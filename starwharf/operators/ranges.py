"""Convert a set of keys into a few range predicates for data skipping with Parquet statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

NUM_RANGE_BUCKETS = 64


def compute_key_ranges(df: DataFrame, key_col: str) -> list[tuple[int, int]]:
    """Return inclusive ranges covering an integer column, at most one per non-empty bucket."""
    min_key, max_key = df.agg(F.min(key_col), F.max(key_col)).first()
    if min_key is None:
        return []
    bucket = expr(f"{key_col} DIV {(max_key - min_key) // NUM_RANGE_BUCKETS + 1}")
    ranges: list[tuple[int, int]] = []
    for _, low, high in sorted(
        df.groupBy(bucket).agg(F.min(key_col), F.max(key_col)).collect()
    ):
        is_adjacent = ranges and ranges[-1][1] + 1 == low
        ranges.append((ranges.pop()[0] if is_adjacent else low, high))
    return ranges


def key_range_filter(df: DataFrame, key_col: str) -> Column:
    """Build a predicate covering every key in ``df``, for data skipping on a table sorted by key.

    An outlier, such as one old key among many new ones, gets its own range instead of widening
    another to include all the keys in between.
    """
    predicates = [
        f"({key_col} >= {low} AND {key_col} <= {high})"
        for low, high in compute_key_ranges(df, key_col)
    ]
    return expr(" OR ".join(predicates) or "false")
