"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starwharf.operators.sizing import fits_broadcast

# Target number of rows in each of a key's salt buckets.
ROWS_PER_SALT_BUCKET = 250_000

# The hot key list is broadcast, so its length is capped. A key cut off by the cap holds less
# than 1 / MAX_HOT_KEYS of the rows and is joined in a single salt bucket.
MAX_HOT_KEYS = 10_000


def join_lookups(
    df: DataFrame,
    lookups: Iterable[tuple[DataFrame, Sequence[str]]],
    *,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to each ``(lookup table, join keys)``, where the tables have few rows per key.

    Tables small enough for Spark to broadcast are joined directly, without shuffling ``df``.
    Larger ones are joined with hot keys salted by ``spread_by``, a column that varies within a key.
    Broadcast joins run first, so the labels they replace with keys are never shuffled.
    """
    joined = df
    join_specs = [(fits_broadcast(lookup), lookup, on) for lookup, on in lookups]
    for can_broadcast, lookup, on in sorted(join_specs, key=lambda spec: not spec[0]):
        if can_broadcast:
            joined = joined.join(lookup, list(on), how)
        else:
            joined = salted_join(
                joined, lookup, on, find_hot_keys(df, on), spread_by, how
            )
    return joined


def find_hot_keys(
    df: DataFrame, on: Sequence[str], rows_per_share: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return keys with too many rows for one task, with their salt bucket count in ``_shares``."""
    bucket_counts = df.groupBy(*on).agg(
        ceil(count("*") / rows_per_share).alias("_shares")
    )
    return (
        bucket_counts.where(col("_shares") > 1)
        .orderBy(desc("_shares"), *on)
        .limit(MAX_HOT_KEYS)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot_keys: DataFrame,
    spread_by: str,
    how: str,
) -> DataFrame:
    """Perform a left or inner join, salting ``hot_keys`` (including null) across multiple tasks.

    The salt is a deterministic hash of the data, so a retried task partitions its rows identically.
    """
    num_buckets = coalesce("_shares", lit(1))
    salted = join_null_safe(df, broadcast(hot_keys), on, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), num_buckets)
    )
    replicated = join_null_safe(lookup, broadcast(hot_keys), on, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted.drop("_shares")
        .join(replicated.drop("_shares"), [*on, "_salt"], how)
        .drop("_salt")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality. Each join key column appears once in the result."""
    right_aliases = {name: f"_right_{name}" for name in on}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), join_conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, right_aliases[name]) for name in on}
        )
    return joined.drop(*right_aliases.values())
