"""Diagnostics for dimension lookups: join fan-out and orphaned keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from starwharf.functions.measures import line_count, total_sales
from starwharf.functions.numbers import AMOUNT_TYPE
from starwharf.operators.reshape import union_all, fill_missing_labels
from starwharf.schemas import DIMENSIONS, PRODUCTS
from starwharf.sources.star import StarSchema


def find_product_fanout(lines: DataFrame) -> DataFrame:
    """Find products with multiple variants, and the fact rows and sales their join would add."""
    variants = (
        lines.dropna(subset=list(PRODUCTS.match_on))
        .groupBy(*PRODUCTS.attributes)
        .agg(line_count(), total_sales())
    )
    extra_matches = count("*") - 1
    return (
        variants.groupBy(*PRODUCTS.match_on)
        .agg(
            count("*").alias("variants"),
            F.sum("line_count").alias("line_count"),
            (F.sum(variants.line_count) * extra_matches).alias("extra_fact_rows"),
            (F.sum("total_sales") * extra_matches)
            .cast(AMOUNT_TYPE)
            .alias("overstated_sales"),
        )
        .where(col("variants") > 1)
    )


def count_orphans(star: StarSchema) -> DataFrame:
    """Summarise orphaned fact rows, their sales, and unreferenced members for each dimension.

    Fact and dimension keys are unioned and aggregated instead of joined, so partial aggregation
    reduces a hot key to one row per task before the shuffle.
    """
    keys = [dimension.key for dimension in DIMENSIONS]
    fact_keys = star.fact.unpivot("sales", keys, "key_name", "key").withColumn(
        "is_use", lit(True)
    )
    dim_keys = [
        star.members(d).unpivot([], d.key, "key_name", "key") for d in DIMENSIONS
    ]
    key_stats = (
        union_all([fact_keys, *dim_keys])
        .groupBy("key_name", "key")
        .agg(
            count("is_use").alias("uses"),
            total_sales(),
            bool_or(isnull("is_use")).alias("known"),
        )
    )

    in_dim, fact_count = col("known"), col("uses")
    summary = key_stats.groupBy("key_name").agg(
        F.sum(when(in_dim, fact_count)).alias("matched_lines"),
        F.sum(when(isnull("key"), fact_count)).alias("null_key_lines"),
        F.sum(when(~in_dim & isnotnull("key"), fact_count)).alias("unknown_key_lines"),
        F.sum(when(~in_dim, col("total_sales")))
        .cast(AMOUNT_TYPE)
        .alias("unmatched_sales"),
        count_if(fact_count == 0).alias("unused_members"),
    )
    return fill_missing_labels(summary, "key_name", keys).fillna(0)
