"""Customer segment comparisons and profit concentration analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    sqrt,
    struct,
    var_samp,
)

from starwharf.functions.measures import total_orders, total_profit, total_sales
from starwharf.functions.numbers import (
    AMOUNT_TYPE,
    zero_if_null,
    safe_divide,
    rounded_mean,
    whole_units,
)
from starwharf.operators.joins import find_hot_keys, salted_join
from starwharf.operators.running import with_running_totals
from starwharf.schemas import CUSTOMERS
from starwharf.sources.star import StarSchema


def value_by_segment(star: StarSchema) -> DataFrame:
    """Return order count, sales and average order value per segment, highest sales first."""
    sales = total_sales().cast(star.fact.agg(total_sales()).schema[0].dataType)
    return (
        _sales_with_segments(star)
        .groupBy("customer_segment")
        .agg(
            total_orders().alias("orders"),
            whole_units(sales).alias("total_sales"),
            rounded_mean(sales, total_orders(), 2).alias("avg_order_value"),
        )
        .orderBy(desc("total_sales"))
    )


def compare_segments(star: StarSchema) -> DataFrame:
    """Compute Welch's t statistic for the difference in mean order value of each segment pair."""
    order_values = (
        _sales_with_segments(star)
        .where(isnotnull("customer_segment"))
        .groupBy("customer_segment", "order_id")
        .agg(total_sales().alias("value"))
    )
    # Equal values must give a variance of exactly 0, which floating point does not guarantee.
    variance = var_samp("value") * (F.min("value") != F.max("value")).cast("int")
    segment_stats = order_values.groupBy(col("customer_segment").alias("segment")).agg(
        count("*").alias("orders"),
        safe_divide(F.sum("value"), count("*")).alias("mean"),
        (variance / count("*")).alias("squared_error"),
    )

    # The unpartitioned window is safe because there is only one row per segment to pair.
    following_window = Window.orderBy("segment").rowsBetween(
        1, Window.unboundedFollowing
    )
    pairs = segment_stats.select(
        struct("*").alias("a"),
        collect_list(struct("*")).over(following_window).alias("others"),
    ).select("a", explode("others").alias("b"))
    a, b = col("a"), col("b")
    standard_error = sqrt(a["squared_error"] + b["squared_error"])
    return pairs.select(
        *[
            col(side)[name].alias(f"{name}_{side}")
            for name in ("segment", "orders", "mean")
            for side in "ab"
        ],
        safe_divide(a["mean"] - b["mean"], standard_error).alias("t_value"),
    )


def profit_concentration(star: StarSchema) -> DataFrame:
    """Rank customers by profit, with cumulative profit and cumulative share of total profit."""
    customers = (
        star.lines("customer_id", matched_only=True)
        .where(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(total_orders(), zero_if_null(total_profit()).alias("total_profit"))
    )
    ranked = with_running_totals(
        customers,
        {"customers": lit(1), "profit": col("total_profit")},
        order_by=[desc("total_profit"), asc("customer_id")],
    )
    return ranked.select(
        *customers.columns,
        col("running_customers").alias("profit_rank"),
        col("running_profit").cast(AMOUNT_TYPE).alias("cumulative_profit"),
        safe_divide(col("running_profit"), col("overall_profit")).alias(
            "cumulative_share"
        ),
    )


def _sales_with_segments(star: StarSchema) -> DataFrame:
    """Return ``sales`` for matched customers, with ``order_id`` and ``customer_segment``.

    If the join requires a shuffle, order lines are pre-aggregated by order.
    """
    if star.is_small(CUSTOMERS, "customer_segment"):
        return star.lines("customer_segment", matched_only=True)
    join_keys = [CUSTOMERS.key]
    orders = star.fact.groupBy(*join_keys, "order_id").agg(total_sales().alias("sales"))
    segments = star.members(CUSTOMERS).select(*join_keys, "customer_segment")
    return salted_join(
        orders,
        segments,
        join_keys,
        find_hot_keys(star.fact, join_keys),
        "order_id",
        "inner",
    )
