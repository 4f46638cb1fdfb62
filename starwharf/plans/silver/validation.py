"""Data quality checks on typed order lines before dimensional modelling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from starwharf.functions.line_facts import derived_columns
from starwharf.functions.measures import late_lines, line_count, total_sales
from starwharf.functions.numbers import mean_percentage, zero_if_null, percentage
from starwharf.operators.joins import join_lookups
from starwharf.storage import materialise

# Order-level attributes that should be the same on every line of an order.
_ORDER_ATTRIBUTES = {
    "customers": "customer_id",
    "order_dates": "order_date",
    "regions": "order_region",
    "shipping_modes": "shipping_mode",
}

# Cross-column consistency rules for a line. Amounts have a one-cent rounding tolerance.
LINE_RULES = {
    "ships_after_ordering": "shipping_date >= order_date",
    "sales_are_price_times_quantity": "abs(sales - unit_price * quantity) <= 0.01",
    "total_is_sales_less_discount": "abs(order_item_total - (sales - discount)) <= 0.01",
    "discount_within_sales": "abs(discount) <= abs(sales)",
    "risk_flag_matches_days": "(late_delivery_risk = 1) = (days_ship_real > days_ship_sched)",
}


def summary(lines: DataFrame) -> DataFrame:
    """Return one row with the row count, date range, rates, null counts and distinct id counts."""
    return lines.withColumns(derived_columns()).agg(
        count("*").alias("row_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        percentage(late_lines(), line_count()).alias("late_pct"),
        mean_percentage("profit_margin").alias("avg_margin_pct"),
        count_if(isnull("customer_id")).alias("null_customer_ids"),
        count_if(isnull("sales")).alias("null_sales"),
        count_distinct("order_id").alias("distinct_orders"),
        count_distinct("customer_id").alias("distinct_customers"),
        count_distinct("product_id").alias("distinct_products"),
    )


def count_by_delivery_status(lines: DataFrame) -> DataFrame:
    """Count lines per delivery status, most frequent first."""
    return (
        lines.groupBy("delivery_status").agg(line_count()).orderBy(desc("line_count"))
    )


def find_order_conflicts(lines: DataFrame) -> DataFrame:
    """Find orders with conflicting order-level attributes, which are counted in several groups."""
    # Four distinct counts would shuffle every line five times. Comparing min and max takes only
    # one row per order and finds the few orders that need the distinct counts.
    conflict_sql = " OR ".join(
        f"min({name}) < max({name})" for name in _ORDER_ATTRIBUTES.values()
    )
    conflicts = (
        lines.groupBy("order_id")
        .agg(expr(f"{conflict_sql} AS differs"))
        .where("differs")
    )
    lookups = [
        (materialise(conflicts.select("order_id"), "mixed-orders"), ["order_id"])
    ]
    return (
        join_lookups(lines, lookups, spread_by="order_item_id", how="inner")
        .groupBy("order_id")
        .agg(
            line_count(),
            *[
                count_distinct(column).alias(name)
                for name, column in _ORDER_ATTRIBUTES.items()
            ],
            total_sales(),
        )
    )


def count_rule_violations(
    lines: DataFrame, rules: Mapping[str, str] = LINE_RULES
) -> DataFrame:
    """Count checked and violating lines per rule, and sum the sales of the violating lines.

    Each rule is a SQL predicate. Lines for which it evaluates to null are skipped.
    """
    rule_metrics = [
        struct(
            lit(name).alias("rule"),
            count(expr(rule)).alias("checked_lines"),
            count_if(~expr(rule)).alias("broken_lines"),
            zero_if_null(F.sum(when(~expr(rule), col("sales")))).alias("broken_sales"),
        )
        for name, rule in rules.items()
    ]
    return lines.agg(array(*rule_metrics).alias("figures")).select(inline("figures"))
