"""Product analyses: profitability, demand variability and losses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    count_if,
    date_sub,
    desc,
    desc_nulls_first,
    isnotnull,
    isnull,
    row_number,
    stddev_samp,
    struct,
    weekday,
    when,
)

from starwharf.functions.measures import (
    line_count,
    profit_margin,
    total_profit,
    total_sales,
)
from starwharf.functions.numbers import (
    AMOUNT_TYPE,
    zero_if_null,
    safe_divide,
    whole_units,
)
from starwharf.operators.calendar import fill_missing_periods
from starwharf.operators.joins import join_lookups
from starwharf.operators.quantiles import cumulative_value_counts, quantile
from starwharf.sources.star import StarSchema
from starwharf.storage import materialise

PRODUCT_COLUMNS = ("product_name", "category_name")
DISCOUNT_BAND_WIDTH = 5

# Tukey's outer fence: this many interquartile ranges below the lower quartile.
IQR_MULTIPLIER = 3


def top_by_profit(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return the most profitable products with units sold. Null total profit sorts first."""
    return (
        star.lines(*PRODUCT_COLUMNS, matched_only=True)
        .groupBy(*PRODUCT_COLUMNS)
        .agg(
            whole_units(total_profit()).alias("total_profit"),
            F.sum("quantity").alias("units"),
        )
        .orderBy(
            desc_nulls_first("total_profit"), *map(asc_nulls_last, PRODUCT_COLUMNS)
        )
        .limit(top_n)
    )


def leader_gap(star: StarSchema) -> DataFrame:
    """Return one row comparing the most profitable product with the next two."""
    sort_order = [desc("total_profit"), *map(asc_nulls_last, PRODUCT_COLUMNS)]
    rank_labels = ("leader", "second", "third")
    top_products = (
        star.lines(*PRODUCT_COLUMNS, matched_only=True)
        .where(isnotnull("profit"))
        .groupBy(*PRODUCT_COLUMNS)
        .agg(total_profit())
        .orderBy(*sort_order)
        .limit(len(rank_labels))
        .withColumn("place", row_number().over(Window.orderBy(*sort_order)))
    )
    pivoted = top_products.agg(
        *[
            F.max(when(col("place") == rank, col(source))).alias(f"{label}_{suffix}")
            for rank, label in enumerate(rank_labels, start=1)
            for suffix, source in (("name", "product_name"), ("profit", "total_profit"))
        ]
    )
    leader, second, third = (col(f"{label}_profit") for label in rank_labels)
    return pivoted.select(
        "*",
        when(second > 0, safe_divide(leader - second, second)).alias(
            "lead_over_second"
        ),
        (leader > second + third).alias("beats_next_two"),
    )


def category_ranking(star: StarSchema) -> DataFrame:
    """Return each category's share of total profit and its rank; ties share a rank."""
    profit = col("total_profit")
    lines = star.lines("category_name")
    categories = lines.groupBy("category_name").agg(total_sales(), total_profit())
    rank = F.rank().over(Window.orderBy(profit.desc_nulls_last()))
    return categories.select(
        "*",
        safe_divide(profit, F.sum(profit).over(Window.partitionBy())).alias(
            "profit_share"
        ),
        when(profit.isNotNull(), rank).alias("profit_rank"),
    )


def weekly_demand(star: StarSchema) -> DataFrame:
    """Compute the mean, standard deviation and peak of weekly units sold per product.

    Weeks start on Monday and run from the product's first order to the end of the dataset.
    Weeks with no order lines count as 0 units.
    """
    week_start = date_sub("order_date", weekday("order_date")).alias("week")
    weekly_units = (
        star.lines("product_id")
        .groupBy("product_id", week_start)
        .agg(zero_if_null(F.sum("quantity")).alias("units"))
    )
    weeks_with_lines = count("units").over(
        Window.partitionBy("product_id").orderBy("week")
    )
    filled_weeks = (
        fill_missing_periods(weekly_units, ["product_id"], "week", "week")
        .withColumn("is_launched", weeks_with_lines > 0)
        .where(col("is_launched") & isnotnull("product_id"))
    )
    units = zero_if_null("units")
    return filled_weeks.groupBy("product_id").agg(
        count("*").cast("int").alias("week_count"),
        count_if(isnull("units")).cast("int").alias("quiet_weeks"),
        F.sum(units).cast(AMOUNT_TYPE).alias("total_units"),
        safe_divide(F.sum(units), count("*")).alias("mean_units"),
        stddev_samp(units).alias("std_units"),
        F.max(units).alias("peak_units"),
        F.min(struct(-units, "week")).week.alias("peak_week"),
    )


def margin_by_discount(star: StarSchema) -> DataFrame:
    """Compute profit margin and loss-making line counts per department and discount band."""
    return (
        star.lines("department_name")
        .where(col("sales") > 0)
        .groupBy("department_name", _discount_band())
        .agg(
            line_count(),
            count_if(col("profit") < 0).alias("loss_lines"),
            total_sales(),
            total_profit(),
            profit_margin(),
        )
    )


def find_loss_outliers(star: StarSchema) -> DataFrame:
    """Return loss-making lines with profit below Tukey's lower outer fence for their product."""
    lines = star.fact.where(isnotnull("product_key"))
    quartiles = (
        cumulative_value_counts(lines, "profit", ["product_key"])
        .groupBy("product_key")
        .agg(quantile(25).alias("lower_quartile"), quantile(75).alias("upper_quartile"))
    )
    # Materialise the quartiles so their size is known and a broadcast join can avoid a shuffle.
    lookups = [(materialise(quartiles, "quartiles"), ["product_key"])]
    profit, q1, q3 = map(col, ("profit", "lower_quartile", "upper_quartile"))
    return (
        join_lookups(
            lines.where(profit < 0), lookups, spread_by="order_item_id", how="inner"
        )
        .where(profit < q1 - IQR_MULTIPLIER * (q3 - q1))
        .select("order_item_id", "product_key", "sales", profit, q1, q3)
    )


def _discount_band() -> Column:
    """Return the discount as a percentage of sales, clamped to 0-100 and floored to its band."""
    discount = col("discount")
    sales = col("sales")
    clamped = when(discount < 0, 0).when(discount > sales, sales).otherwise(discount)
    band_index = call_function("div", clamped * 100, sales * DISCOUNT_BAND_WIDTH)
    return (band_index * DISCOUNT_BAND_WIDTH).cast("int").alias("discount_band")
