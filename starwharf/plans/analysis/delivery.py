"""Delivery performance: late rates by destination and mode, and feasibility of promised times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    isnotnull,
    lit,
    sqrt,
    stack,
    unix_date,
    when,
)

from starwharf.functions import measures
from starwharf.functions.line_facts import is_shipped_late
from starwharf.functions.measures import (
    late_lines,
    line_count,
    on_time_orders,
    total_orders,
)
from starwharf.functions.numbers import (
    AMOUNT_TYPE,
    mean_percentage,
    zero_if_null,
    percentage,
    safe_divide,
    rounded_mean,
)
from starwharf.operators.calendar import fill_missing_periods, get_date_range
from starwharf.operators.joins import join_null_safe
from starwharf.operators.quantiles import cumulative_value_counts, quantile
from starwharf.sources.star import StarSchema
from starwharf.storage import checkpoint

DAYS_PER_YEAR = 365.25

# Hundreds of lanes are tested at once, so use three standard deviations rather than two.
REVIEW_Z_SCORE = 3.0

# Percentiles to report: the median and the on-time thresholds for amber and green status.
PROMISE_LEVELS = (
    50,
    round(100 * measures.AMBER_FROM),
    round(100 * measures.GREEN_FROM),
)


def on_time_by_region(star: StarSchema) -> DataFrame:
    """Build the headline report of on-time and late-risk percentages per region, worst first."""
    return (
        star.lines("order_region", matched_only=True)
        .groupBy("order_region")
        .agg(
            line_count().alias("orders"),
            percentage(on_time_orders(), line_count()).alias("on_time_pct"),
            mean_percentage("late_delivery_risk").alias("late_risk_pct"),
        )
        .orderBy("on_time_pct")
    )


def whole_order_on_time_by_region(star: StarSchema) -> DataFrame:
    """Return order-level and line-level on-time rates per region.

    The headline report counts lines, but customers wait for the whole order, so an order is on time
    only if none of its lines is late. An order that spans several regions is evaluated separately
    in each, using only that region's lines.
    """
    num_late = col("late_lines")
    num_lines = col("line_count")
    return (
        star.lines("order_region")
        .groupBy("order_region", "order_id")
        .agg(line_count(), late_lines())
        .groupBy("order_region")
        .agg(
            count("*").alias("total_orders"),
            count_if(num_late.between(1, num_lines - 1)).alias("partly_late_orders"),
            count_if(num_late == num_lines).alias("wholly_late_orders"),
            safe_divide(count_if(num_late == 0), count("*")).alias(
                "order_on_time_rate"
            ),
            safe_divide(F.sum(num_lines - num_late), F.sum(num_lines)).alias(
                "line_on_time_rate"
            ),
        )
    )


def lane_review(star: StarSchema) -> DataFrame:
    """Compare the late rate of each lane (destination and shipping mode) with that of its mode.

    A lane is flagged for review if the lower bound of its Wilson score interval exceeds the mode's
    overall late rate, so low-volume lanes are not flagged because of sampling noise.
    """
    lane_cols = ("order_region", "order_country", "shipping_mode")
    mode_window = Window.partitionBy("shipping_mode")
    num_late = col("late_lines")
    num_lines = col("line_count")
    z = REVIEW_Z_SCORE
    margin = z * sqrt(num_late * (1 - num_late / num_lines) + z**2 / 4)
    return (
        star.lines(*lane_cols)
        .groupBy(*lane_cols)
        .agg(line_count(), late_lines(), measures.late_rate())
        .withColumn(
            "late_rate_at_least",
            F.round((num_late + z**2 / 2 - margin) / (num_lines + z**2), 6),
        )
        .withColumn(
            "mode_late_rate",
            safe_divide(
                F.sum(num_late).over(mode_window), F.sum(num_lines).over(mode_window)
            ),
        )
        .withColumn("needs_review", col("late_rate_at_least") > col("mode_late_rate"))
    )


def lateness_by_mode(star: StarSchema) -> DataFrame:
    """Return mean delivery days and the late percentage per shipping mode, worst first."""
    mean_days = rounded_mean(F.sum("delivery_days"), line_count(), 1)
    return (
        star.fact.groupBy("shipping_mode")
        .agg(
            line_count().alias("orders"),
            mean_days.cast("double").alias("avg_delivery_days"),
            percentage(late_lines(), line_count()).alias("late_pct"),
        )
        .orderBy(desc("late_pct"))
    )


def compare_lateness_definitions(order_lines: DataFrame) -> DataFrame:
    """Cross-tabulate lateness by reported days, by dates and by source flag, per shipping mode."""
    risk_flag = col("late_delivery_risk")
    days_between_dates = datediff("shipping_date", "order_date")
    mode_line_count = F.sum("line_count").over(Window.partitionBy("shipping_mode"))
    return (
        order_lines.groupBy(
            "shipping_mode",
            is_shipped_late().alias("late_by_days"),
            (days_between_dates > col("days_ship_sched")).alias("late_by_dates"),
            when(risk_flag.isin(0, 1), risk_flag == 1).alias("late_by_flag"),
        )
        .agg(line_count())
        .withColumn("share_of_mode", safe_divide(col("line_count"), mode_line_count))
    )


def promise_calibration(star: StarSchema) -> DataFrame:
    """Return the on-time rate and days needed to meet each target, per mode and scheduled days."""
    group_cols = ["shipping_mode", "days_ship_sched"]
    scheduled_lines = star.fact.where(col("days_ship_sched").isNotNull())
    num_on_time = F.sum(
        when(col("value") <= col("days_ship_sched"), col("rows")).otherwise(0)
    )
    return (
        cumulative_value_counts(scheduled_lines, "days_ship_real", group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("line_count"),
            safe_divide(num_on_time, F.sum("rows")).alias("on_time_rate"),
            *[
                quantile(percent).alias(f"days_for_{percent}")
                for percent in PROMISE_LEVELS
            ],
        )
    )


def mix_adjusted_lateness(star: StarSchema) -> DataFrame:
    """Compare each region's late line count with the count expected from its shipping mode mix.

    A region that mostly uses a slow mode can have a high late rate without underperforming. The
    z-score is the difference between the actual and expected counts, in standard deviations.
    """
    order_lines = star.lines("order_region")
    mode_window = Window.partitionBy("shipping_mode")
    mode_rate = safe_divide(
        F.sum("late").over(mode_window), F.sum("lines").over(mode_window)
    )
    rate = col("mode_rate")
    actual_late = col("late_lines")
    expected_late = col("expected_late")
    region_stats = (
        order_lines.groupBy("order_region", "shipping_mode")
        .agg(line_count().alias("lines"), late_lines().alias("late"))
        .withColumn("mode_rate", mode_rate)
        .groupBy("order_region")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("late").alias("late_lines"),
            F.sum(col("lines") * rate).alias("expected_late"),
            F.sum(col("lines") * rate * (1 - rate)).alias("variance"),
        )
    )
    order_counts = order_lines.groupBy("order_region").agg(total_orders())
    return join_null_safe(region_stats, order_counts, ["order_region"], "inner").select(
        "order_region",
        "line_count",
        actual_late,
        expected_late,
        safe_divide(actual_late, expected_late).alias("late_ratio"),
        safe_divide(actual_late - expected_late, sqrt("variance")).alias("z_score"),
        (col("total_orders") > measures.SMALL_REGION_ORDERS).alias("enough_orders"),
    )


def lateness_trend(star: StarSchema) -> DataFrame:
    """Return the annual least-squares slope of each region's late rate; positive is worsening."""
    daily_counts = (
        star.lines("order_region")
        .groupBy("order_region", "order_date")
        .agg(line_count().alias("lines"), late_lines().alias("late"))
    )
    # Integer sums are exact, so a constant late rate gives a slope of 0 with no rounding error.
    epoch_day = unix_date("order_date").cast("decimal(10,0)")
    num_lines = F.sum("lines")
    num_late = F.sum("late")
    day_sum = F.sum(epoch_day * col("lines"))
    slope = safe_divide(
        num_lines * F.sum(epoch_day * col("late")) - day_sum * num_late,
        num_lines * F.sum(epoch_day * epoch_day * col("lines")) - day_sum * day_sum,
    )
    return daily_counts.groupBy("order_region").agg(
        num_lines.alias("line_count"),
        safe_divide(num_late, num_lines).alias("late_rate"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        (slope * DAYS_PER_YEAR).alias("late_rate_change_per_year"),
    )


def open_backlog(order_lines: DataFrame) -> DataFrame:
    """Return the count and sales of unshipped lines per shipping mode at the end of each day.

    To avoid exploding a line into one row per open day, it contributes a positive delta when
    ordered and a negative delta when shipped. The backlog is the running sum of these deltas.
    """
    intervals = checkpoint(
        order_lines.groupBy("shipping_mode", "order_date", "shipping_date").agg(
            line_count(), measures.total_sales()
        )
    )
    date_range = get_date_range(intervals, "order_date")
    close_date = when(
        isnotnull("shipping_date"), greatest("order_date", "shipping_date")
    )
    events = stack(lit(2), "order_date", lit(1), close_date, lit(-1))
    daily_deltas = (
        intervals.select("*", events.alias("full_date", "sign"))
        .where(col("full_date") <= date_range.last)
        .groupBy("shipping_mode", "full_date")
        .agg(
            F.sum(col("sign") * col("line_count")).alias("lines"),
            F.sum(col("sign") * col("total_sales")).alias("sales"),
        )
    )
    running_window = Window.partitionBy("shipping_mode").orderBy("full_date")
    return fill_missing_periods(
        daily_deltas, ["shipping_mode"], "full_date", "day", date_range
    ).select(
        "shipping_mode",
        "full_date",
        zero_if_null(F.sum("lines").over(running_window)).alias("open_lines"),
        zero_if_null(F.sum("sales").over(running_window))
        .cast(AMOUNT_TYPE)
        .alias("open_sales"),
    )
