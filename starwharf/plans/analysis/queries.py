"""Business analyses over the star schema in a data directory or a rebuilt warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwharf.plans.analysis import customers, delivery, products, revenue
from starwharf.sources.star import StarSchema


def region_revenue_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales, total profit and mean line margin per region."""
    return revenue.get_revenue_by_region(StarSchema.at(spark, data_dir))


def region_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by sales, with their individual and cumulative shares of the total."""
    return revenue.compute_revenue_shares(StarSchema.at(spark, data_dir))


def region_margin_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between the highest and lowest regional profit margins."""
    return revenue.margin_spread(StarSchema.at(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per month."""
    return revenue.monthly_sales(StarSchema.at(spark, data_dir))


def monthly_sales_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with their three-month moving average."""
    return revenue.compute_monthly_moving_average(StarSchema.at(spark, data_dir))


def yearly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per year and flag years the dataset only partially covers."""
    return revenue.get_yearly_sales(StarSchema.at(spark, data_dir))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no rows in the fact table."""
    return revenue.find_date_gaps(StarSchema.at(spark, data_dir))


def region_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by the percentage of lines delivered on time, worst first."""
    return delivery.on_time_by_region(StarSchema.at(spark, data_dir))


def whole_order_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's order-level on-time rate, requiring every line to be on time."""
    return delivery.whole_order_on_time_by_region(StarSchema.at(spark, data_dir))


def delivery_lane_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag countries where a shipping mode's late rate significantly exceeds its overall rate."""
    return delivery.lane_review(StarSchema.at(spark, data_dir))


def shipping_mode_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shipping modes by the percentage of late lines."""
    return delivery.lateness_by_mode(StarSchema.at(spark, data_dir))


def lateness_definition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lateness as defined by reported shipping days, dates and the source flag."""
    return delivery.compare_lateness_definitions(StarSchema.at(spark, data_dir).fact)


def shipping_promise_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scheduled days each shipping mode needs to meet target on-time rates."""
    return delivery.promise_calibration(StarSchema.at(spark, data_dir))


def region_mix_adjusted_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's late line count with that expected from its shipping mode mix."""
    return delivery.mix_adjusted_lateness(StarSchema.at(spark, data_dir))


def delivery_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each region's late rate over time."""
    return delivery.lateness_trend(StarSchema.at(spark, data_dir))


def open_line_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of unshipped lines per shipping mode."""
    return delivery.open_backlog(StarSchema.at(spark, data_dir).fact)


def top_products_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by total profit."""
    return products.top_by_profit(StarSchema.at(spark, data_dir))


def product_leader_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the most profitable product with the next two."""
    return products.leader_gap(StarSchema.at(spark, data_dir))


def category_profit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by total profit."""
    return products.category_ranking(StarSchema.at(spark, data_dir))


def product_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weekly demand and its variability per product."""
    return products.weekly_demand(StarSchema.at(spark, data_dir))


def discount_band_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit margin per department and discount band."""
    return products.margin_by_discount(StarSchema.at(spark, data_dir))


def suspicious_loss_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose loss is an outlier for their product."""
    return products.find_loss_outliers(StarSchema.at(spark, data_dir))


def segment_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales and average order value per customer segment."""
    return customers.value_by_segment(StarSchema.at(spark, data_dir))


def segment_value_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean order value between each pair of segments using Welch's t-statistic."""
    return customers.compare_segments(StarSchema.at(spark, data_dir))


def customer_profit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative profit across all customers, most profitable first."""
    return customers.profit_concentration(StarSchema.at(spark, data_dir))
