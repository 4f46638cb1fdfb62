"""Statistical modelling jobs that run on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starwharf.plans.models import attribution, buyers, clusters, demand, lateness
from starwharf.sources.star import StarSchema
from starwharf.sources.tables import read_table
from starwharf.sources.warehouse import Warehouse


def customer_id_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the customer IDs in the raw table to buyer IDs."""
    return buyers.link_customer_ids(read_table(spark, data_dir, "orders_raw"))


def shipping_days_attribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the effect of each shipping mode, destination and product on shipping days."""
    lines = StarSchema.at(spark, data_dir).fact
    return attribution.estimate_shipping_effects(lines, Warehouse.at(spark, output))


def late_delivery_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out_from: date = date(2024, 7, 1),
) -> DataFrame:
    """Train a late-delivery classifier on earlier order lines and score the holdout set."""
    lines = read_table(spark, data_dir, "order_lines")
    return lateness.train_and_evaluate(
        lines, held_out_from, Warehouse.at(spark, output)
    )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_month: date = date(2024, 8, 1),
    months: int = 6,
) -> DataFrame:
    """Forecast monthly units per category and backtest against actual sales."""
    lines = read_table(spark, data_dir, "order_lines")
    return demand.backtest_forecast(
        lines, first_month, months, Warehouse.at(spark, output)
    )


def customer_behaviour_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group customers into four clusters by purchasing behaviour."""
    lines = read_table(spark, data_dir, "order_lines")
    return clusters.cluster_customers(lines, Warehouse.at(spark, output))
