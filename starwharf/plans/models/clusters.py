"""Cluster customers by purchasing behaviour rather than by their declared segment."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from starwharf.functions.measures import (
    avg_order_value,
    line_count,
    total_sales,
    total_units,
)
from starwharf.functions.numbers import zero_if_null, safe_divide
from starwharf.session import run_in_parallel
from starwharf.sources.warehouse import Warehouse
from starwharf.storage import materialise

CENTROIDS_TABLE = "models/customer_cluster_centres"

# A feature with a standard deviation at or below this is constant up to floating-point noise.
_CONSTANT_FEATURE_THRESHOLD = 1e-12


def buying_habits(lines: DataFrame) -> DataFrame:
    """Compute average order value, units per line and discount share for each customer.

    Only lines with positive sales and quantity and a non-null discount are included.
    """
    return (
        lines.dropna(subset=["customer_id", "discount"])
        .where((col("sales") > 0) & (col("quantity") > 0))
        .groupBy("customer_id")
        .agg(
            avg_order_value(),
            safe_divide(total_units(), line_count()).alias("units_per_line"),
            safe_divide(F.sum("discount"), total_sales()).alias("discount_share"),
        )
    )


def cluster_customers(
    lines: DataFrame, warehouse: Warehouse, num_clusters: int = 4, num_runs: int = 2
) -> DataFrame:
    """Assign each customer to a k-means cluster, and write the centroids and cluster sizes."""
    metrics = materialise(buying_habits(lines), "buying-habits")
    features = {
        "log_order_value": log("avg_order_value"),
        "log_units_per_line": log("units_per_line"),
        "discount_share": col("discount_share"),
    }
    if scaled_features := _standardise_features(metrics, list(features.values())):
        features_df = metrics.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )
        assignments = (
            _fit_best_kmeans(features_df, num_clusters, num_runs)
            .transform(features_df)
            .drop("features")
        )
    else:
        assignments = metrics.withColumn("cluster_id", lit(0))

    centroids = assignments.groupBy("cluster_id").agg(
        count("*").alias("customers"),
        *[avg(feature).alias(name) for name, feature in features.items()],
    )
    warehouse.replace(CENTROIDS_TABLE, centroids)
    return assignments


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    """Return the lowest-cost model across seeds, since one run can reach a poor local optimum."""

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=1e-2, predictionCol="cluster_id"
        )
        return kmeans.fit(features_df)

    models = run_in_parallel(
        features_df.sparkSession, *[partial(fit, seed) for seed in range(num_runs)]
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping any that are constant."""
    stats = df.agg(
        *[array(avg(x), zero_if_null(stddev_pop(x))) for x in features]
    ).first()
    return [
        (x - mean) / stddev
        for x, (mean, stddev) in zip(features, stats)
        if stddev > _CONSTANT_FEATURE_THRESHOLD
    ]
