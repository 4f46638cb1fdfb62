"""Attribute shipping time to the additive effects of shipping mode, destination and product."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit, sqrt

from starwharf.functions.numbers import safe_divide
from starwharf.plans.models.features import build_binary_vectorizer, token, tokens
from starwharf.sources.warehouse import Warehouse
from starwharf.storage import materialise

FACTORS = ("shipping_mode", "geo_key", "product_key")

# Shrinks each effect towards 0 as if its factor level had this many more average-duration lines.
L2_PENALTY = 10.0
TOLERANCE_DAYS = 0.01

# Maximum feature count for Spark's normal equation solver. Larger models use L-BFGS.
DIRECT_SOLVER_LIMIT = 4096


def estimate_shipping_effects(
    lines: DataFrame,
    warehouse: Warehouse,
    direct_solver_limit: int = DIRECT_SOLVER_LIMIT,
) -> DataFrame:
    """Estimate one effect per factor level using ridge regression on ``days_ship_real``.

    Lines with the same factor levels share a prediction, so the model is fitted on one weighted
    row per combination and the lines are scanned only once.
    """
    combinations = materialise(
        lines.where(isnotnull("days_ship_real"))
        .groupBy(*FACTORS)
        .agg(count("*").alias("lines"), F.sum("days_ship_real").alias("days"))
        .withColumns({name: col(name).cast("string") for name in FACTORS}),
        "shipping-combinations",
    )
    level_stats = (
        combinations.unpivot(["lines", "days"], list(FACTORS), "factor", "member")
        .groupBy("factor", "member")
        .agg(
            F.sum("lines").alias("line_count"),
            safe_divide(F.sum("days"), F.sum("lines")).alias("mean_days"),
        )
    )
    effects, error_bound = _fit_ridge(combinations, direct_solver_limit)
    warehouse.report(
        "shipping_days_fit",
        converged=error_bound <= TOLERANCE_DAYS,
        error_bound_days=error_bound,
    )
    if effects is None:
        return level_stats.withColumn("effect_days", lit(0.0))
    tokenised = level_stats.withColumn("token", token(col("factor"), col("member")))
    return tokenised.join(effects, "token").drop("token")


def _fit_ridge(
    combinations: DataFrame, direct_solver_limit: int
) -> tuple[DataFrame | None, float]:
    """Return per-token effects (``None`` if the label has no variance) and their error bound."""
    weight_sum, mean_days = combinations.agg(
        F.sum("lines"), safe_divide(F.sum("days"), F.sum("lines"))
    ).first()
    train_df = combinations.select(
        tokens(**{name: col(name) for name in FACTORS}),
        "lines",
        (safe_divide(col("days"), col("lines")) - mean_days).alias("label"),
    )
    weight = col("lines")
    sum_squares, weight_sq_sum = train_df.agg(
        F.sum(weight * col("label") ** 2), F.sum(weight**2)
    ).first()
    if not sum_squares:
        return None, 0.0

    encoder = build_binary_vectorizer().fit(train_df)
    vocabulary = encoder.vocabulary
    encoded = encoder.transform(train_df)
    use_direct = len(vocabulary) <= direct_solver_limit
    # Spark divides the loss by the total weight and the penalty by the label's standard deviation
    # (population for the normal solver, sample for L-BFGS). Rescale regParam to cancel both.
    label_std = math.sqrt(
        sum_squares
        / (weight_sum if use_direct else weight_sum - weight_sq_sum / weight_sum)
    )
    model = LinearRegression(
        weightCol="lines",
        regParam=L2_PENALTY * label_std / weight_sum,
        fitIntercept=False,
        standardization=False,
        solver="normal" if use_direct else "l-bfgs",
        maxIter=1000,
        tol=1e-15,
    ).fit(encoded)

    effects = combinations.sparkSession.createDataFrame(
        pa.table({"token": vocabulary, "effect_days": model.coefficients.toArray()})
    )
    return effects, _compute_error_bound(model.transform(encoded), effects)


def _compute_error_bound(predictions: DataFrame, effects: DataFrame) -> float:
    """Bound each effect's distance from the exact minimiser using the gradient norm."""
    residual = F.sum(col("lines") * (col("label") - col("prediction"))).alias(
        "residual"
    )
    residuals = (
        predictions.withColumn("token", explode("tokens"))
        .groupBy("token")
        .agg(residual)
    )
    gradient = col("residual") - L2_PENALTY * col("effect_days")
    return (
        residuals.join(effects, "token").agg(sqrt(F.sum(gradient**2))).first()[0]
        / L2_PENALTY
    )
