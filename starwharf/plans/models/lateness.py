"""Predict at order time whether an order line will ship late."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, isnotnull, month, weekday

from starwharf.functions.line_facts import is_shipped_late
from starwharf.plans.models.features import build_binary_vectorizer, tokens
from starwharf.sources.warehouse import Warehouse
from starwharf.storage import materialise

MODEL_NAME = "models/late_delivery"

# L2 penalty per coefficient, in equivalent order lines. It mainly affects rare feature values.
PRIOR_WEIGHT = 1.0


def order_time_features() -> Column:
    """Build feature tokens using only data available at order time, to avoid leakage."""
    return tokens(
        mode=col("shipping_mode"),
        promise=floor("days_ship_sched"),
        region=col("order_region"),
        department=col("department_name"),
        month=month("order_date"),
        weekday=weekday("order_date"),
    )


def train(lines: DataFrame) -> tuple[PipelineModel, float]:
    """Fit a logistic regression to the lines with a known outcome; also return their late rate.

    Lines that look alike are fitted as one weighted row, so the optimiser's passes do not grow
    with the number of lines.
    """
    train_df = materialise(
        lines.where(is_shipped_late().isNotNull())
        .groupBy(order_time_features(), is_shipped_late().cast("double").alias("label"))
        .agg(count("*").alias("lines")),
        "lateness-cases",
    )
    total_count, late_count = train_df.agg(
        F.sum("lines"), F.sum(col("lines") * col("label"))
    ).first()
    if not total_count:
        raise ValueError("There is no line with a known outcome to learn from.")
    classifier = LogisticRegression(
        family="binomial",
        weightCol="lines",
        regParam=PRIOR_WEIGHT / total_count,
        standardization=False,
        tol=1e-4,
    )
    return (
        Pipeline(stages=[build_binary_vectorizer(), classifier]).fit(train_df),
        late_count / total_count,
    )


def load_model(warehouse: Warehouse) -> PipelineModel:
    """Load the most recently saved model from the warehouse."""
    return PipelineModel.load(warehouse.path(MODEL_NAME))


def score(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Return each line's predicted probability of being late, with its label if known."""
    features_df = lines.select(
        "order_item_id", is_shipped_late().alias("is_late"), order_time_features()
    )
    probability = vector_to_array(col("probability"))[1].alias("late_probability")
    return model.transform(features_df).select("order_item_id", "is_late", probability)


def train_and_evaluate(
    lines: DataFrame, held_out_from: date, warehouse: Warehouse
) -> DataFrame:
    """Train on lines before ``held_out_from``, save the model and evaluate on the holdout set."""
    is_training = col("order_date") < held_out_from
    model, late_rate = train(lines.where(is_training))
    model.write().overwrite().save(warehouse.path(MODEL_NAME))
    holdout_df = lines.where(~is_training & isnotnull("order_item_id"))
    # Score with the saved model: the fitted one references the SparkSession through its training
    # summary, which must not be serialised to tasks.
    scores = warehouse.replace(
        "scores/late_delivery", score(load_model(warehouse), holdout_df)
    )

    label = col("is_late").cast("double")
    metrics = scores.agg(
        count(label).alias("held_out_lines"),
        avg((label - col("late_probability")) ** 2).alias("mean_squared_error"),
        avg((label - late_rate) ** 2).alias("baseline_mean_squared_error"),
    )
    warehouse.report("late_delivery_model", **metrics.first().asDict())
    return scores
