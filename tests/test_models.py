"""Test models against exact solutions and held-out data. Names and addresses are synthetic."""

from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from starwharf.plans.models import (
    attribution,
    buyers,
    clusters,
    demand,
    lateness,
    queries,
)
from tests.support import LATE_SHIPMENT, line, raw_row, rows, table


def test_customer_ids_are_linked_transitively():
    postal_identity = dict(
        zip(buyers.POSTAL_IDENTITY_COLUMNS, ["Ann", "Lee", "1 Quay", "100"])
    )
    customers = [
        ("5", {"customer_email": "ann@example.com"}),
        ("3", {"customer_email": " ANN@example.com"}),
        ("003", postal_identity),
        ("9", postal_identity | {"customer_lname": "LEE"}),
        (
            "1",
            postal_identity | {"customer_email": "(hidden)", "customer_zipcode": "nan"},
        ),
        (
            "2",
            postal_identity | {"customer_email": "(hidden)", "customer_zipcode": "nan"},
        ),
        ("x", {"customer_email": "ann@example.com"}),
    ]
    raw_df = table(
        "orders_raw",
        [raw_row(1, customer_id=raw_id, **fields) for raw_id, fields in customers],
    )
    actual = rows(buyers.link_customer_ids(raw_df))
    assert actual == [(1, 1, 1), (2, 2, 1), (3, 3, 3), (5, 3, 3), (9, 3, 3)]


@pytest.mark.parametrize("direct_solver_limit", [attribution.DIRECT_SOLVER_LIMIT, 0])
def test_shipping_effects_match_closed_form_ridge_solution(
    warehouse, direct_solver_limit
):
    rng = Random(7)
    factor_levels = dict(
        zip(attribution.FACTORS, [["Air", "", None], [1, 2, None], [1, 2, 3]])
    )
    samples = [
        {name: rng.choice(levels) for name, levels in factor_levels.items()}
        for _ in range(200)
    ]
    days = [
        s["product_key"] + 4 * (s["geo_key"] is None) + rng.randint(0, 2)
        for s in samples
    ]
    features = [
        (name, value) for name, levels in factor_levels.items() for value in levels
    ]
    design = np.array(
        [[sample[name] == value for name, value in features] for sample in samples],
        float,
    )
    coefficients = np.linalg.solve(
        design.T @ design + 10 * np.eye(9), design.T @ (days - np.mean(days))
    )

    lines = [
        line(n, days_ship_real=days[n], **sample) for n, sample in enumerate(samples)
    ]
    fact_df = table("fact_lines", [*lines, line(-1, days_ship_real=None, geo_key=8)])
    effects_df = attribution.estimate_shipping_effects(
        fact_df, warehouse, direct_solver_limit
    )
    actual = {(row.factor, row.member): row.effect_days for row in effects_df.collect()}
    feature_keys = [
        (name, None if value is None else str(value)) for name, value in features
    ]
    assert actual == pytest.approx(dict(zip(feature_keys, coefficients)), abs=1e-4)
    assert warehouse.read_report("shipping_days_fit")["converged"]


def test_shipping_effects_are_zero_for_constant_durations(warehouse):
    fact_df = table("fact_lines", [line(1), line(2, geo_key=2)])
    assert (
        rows(attribution.estimate_shipping_effects(fact_df, warehouse), "effect_days")
        == [(0,)] * 4
    )


def test_classifier_beats_baseline_without_target_leakage(spark, data_root, warehouse):
    # A session can't be serialized into a task once it has observed a metric, as every load does.
    spark.range(1).observe(Observation(), count("*")).collect()
    scores_df = queries.late_delivery_classifier(
        spark, str(data_root / "sf0.01"), warehouse.root
    )
    predictions = rows(scores_df, "is_late", "late_probability")
    assert all(0 <= probability <= 1 for _, probability in predictions)
    mse = np.mean(
        [
            (label - probability) ** 2
            for label, probability in predictions
            if label is not None
        ]
    )
    report = warehouse.read_report("late_delivery_model")
    assert report["mean_squared_error"] == pytest.approx(mse)
    assert mse <= 0.85 * report["baseline_mean_squared_error"]

    null_outcomes = dict.fromkeys(
        ["shipping_date", "late_delivery_risk", "delivery_status"]
    )
    same_features_df = table(
        "order_lines",
        [line(1), line(2, order_status="LOST", **null_outcomes, **LATE_SHIPMENT)],
    )
    rescored_df = lateness.score(lateness.load_model(warehouse), same_features_df)
    assert len(set(rows(rescored_df, "late_probability"))) == 1


def test_classifier_training_requires_labeled_rows():
    with pytest.raises(ValueError, match="known outcome"):
        lateness.train(table("order_lines", [line(1, days_ship_real=None)]))


@pytest.mark.parametrize(("scale", "limit"), [("sf0.01", 1.3), ("sf0.1", 0.85)])
def test_forecast_error_on_held_out_months_is_within_limit(
    spark, data_root, warehouse, scale, limit
):
    forecast_df = queries.category_demand_forecast(
        spark, str(data_root / scale), warehouse.root
    )
    actual, baseline, forecast = np.array([row[3:] for row in rows(forecast_df)]).T
    error = abs(forecast - actual).sum()
    assert (forecast >= 0).all()
    assert error <= limit * abs(baseline - actual).sum()
    assert warehouse.read_report("category_demand_model")[
        "forecast_error"
    ] == pytest.approx(error)


def test_forecast_does_not_leak_future_data():
    past = [line(n, order_date=f"2023-{n:02}-01", quantity=n) for n in range(1, 13)]
    past.append(
        line(20, order_date="2015-01-01", category_name="Retired", quantity=None)
    )
    future = [
        line(21, order_date="2024-01-01", quantity=900),
        line(22, order_date="2024-01-01", category_name="New"),
    ]
    without_future, with_future = (
        rows(demand.forecast(table("order_lines", lines), date(2024, 1, 1), months=1))
        for lines in (past, past + future)
    )
    assert [row[:5] for row in with_future] == [
        ("Retired", 2024, 1, 0, 0),
        ("Tents", 2024, 1, 900, 6.5),
    ]
    assert [row[5] for row in with_future] == [row[5] for row in without_future]


def test_clusters_are_compact_and_centroids_are_saved(spark, data_root, warehouse):
    result_df = queries.customer_behaviour_clusters(
        spark, str(data_root / "sf0.01"), warehouse.root
    )
    _, order_value, units, discount, labels = np.array(rows(result_df)).T
    points = np.column_stack([np.log(order_value), np.log(units), discount])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[labels.astype(int)]) ** 2).sum() <= 0.55 * (
        points**2
    ).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    sizes = rows(warehouse.read(clusters.CENTROIDS_TABLE), "cluster_id", "customers")
    assert sizes == [
        (cluster_id, (labels == cluster_id).sum()) for cluster_id in range(4)
    ]


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_clustering_handles_too_few_distinct_points(warehouse, customers):
    lines = [line(n, customer_id=n) for n in range(customers)] + [line(9, sales=-5)]
    result_df = clusters.cluster_customers(table("order_lines", lines), warehouse)
    assert rows(result_df) == [(n, 100, 1, 0.1, 0) for n in range(customers)]


def test_two_dissimilar_customers_get_separate_clusters(warehouse):
    lines_df = table("order_lines", [line(1), line(2, customer_id=2, sales=900)])
    assert rows(clusters.cluster_customers(lines_df, warehouse), "cluster_id") == [
        (0,),
        (1,),
    ]


def test_forecast_uses_oldest_month_of_history():
    recent = [
        line(n, order_date=f"2023-{n:02}-01", category_name=name, quantity=10)
        for n in range(1, 13)
        for name in ("Pots", "Tents")
    ]

    def get_forecasts(oldest_category):
        lines = [
            *recent,
            line(0, order_date="2019-01-01", category_name=oldest_category),
        ]
        forecast_df = demand.forecast(
            table("order_lines", lines), date(2024, 1, 1), months=1
        )
        return dict(rows(forecast_df, "category_name", "forecast_units"))

    assert get_forecasts("Tents")["Tents"] > get_forecasts("Pots")["Tents"]
