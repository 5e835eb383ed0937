"""Tests for the models, evaluated on holdout days."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, least, lit, when

from sheetlake.analytics import creatives, models
from sheetlake.operators.bronze import latest_snapshot
from sheetlake.operators.scaling import scaling_periods
from sheetlake.queries import analytics
from sheetlake.queries.inputs import Inputs
from sheetlake.schemas import KEY_COLUMNS, SILVER
from tests.comparing import (
    assert_equals_sql,
    connect,
    sorted_tuples,
    connect_with_results,
)
from tests.samples import make_bronze_df, make_df, rule, make_rules_df, snapshot

FEBRUARY = date(2025, 2, 1)


def test_every_holdout_shop_day_has_fault_score(spark, folder):
    scored_df = analytics.scale_fault_model(spark, folder)
    expected_sql = """
        SELECT toko, tanggal, max(scale_factor) >= 10 AS inflated
        FROM (SELECT ad_key.toko, ad_key.tanggal, scale_factor, problem, impresi_iklan_produk
              FROM newest_snapshots JOIN scaled_keys USING (ad_key))
        WHERE toko <> '' AND problem IS NULL AND tanggal >= '2025-02-01'
        GROUP BY 1, 2 HAVING sum(impresi_iklan_produk) > 0"""
    assert_equals_sql(
        scored_df.drop("score"),
        connect_with_results(folder, "newest_snapshots", "scaled_keys"),
        expected_sql,
    )
    assert all(0 <= score <= 1 for (score,) in sorted_tuples(scored_df, "score"))


def test_fault_scores_rank_inflated_days_higher(spark, large_folder):
    rows = sorted_tuples(
        analytics.scale_fault_model(spark, large_folder), "inflated", "score"
    )
    inflated, normal = (
        np.array([score for label, score in rows if label is target])
        for target in (True, False)
    )
    roc_auc = (np.sign(inflated[:, None] - normal).mean() + 1) / 2
    assert roc_auc >= 0.85


def test_holdout_rules_do_not_leak_into_fault_scores(spark, ordinary_folder):
    inputs = Inputs(spark, ordinary_folder)
    training_rules_df = inputs["scaling_rules"].withColumn(
        "end_date", least("end_date", lit(date(2025, 1, 31)))
    )
    scores_with_all_rules, scores_with_training_rules = (
        sorted_tuples(
            models.score_scale_faults(inputs.latest, periods_df, FEBRUARY).drop(
                "inflated"
            )
        )
        for periods_df in (inputs.periods, scaling_periods(training_rules_df))
    )
    assert set(scores_with_all_rules) <= set(scores_with_training_rules)


def test_holdout_metrics_do_not_leak_into_training(spark, ordinary_folder):
    inputs = Inputs(spark, ordinary_folder)
    perturbed_cost = when(col("tanggal") >= FEBRUARY, 1).otherwise(col("biaya"))
    baseline, perturbed = (
        models.fit_fault_model(
            models.labelled_shop_days(latest_df, inputs.periods), FEBRUARY
        )
        for latest_df in (
            inputs.latest,
            inputs.latest.withColumn("biaya", perturbed_cost),
        )
    )
    assert (
        baseline[:2] == perturbed[:2]
        and any(baseline.weights)
        and sorted_tuples(baseline.shop_effects)
        == sorted_tuples(perturbed.shop_effects)
    )


def test_fault_score_is_zero_without_positive_training_examples(spark):
    latest_df = latest_snapshot(
        make_bronze_df(spark, snapshot(tanggal=datetime(2025, 1, 5)), snapshot(biaya=0))
    )
    scored_df = models.score_scale_faults(
        latest_df,
        scaling_periods(make_rules_df(spark, rule(10, "2025-03-01"))),
        FEBRUARY,
    )
    assert sorted_tuples(scored_df, "inflated", "score") == [(True, 0.0)]


def test_every_holdout_ad_day_has_expected_orders(spark, folder):
    predictions_df = analytics.expected_orders_model(spark, folder)
    expected_sql = f"""
        SELECT {", ".join(KEY_COLUMNS)}, pesanan_sku AS orders_sku
        FROM latest_snapshot WHERE pesanan_sku IS NOT NULL AND tanggal >= '2025-02-01'"""
    assert_equals_sql(
        predictions_df.drop("expected_orders"),
        connect_with_results(folder, "latest_snapshot"),
        expected_sql,
    )
    assert all(
        0 <= orders < math.inf
        for (orders,) in sorted_tuples(predictions_df, "expected_orders")
    )


def test_expected_orders_beat_mean_baseline_without_label_leakage(
    spark, ordinary_folder
):
    latest_df = Inputs(spark, ordinary_folder).latest
    predictions_df = models.predict_expected_orders(latest_df, FEBRUARY)
    training_mean = (
        latest_df.filter(col("tanggal") < FEBRUARY).agg(avg("pesanan_sku")).first()[0]
    )
    actual, predicted = np.array(
        sorted_tuples(predictions_df, "orders_sku", "expected_orders")
    ).T
    assert abs(actual - predicted).mean() <= 0.85 * abs(actual - training_mean).mean()

    perturbed_labels = col("pesanan_sku") + (col("tanggal") >= FEBRUARY).cast("int")
    rerun_df = models.predict_expected_orders(
        latest_df.withColumn("pesanan_sku", perturbed_labels).repartition(3), FEBRUARY
    )
    assert sorted_tuples(rerun_df.drop("orders_sku")) == sorted_tuples(
        predictions_df.drop("orders_sku")
    )


@pytest.mark.parametrize(
    "odd",
    [{"jumlah_klik_iklan_produk": None, "pesanan_sku": 9}, {"pesanan_sku": 10**15}],
)
def test_anomalous_training_row_has_bounded_nonzero_influence(spark, odd):
    def predict_orders(*extra_rows: dict) -> float:
        daily_metrics = enumerate([*extra_rows, *[{}] * 30], 1)
        training_rows = (
            snapshot(tanggal=datetime(2025, 1, day), **metrics)
            for day, metrics in daily_metrics
        )
        return models.predict_expected_orders(
            latest_snapshot(make_bronze_df(spark, *training_rows, snapshot())), FEBRUARY
        ).first()[-1]

    assert 2 == predict_orders() < predict_orders(odd) < 4


def test_forecast_uses_older_history_and_tolerates_mistyped_year(spark):
    def forecast(*extra_history: tuple[date, int]) -> list[tuple]:
        history = [(FEBRUARY - timedelta(lag), 100) for lag in range(1, 60)] + list(
            extra_history
        )
        rows = (
            {"toko": "SHOP", "tanggal": day, "orders_sku": orders}
            for day, orders in history
        )
        return sorted_tuples(
            models.forecast_orders(make_df(spark, SILVER, rows), FEBRUARY),
            "forecast_orders",
        )

    assert forecast() == [(100,)] * 7 != forecast((FEBRUARY - timedelta(50), 500))
    assert np.allclose(forecast((date(1905, 7, 16), 500)), 100, rtol=0.05)


def daily_orders(folder: str) -> dict[tuple[str, date], int]:
    query = "SELECT toko, tanggal, coalesce(sum(orders_sku), 0) FROM silver_ads WHERE toko <> '' GROUP BY 1, 2"
    return {
        (shop, day): orders
        for shop, day, orders in connect(folder).sql(query).fetchall()
    }


def test_every_known_shop_has_seven_day_forecast(spark, folder):
    orders = daily_orders(folder)
    forecasts = sorted_tuples(analytics.shop_orders_forecast(spark, folder))
    expected_keys = {
        (shop, date(2025, 1, day))
        for shop, order_date in orders
        if order_date.year < 2025
        for day in range(1, 8)
    }
    assert [row[:3] for row in forecasts] == [
        (*key, orders.get(key, 0)) for key in sorted(expected_keys)
    ]
    assert all(0 <= forecast < math.inf for *_, forecast in forecasts)


def test_forecast_beats_seasonal_naive_baseline(spark, large_folder):
    orders = daily_orders(large_folder)
    forecasts = sorted_tuples(analytics.shop_orders_forecast(spark, large_folder))
    forecast_error = sum(abs(actual - forecast) for _, _, actual, forecast in forecasts)
    baseline_error = sum(
        abs(actual - orders.get((shop, day - timedelta(7)), 0))
        for shop, day, actual, _ in forecasts
    )
    assert forecast_error < baseline_error


def test_forecast_captures_weekly_seasonality_and_predicts_zero_for_closed_shop(spark):
    days = [FEBRUARY - timedelta(lag) for lag in range(1, 43)]
    rows = [
        {
            "toko": "OPEN",
            "tanggal": day,
            "orders_sku": 3000 if day.weekday() > 4 else 1000,
        }
        for day in days
    ]
    rows.append({"toko": "CLOSED", "tanggal": date(2024, 1, 1), "orders_sku": 50})
    for shop, day, _, forecast in sorted_tuples(
        models.forecast_orders(make_df(spark, SILVER, rows), FEBRUARY)
    ):
        expected = 0 if shop == "CLOSED" else 3000 if day.weekday() > 4 else 1000
        assert math.isclose(forecast, expected, rel_tol=0.01)


def test_retention_clusters_explain_variance_regardless_of_partitioning(
    spark, ordinary_folder
):
    curves_df = analytics.video_retention(spark, ordinary_folder)
    assignments = sorted_tuples(creatives.retention_clusters(curves_df))
    complete_curves = sorted_tuples(
        curves_df.dropna(), "id_video", *creatives.RETENTION_COLUMNS
    )
    assert [row[0] for row in assignments] == [row[0] for row in complete_curves]

    points = np.array([row[1:] for row in complete_curves])
    clusters, distances = np.array([row[1:] for row in assignments]).T
    centers = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert np.allclose(
        distances, np.linalg.norm(points - centers[clusters.astype(int)], axis=1)
    )
    assert (distances**2).sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    assert list(centers.sum(axis=1)) == sorted(centers.sum(axis=1))

    reclustered_df = creatives.retention_clusters(curves_df.repartition(5))
    assert sorted_tuples(reclustered_df, "id_video", "cluster_id") == [
        row[:2] for row in assignments
    ]


@pytest.mark.parametrize(
    ("rates", "expected"),
    [
        ([0.5, 0.5], [0, 0]),
        ([0.1, 0.9, 0.1], [0, 1, 0]),
        ([0.1, 0.2, 1e3, 1e6, 1e9], [0, 0, 1, 2, 3]),
    ],
    ids=["one curve", "two curves", "extreme outliers"],
)
def test_retention_clusters_handle_small_inputs(spark, rates, expected):
    videos = (
        {
            "id_video": f"V{i}",
            "impressions": 1,
            "tanggal": FEBRUARY,
            **dict.fromkeys(creatives.RETENTION_COLUMNS, rate),
        }
        for i, rate in enumerate(rates)
    )
    clustered_df = creatives.retention_clusters(
        creatives.video_retention(make_df(spark, SILVER, videos))
    )
    assert [cluster for _, cluster, _ in sorted_tuples(clustered_df)] == expected
