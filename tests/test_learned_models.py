"""Tests for the ML models: accuracy on held-out data and absence of data leakage."""

import logging
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    MIDNIGHT,
    assert_same_rows,
    timestamp_at,
    make_df,
    read_rows,
    collect_sorted_rows,
    make_tick_df,
)
from tickladder.models.bad_ticks import predict_bad_ticks
from tickladder.models.outliers import score_multivariate_outliers
from tickladder.models.volatility import cluster_regimes, forecast_volatility
from tickladder.plans import inputs, models


def get_tick_ids_since_midnight(data_dir):
    ticks = brute_force.read_priced_ticks(data_dir)
    return sorted(
        {t["tick_id"] for t in ticks if t["price"] > 0 and t["ts"] >= MIDNIGHT}
    )


@pytest.mark.parametrize(
    "plan",
    [models.bad_tick_classifier, models.volatility_forecast, models.market_regimes],
)
def test_empty_tables_produce_no_rows(spark, empty_dir, plan):
    assert collect_sorted_rows(plan(spark, empty_dir)) == []


def test_classifier_auc_on_held_out_labels(spark, medium_dir, caplog):
    caplog.set_level(logging.INFO, "tickladder")
    predictions = {
        row[0]: row[3]
        for row in collect_sorted_rows(models.bad_tick_classifier(spark, medium_dir))
    }
    reviews = read_rows(medium_dir, "tick_reviews")
    reviews.sort(key=lambda review: (review["reviewed_at"], review["review_id"]))
    labels = {r["tick_id"]: r["is_bad"] for r in reviews if r["is_bad"] is not None}
    bad_probs, good_probs = (
        np.array(
            [
                prob
                for tick_id, prob in predictions.items()
                if labels.get(tick_id) is label
            ]
        )
        for label in (True, False)
    )
    assert sorted(predictions) == get_tick_ids_since_midnight(medium_dir)
    assert min(len(bad_probs), len(good_probs)) >= 50
    assert (np.sign(bad_probs[:, None] - good_probs).mean() + 1) / 2 >= 0.9
    assert "Area under the ROC curve" in caplog.text


def test_classifier_does_not_train_on_held_out_labels(spark, odd_dir):
    ticks = inputs.ticks(spark, odd_dir)
    reviews = inputs.table(spark, odd_dir, "tick_reviews")
    held_out_ids = get_tick_ids_since_midnight(odd_dir)
    flipped_reviews = reviews.withColumn(
        "is_bad", F.col("is_bad") != F.col("tick_id").isin(held_out_ids)
    )
    predictions = collect_sorted_rows(predict_bad_ticks(ticks, reviews, MIDNIGHT))
    assert sorted(row[0] for row in predictions) == held_out_ids
    assert all(0 <= row[3] <= 1 for row in predictions)
    assert_same_rows(predict_bad_ticks(ticks, flipped_reviews, MIDNIGHT), predictions)


def test_classifier_predicts_constant_without_positive_examples(spark, odd_dir):
    reviews = inputs.table(spark, odd_dir, "tick_reviews").where("not is_bad")
    predictions = collect_sorted_rows(
        predict_bad_ticks(inputs.ticks(spark, odd_dir), reviews, MIDNIGHT)
    )
    assert len(predictions) == len(get_tick_ids_since_midnight(odd_dir))
    assert len({row[3] for row in predictions}) == 1


@pytest.mark.parametrize(
    ("tables", "error_ratio"), [("medium_dir", 1.2), ("large_dir", 0.92)]
)
def test_forecast_error_against_naive_baseline(spark, request, tables, error_ratio):
    forecasts = models.volatility_forecast(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    error = np.linalg.norm(forecasts.predicted - forecasts.actual)
    baseline_error = np.linalg.norm(forecasts.previous - forecasts.actual)
    assert error <= error_ratio * baseline_error


def test_forecast_covers_every_window_with_a_predecessor(spark, odd_dir):
    volatilities = {row[:2]: row[2] for row in brute_force.volatility_windows(odd_dir)}
    expected = [
        (symbol, start, volatility, volatilities[prev_key])
        for (symbol, start), volatility in volatilities.items()
        if start >= MIDNIGHT
        and (prev_key := (symbol, start - timedelta(minutes=5))) in volatilities
    ]
    forecasts = collect_sorted_rows(models.volatility_forecast(spark, odd_dir))
    assert expected
    assert_same_rows([row[:4] for row in forecasts], expected)
    assert all(np.isfinite(row[4]) for row in forecasts)


def test_forecast_has_no_lookahead_leakage(spark, medium_dir):
    ticks = inputs.ticks(spark, medium_dir)
    cutoff = F.lit(timestamp_at(1800))
    noise = F.when(F.col("ts") >= cutoff, 1 + F.col("tick_id") % 7 / 100).otherwise(1)

    def collect_predictions(df):
        forecasts = forecast_volatility(df, MIDNIGHT).where(
            F.col("window_start") <= cutoff
        )
        return {row[:2]: row[4] for row in collect_sorted_rows(forecasts)}

    baseline = collect_predictions(ticks)
    perturbed = collect_predictions(ticks.withColumn("price", ticks.price * noise))
    assert {key: perturbed[key] for key in baseline} == pytest.approx(baseline)


def test_models_fit_on_three_windows_and_log_insufficient_data(spark, caplog):
    prices = [(s, 100 + s % 3 * 3.0 ** (s // 300)) for s in range(-600, 300, 10)]
    ticks = make_tick_df(spark, prices)
    [forecast] = forecast_volatility(ticks, MIDNIGHT).collect()
    assert forecast.predicted == pytest.approx(forecast.actual, abs=0.05)
    assert [
        row.regime for row in cluster_regimes(ticks).sort("window_start").collect()
    ] == [0, 1, 2]
    assert "Only 3 windows" in caplog.text
    forecast_volatility(ticks, timestamp_at(-600))
    assert "No window to learn from" in caplog.text


def test_regimes_are_compact_and_ordered_by_volatility(spark, medium_dir):
    windows = models.market_regimes(spark, medium_dir).toPandas()
    features = windows[["log_volatility", "trend"]]
    points = (features - features.mean()) / features.std()
    centroids = points.groupby(windows.regime).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.log_volatility.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == windows.regime).mean() >= 0.95
    assert (
        squared_distances[range(len(points)), windows.regime].sum()
        <= 0.4 * (points**2).to_numpy().sum()
    )


def test_regimes_cover_every_valid_window(spark, odd_dir):
    window_features = models.market_regimes(spark, odd_dir).drop("regime")
    assert_same_rows(window_features, brute_force.volatility_windows(odd_dir))


@pytest.mark.parametrize(
    "vectors",
    [
        [(1.0, 2.0, 0.5), (0.0, 1.0, 3.0), (2.0, 0.0, 1.0)],
        [(x / 10, x * x / 10, 0.3 * x + 0.7 * x * x) for x in range(9)],
        [(x / 10, x * x / 10, 0.1) for x in range(9)],
    ],
    ids=["too few", "dependent", "constant"],
)
def test_distances_are_null_when_covariance_is_singular(spark, vectors):
    rows = [
        (0, timestamp_at(50 * n), "A", label, score, MIDNIGHT)
        for n, vector in enumerate(vectors)
        for label, score in zip(("30s", "1m", "5m"), vector)
    ]
    results = collect_sorted_rows(
        score_multivariate_outliers(make_df(spark, "stored_scores", rows))
    )
    assert [row[2:] for row in results] == [(None, None)] * len(vectors)
