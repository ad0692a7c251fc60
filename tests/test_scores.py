"""Scores, residual histograms, kernel features and robust fits against values worked out by hand or in NumPy."""

import math

import numpy as np
import pytest

from heliocast.operators import decomposition, evaluation
from heliocast.plans.hourly import early_stop


def test_sites_count_alike_in_macro_scores(spark):
    pairs = spark.createDataFrame(
        [("a", 1.0, 1.0), ("a", 3.0, 1.0), ("a", None, 9.0), ("b", 5.0, 5.0), ("b", 5.0, 8.0)],
        "site string, actual double, prediction double")
    got = {r["metric"]: (r["score"], r["sites"]) for r in evaluation.macro_scores(pairs, "site").collect()}
    assert got["MAE"] == (pytest.approx((1 + 1.5) / 2), 2)
    assert got["RMSE"] == (pytest.approx((math.sqrt(2) + math.sqrt(4.5)) / 2), 2)
    assert got["R2"] == (pytest.approx(-1.0), 1)  # constant actual values have no R²


def test_best_model_has_least_error_or_highest_r2(spark):
    scores = spark.createDataFrame(
        [("b", "MAE", 1.0), ("a", "MAE", 1.0), ("c", "MAE", None), ("a", "R2", 0.1), ("b", "R2", 0.4)],
        "model string, metric string, score double")
    got = {r["metric"]: (r["model"], r["score"]) for r in evaluation.best_per_metric(scores).collect()}
    assert got == {"MAE": ("a", 1.0), "R2": ("b", 0.4)}


def test_residual_histogram_counts_and_density(spark):
    residuals = np.array([0.0, 0.0, 1.0, 4.0])
    pairs = spark.createDataFrame([(float(e) + 2, 2.0) for e in residuals] + [(None, 1.0)],
                                  "actual double, prediction double")
    got = evaluation.residual_histogram(pairs, "actual", "prediction", bins=4).orderBy("bin").collect()
    assert [(r["bin"], r["lo"], r["hi"], r["count"]) for r in got] == [
        (1, 0.0, 1.0, 2), (2, 1.0, 2.0, 1), (3, 2.0, 3.0, 0), (4, 3.0, 4.0, 1)]
    width = residuals.std(ddof=1) * len(residuals) ** -0.2
    for r in got:
        z = ((r["lo"] + r["hi"]) / 2 - residuals) / width
        assert r["density"] == pytest.approx(np.exp(-z**2 / 2).mean() / (width * math.sqrt(2 * math.pi)))


def test_kernel_features_of_landmarks_give_their_kernel_back(spark):
    landmarks = np.array([[0.0, 0.0], [1.0, 0.5], [-1.0, 2.0]])
    rows = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(landmarks)], "i int, x double, y double")
    found = decomposition.nystroem_features(rows, ["x", "y"], landmarks, 0.5).orderBy("i").collect()
    z = np.array([r["features"] for r in found])
    apart = ((landmarks[:, None] - landmarks[None]) ** 2).sum(axis=2)
    assert z @ z.T == pytest.approx(np.exp(-0.5 * apart))


def test_training_stops_after_passes_without_improvement(spark):
    losses = {1: [5.0, 4.0, 4.0, 4.5, 3.0], 2: [5.0, 4.0, 3.0], 3: [2.0, 2.0, 1.0]}
    history = spark.createDataFrame([(t, i + 1, v) for t, run in losses.items() for i, v in enumerate(run)],
                                    "trial int, pass int, val_loss double")
    got = {r["trial"]: (r["stop_pass"], r["best_pass"], r["best_val_loss"])
           for r in early_stop(history, patience=2).collect()}
    assert got == {1: (4, 2, 4.0), 2: (3, 3, 3.0), 3: (3, 3, 1.0)}
