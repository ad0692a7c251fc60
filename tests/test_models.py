"""Planted signals: models recover known coefficients and match NumPy closed forms."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from heliocast.operators import decomposition, evaluation
from heliocast.operators.linalg import column_means, gram, linear_solution


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    n = 2000
    x = rng.normal(size=(n, 3)) * [1.0, 2.0, 0.5] + [10.0, -3.0, 0.0]
    y = 1.5 + x @ np.array([2.0, -0.5, 4.0]) + rng.normal(scale=0.01, size=n)
    pdf = pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y})
    # A row with a missing feature is left out of every fit.
    pdf.loc[n] = [np.nan, 1.0, 1.0, 5.0]
    return spark.createDataFrame(pdf), x, y


def test_gram_matches_numpy(planted):
    df, x, y = planted
    cols = ["a", "b", "c", "y"]
    shift = column_means(df.dropna(), cols)
    intercept, b, n = linear_solution(gram(df.dropna(), cols, shift), shift)
    z = np.hstack([np.ones((len(x), 1)), x])
    want = np.linalg.lstsq(z, y, rcond=None)[0]
    assert n == len(x)
    assert intercept == pytest.approx(want[0], abs=1e-8)
    assert b == pytest.approx(want[1:], abs=1e-8)


def test_pca_loadings_are_orthonormal(planted):
    df, _, _ = planted
    cov = decomposition.standardised_covariance(df.dropna(), ["a", "b", "c", "y"])
    vals, vecs = decomposition.signed_eigen(cov)
    assert vecs.T @ vecs == pytest.approx(np.eye(4), abs=1e-10)
    assert list(vals) == sorted(vals, reverse=True)
    rows = decomposition.explained_variance(vals)
    assert rows[-1][3] == pytest.approx(1.0)
    kept = [r for r in rows if r[4]]
    assert kept[-1][3] > 0.95 and (len(kept) == 1 or kept[-2][3] <= 0.95)


def test_metrics_match_numpy(spark):
    rng = np.random.default_rng(1)
    a, p = rng.normal(size=200), rng.normal(size=200)
    df = spark.createDataFrame(pd.DataFrame({"actual": a, "prediction": p}))
    got = {r["metric"]: r["score"] for r in evaluation.score_long(df, []).collect()}
    e = a - p
    assert got["MAE"] == pytest.approx(np.abs(e).mean())
    assert got["MSE"] == pytest.approx((e * e).mean())
    assert got["RMSE"] == pytest.approx(np.sqrt((e * e).mean()))
    assert got["R2"] == pytest.approx(1 - (e @ e) / ((a - a.mean()) @ (a - a.mean())))


def _quantile_rows(spark, n=600, lags=4, seed=11):
    rng = np.random.default_rng(seed)
    y = np.sin(np.arange(n + lags) / 5.0) + rng.normal(scale=0.1, size=n + lags)
    cov = rng.normal(size=(n, 2))
    recs = []
    for t in range(n):
        past = [float(v) for v in y[t:t + lags]]
        if t % 97 == 0:
            past[0] = None  # an oldest value missing: only shorter inputs may use the row
        recs.append((past, [float(c) for c in cov[t]], float(y[t + lags] + 0.3 * cov[t, 0]),
                     "train" if t < 500 else "val"))
    return spark.createDataFrame(recs, "past array<double>, cov array<double>, y double, role string")
