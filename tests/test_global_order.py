"""Running totals and exact quantiles against plain Python, with many groups and outliers."""

import random

import numpy as np
import pytest
from heliocast.operators.quantiles import exact_quantiles
from heliocast.operators.ranking import running_total
from heliocast.plans.hourly import ridge_from_moments


def test_running_total_per_group(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), i, rng.choice([1, 2, None])) for i in range(200)]
    rng.shuffle(rows)
    got = running_total(spark.createDataFrame(rows, "g string, i int, v int"), ["i"], "v", by=["g"])
    for r in got.collect():
        assert r["before"] == sum(v or 0 for g, i, v in rows if g == r["g"] and i < r["i"])


@pytest.mark.parametrize("groups", [3, 20_000])
def test_exact_quantiles_match_numpy(spark, groups):
    rng = np.random.default_rng(groups)
    keys = rng.integers(0, groups, 60_000)
    values = np.where(rng.random(60_000) < 1e-3, 1e300, rng.normal(size=60_000).round(2))
    df = spark.createDataFrame(list(zip(keys.tolist(), values.tolist())), "g int, v double")
    got = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()}
    assert len(got) == 3 * len(set(keys.tolist()))
    for g in np.unique(keys)[:50]:
        for p in (0.25, 0.5, 0.75):
            assert got[int(g), p] == pytest.approx(np.quantile(values[keys == g], p), rel=1e-9)


def test_joint_ridge_ignores_units():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 3))
    y = x @ rng.normal(size=(3, 2)) + rng.normal(size=(500, 2))

    def predict(scale):
        z = np.hstack([np.ones((500, 1)), x * scale, y])
        coef = ridge_from_moments(z.T @ z, 3, 0.1)
        return np.hstack([np.ones((500, 1)), x * scale]) @ coef

    assert np.allclose(predict(np.ones(3)), predict(np.array([1e-4, 1.0, 1e3])), atol=1e-6)
