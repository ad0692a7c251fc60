"""Jobs without an SQL statement of their result, checked against brute-force versions
computed with pandas, numpy or pyarrow from the same tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from heliocast.plans import features, hourly, models
from heliocast.plans.features import hourly_panel, split_clean
from heliocast.roles import FUTURE_COVARIATES, TABULAR_FEATURES, TARGET


def test_lag_windows_match_a_per_site_slice_loop(spark, sf01):
    got = features.lag_window_rows(spark, sf01, lags=24, horizon=12).toPandas()
    panel = hourly_panel(spark, sf01).select("site_name", "ts", "target").toPandas()
    want = set()
    for site, g in panel.groupby("site_name"):
        g = g.sort_values("ts")
        v = g["target"].to_numpy(dtype=float)
        ts = g["ts"].to_numpy()
        for i in range(24, len(v) - 11):
            past, fut = v[i - 24:i], v[i:i + 12]
            if not (np.isnan(past).any() or np.isnan(fut).any()):
                want.add((site, pd.Timestamp(ts[i]), tuple(np.round(past, 9)), tuple(np.round(fut, 9))))
    have = {(r.site_name, pd.Timestamp(r.ts), tuple(np.round(np.asarray(r.past, dtype=float), 9)),
             tuple(np.round(np.asarray(r.future, dtype=float), 9))) for r in got.itertuples(index=False)}
    assert len(got) == len(have)
    assert have == want


def test_hashed_split_is_whole_stable_and_near_its_share(spark, sf01):
    a = features.hashed_random_split(spark, sf01).toPandas()
    b = features.hashed_random_split(spark, sf01).toPandas()
    clean = split_clean(spark, sf01).select("site_name", "ts").toPandas()
    assert len(a) == len(clean)
    assert not a.duplicated(["site_name", "ts"]).any()
    merged = a.merge(b, on=["site_name", "ts"], suffixes=("_a", "_b"))
    assert (merged["test_a"] == merged["test_b"]).all()
    assert 0.1 < a["test"].mean() < 0.3


def test_added_noise_keeps_keys_and_nulls_and_has_the_stated_spread(spark, sf01):
    pdf = hourly.add_noise(spark, sf01, sigma=0.1, seed=3).toPandas()
    assert set(pdf["column_name"]) <= set(FUTURE_COVARIATES)
    assert not pdf.duplicated(["site_name", "ts", "column_name"]).any()
    assert (pdf["value"].isna() == pdf["noisy"].isna()).all()
    d = (pdf["noisy"] - pdf["value"]).dropna()
    assert abs(d.mean()) < 0.01
    assert 0.09 < d.std() < 0.11


def test_ols_fit_equals_numpy_least_squares(spark, sf01):
    got = models.ols_fit(spark, sf01).toPandas().set_index("term")
    train = split_clean(spark, sf01).where("split = 'train'").select(TARGET, *TABULAR_FEATURES).toPandas().dropna()
    x = np.hstack([np.ones((len(train), 1)), train[TABULAR_FEATURES].to_numpy(dtype=float)])
    y = train[TARGET].to_numpy(dtype=float)
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert set(got["rows"]) == {len(train)}
    pred_got = x @ np.array([got.loc["intercept", "coefficient"]]
                            + [got.loc[f, "coefficient"] for f in TABULAR_FEATURES])
    # Compare fitted values: coefficients of nearly collinear features need not agree.
    assert np.allclose(pred_got, x @ coef, atol=1e-8, rtol=1e-6)


def test_dropped_blocks_are_whole_runs_of_the_block_length(spark, sf01):
    block, frac = 24, 0.1
    kept = hourly.drop_blocks(spark, sf01, frac=frac, block=block, seed=5).toPandas()
    panel = hourly_panel(spark, sf01).select("site_name", "ts").toPandas()
    assert not kept.duplicated(["site_name", "ts"]).any()
    for site, g in panel.groupby("site_name"):
        ts = g.sort_values("ts")["ts"].reset_index(drop=True)
        have = set(kept.loc[kept["site_name"] == site, "ts"])
        assert have <= set(ts)
        gone = ~ts.isin(have).to_numpy()
        n = len(ts)
        if n <= block:
            assert not gone.any()
            continue
        runs = max(1, int(np.floor(n * frac / block)))
        assert block <= gone.sum() <= runs * block
        # Every maximal removed stretch is at least one whole block long.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int), [0]])))
        lengths = edges[1::2] - edges[0::2]
        assert (lengths >= block).all()
