"""Moment matrices computed by Spark, and the small solves that use them.

A linear model over many rows needs only the sums ZᵀWZ of its design (intercept,
features, target). Each Arrow batch adds its rows into a partial matrix on the
executor (NumPy); Spark then sums the partial matrices by position, per group where a
model is fitted per series. Only these d × d sums reach the driver (or one task per
group), never the rows. Columns are shifted by an approximate mean first so the sums
keep their precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType


def column_means(df: DataFrame, cols: list[str]) -> np.ndarray:
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return np.array([0.0 if v is None else float(v) for v in row], dtype=float)


def _key_schema(df: DataFrame, keys: list[str]) -> list[StructField]:
    return [StructField(k, df.schema[k].dataType) for k in keys]


def gram_by(df: DataFrame, keys: list[str], cols: list[str], shift: np.ndarray | None = None,
            weight: str | None = None) -> DataFrame:
    """Rows ``(keys..., k, v)``: v = entry k (row-major) of Σ w·z·zᵀ per group, with
    z = [1, cols − shift] over the rows where every column is non-null."""
    d = len(cols) + 1
    s = np.zeros(len(cols)) if shift is None else np.asarray(shift, dtype=float)
    sel = [*keys, *cols] + ([weight] if weight else [])
    schema = StructType(_key_schema(df, keys) + [
        StructField("k", LongType()), StructField("v", DoubleType())
    ])

    def partial(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            ok = ~np.isnan(x).any(axis=1)
            w = pdf[weight].to_numpy(dtype=float) if weight else np.ones(len(pdf))
            ok &= ~np.isnan(w)
            if not ok.any():
                continue
            z = np.column_stack([np.ones(ok.sum()), x[ok] - s])
            wk = w[ok]
            if keys:
                sub = pdf.loc[ok, keys].reset_index(drop=True)
                for gk, idx in sub.groupby(keys, sort=False).indices.items():
                    zz = z[idx]
                    g = (zz * wk[idx, None]).T @ zz
                    out = pd.DataFrame({"k": np.arange(d * d), "v": g.ravel()})
                    gk = gk if isinstance(gk, tuple) else (gk,)
                    for name, val in zip(keys, gk):
                        out.insert(len(out.columns) - 2, name, val)
                    yield out[[*keys, "k", "v"]]
            else:
                g = (z * wk[:, None]).T @ z
                yield pd.DataFrame({"k": np.arange(d * d), "v": g.ravel()})

    parts = df.select(*sel).mapInPandas(partial, schema)
    return parts.groupBy(*keys, "k").agg(F.sum("v").alias("v"))


def gram(df: DataFrame, cols: list[str], shift: np.ndarray | None = None,
         weight: str | None = None) -> np.ndarray:
    """Σ w·z·zᵀ over all complete rows as a (d+1) × (d+1) matrix on the driver."""
    d = len(cols) + 1
    g = np.zeros(d * d)
    for row in gram_by(df, [], cols, shift, weight).collect():
        g[int(row["k"])] = row["v"]
    return g.reshape(d, d)


def centred_system(g: np.ndarray, shift: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """From Σ z zᵀ (z = [1, x − shift]) return n, the means of x, and the centred
    cross-product matrix Σ (x − x̄)(x − x̄)ᵀ. With no rows the means are NaN."""
    n = g[0, 0]
    m = g[0, 1:] / n if n > 0 else np.full(g.shape[0] - 1, np.nan)
    c = g[1:, 1:] - n * np.outer(m, m)
    return n, m + shift, c


def linear_solution(g: np.ndarray, shift: np.ndarray, ridge: float = 0.0,
                    scale: np.ndarray | None = None) -> tuple[float, np.ndarray, float]:
    """Least squares of the last column on the others with an unpenalised intercept.

    ``g`` holds the sums of z zᵀ for z = [1, x_1 … x_p, y] shifted by ``shift``. With
    ``ridge`` > 0 the slopes minimise SSE + ridge·Σ b²; with 0 the minimum-norm
    least-squares slopes are returned (pseudo-inverse of the centred system), so a
    singular design still gives an answer. ``scale`` divides each feature (after
    centring) before the penalty applies, i.e. the fit is on (x − mean)/scale.
    Returns (intercept, slopes, n) in the units the features are given in after scaling.
    """
    n, means, c = centred_system(g, shift)
    p = c.shape[0] - 1
    sxx, sxy = c[:p, :p], c[:p, p]
    if scale is not None:
        inv = np.where(scale > 0, 1.0 / np.where(scale > 0, scale, 1.0), 0.0)
        sxx = sxx * np.outer(inv, inv)
        sxy = sxy * inv
    if ridge > 0:
        b = np.linalg.solve(sxx + ridge * np.eye(p), sxy)
    else:
        b = np.linalg.pinv(sxx, rcond=1e-12, hermitian=True) @ sxy
    mx = means[:p] if scale is None else np.zeros(p)
    intercept = means[p] - b @ mx
    return float(intercept), b, float(n)


def pairwise_moments(df: DataFrame, cols: list[str], shift: np.ndarray) -> DataFrame:
    """Per ordered column pair over the rows where both are non-null: n, Σx, Σy, Σx²,
    Σy², Σxy of the shifted values, as rows ``(i, j, n, sx, sy, sxx, syy, sxy)``."""
    d = len(cols)
    schema = StructType([StructField(c, DoubleType() if c not in ("i", "j") else LongType())
                         for c in ["i", "j", "n", "sx", "sy", "sxx", "syy", "sxy"]])
    ii, jj = np.meshgrid(np.arange(d), np.arange(d), indexing="ij")

    def partial(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float) - shift
            m = (~np.isnan(x)).astype(float)
            x0 = np.nan_to_num(x)
            yield pd.DataFrame({
                "i": ii.ravel(), "j": jj.ravel(),
                "n": (m.T @ m).ravel(),
                "sx": (x0.T @ m).ravel(),
                "sy": (m.T @ x0).ravel(),
                "sxx": ((x0 * x0).T @ m).ravel(),
                "syy": (m.T @ (x0 * x0)).ravel(),
                "sxy": (x0.T @ x0).ravel(),
            })

    parts = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInPandas(
        partial, schema
    )
    return parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in
                                         ["n", "sx", "sy", "sxx", "syy", "sxy"]])
