"""Principal components and Nyström kernel features.

Covariances come from one distributed moment pass; the eigen-decomposition of the
small d × d matrix runs on the driver. Projections and kernel features are native
column expressions with the fitted numbers as literals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliocast.functions.scalar import hash_uniform
from heliocast.operators.linalg import centred_system, column_means, gram


def covariance(df: DataFrame, cols: list[str]) -> tuple[float, np.ndarray, np.ndarray]:
    """Row count, column means and population covariance over complete rows."""
    complete = df.select(*cols).dropna()
    shift = column_means(complete, cols)
    n, means, c = centred_system(gram(complete, cols, shift), shift)
    return n, means, c / n if n else c


def signed_eigen(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in decreasing order and unit eigenvectors (columns), each signed so
    its entry of largest absolute value is positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        i = int(np.argmax(np.abs(vecs[:, k])))
        if vecs[i, k] < 0:
            vecs[:, k] = -vecs[:, k]
    return np.clip(vals, 0.0, None), vecs


def standardised_covariance(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Population covariance of the columns standardised with their own mean and
    population deviation (a constant column becomes 0)."""
    n, _, cov = covariance(df, cols)
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    inv = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
    return cov * np.outer(inv, inv)


def explained_variance(vals: np.ndarray, threshold: float = 0.95) -> list[tuple]:
    """Rows (component, variance, ratio, cumulative, kept); kept marks the fewest leading
    components whose cumulative ratio exceeds ``threshold``."""
    total = vals.sum()
    ratio = vals / total if total > 0 else np.zeros_like(vals)
    cum = np.cumsum(ratio)
    over = np.nonzero(cum > threshold)[0]
    k = int(over[0]) + 1 if len(over) else len(vals)
    return [(i + 1, float(vals[i]), float(ratio[i]), float(cum[i]), i < k)
            for i in range(len(vals))]


def landmark_rows(df: DataFrame, keys: list[str], m: int = 10, seed: int = 0) -> DataFrame:
    """``m`` rows drawn by a seeded hash of their keys (a top-m, never a full sort)."""
    return df.withColumn("_u", hash_uniform(seed, *keys)).orderBy("_u", *keys).limit(m).drop("_u")


def rbf_columns(cols: list[str], landmarks: np.ndarray, gamma: float) -> list[Column]:
    """exp(−gamma·‖x − l‖²) for each landmark l, as native expressions."""
    out = []
    for lm in landmarks:
        d2 = None
        for c, v in zip(cols, lm):
            t = (F.col(c) - F.lit(float(v))) ** 2
            d2 = t if d2 is None else d2 + t
        out.append(F.exp(F.lit(-gamma) * d2))
    return out


def nystroem_map(landmarks: np.ndarray, gamma: float, floor: float = 1e-12) -> np.ndarray:
    """K(L, L)^(−1/2) by eigen-decomposition, eigenvalues floored at ``floor``."""
    diff = landmarks[:, None, :] - landmarks[None, :, :]
    k = np.exp(-gamma * (diff ** 2).sum(axis=2))
    vals, vecs = np.linalg.eigh(k)
    vals = np.maximum(vals, floor)
    return vecs @ np.diag(1.0 / np.sqrt(vals)) @ vecs.T


def nystroem_features(df: DataFrame, cols: list[str], landmarks: np.ndarray, gamma: float,
                      out: str = "features") -> DataFrame:
    """Adds ``out`` = K(x, L)·K(L, L)^(−1/2) as an array column."""
    kern = rbf_columns(cols, landmarks, gamma)
    m = nystroem_map(landmarks, gamma)
    tmp = df.select("*", *[k.alias(f"_k{j}") for j, k in enumerate(kern)])
    comps = []
    for i in range(m.shape[1]):
        e = None
        for j in range(m.shape[0]):
            t = F.col(f"_k{j}") * F.lit(float(m[j, i]))
            e = t if e is None else e + t
        comps.append(e)
    return tmp.withColumn(out, F.array(*comps)).drop(*[f"_k{j}" for j in range(len(kern))])
