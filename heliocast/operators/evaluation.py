"""Scores of predictions: error metrics, per-series macro averages, calibration and
residual tables. All are aggregates over (actual, prediction) pairs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliocast.functions.scalar import equal_width_bin

METRICS = ["MAE", "MSE", "RMSE", "R2"]
# Lower is better for errors, higher for R².
HIGHER_IS_BETTER = {"MAE": False, "MSE": False, "RMSE": False, "R2": True}


def metric_columns(actual: str = "actual", predicted: str = "prediction") -> list[Column]:
    """Aggregates giving n, MAE, MSE, RMSE and R² = 1 − SSE/SST (NULL when the actuals
    are constant) over the pairs where both sides are non-null."""
    ok = F.col(actual).isNotNull() & F.col(predicted).isNotNull()
    e = F.when(ok, F.col(actual) - F.col(predicted))
    a = F.when(ok, F.col(actual))
    mse = F.avg(e * e)
    sst = F.count(a) * F.var_pop(a)
    sse = F.sum(e * e)
    return [
        F.count(e).alias("n"),
        F.avg(F.abs(e)).alias("MAE"),
        mse.alias("MSE"),
        F.sqrt(mse).alias("RMSE"),
        F.when(sst > 0, F.lit(1.0) - sse / sst).alias("R2"),
    ]


def score_long(df: DataFrame, by: list[str], actual: str = "actual",
               predicted: str = "prediction", metrics: list[str] = METRICS) -> DataFrame:
    """Rows ``(by..., metric, score, n)`` from one aggregate per group."""
    agg = df.groupBy(*by).agg(*metric_columns(actual, predicted))
    return agg.select(*by, "n", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("score")) for m in metrics
    ]))).select(*by, "metric", "score", F.col("n").cast("bigint").alias("n"))


def macro_scores(df: DataFrame, key: str, by: list[str] | None = None,
                 actual: str = "actual", predicted: str = "prediction",
                 metrics: list[str] = ("MAE", "RMSE", "R2")) -> DataFrame:
    """Score each series on its own pairs, then take the unweighted mean over series of
    the non-null values: rows ``(by..., metric, score, sites)``."""
    by = list(by or [])
    per = score_long(df, by + [key], actual, predicted, list(metrics))
    return per.groupBy(*by, "metric").agg(
        F.avg("score").alias("score"), F.count("score").alias("sites")
    )


def best_per_metric(scores: DataFrame, by: list[str] | None = None, model: str = "model") -> DataFrame:
    """The best model per metric: lowest error, highest R²; NULL never wins; ties by name."""
    by = list(by or [])
    signed = scores.where(F.col("score").isNotNull()).withColumn(
        "_o", F.when(F.col("metric") == "R2", -F.col("score")).otherwise(F.col("score"))
    )
    best = signed.groupBy(*by, "metric").agg(
        F.min_by(F.struct("score", model), F.struct("_o", model)).alias("_b")
    )
    return best.select(*by, "metric", F.col(f"_b.{model}").alias(model), F.col("_b.score").alias("score"))


def calibration_table(df: DataFrame, actual: str, predicted: str, bins: int = 10) -> DataFrame:
    """Mean actual and mean prediction per equal-width bin of the actual values."""
    lo, hi = df.agg(F.min(actual), F.max(actual)).first()
    b = df.withColumn("bin", equal_width_bin(actual, F.lit(lo), F.lit(hi), bins)).where(
        F.col("bin").isNotNull())
    return b.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg(actual).alias("mean_actual"),
        F.avg(predicted).alias("mean_predicted"),
    )


def residual_histogram(df: DataFrame, actual: str, predicted: str, bins: int = 50) -> DataFrame:
    """Counts of e = actual − prediction in ``bins`` equal-width bins (all bins present)
    and a Gaussian kernel density at each bin centre with Silverman-style bandwidth
    h = s·n^(−1/5). Two passes: range and deviation, then counts and all densities in
    one aggregate."""
    e = df.select((F.col(actual) - F.col(predicted)).alias("e")).where(F.col("e").isNotNull())
    st = e.agg(F.count("e").alias("n"), F.min("e").alias("lo"), F.max("e").alias("hi"),
               F.stddev_samp("e").alias("s")).first()
    spark = df.sparkSession
    schema = "bin int, lo double, hi double, count bigint, density double"
    n = st["n"]
    if not n:
        return spark.createDataFrame([], schema)
    lo, hi = float(st["lo"]), float(st["hi"])
    width = (hi - lo) / bins
    s = st["s"] if st["s"] is not None else 0.0
    h = s * n ** (-0.2)
    centres = [lo + (k + 0.5) * width for k in range(bins)]
    b = equal_width_bin("e", F.lit(lo), F.lit(hi), bins)
    exprs = [F.count_if(b == k + 1).alias(f"c{k}") for k in range(bins)]
    if h > 0:
        norm = 1.0 / (h * math.sqrt(2 * math.pi))
        exprs += [
            F.avg(F.exp(-0.5 * ((F.lit(c) - F.col("e")) / F.lit(h)) ** 2) * F.lit(norm))
            .alias(f"d{k}") for k, c in enumerate(centres)
        ]
    else:
        exprs += [F.lit(None).cast("double").alias(f"d{k}") for k in range(bins)]
    wide = e.agg(*exprs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(k + 1).alias("bin"), F.lit(lo + k * width).alias("lo"),
                 F.lit(lo + (k + 1) * width).alias("hi"),
                 F.col(f"c{k}").cast("bigint").alias("count"), F.col(f"d{k}").alias("density"))
        for k in range(bins)
    ])))
