"""Regression, decomposition and evaluation jobs over the clean hourly table."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliocast.functions.scalar import hash_uniform
from heliocast.operators.ranking import running_total
from heliocast.operators import decomposition, evaluation, profiling, regression, splits
from heliocast.plans.features import split_clean
from heliocast.plans.inputs import clean_table, empty_without_rows
from heliocast.roles import CLEAN_NUMERIC, TABULAR_FEATURES, TARGET
from heliocast.session import materialize, scratch_path
from heliocast.sources.sinks import write_table

GAMMA = 0.0002
LANDMARKS = 10

_TERMS = "term string, coefficient double"
_PREDICTIONS = "site_name string, ts timestamp_ntz, actual double, prediction double"


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_clean(spark, data_dir).where(F.col("split") == "train")


def _test(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_clean(spark, data_dir).where(F.col("split") == "test")


def _saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of normalised output on the ten tabular features (training rows);
    the coefficient table is written to the work folder."""
    fit = regression.ols(_train(spark, data_dir), TARGET, TABULAR_FEATURES)
    if fit is None:
        return spark.createDataFrame([], "term string, coefficient double, rows bigint")
    table = fit.table(spark).withColumn("rows", F.lit(fit.rows).cast("bigint"))
    return _saved(spark, table, "ols_coefficients")


@empty_without_rows(_TERMS)
def ridge_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge of normalised output on the standardised tabular features (training rows)."""
    fit = regression.ridge(_train(spark, data_dir), TARGET, TABULAR_FEATURES, alpha)
    return fit.table(spark)


@empty_without_rows(_TERMS)
def elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net (lambda 1e-4, L1 share 0.15) on the standardised tabular features."""
    fit = regression.elastic_net(_train(spark, data_dir), TARGET, TABULAR_FEATURES)
    return fit.table(spark)


@empty_without_rows(_TERMS)
def huber_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Huber-loss linear fit with joint scale on the standardised tabular features."""
    train = _train(spark, data_dir)
    scaled = regression.ridge(train, TARGET, TABULAR_FEATURES, 1.0)
    fit = regression.huber(train, TARGET, TABULAR_FEATURES, means=scaled.means,
                           scales=scaled.scales)
    return fit.table(spark)


def _hashed(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return splits.hashed_split(clean_table(spark, data_dir), ["site_name", "ts"], seed, 0.2)


def _gbt_predictions(spark: SparkSession, data_dir: str, name: str, rounds: int,
                     **kwargs) -> DataFrame:
    rows = _hashed(spark, data_dir)
    model = regression.boosted_trees(rows.where(~F.col("test")), TARGET, TABULAR_FEATURES,
                                     rounds=rounds, **kwargs)
    path = scratch_path(spark, name)
    model.write().overwrite().save(path)
    model = PipelineModel.load(path)
    return model.transform(rows.where(F.col("test"))).select(
        "site_name", "ts", F.col(TARGET).alias("actual"), "prediction"
    )


@empty_without_rows(_PREDICTIONS)
def boosted_tree_regression(spark: SparkSession, data_dir: str, rounds: int = 40) -> DataFrame:
    """Boosted trees (rate 0.05) on the tabular features; predictions on held-out rows.
    The fitted model is saved and reloaded before scoring."""
    return _gbt_predictions(spark, data_dir, "gbt_model", rounds)


@empty_without_rows(_PREDICTIONS)
def subsampled_boosted_regression(spark: SparkSession, data_dir: str, rounds: int = 40) -> DataFrame:
    """Boosted trees of depth ≤ 5 on random 80% of rows and of features per split."""
    return _gbt_predictions(spark, data_dir, "gbt_subsampled_model", rounds, depth=5,
                            subsample=0.8, feature_subset="0.8")


@empty_without_rows("rank int, feature string, correlation double, rmse double, r2 double")
def screen_and_fit(spark: SparkSession, data_dir: str, limit: float = 600.0, n: int = 4) -> DataFrame:
    """Cut raw outputs at ``limit``, take the ``n`` features most correlated with kWh and
    fit least squares on them, scored on a hashed 20% holdout."""
    rows = clean_table(spark, data_dir).where(F.col("kwh") < limit).dropna()
    candidates = [c for c in CLEAN_NUMERIC if c not in ("kwh", "kwh_normalised")]
    top = profiling.top_correlated(rows, "kwh", candidates, n).collect()
    chosen = [r["feature"] for r in top]
    split = splits.hashed_split(rows, ["site_name", "ts"], 42, 0.2)
    fit = regression.ols(split.where(~F.col("test")), "kwh", chosen)
    scored = split.where(F.col("test")).select(
        F.col("kwh").alias("actual"), fit.prediction().alias("prediction")
    ).agg(*evaluation.metric_columns()).first()
    out = [(int(r["rank"]), r["feature"], float(r["r"]), scored["RMSE"], scored["R2"]) for r in top]
    return spark.createDataFrame(
        out, "rank int, feature string, correlation double, rmse double, r2 double"
    )


def _ols_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = regression.ols(_train(spark, data_dir), TARGET, TABULAR_FEATURES)
    return _test(spark, data_dir).select(
        "site_name", "ts", F.col(TARGET).alias("actual"), fit.prediction().alias("prediction")
    )


@empty_without_rows("bin int, n bigint, mean_actual double, mean_predicted double")
def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prediction against mean actual per bin of actual output, OLS test rows."""
    return evaluation.calibration_table(_ols_test_predictions(spark, data_dir), "actual",
                                        "prediction", 10)


@empty_without_rows("bin int, lo double, hi double, count bigint, density double")
def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram and kernel density of OLS test residuals."""
    return evaluation.residual_histogram(_ols_test_predictions(spark, data_dir), "actual",
                                         "prediction", 50)


@empty_without_rows("rank int, feature string, importance double, std double, baseline_r2 double")
def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 10,
                           seed: int = 42) -> DataFrame:
    """Mean fall in test R² of the ridge model when one feature is shuffled.

    For each repeat, all test rows are ranked by site and time and again by a seeded draw,
    and row k takes the features of the row drawn k-th. One such permutation per repeat
    serves every feature (each feature is shuffled on its own). All (repeat, feature) R²
    values come from one aggregate."""
    fit = regression.ridge(_train(spark, data_dir), TARGET, TABULAR_FEATURES, 1.0)
    test = _test(spark, data_dir).select("site_name", "ts", TARGET, *TABULAR_FEATURES)
    rows = running_total(test, ["site_name", "ts"], F.lit(1), name="_self")
    reps = F.explode(F.sequence(F.lit(1), F.lit(repeats)))
    drawn = test.withColumn("rep", reps).withColumn("_u", hash_uniform(seed + 1, "rep", "site_name", "ts"))
    donors = running_total(drawn, ["_u", "site_name", "ts"], F.lit(1), by=["rep"], name="_self").select(
        "rep", "_self", *[F.col(f).alias(f"_p_{f}") for f in TABULAR_FEATURES])
    paired = rows.join(donors, "_self")
    base = fit.prediction()
    exprs = [F.count(F.lit(1)).alias("n"), F.var_pop(TARGET).alias("var"),
             F.avg((F.col(TARGET) - base) ** 2).alias("mse_base")]
    for i, f in enumerate(TABULAR_FEATURES):
        sd = float(fit.scales[i])
        shift = (F.lit(0.0) if sd <= 0 else
                 F.lit(float(fit.coefficients[i]) / sd) * (F.col(f"_p_{f}") - F.col(f)))
        exprs.append(F.avg((F.col(TARGET) - base - shift) ** 2).alias(f"mse_{i}"))
    per_rep = paired.groupBy("rep").agg(*exprs)

    def r2(m: str):
        return F.lit(1.0) - F.col(m) / F.col("var")

    long = per_rep.select("rep", r2("mse_base").alias("baseline_r2"), F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), r2(f"mse_{i}").alias("shuffled"))
        for i, f in enumerate(TABULAR_FEATURES)
    ])))
    drop = long.groupBy("feature").agg(
        F.avg(F.col("baseline_r2") - F.col("shuffled")).alias("importance"),
        F.stddev_pop(F.col("baseline_r2") - F.col("shuffled")).alias("std"),
        F.first("baseline_r2").alias("baseline_r2"),
    )
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return drop.withColumn("rank", F.row_number().over(w).cast("int")).where(
        F.col("rank") <= 25
    ).select("rank", "feature", "importance", "std", "baseline_r2")


@empty_without_rows("component int, variance double, ratio double, cumulative double, kept boolean")
def pca_components_95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalues of the standardised tabular features, shares and the 95% cut."""
    cov = decomposition.standardised_covariance(clean_table(spark, data_dir), TABULAR_FEATURES)
    vals, _ = decomposition.signed_eigen(cov)
    return spark.createDataFrame(
        decomposition.explained_variance(vals, 0.95),
        "component int, variance double, ratio double, cumulative double, kept boolean",
    )


@empty_without_rows("component int, feature string, loading double")
def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit eigenvector entries of each component per standardised tabular feature."""
    cov = decomposition.standardised_covariance(clean_table(spark, data_dir), TABULAR_FEATURES)
    _, vecs = decomposition.signed_eigen(cov)
    rows = [(k + 1, f, float(vecs[i, k])) for k in range(vecs.shape[1])
            for i, f in enumerate(TABULAR_FEATURES)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def landmarks(spark: SparkSession, data_dir: str, seed: int = 0) -> np.ndarray:
    """The seeded landmark rows of the kernel features, written to the work folder."""
    rows = decomposition.landmark_rows(
        clean_table(spark, data_dir).select("site_name", "ts", *TABULAR_FEATURES).dropna(),
        ["site_name", "ts"], LANDMARKS, seed,
    )
    saved = _saved(spark, rows, "nystroem_landmarks").orderBy("site_name", "ts").collect()
    return np.array([[float(r[f]) for f in TABULAR_FEATURES] for r in saved])


def kernel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with their kernel features, written once to the work folder: model
    fits read them many times, and inlining the landmark kernels into each reader would
    outgrow generated code."""
    lm = landmarks(spark, data_dir)
    rows = clean_table(spark, data_dir).select("site_name", "ts", TARGET, *TABULAR_FEATURES)
    return materialize(decomposition.nystroem_features(rows, TABULAR_FEATURES, lm, GAMMA),
                       "kernel_rows")


@empty_without_rows("site_name string, ts timestamp_ntz, features array<double>")
def nystroem_kernel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """RBF kernel features from ten seeded landmark rows (gamma 0.0002)."""
    return kernel_rows(spark, data_dir).select("site_name", "ts", "features")


@empty_without_rows(f"site_name string, ts timestamp_ntz, pc1 double, pc2 double, {TARGET} double")
def kernel_embedding_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two leading principal coordinates of the centred kernel features."""
    k = kernel_rows(spark, data_dir)
    cols = [f"k{i}" for i in range(LANDMARKS)]
    flat = k.select("site_name", "ts", TARGET,
                    *[F.col("features")[i].alias(c) for i, c in enumerate(cols)])
    _, means, cov = decomposition.covariance(flat, cols)
    _, vecs = decomposition.signed_eigen(cov)
    pcs = []
    for j in range(2):
        e = None
        for i, c in enumerate(cols):
            t = (F.col(c) - F.lit(float(means[i]))) * F.lit(float(vecs[i, j]))
            e = t if e is None else e + t
        pcs.append(e.alias(f"pc{j + 1}"))
    return flat.select("site_name", "ts", *pcs, TARGET)


@empty_without_rows("feature_set string, metric string, score double, n bigint")
def feature_set_comparison(spark: SparkSession, data_dir: str, rounds: int = 40) -> DataFrame:
    """One boosted-tree learner on the tabular features and on the kernel features,
    trained and scored on the same hashed split."""
    k = kernel_rows(spark, data_dir)
    cols = [f"k{i}" for i in range(LANDMARKS)]
    rows = splits.hashed_split(
        k.select("site_name", "ts", TARGET, *TABULAR_FEATURES,
                 *[F.col("features")[i].alias(c) for i, c in enumerate(cols)]),
        ["site_name", "ts"], 42, 0.2,
    )
    out = None
    for name, xs in [("selected", TABULAR_FEATURES), ("kernel", cols)]:
        model = regression.boosted_trees(rows.where(~F.col("test")), TARGET, xs, rounds=rounds)
        pred = model.transform(rows.where(F.col("test"))).select(
            F.col(TARGET).alias("actual"), "prediction"
        ).withColumn("feature_set", F.lit(name))
        scored = evaluation.score_long(pred, ["feature_set"])
        out = scored if out is None else out.unionByName(scored)
    return out
