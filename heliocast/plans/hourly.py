"""Pooled hourly forecasting jobs: block and quantile models for all sites, rolling
origins, backtests, saved-model scoring, tuning and robustness checks."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliocast.functions.scalar import hash_uniform
from heliocast.operators import evaluation, features, hourly, splits
from heliocast.operators.linalg import gram_by
from heliocast.plans.features import hourly_panel, site_ranges, split_clean
from heliocast.plans.inputs import clean_table, inputs_state
from heliocast.roles import FUTURE_COVARIATES, PAST_COVARIATES, TARGET
from heliocast.session import materialize, scratch_path
from heliocast.sources.sinks import write_table
from heliocast.sources.tables import WEATHER_MEASURES

LAGS = 24
BLOCK = 6
QUANTILES = [0.1, 0.5, 0.9]



def _step_hours() -> F.Column:
    """step − 1 hours, the offset of a step from its origin."""
    return F.make_dt_interval(hours=F.col("step") - 1)


def _train_end(spark: SparkSession, data_dir: str, frac: float = 0.8) -> DataFrame:
    """Per site, the time of its last training row of the per-site time split."""
    return split_clean(spark, data_dir, frac).where(F.col("split") == "train").groupBy(
        "site_name").agg(F.max("ts").alias("train_end"))


def _numbered_test(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Window.partitionBy("site_name").orderBy("ts")
    return split_clean(spark, data_dir).where(F.col("split") == "test").select(
        "site_name", "ts", F.row_number().over(w).alias("test_rn"))


# Direct block models.

def _block_rows(panel: DataFrame, horizon: int) -> DataFrame:
    design = hourly.block_design(panel, "site_name", "ts", "target", FUTURE_COVARIATES,
                                 LAGS, horizon)
    return hourly.step_rows(design, "site_name", "ts", FUTURE_COVARIATES, LAGS, horizon)


def _complete(df: DataFrame, with_y: bool) -> F.Column:
    cols = [f"lag{i}" for i in range(1, LAGS + 1)] + [f"c{j}" for j in range(len(FUTURE_COVARIATES))]
    cond = F.lit(True)
    for c in cols + (["y"] if with_y else []):
        cond = cond & F.col(c).isNotNull()
    return cond


def fit_block(spark: SparkSession, data_dir: str, horizon: int = BLOCK) -> hourly.BlockModel:
    """Direct models for steps 1 … horizon over all sites' windows inside training rows."""
    rows = _block_rows(hourly_panel(spark, data_dir), horizon)
    train = rows.join(_train_end(spark, data_dir), "site_name").where(
        (F.col("ts") + _step_hours() <= F.col("train_end")) & _complete(rows, True)
    )
    return hourly.fit_block_models(train, LAGS, FUTURE_COVARIATES)


def _forecast_at(panel: DataFrame, model: hourly.BlockModel, origins: DataFrame,
                 horizon: int) -> DataFrame:
    rows = _block_rows(panel, horizon).join(origins, ["site_name", "ts"])
    rows = rows.where(_complete(rows, False))
    return rows.select(
        "site_name", F.col("ts").alias("origin"), F.col("step").cast("int").alias("step"),
        (F.col("ts") + _step_hours()).alias("ts"),
        hourly.block_prediction(model).alias("forecast"),
    )


def _block_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _numbered_test(spark, data_dir)
    return t.where(F.col("test_rn") % BLOCK == 1).select("site_name", "ts")


def global_block_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pooled linear model per step (1 … 6) from 24 past outputs and the future
    weather at the target hour; forecasts from every sixth test hour of each site."""
    model = fit_block(spark, data_dir, BLOCK)
    return _forecast_at(hourly_panel(spark, data_dir), model, _block_origins(spark, data_dir), BLOCK)


def _with_actual(spark: SparkSession, data_dir: str, fc: DataFrame) -> DataFrame:
    actual = hourly_panel(spark, data_dir).select("site_name", "ts", F.col("target").alias("actual"))
    return fc.join(actual, ["site_name", "ts"], "left")


def macro_site_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block forecasts scored per site against its own actuals, then averaged over sites."""
    paired = _with_actual(spark, data_dir, global_block_forecast(spark, data_dir)).withColumnRenamed(
        "forecast", "prediction").where(F.col("actual").isNotNull())
    return evaluation.macro_scores(paired, "site_name").select(
        "metric", "score", F.col("sites").cast("bigint"))


def windowed_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete six-hour window scored on its own, then averaged per site."""
    paired = _with_actual(spark, data_dir, global_block_forecast(spark, data_dir)).withColumnRenamed(
        "forecast", "prediction")
    w = Window.partitionBy("site_name", "origin")
    complete = paired.withColumn("_k", F.count("actual").over(w)).where(F.col("_k") == BLOCK)
    per = evaluation.score_long(complete, ["site_name", "origin"], metrics=["MAE", "RMSE", "R2"])
    return per.groupBy("site_name", "metric").agg(
        F.avg("score").alias("score"), F.count("score").alias("windows"))


def rolling_origin_forecasts(spark: SparkSession, data_dir: str, start: float = 0.8,
                             horizon: int = 12, stride: int = 12,
                             last_only: bool = True) -> DataFrame:
    """Forecasts from origins at panel positions floor(start·n) + k·stride of each site,
    by the direct models extended to ``horizon`` steps, without refitting."""
    panel = hourly_panel(spark, data_dir)
    model = fit_block(spark, data_dir, horizon)
    w = Window.partitionBy("site_name").orderBy("ts")
    pos = panel.select("site_name", "ts", (F.row_number().over(w) - 1).alias("pos"),
                       F.count(F.lit(1)).over(Window.partitionBy("site_name")).alias("n"))
    first = F.floor(F.lit(start) * F.col("n"))
    origins = pos.where((F.col("pos") >= first) & ((F.col("pos") - first) % stride == 0)
                        & (F.col("pos") + horizon - 1 <= F.col("n") - 1)).select("site_name", "ts")
    fc = _forecast_at(panel, model, origins, horizon)
    if last_only:
        fc = fc.where(F.col("step") == horizon)
    # An origin counts only when its inputs are complete for every step it returns.
    return _with_actual(spark, data_dir, fc).select(
        "site_name", "origin", "step", "ts", "forecast", "actual")


def noise_sensitivity(spark: SparkSession, data_dir: str, sigma: float = 0.1,
                      seed: int = 0) -> DataFrame:
    """MAE and RMSE per site of the block forecasts with clean and with noisy future
    covariates (noise added on the per-site [0, 1] scale, mapped back to units)."""
    model = fit_block(spark, data_dir, BLOCK)
    panel = hourly_panel(spark, data_dir)
    origins = _block_origins(spark, data_dir)
    ranges = site_ranges(spark, data_dir)
    wide = ranges.groupBy("site_name").pivot("column_name", FUTURE_COVARIATES).agg(
        F.first(F.struct("lo", "hi")))
    noisy = panel.join(wide.select("site_name", *[F.col(f"`{c}`").alias(f"_r_{c}")
                                                  for c in FUTURE_COVARIATES]), "site_name", "left")
    for c in FUTURE_COVARIATES:
        lo, hi = F.col(f"_r_{c}.lo"), F.col(f"_r_{c}.hi")
        scaled = F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))
        noisy = noisy.withColumn(c, features.invert_minmax(
            scaled + F.lit(sigma) * _normal(seed, c), lo, hi))
    noisy = noisy.drop(*[f"_r_{c}" for c in FUTURE_COVARIATES])
    out = None
    for name, p in [("clean", panel), ("noisy", noisy)]:
        fc = _with_actual(spark, data_dir, _forecast_at(p, model, origins, BLOCK)).where(
            F.col("actual").isNotNull()).withColumnRenamed("forecast", "prediction")
        s = evaluation.score_long(fc.withColumn("scenario", F.lit(name)), ["site_name", "scenario"],
                                  metrics=["MAE", "RMSE"]).drop("n")
        out = s if out is None else out.unionByName(s)
    return out


def _normal(seed: int, column: str) -> F.Column:
    """A standard normal draw fixed by seed, site, time and column (Box–Muller)."""
    u1 = hash_uniform(seed, F.lit(column), F.col("site_name"), F.col("ts"), F.lit(1))
    u2 = hash_uniform(seed, F.lit(column), F.col("site_name"), F.col("ts"), F.lit(2))
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(F.lit(2 * np.pi) * u2)


def add_noise(spark: SparkSession, data_dir: str, sigma: float = 0.1, seed: int = 0) -> DataFrame:
    """Gaussian noise added to the scaled future covariates; NULL values stay NULL."""
    from heliocast.plans.features import minmax_scaled_by_site

    scaled = minmax_scaled_by_site(spark, data_dir).where(F.col("column_name").isin(FUTURE_COVARIATES))
    u1 = hash_uniform(seed, F.col("column_name"), F.col("site_name"), F.col("ts"), F.lit(1))
    u2 = hash_uniform(seed, F.col("column_name"), F.col("site_name"), F.col("ts"), F.lit(2))
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(F.lit(2 * np.pi) * u2)
    return scaled.select("site_name", "ts", "column_name", "value",
                         (F.col("value") + F.lit(sigma) * z).alias("noisy"))


def drop_blocks(spark: SparkSession, data_dir: str, frac: float = 0.1, block: int = 24,
                seed: int = 0) -> DataFrame:
    """Remove max(1, floor(n·frac/block)) seeded runs of ``block`` consecutive rows from
    each site's hourly panel; sites with n ≤ block keep all rows."""
    panel = hourly_panel(spark, data_dir)
    w = Window.partitionBy("site_name").orderBy("ts")
    pos = panel.select("site_name", "ts", "target", (F.row_number().over(w) - 1).alias("pos"))
    n = pos.groupBy("site_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
    k = F.greatest(F.lit(1), F.floor(F.col("n") * F.lit(frac) / F.lit(block)).cast("int"))
    starts = n.select("site_name", "n", F.explode(F.sequence(F.lit(0), k - 1)).alias("run")).select(
        "site_name",
        F.floor(hash_uniform(seed, F.col("site_name"), F.col("run")) * (F.col("n") - block))
        .cast("long").alias("start"))
    covered = starts.select("site_name", F.explode(
        F.sequence(F.col("start"), F.col("start") + block - 1)).alias("pos")).distinct()
    return pos.join(covered, ["site_name", "pos"], "left_anti").select("site_name", "ts", "target")


# Quantile model.

def _scaled_panel(spark: SparkSession, data_dir: str, three_way: bool = False,
                  ranges: DataFrame | None = None) -> DataFrame:
    panel = hourly_panel(spark, data_dir)
    if ranges is None:
        ranges = site_ranges(spark, data_dir, three_way=three_way)
    ranges = ranges.withColumn(
        "column_name", F.when(F.col("column_name") == TARGET, "target").otherwise(F.col("column_name")))
    return features.minmax_wide(panel, "site_name", ["target"] + PAST_COVARIATES, ranges)


def _quantile_rows(panel: DataFrame, lags: int, horizon: int) -> DataFrame:
    """Per site and hour: ``past`` (lags targets, oldest first), ``cov`` (future covariates
    at t), ``y`` (target at t) and ``fcov`` (covariates of t … t + horizon − 1 flattened)."""
    w = Window.partitionBy("site_name").orderBy("ts")
    past = F.array(*[F.lag("target", k).over(w) for k in range(lags, 0, -1)])
    cov = F.array(*[F.col(c) for c in FUTURE_COVARIATES])
    fcov = F.array(*[F.col(c) if h == 0 else F.lead(c, h).over(w)
                     for h in range(horizon) for c in FUTURE_COVARIATES])
    return panel.select("site_name", "ts", past.alias("past"), cov.alias("cov"),
                        F.col("target").alias("y"), fcov.alias("fcov"))


def _all_set(c: str) -> F.Column:
    return F.forall(c, lambda x: x.isNotNull())


def _quantile_training_rows(spark: SparkSession, data_dir: str, lags: int,
                            three_way: bool = False) -> DataFrame:
    """Scaled rows with ``lags`` past targets, the covariates at t, the target and the
    row's role, written once to the work folder (every pass scans them again).

    Rows keep missing past values as NULL: a model reading fewer lags may still use
    them. Rows without a role, target or covariates are left out."""
    panel = _scaled_panel(spark, data_dir, three_way)
    rows = _quantile_rows(panel, lags, 1)
    if three_way:
        s = splits.split_three_way(clean_table(spark, data_dir))
        bounds = s.groupBy("site_name").agg(
            F.max(F.when(F.col("split") == "train", F.col("ts"))).alias("train_end"),
            F.max(F.when(F.col("split") != "test", F.col("ts"))).alias("val_end"))
        role = F.when(F.col("ts") <= F.col("train_end"), "train").when(
            F.col("ts") <= F.col("val_end"), "val")
    else:
        bounds = _train_end(spark, data_dir).join(_fit_end(spark, data_dir), "site_name")
        role = F.when(F.col("ts") <= F.col("fit_end"), "train").when(
            F.col("ts") <= F.col("train_end"), "val")
    rows = rows.join(bounds, "site_name").withColumn("role", role).where(
        F.col("role").isNotNull() & F.col("y").isNotNull() & _all_set("cov"))
    return materialize(hourly.dealt_by_week(rows, "site_name", "ts").select("past", "cov", "y", "role"),
                       "quantile_rows")


def _fit_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the end of the first four fifths of its training rows."""
    return _train_end(spark, data_dir, 0.64).withColumnRenamed("train_end", "fit_end")


@dataclass
class FittedQuantiles:
    """The pooled quantile model with the tables it needs to forecast again."""

    model: hourly.QuantileModel
    ranges: DataFrame  # of each site's columns, which the inputs are scaled with
    margins: DataFrame  # of each site's bands, per step ahead


def _fit_quantile(spark: SparkSession, data_dir: str, horizon: int = 12) -> FittedQuantiles:
    """The pooled quantile model, with bands calibrated for each site and step ahead.

    A first fit leaves out the last fifth of every site's training hours. Its forecasts from
    each of those hours show how far errors reach at each step; the model itself then goes on
    to fit all training hours.
    """
    rows = _quantile_training_rows(spark, data_dir, LAGS)
    n_cov = len(FUTURE_COVARIATES)
    first, _ = hourly.fit_quantile_model(rows, LAGS, n_cov, QUANTILES)

    ends = _train_end(spark, data_dir).join(_fit_end(spark, data_dir), "site_name")
    panel = _scaled_panel(spark, data_dir)
    last_step = F.col("ts") + F.make_dt_interval(hours=F.lit(horizon - 1))
    later = _quantile_rows(panel, LAGS, horizon).join(ends, "site_name").where(
        (F.col("ts") > F.col("fit_end")) & (last_step <= F.col("train_end"))
        & _all_set("past") & _all_set("fcov")).withColumnRenamed("ts", "origin")
    tried = hourly.recursive_quantile_forecasts(later, first, horizon).withColumn(
        "ts", F.col("origin") + _step_hours())
    actual = panel.select("site_name", "ts", F.col("target").alias("actual"))
    margins = materialize(hourly.band_margins(tried.join(actual, ["site_name", "ts"])), "band_margins")

    model, _ = hourly.fit_quantile_model(
        rows.withColumn("role", F.lit("train")), LAGS, n_cov, QUANTILES, passes=4, start=first)
    return FittedQuantiles(model, site_ranges(spark, data_dir), margins)


def _quantile_forecasts(spark: SparkSession, data_dir: str, fitted: FittedQuantiles,
                        origins: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecasts from each of ``origins``, in original units."""
    panel = _scaled_panel(spark, data_dir, ranges=fitted.ranges)
    rows = _quantile_rows(panel, fitted.model.lags, horizon).join(origins, ["site_name", "ts"]).where(
        _all_set("past") & _all_set("fcov")).withColumnRenamed("ts", "origin")
    fc = hourly.widen_bands(
        hourly.recursive_quantile_forecasts(rows, fitted.model, horizon), fitted.margins)
    rng = fitted.ranges.where(F.col("column_name") == TARGET).select("site_name", "lo", "hi")
    fc = fc.join(rng, "site_name", "left")
    back = [features.invert_minmax(F.col(c), F.col("lo"), F.col("hi")).alias(o)
            for c, o in [("q_lo", "q10"), ("q_mid", "q50"), ("q_hi", "q90")]]
    return fc.select("site_name", "origin", F.col("step").cast("int").alias("step"),
                     (F.col("origin") + _step_hours()).alias("ts"), *back)


def _every_12th_test_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = hourly_panel(spark, data_dir).join(_train_end(spark, data_dir), "site_name").where(
        F.col("ts") > F.col("train_end"))
    w = Window.partitionBy("site_name").orderBy("ts")
    return panel.select("site_name", "ts", F.row_number().over(w).alias("rn")).where(
        F.col("rn") % 12 == 1).select("site_name", "ts")


def global_quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One linear quantile model (0.1, 0.5, 0.9) for all sites on 24 scaled past outputs and
    the scaled future weather; 12-hour forecasts from every 12th test hour per site,
    feeding back the median, returned in original units. Bands widen with the step so that
    about 80% of actual values lie within them."""
    fitted = _fit_quantile(spark, data_dir)
    return _quantile_forecasts(spark, data_dir, fitted, _every_12th_test_hour(spark, data_dir))


GRID = [(il, cap, reg) for il in (12, 24) for cap in (25, 50) for reg in (0.1, 0.01)]
GRID_PASSES = 20
_GRID_CACHE: dict[tuple, tuple[pd.DataFrame, pd.DataFrame]] = {}


def _grid(spark: SparkSession, data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """All trials fitted together: one set of rows with the longest input length, and
    one distributed aggregate per pass for every trial."""
    key = inputs_state(spark, data_dir)
    if key not in _GRID_CACHE:
        rows = _quantile_training_rows(spark, data_dir, max(il for il, _, _ in GRID), three_way=True)
        fits = hourly.fit_quantile_models(
            rows, [hourly.QuantileTrial(il, cap, reg, 0) for il, cap, reg in GRID],
            len(FUTURE_COVARIATES), QUANTILES, GRID_PASSES)
        trials, hist = [], []
        for t, ((il, cap, reg), (_, h)) in enumerate(zip(GRID, fits), start=1):
            hist += [(t, p, tl, vl) for p, tl, vl in h]
            last = h[-1] if h else (0, float("nan"), float("nan"))
            trials.append((t, il, cap, reg, last[1], last[2]))
        _GRID_CACHE[key] = (
            pd.DataFrame(trials, columns=["trial", "input_length", "capacity", "regularisation",
                                          "train_loss", "val_loss"]),
            pd.DataFrame(hist, columns=["trial", "pass", "train_loss", "val_loss"]),
        )
    return _GRID_CACHE[key]


def quantile_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight quantile-model trials (input length × ReLU capacity × penalty), ranked by the
    validation pinball loss after the last pass; trial and per-pass tables are written."""
    trials, hist = _grid(spark, data_dir)
    t = spark.createDataFrame(trials, "trial int, input_length int, capacity int, "
                                      "regularisation double, train_loss double, val_loss double")
    w = Window.orderBy(F.col("val_loss").asc_nulls_last(), "trial")
    ranked = t.withColumn("rank", F.row_number().over(w).cast("int"))
    write_table(ranked, scratch_path(spark, "quantile_grid_trials"))
    write_table(spark.createDataFrame(hist, "trial int, pass int, train_loss double, val_loss double"),
                scratch_path(spark, "quantile_grid_loss_history"))
    return ranked


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation pinball loss after each pass of every grid trial."""
    _, hist = _grid(spark, data_dir)
    return spark.createDataFrame(hist, "trial int, pass int, train_loss double, val_loss double")


def early_stop(history: DataFrame, patience: int = 10) -> DataFrame:
    """Per trial: the pass where training stops after ``patience`` passes without a strict
    improvement of validation loss (or the last pass), and the best pass kept."""
    w = Window.partitionBy("trial").orderBy("pass")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    h = history.withColumn("_prev_min", F.min("val_loss").over(before)).withColumn(
        "improves", F.col("_prev_min").isNull() | (F.col("val_loss") < F.col("_prev_min")))
    h = h.withColumn("_last_imp", F.max(F.when(F.col("improves"), F.col("pass"))).over(upto))
    stop = h.groupBy("trial").agg(
        F.coalesce(F.min(F.when(F.col("pass") - F.col("_last_imp") >= patience, F.col("pass"))),
                   F.max("pass")).alias("stop_pass"))
    best = h.join(stop, "trial").where(F.col("improves") & (F.col("pass") <= F.col("stop_pass")))
    return best.groupBy("trial", "stop_pass").agg(
        F.max_by(F.struct("pass", "val_loss"), "pass").alias("_b")).select(
        "trial", F.col("stop_pass").cast("int"), F.col("_b.pass").cast("int").alias("best_pass"),
        F.col("_b.val_loss").alias("best_val_loss"))


def early_stopping_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and best passes of every grid trial with a patience of ten passes."""
    return early_stop(loss_history(spark, data_dir), 10)


# Saved models.

def _save_quantile(spark: SparkSession, fitted: FittedQuantiles, path: str) -> None:
    """Write the model with the ranges and margins of each site."""
    hourly.save_quantile_model(spark, fitted.model, os.path.join(path, "model"))
    write_table(fitted.ranges, os.path.join(path, "ranges"))
    write_table(fitted.margins, os.path.join(path, "margins"))


def _load_quantile(spark: SparkSession, path: str) -> FittedQuantiles:
    model = hourly.load_quantile_model(spark, os.path.join(path, "model"))
    ranges, margins = (spark.read.parquet(os.path.join(path, name)) for name in ("ranges", "margins"))
    return FittedQuantiles(model, ranges, margins)


def _save_block(spark: SparkSession, model: hourly.BlockModel, path: str) -> None:
    write_table(spark.createDataFrame(model.to_pandas(), "step int, term int, coefficient double"), path)


def _load_block(spark: SparkSession, path: str, lags: int) -> hourly.BlockModel:
    return hourly.BlockModel.from_pandas(spark.read.parquet(path).toPandas(), lags, FUTURE_COVARIATES)


def _quantile_scores(spark: SparkSession, data_dir: str, fitted: FittedQuantiles) -> DataFrame:
    fc = _quantile_forecasts(spark, data_dir, fitted, _every_12th_test_hour(spark, data_dir))
    paired = _with_actual(spark, data_dir, fc).where(F.col("actual").isNotNull()).withColumnRenamed(
        "q50", "prediction")
    return evaluation.macro_scores(paired, "site_name")


def hourly_model_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quantile model on every site's first 80% (scaled per site), save model
    and ranges, reload both, and score rolling 12-hour median forecasts from the
    80% point in original units, averaged over sites."""
    path = scratch_path(spark, "quantile_model")
    _save_quantile(spark, _fit_quantile(spark, data_dir), path)
    return _quantile_scores(spark, data_dir, _load_quantile(spark, path)).select(
        "metric", "score", F.col("sites").cast("bigint"))


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the block and quantile models, reload them, and score each on every site's
    held-out hours, averaged over sites without weighting."""
    qpath, bpath = scratch_path(spark, "saved_quantile_model"), scratch_path(spark, "saved_block_model")
    _save_quantile(spark, _fit_quantile(spark, data_dir), qpath)
    _save_block(spark, fit_block(spark, data_dir, BLOCK), bpath)
    q = _quantile_scores(spark, data_dir, _load_quantile(spark, qpath)).withColumn(
        "model", F.lit("quantile_ar"))
    block = _load_block(spark, bpath, LAGS)
    fc = _forecast_at(hourly_panel(spark, data_dir), block, _block_origins(spark, data_dir), BLOCK)
    paired = _with_actual(spark, data_dir, fc).where(F.col("actual").isNotNull()).withColumnRenamed(
        "forecast", "prediction")
    b = evaluation.macro_scores(paired, "site_name").withColumn("model", F.lit("block_direct"))
    return q.unionByName(b).select("model", "metric", "score", F.col("sites").cast("bigint"))


def score_stability(spark: SparkSession, data_dir: str, seeds: int = 5, start: float = 0.6) -> DataFrame:
    """Spread over seeds of the scores of one seeded draw per forecast point from the
    quantile model's distribution, at rolling origins from ``start`` of each panel."""
    fitted = _fit_quantile(spark, data_dir)
    panel = hourly_panel(spark, data_dir)
    w = Window.partitionBy("site_name").orderBy("ts")
    pos = panel.select("site_name", "ts", (F.row_number().over(w) - 1).alias("pos"),
                       F.count(F.lit(1)).over(Window.partitionBy("site_name")).alias("n"))
    first = F.floor(F.lit(start) * F.col("n"))
    origins = pos.where((F.col("pos") >= first) & ((F.col("pos") - first) % 12 == 0)
                        & (F.col("pos") + 11 <= F.col("n") - 1)).select("site_name", "ts")
    fc = _with_actual(spark, data_dir, _quantile_forecasts(spark, data_dir, fitted, origins, 12)).where(
        F.col("actual").isNotNull())
    draws = fc.withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(seeds - 1))))
    u = hash_uniform(7, F.col("seed"), F.col("site_name"), F.col("origin"), F.col("step"))
    lo_slope = (F.col("q50") - F.col("q10")) / F.lit(0.4)
    hi_slope = (F.col("q90") - F.col("q50")) / F.lit(0.4)
    value = F.when(u < 0.5, F.col("q50") + (u - 0.5) * lo_slope).otherwise(
        F.col("q50") + (u - 0.5) * hi_slope)
    scored = evaluation.score_long(draws.withColumn("prediction", value), ["seed"],
                                   metrics=["MAE", "RMSE", "R2"])
    return scored.groupBy("metric").agg(
        F.avg("score").alias("mean"), F.percentile("score", 0.5).alias("median"),
        (F.percentile("score", 0.75) - F.percentile("score", 0.25)).alias("iqr"))


# Per-site ridge tuning.

ALPHAS = [0.01, 0.1, 1.0, 10.0]


def tune_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the ridge penalty with the best validation R² on its own hourly rows.

    One pass builds every site's moment matrix; each site's four small systems are solved
    in that site's task; validation predictions are native array expressions."""
    from heliocast.roles import TABULAR_FEATURES as X

    rows = splits.split_three_way(clean_table(spark, data_dir))
    cols = X + [TARGET]
    d = len(cols) + 1
    grams = gram_by(rows.where(F.col("split") == "train").select("site_name", *cols), ["site_name"], cols)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        m = np.zeros(d * d)
        m[pdf["k"].to_numpy(dtype=int)] = pdf["v"].to_numpy(dtype=float)
        m = m.reshape(d, d)
        n = m[0, 0]
        mean = m[0, 1:] / n
        c = m[1:, 1:] - n * np.outer(mean, mean)
        p = len(X)
        sd = np.sqrt(np.clip(np.diag(c)[:p] / n, 0.0, None))
        inv = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
        a, r = c[:p, :p] * np.outer(inv, inv), c[:p, p] * inv
        out = []
        for alpha in ALPHAS:
            b = np.linalg.solve(a + alpha * np.eye(p), r)
            w = b * inv
            out.append((pdf["site_name"].iloc[0], alpha, float(mean[p] - w @ mean[:p]), [float(v) for v in w]))
        return pd.DataFrame(out, columns=["site_name", "alpha", "intercept", "w"])

    coefs = grams.groupBy("site_name").applyInPandas(
        solve, "site_name string, alpha double, intercept double, w array<double>")
    val = rows.where(F.col("split") == "val").select("site_name", TARGET, F.array(*X).alias("x"))
    pred = val.join(coefs, "site_name").select(
        "site_name", "alpha", F.col(TARGET).alias("actual"),
        (F.col("intercept") + F.aggregate(F.zip_with("w", "x", lambda a, b: a * b), F.lit(0.0),
                                          lambda acc, v: acc + v)).alias("prediction"))
    r2 = pred.groupBy("site_name", "alpha").agg(*evaluation.metric_columns()).select(
        "site_name", "alpha", F.col("R2").alias("val_r2")).where(F.col("val_r2").isNotNull())
    w = Window.partitionBy("site_name").orderBy(F.col("val_r2").desc(), "alpha")
    return r2.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


# Multivariate autoregression.

VAR_COLUMNS = [TARGET] + WEATHER_MEASURES


def ridge_from_moments(m: np.ndarray, n_in: int, penalty: float) -> np.ndarray:
    """Ridge coefficients, intercept first, from the moments of (1, inputs, outputs).

    Columns are standardised before the penalty, so their units don't matter."""
    mean = m[0, 1:] / m[0, 0]
    cov = m[1:, 1:] / m[0, 0] - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(cov), 0))
    scale[scale <= 1e-9 * (np.abs(mean) + 1e-300)] = np.inf  # a constant column explains nothing
    r = cov[:n_in] / scale[:n_in, None]
    beta = np.linalg.solve(r[:, :n_in] / scale[:n_in] + penalty * np.eye(n_in), r[:, n_in:])
    beta /= scale[:n_in, None]
    return np.vstack([mean[n_in:] - mean[:n_in] @ beta, beta])


def multivariate_var_forecast(spark: SparkSession, data_dir: str, site: str | None = None,
                              lags: int = LAGS, block: int = BLOCK, horizon: int = 12,
                              penalty: float = 1e-3) -> DataFrame:
    """Forecast the output and all 22 weather columns jointly for one site (default: the
    site with most clean rows) with a pooled ridge vector autoregression trained on all
    sites: the last ``lags`` hours of every column map to the next ``block`` hours, and
    longer horizons feed back earlier blocks.

    Each site's dense series is one group (bounded by the hours of its span); its task
    adds the window moments into one matrix, and Spark sums the matrices over sites."""
    clean = clean_table(spark, data_dir)
    panel = features.dense_hours(clean, "site_name", "ts", VAR_COLUMNS)
    k = len(VAR_COLUMNS)
    n_in, n_out = lags * k, block * k
    d = 1 + n_in + n_out

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        v = pdf[VAR_COLUMNS].to_numpy(dtype=float)
        t = len(v)
        if t < lags + block:
            return pd.DataFrame({"k": [], "v": []})
        win = np.lib.stride_tricks.sliding_window_view(v, (lags + block, k))[:, 0]
        g = np.zeros((d, d))
        # Windows are views; only one chunk of them is copied at a time.
        for lo in range(0, len(win), 2048):
            flat = win[lo:lo + 2048].reshape(-1, d - 1)
            flat = flat[~np.isnan(flat).any(axis=1)]
            z = np.hstack([np.ones((len(flat), 1)), flat])
            g += z.T @ z
        return pd.DataFrame({"k": np.arange(d * d), "v": g.ravel()})

    g = panel.groupBy("site_name").applyInPandas(partial, "k long, v double").groupBy("k").agg(
        F.sum("v").alias("v")).toPandas()
    schema = "site_name string, step int, ts timestamp_ntz, column_name string, forecast double"
    if g.empty:
        return spark.createDataFrame([], schema)
    m = np.zeros(d * d)
    m[g["k"].to_numpy(dtype=int)] = g["v"].to_numpy(dtype=float)
    m = m.reshape(d, d)
    if m[0, 0] <= 0:
        # No site has a complete window of lags + block hours: nothing to train on.
        return spark.createDataFrame([], schema)
    coef = ridge_from_moments(m, n_in, penalty)
    if site is None:
        site = clean.groupBy("site_name").count().orderBy(F.col("count").desc(), "site_name").first()[0]
    w = Window.partitionBy("site_name").orderBy("ts")
    ok = F.lit(True)
    for c in VAR_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    one = panel.where(F.col("site_name") == site).withColumn("_ok", ok.cast("int"))
    runs = one.withColumn("_run", F.sum("_ok").over(w.rowsBetween(-(lags - 1), 0)))
    end = runs.where(F.col("_run") == lags).agg(F.max("ts")).first()[0]
    if end is None:
        return spark.createDataFrame([], schema)
    window = one.where(F.col("ts") > F.lit(end) - F.expr(f"INTERVAL {lags} HOURS")).where(
        F.col("ts") <= F.lit(end)).orderBy("ts").select(*VAR_COLUMNS).toPandas().to_numpy(dtype=float)
    hist = list(window)
    rows = []
    step = 0
    while step < horizon:
        x = np.concatenate([[1.0], np.array(hist[-lags:]).ravel()])
        y = (x @ coef).reshape(block, k)
        for r in y:
            step += 1
            if step > horizon:
                break
            rows += [(site, step, c, float(r[j])) for j, c in enumerate(VAR_COLUMNS)]
            hist.append(r)
    pdf = pd.DataFrame(rows, columns=["site_name", "step", "column_name", "forecast"])
    out = spark.createDataFrame(pdf, "site_name string, step int, column_name string, forecast double")
    return out.select("site_name", "step", (F.lit(end) + F.make_dt_interval(hours=F.col("step"))).alias("ts"),
                      "column_name", "forecast")
