"""Production in the hours after each site's last reading, from weather already delivered."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliocast.functions.scalar import cyclic_features, hours_between
from heliocast.operators import hourly
from heliocast.operators.cleaning import UNIT_CUTOFF, UNIT_FACTOR, kept_hours, weather_hours
from heliocast.plans.inputs import clean_table, raw
from heliocast.roles import FUTURE_COVARIATES
from heliocast.session import materialize, scratch_path
from heliocast.sources.sinks import write_table
from heliocast.sources.tables import WEATHER_MEASURES

WEATHER = [c for c in FUTURE_COVARIATES if c in WEATHER_MEASURES]
CALENDAR = [c for c in FUTURE_COVARIATES if c not in WEATHER]
QUANTILES = [0.1, 0.5, 0.9]
HORIZON = 12


def production_hours(readings: DataFrame) -> DataFrame:
    """Every site's kept readings of whole hours, in kWh throughout."""
    late = F.col("ts") > F.lit(UNIT_CUTOFF).cast("timestamp_ntz")
    return kept_hours(readings).select(
        F.col("site").alias("site_name"), "ts",
        F.when(late, F.col("kwh") * UNIT_FACTOR).otherwise(F.col("kwh")).alias("kwh"))


def site_profiles(clean: DataFrame) -> DataFrame:
    """Per site: ``scale``, a high output that spikes don't shift, and its mean share by clock hour."""
    by_hour = clean.groupBy("site_name", F.hour("ts").alias("hour")).agg(F.avg("kwh").alias("mean"))
    clock = by_hour.groupBy("site_name").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "mean"))).alias("clock"))
    high = F.percentile_approx("kwh", 0.9, 10_000)
    scale = F.when(high > 0, high).when(F.avg("kwh") > 0, F.avg("kwh")).otherwise(1.0)
    return clean.groupBy("site_name").agg(scale.alias("scale")).join(clock, "site_name")


def _with_inputs(hours: DataFrame, profiles: DataFrame, weather: dict[str, tuple[float, float]],
                 production: DataFrame) -> DataFrame:
    """``hours`` with ``scale`` and ``cov``: weather, calendar, the day before and the clock hour.

    An hour without a reading the day before takes the site's mean for the clock hour.
    """
    before = production.select(
        "site_name", (F.col("ts") + F.make_dt_interval(days=F.lit(1))).alias("ts"), F.col("kwh").alias("before"))
    usual = F.coalesce(F.get(F.map_values(F.map_filter("clock", lambda h, _: h == F.hour("ts"))), F.lit(0)), F.lit(0.0))
    cyclic = cyclic_features("ts")
    inputs = [(F.col(c) - mean) / (sd or 1.0) for c, (mean, sd) in weather.items()]
    inputs += [cyclic[c] for c in CALENDAR]
    inputs += [F.coalesce("before", usual) / F.col("scale"), usual / F.col("scale")]
    return hours.join(profiles, "site_name").join(before, ["site_name", "ts"], "left").select(
        *hours.columns, "scale", F.array(*inputs).alias("cov"))


def save_next_hours_model(spark: SparkSession, clean: DataFrame, production: DataFrame, path: str) -> None:
    """Fit one quantile model on all clean rows and write it with all it needs to forecast.

    Outputs are shares of each site's scale. A first fit leaves out the last fifth of each site's
    hours; how far actual readings lie outside its bands there sets each site's margins.
    """
    profiles = materialize(site_profiles(clean), "site_profiles")
    figures = clean.agg(*[f(c).alias(f"{c}_{f.__name__}") for c in WEATHER for f in (F.avg, F.stddev_pop)]).first()
    weather = {c: (figures[f"{c}_avg"] or 0.0, figures[f"{c}_stddev_pop"] or 0.0) for c in WEATHER}
    order = Window.partitionBy("site_name").orderBy("ts")
    hours = clean.select("site_name", "ts", "kwh", *WEATHER, F.when(
        F.percent_rank().over(order) <= 0.8, "train").otherwise("val").alias("role"))
    rows = materialize(_with_inputs(hours, profiles, weather, production).withColumn(
        "y", F.col("kwh") / F.col("scale")).withColumn("past", F.array().cast("array<double>")), "next_hours_rows")

    n_cov, capacity = len(WEATHER) + len(CALENDAR) + 2, 40
    first, _ = hourly.fit_quantile_model(rows, 0, n_cov, QUANTILES, capacity=capacity)
    held_out = rows.where("role = 'val'").join(production.select("site_name", "ts"), ["site_name", "ts"])
    tried = hourly.quantiles_of_rows(held_out.select(
        "site_name", F.lit(1).alias("step"), F.col("y").alias("actual"), "cov"), first)
    model, _ = hourly.fit_quantile_model(
        rows.withColumn("role", F.lit("train")), 0, n_cov, QUANTILES, passes=5, capacity=capacity, start=first)

    hourly.save_quantile_model(spark, model, os.path.join(path, "model"))
    write_table(profiles, os.path.join(path, "sites"))
    write_table(hourly.band_margins(tried), os.path.join(path, "margins"))
    write_table(spark.createDataFrame([(c, *weather[c]) for c in WEATHER], "name string, mean double, sd double"),
                os.path.join(path, "weather"))


def forecast_next_hours(spark: SparkSession, path: str, production: DataFrame, weather: DataFrame,
                        horizon: int = HORIZON) -> DataFrame:
    """Quantiles in kWh for the hours after each site's last reading, by the model saved at ``path``.

    Only hours with a whole-hour weather line that holds all measures the model reads are
    forecast; of several lines the one with the smallest values counts. Sites that the model was
    not fitted with are left out.
    """
    profiles, margins = (spark.read.parquet(os.path.join(path, name)) for name in ("sites", "margins"))
    figures = {r["name"]: (r["mean"], r["sd"]) for r in spark.read.parquet(os.path.join(path, "weather")).collect()}
    known = {c: figures[c] for c in WEATHER}  # in the order of the model's inputs
    model = hourly.load_quantile_model(spark, os.path.join(path, "model"))
    last = production.groupBy("site_name").agg(F.max("ts").alias("last"))
    ahead = (
        weather_hours(weather).dropna(subset=list(known)).join(last, "site_name")
        .withColumn("step", hours_between("last", "ts").cast("int"))
        .where(F.col("step").between(1, horizon))
        .groupBy("site_name", "ts", "step").agg(F.min(F.struct(*known)).alias("line"))
        .select("site_name", "ts", "step", "line.*"))
    rows = _with_inputs(ahead, profiles, known, production).select("site_name", "ts", "step", "scale", "cov")
    bands = hourly.quantiles_of_rows(rows, model).withColumnRenamed("step", "ahead").withColumn("step", F.lit(1))
    return hourly.widen_bands(bands, margins).select(
        "site_name", F.col("ahead").alias("step"), "ts",
        *[(F.col(q) * F.col("scale")).alias(f"kwh_{name}")
          for q, name in (("q_lo", "q10"), ("q_mid", "q50"), ("q_hi", "q90"))])


def next_hours_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site's production for the 12 hours after its last reading.

    One model for all sites is fitted on the clean table and saved, then read back to forecast.
    """
    clean = clean_table(spark, data_dir)
    production = materialize(production_hours(raw(spark, data_dir, "pv_readings")), "production_hours")
    path = scratch_path(spark, "next_hours_model")
    save_next_hours_model(spark, clean, production, path)
    return forecast_next_hours(spark, path, production, raw(spark, data_dir, "weather_obs"))
