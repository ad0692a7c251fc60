"""Forecasts of normalised output as energy, through each site's panel rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliocast.operators.cleaning import kept_hours
from heliocast.plans.hourly import global_quantile_forecast
from heliocast.plans.inputs import clean_table, raw


def rating_periods(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site, the panel rating from ``since`` until just before ``until`` (NULL: open).

    A site's register id is that of its latest reading with one, so a period begins where the
    id changes. The greatest rating of an id counts; a rating of 0, like a missing one, is NULL.
    """
    order = Window.partitionBy("site_name").orderBy("ts")
    ids = kept_hours(readings).where("site_id IS NOT NULL").select(
        F.col("site").alias("site_name"), "ts", "site_id")
    changes = ids.withColumn("before", F.lag("site_id").over(order)).where(
        "before IS NULL OR before <> site_id")
    ratings = sites.groupBy("site_id").agg(F.nullif(F.max("maximum_power"), F.lit(0.0)).alias("rating"))
    return changes.withColumn("until", F.lead("ts").over(order)).join(ratings, "site_id", "left").select(
        "site_name", F.col("ts").alias("since"), "until", "rating")


def in_energy(forecasts: DataFrame, periods: DataFrame, quantiles: list[str]) -> DataFrame:
    """``forecasts`` with the ``rating`` in effect at ``ts`` and each quantile in kWh."""
    in_effect = (F.col("ts") >= F.col("since")) & (F.col("until").isNull() | (F.col("ts") < F.col("until")))
    periods = periods.withColumnRenamed("site_name", "rated_site")
    rated = forecasts.join(periods, (F.col("site_name") == F.col("rated_site")) & in_effect, "left")
    return rated.select(*forecasts.columns, "rating",
                        *[(F.col(q) * F.col("rating")).alias(f"kwh_{q}") for q in quantiles])


def forecast_inverse_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled quantile forecasts in kWh, beside the clean table's output for the hour."""
    periods = rating_periods(raw(spark, data_dir, "pv_readings"), raw(spark, data_dir, "pv_sites"))
    energy = in_energy(global_quantile_forecast(spark, data_dir), periods, ["q10", "q50", "q90"])
    actual = clean_table(spark, data_dir).select("site_name", "ts", F.col("kwh").alias("actual_kwh"))
    return energy.join(actual, ["site_name", "ts"], "left").select(*energy.columns, "actual_kwh")
