"""A stored clean hourly table, kept up to date as deliveries of readings arrive.

The store is a folder of Parquet tables that only grow: ``hours`` (the clean rows of each site
that a delivery touched, as they are after it), ``sites`` (which sites those are), ``changes``
(the log) and ``deliveries`` (one row per applied delivery, written last). Work on a delivery
that stopped midway has no row in ``deliveries``, so readers skip it and the next run does it anew.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.functions.scalar import clean_key, folder_of_path
from heliocast.operators.cleaning import build_clean_table

KEYS = ["site_name", "ts"]
OUTPUT = ["kwh", "kwh_normalised"]


def applied_deliveries(spark: SparkSession, store: str) -> dict[int, str]:
    """Year of each applied delivery, with the name of the run that applied it."""
    try:
        rows = spark.read.schema("load_year int, run string").parquet(f"{store}/deliveries").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["load_year"]: r["run"] for r in rows}


def _stored(spark: SparkSession, store: str, table: str, done: dict[int, str]) -> DataFrame:
    paths = [f"{store}/{table}/load_year={year}/run={run}" for year, run in done.items()]
    return spark.read.option("basePath", f"{store}/{table}").parquet(*paths).drop("run")


def stored_hours(spark: SparkSession, store: str) -> DataFrame:
    """The clean hourly table after all applied deliveries, of which there must be one."""
    done = applied_deliveries(spark, store)
    latest = _stored(spark, store, "sites", done).groupBy("site_name").agg(F.max("load_year").alias("load_year"))
    return _stored(spark, store, "hours", done).join(latest, ["site_name", "load_year"]).drop("load_year")


def _one_per_hour(hours: DataFrame, name: str) -> DataFrame:
    """Output of each site and hour; of several clean rows, that with the least normalised output."""
    return hours.groupBy(*KEYS).agg(
        F.min(F.struct("kwh_normalised", "kwh")).alias(name))


def hour_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Site-hours that two clean tables don't share alike: ``added``, ``changed`` or ``removed``."""
    both = _one_per_hour(before, "old").join(_one_per_hour(after, "new"), KEYS, "full")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old") != F.col("new"), "changed"))
    return both.select(*KEYS, change.alias("change"), *[F.col(f"new.{c}").alias(c) for c in OUTPUT]).where(
        "change is not null")


def apply_deliveries(readings: DataFrame, weather: DataFrame, sites: DataFrame, store: str) -> DataFrame:
    """Bring the table in ``store`` up to date and return the log of all its deliveries.

    The readings loaded in one calendar year are one delivery. Those not applied yet are, in
    order, and only sites with new readings are built again. A year that was applied counts as
    complete: readings that are loaded later belong in a later year. Readings without a load
    time belong to no delivery.
    """
    spark = readings.sparkSession
    dated = readings.withColumn("_load_year", F.year("loaded_at"))
    years = sorted(r[0] for r in dated.select("_load_year").dropna().distinct().collect())
    for year in years:
        done = applied_deliveries(spark, store)
        if year in done:
            continue
        place = f"load_year={year}/run=r{uuid.uuid4().hex}"
        dated.where(F.col("_load_year") == year).select(clean_key("site_name").alias("site_name")).dropna(
        ).distinct().write.parquet(f"{store}/sites/{place}")
        touched = spark.read.parquet(f"{store}/sites/{place}").withColumnRenamed("site_name", "_touched")
        build_clean_table(
            dated.where(F.col("_load_year") <= year).drop("_load_year").join(
                touched, clean_key("site_name") == F.col("_touched"), "left_semi"),
            weather.join(touched, folder_of_path("source_path") == F.col("_touched"), "left_semi"),
            sites).write.parquet(f"{store}/hours/{place}")
        after = spark.read.parquet(f"{store}/hours/{place}")
        before = stored_hours(spark, store).join(
            touched, F.col("site_name") == F.col("_touched"), "left_semi") if done else after.limit(0)
        hour_changes(before, after).write.parquet(f"{store}/changes/{place}")
        spark.createDataFrame([(year, place.split("run=")[1])], "load_year int, run string").coalesce(
            1).write.mode("append").parquet(f"{store}/deliveries")
    done = applied_deliveries(spark, store)
    if not done:
        return hour_changes(*[spark.createDataFrame(
            [], "site_name string, ts timestamp_ntz, kwh double, kwh_normalised double")] * 2).select(
                F.lit(0).alias("load_year"), "*")
    return _stored(spark, store, "changes", done).select("load_year", *KEYS, "change", *OUTPUT)
