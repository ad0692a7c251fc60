"""Jobs that judge sites by their production under the sunlight they had."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.functions.scalar import cyclic_features
from heliocast.operators import site_checks
from heliocast.operators.evaluation import metric_columns
from heliocast.operators.ranking import running_total
from heliocast.operators.regression import grouped_ridge
from heliocast.plans.alignment import (
    COVARIATES,
    HOURLY_SERIES_SQL,
    align_series_spans,
    hourly_output,
    hourly_weather,
)
from heliocast.plans.inputs import raw
from heliocast.session import materialize

FOLDS = 5  # groups of sites that are scored by one model


def _sunlit_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_output(spark, data_dir).join(hourly_weather(spark, data_dir, ["ghi"]), ["site_name", "ts"])


def clock_shift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, month and shift of the clock, how often production and sunlight disagree.

    A best shift other than 0 tells of daylight saving or UTC times in one of the two."""
    return site_checks.clock_shifts(hourly_output(spark, data_dir), hourly_weather(spark, data_dir, ["ghi"]))


def site_capacity_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's capacity in kW, from its output under known sunlight, and its number of panels.

    ``panels`` is NULL where the register has no usable panel rating for the site."""
    rating = F.col("maximum_power").cast("double")
    panel = raw(spark, data_dir, "pv_sites").where((rating > 0) & ~F.isnan(rating)).groupBy("site_name").agg(
        F.max(rating).alias("watts"))
    return site_checks.capacity_estimates(_sunlit_output(spark, data_dir)).join(panel, "site_name", "left").select(
        "site_name", "hours", "capacity_kw", (F.col("capacity_kw") * 1000 / F.col("watts")).alias("panels"))


def yearly_output_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each site loses output: months against the same months a year earlier, per sunlight."""
    return site_checks.yearly_changes(_sunlit_output(spark, data_dir))


def unseen_site_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of each site's output as predicted by a model that saw only other sites.

    Sites are dealt into ``FOLDS`` groups. A ridge model of output per capacity on weather, hour
    and season is fitted for each group on all the others, from one pass over the rows."""
    capacity = site_checks.capacity_estimates(_sunlit_output(spark, data_dir)).where("capacity_kw > 0")
    sites = running_total(capacity.select("site_name", "capacity_kw"), ["site_name"], F.lit(1), name="place")
    time = cyclic_features("ts")
    bent = {
        "ghi_squared": F.col("ghi") ** 2 / 1000,
        "ghi_heat": F.col("ghi") * F.col("temperature") / 100,
        "ghi_height": F.col("ghi") * F.cos(F.radians("solar_zenith_angle")),
        "ghi_morning": F.col("ghi") * time["day_sine"],
        "ghi_noon": F.col("ghi") * time["day_cosine"],
        "ghi_season": F.col("ghi") * time["year_cosine"],
        "clear": F.coalesce(F.try_divide("ghi", "clearsky_ghi"), F.lit(0.0)),
    }
    rows = align_series_spans(spark, data_dir).dropna().join(sites, "site_name").select(
        "site_name", "kwh", "capacity_kw", (F.col("place") % FOLDS).cast("int").alias("fold"),
        (F.col("kwh") / F.col("capacity_kw")).alias("share"), *COVARIATES,
        *[e.alias(name) for name, e in (time | bent).items()])
    rows = materialize(rows, "site_rows")
    fits = grouped_ridge(rows, "fold", "share", [*COVARIATES, *time, *bent])
    share = reduce(lambda rest, fit: F.when(F.col("fold") == fit[0], fit[1].prediction()).otherwise(rest),
                   fits.items(), F.lit(None).cast("double"))
    scored = rows.select("site_name", F.col("kwh").alias("actual"),
                         (F.greatest(share, F.when(share.isNotNull(), 0.0)) * F.col("capacity_kw")).alias("prediction"))
    return scored.where("prediction is not null").groupBy("site_name").agg(*metric_columns()).select(
        "site_name", F.col("n").alias("hours"), F.col("MAE").alias("mae"), F.col("RMSE").alias("rmse"),
        F.col("R2").alias("r2"))


# The same results stated as SQL (DuckDB dialect) over the raw tables as views.

CLOCK_SHIFT_CHECK_SQL = f"""
WITH {HOURLY_SERIES_SQL},
p AS (SELECT k.site_name, k.ts, k.kwh > 0 AS makes, g.ghi > 0 AS shines, date_diff('hour', k.ts, g.ts) AS shift
      FROM h k JOIN h g ON g.site_name = k.site_name AND k.kwh IS NOT NULL AND g.ghi IS NOT NULL
                       AND g.ts BETWEEN k.ts - INTERVAL 12 HOUR AND k.ts + INTERVAL 11 HOUR
      QUALIFY count(*) OVER (PARTITION BY k.site_name, k.ts) = 24),
m AS (SELECT site_name, date_trunc('month', ts)::DATE AS month, shift::INT AS shift, count(*) AS hours,
             count(*) FILTER (makes <> shines) AS mismatches FROM p GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY site_name, month ORDER BY mismatches, abs(shift), shift) = 1 AS best FROM m
"""

SITE_CAPACITY_ESTIMATES_SQL = f"""
WITH {HOURLY_SERIES_SQL},
c AS (SELECT site_name, count(*) AS hours, median(kwh * 1000 / ghi) AS capacity_kw
      FROM h WHERE kwh IS NOT NULL AND ghi > 0 GROUP BY site_name)
SELECT c.*, capacity_kw * 1000 / maximum_power AS panels
FROM c LEFT JOIN (SELECT site_name, maximum_power FROM pv_sites
                  WHERE maximum_power > 0 AND NOT isnan(maximum_power)) s USING (site_name)
"""

YEARLY_OUTPUT_CHANGE_SQL = f"""
WITH {HOURLY_SERIES_SQL},
m AS (SELECT site_name, date_trunc('month', ts) AS month, sum(kwh) / sum(ghi) AS yield
      FROM h WHERE kwh IS NOT NULL AND ghi > 0 GROUP BY ALL HAVING yield > 0),
p AS (SELECT site_name, m.yield / b.yield - 1 AS change
      FROM m JOIN m b USING (site_name) WHERE b.month = m.month - INTERVAL 1 YEAR)
SELECT site_name, count(*) AS pairs, median(change) AS yearly_change, quantile_cont(change, 0.25) AS lower,
       quantile_cont(change, 0.75) AS upper
FROM p GROUP BY site_name
"""
