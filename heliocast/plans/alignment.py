"""Jobs that line up the readings and the weather of each site, and find outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.operators import alignment, cleaning, nearest
from heliocast.plans.etl import CLEAN_HOURLY_TABLE_SQL, KEPT_HOURS_SQL, PARSED_READINGS_SQL, WEATHER_INGEST_SQL
from heliocast.plans.inputs import clean_table, raw
from heliocast.session import materialize
from heliocast.sources.tables import WEATHER_MEASURES

# Weather columns that forecasters of output read.
COVARIATES = [
    "uv_280_400", "uv_295_385", "ghi", "relative_humidity", "temperature", "pressure",
    "clearsky_ghi", "precipitable_water", "clearsky_dhi", "solar_zenith_angle",
]
OBSERVED = [*WEATHER_MEASURES, "cloud_type", "cloud_fill_flag", "fill_flag"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a valid time, in kWh; a missing or unreadable value is NULL."""
    value = F.col("kwh_value")
    value = F.when(F.abs(value) < float("inf"), value)  # not for NaN, which sorts above infinity
    late = F.col("ts") > F.lit(cleaning.UNIT_CUTOFF).cast("timestamp_ntz")
    return cleaning.parse_readings(raw(spark, data_dir, "pv_readings")).where("ts is not null").select(
        F.col("site").alias("site_name"), "ts",
        F.when(late, value * cleaning.UNIT_FACTOR).otherwise(value).alias("kwh"), "loaded_at")


def _agreed(column: str) -> Column:
    """The value that all non-null rows of a group share, else NULL."""
    return F.when(F.min(column) == F.max(column), F.min(column)).alias(column)


def hourly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh per site and whole hour, NULL where it is missing or the hour's rows disagree."""
    return _readings(spark, data_dir).where(F.minute("ts") == 0).groupBy("site_name", "ts").agg(_agreed("kwh"))


def hourly_weather(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Weather per site and whole hour, NULL where it is missing or the hour's lines disagree."""
    return cleaning.weather_hours(raw(spark, data_dir, "weather_obs")).groupBy("site_name", "ts").agg(
        *[_agreed(c) for c in columns])


def align_series_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly output and weather per site, cut to the span that all of them cover.

    Gaps inside the span stay open as NULLs, and so does an hour whose rows disagree."""
    output = hourly_output(spark, data_dir)
    weather = hourly_weather(spark, data_dir, COVARIATES)
    return alignment.align_spans(output.join(weather, ["site_name", "ts"], "full"), "site_name", "ts",
                                 ["kwh", *COVARIATES])


def readings_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading, at whatever minute, with the next weather observation of its site."""
    found = alignment.next_observation(
        _readings(spark, data_dir), cleaning.ingest_weather(raw(spark, data_dir, "weather_obs")),
        "site_name", "ts", OBSERVED)
    return found.select(
        "site_name", "ts", "kwh", "loaded_at", F.col("seen_at").alias("weather_ts"),
        F.timestamp_diff("MINUTE", F.col("ts"), F.col("seen_at")).alias("wait_minutes"), *OBSERVED)


def production_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of sunlit days on which a site produced nothing, with the sunlight it missed.

    ``unread_hours`` counts the sunlit hours that have no reading at all: they tell a lost
    connection from a broken inverter."""
    read = cleaning.kept_hours(raw(spark, data_dir, "pv_readings")).select(
        F.col("site").alias("site_name"), "ts", F.lit(True).alias("is_read"))
    sunlit = F.col("ghi") > 0
    days = (
        clean_table(spark, data_dir).select("site_name", "ts", "kwh", "ghi")
        .join(read, ["site_name", "ts"], "left")
        .groupBy("site_name", F.to_date("ts").alias("day")).agg(
            F.count_if(sunlit).alias("sunlit_hours"),
            F.count_if(sunlit & F.col("is_read").isNull()).alias("unread_hours"),
            F.sum(F.when(sunlit, F.col("ghi"))).alias("missed_ghi"),
            (F.count_if(F.col("kwh") > 0) == 0).alias("idle"))
        .where("sunlit_hours > 0"))
    return alignment.idle_runs(days, "site_name", "day", "idle",
                               ["sunlit_hours", "unread_hours", "missed_ghi"])


def nearest_site_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production hours without complete weather of their own, with that of the nearest site.

    An hour for which no other site has complete weather stays, with NULLs. A site that the
    register doesn't place neither lends nor borrows."""
    values = [*WEATHER_MEASURES, "cloud_type"]
    complete = cleaning.weather_hours(raw(spark, data_dir, "weather_obs")).dropna(subset=WEATHER_MEASURES)
    order = F.struct(*WEATHER_MEASURES, F.col("cloud_type").isNull(), "cloud_type")
    weather = materialize(complete.groupBy("site_name", "ts").agg(
        F.min_by(F.struct(*values), order).alias("weather")), "complete_weather")
    hours = cleaning.parse_readings(raw(spark, data_dir, "pv_readings")).where(F.minute("ts") == 0).select(
        F.col("site").alias("site_name"), "ts").distinct()
    lacking = materialize(hours.join(weather, ["site_name", "ts"], "left_anti"), "hours_without_weather")
    places = raw(spark, data_dir, "pv_sites").dropna(subset=["latitude", "longitude"]).groupBy(
        F.col("site_name").alias("place")).agg(F.min(F.struct("latitude", "longitude")).alias("at")).select(
        "place", F.col("at.latitude").alias("lat"), F.col("at.longitude").alias("lon"))
    donors = nearest.nearest_donors(
        lacking.withColumnRenamed("site_name", "place"),
        weather.select(F.col("site_name").alias("place"), "ts"), places)
    lent = donors.join(weather.withColumnRenamed("site_name", "donor"), ["donor", "ts"]).select(
        F.col("place").alias("site_name"), "ts", F.col("donor").alias("donor_site"), "distance_km", "weather.*")
    alone = lacking.where("site_name is null")  # a join would not find them
    return lacking.where("site_name is not null").join(lent, ["site_name", "ts"], "left").unionByName(
        alone, allowMissingColumns=True)


# The same results stated as SQL (DuckDB dialect) over the raw tables as views.

_READINGS_SQL = f"""
SELECT site AS site_name, ts, loaded_at,
       CASE WHEN isfinite(v) THEN CASE WHEN ts > TIMESTAMP '2023-10-24 00:00:00'
                                       THEN v * 0.001 ELSE v END END AS kwh
FROM (SELECT *, try_cast(kt AS DOUBLE) AS v FROM ({PARSED_READINGS_SQL}) p WHERE ts IS NOT NULL) q
"""
_ALIGNED = ["kwh", *COVARIATES]

HOURLY_SERIES_SQL = f"""
r AS (SELECT site_name, ts, CASE WHEN min(kwh) = max(kwh) THEN min(kwh) END AS kwh
      FROM ({_READINGS_SQL}) x WHERE minute(ts) = 0 GROUP BY ALL),
w AS (SELECT site_name, ts, {", ".join(f"CASE WHEN min({c}) = max({c}) THEN min({c}) END AS {c}" for c in COVARIATES)}
      FROM ({WEATHER_INGEST_SQL}) x WHERE minute(ts) = 0 GROUP BY ALL),
h AS (SELECT * FROM r FULL JOIN w USING (site_name, ts))
"""

ALIGN_SERIES_SPANS_SQL = f"""
WITH {HOURLY_SERIES_SQL},
s AS (SELECT site_name, greatest({", ".join(f"min(ts) FILTER ({c} IS NOT NULL)" for c in _ALIGNED)}) AS lo,
             least({", ".join(f"max(ts) FILTER ({c} IS NOT NULL)" for c in _ALIGNED)}) AS hi
      FROM h GROUP BY site_name HAVING {" AND ".join(f"count({c}) > 0" for c in _ALIGNED)}),
g AS (SELECT site_name, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM s WHERE lo <= hi)
SELECT site_name, ts, {", ".join(_ALIGNED)} FROM g LEFT JOIN h USING (site_name, ts)
"""

READINGS_WEATHER_ASOF_SQL = f"""
WITH w AS (
  SELECT * FROM ({WEATHER_INGEST_SQL}) x
  QUALIFY row_number() OVER (PARTITION BY site_name, ts
                             ORDER BY {", ".join(f"{c} NULLS LAST" for c in OBSERVED)}) = 1
)
SELECT r.site_name, r.ts, r.kwh, r.loaded_at, w.ts AS weather_ts,
       date_diff('minute', r.ts, w.ts) AS wait_minutes, {", ".join(f"w.{c}" for c in OBSERVED)}
FROM ({_READINGS_SQL}) r ASOF LEFT JOIN w ON r.site_name = w.site_name AND r.ts <= w.ts
"""

PRODUCTION_OUTAGES_SQL = f"""
WITH d AS (
  SELECT c.site_name, c.ts::DATE AS day, count(*) FILTER (ghi > 0) AS sunlit,
         count(*) FILTER (ghi > 0 AND k.ts IS NULL) AS unread, sum(ghi) FILTER (ghi > 0) AS missed,
         max(c.kwh) <= 0 AS idle
  FROM ({CLEAN_HOURLY_TABLE_SQL}) c LEFT JOIN ({KEPT_HOURS_SQL}) k ON k.site = c.site_name AND k.ts = c.ts
  GROUP BY ALL HAVING sunlit > 0
),
n AS (SELECT *, row_number() OVER (PARTITION BY site_name ORDER BY day)
                - row_number() OVER (PARTITION BY site_name, idle ORDER BY day) AS run,
             max(day) OVER (PARTITION BY site_name) AS last_day FROM d)
SELECT site_name, min(day) AS start_day, max(day) AS end_day, count(*) AS idle_days,
       sum(sunlit)::BIGINT AS sunlit_hours, sum(unread)::BIGINT AS unread_hours,
       sum(missed) AS missed_ghi, max(day) = max(last_day) AS ongoing
FROM n WHERE idle GROUP BY site_name, run
"""

_VALUES = [*WEATHER_MEASURES, "cloud_type"]

NEAREST_SITE_WEATHER_SQL = f"""
WITH w AS (
  SELECT site_name, ts, {", ".join(_VALUES)} FROM ({WEATHER_INGEST_SQL}) x
  WHERE minute(ts) = 0 AND {" AND ".join(f"{c} IS NOT NULL" for c in WEATHER_MEASURES)}
  QUALIFY row_number() OVER (PARTITION BY site_name, ts
                             ORDER BY {", ".join(f"{c} NULLS LAST" for c in _VALUES)}) = 1
),
h AS (SELECT DISTINCT site AS site_name, ts FROM ({PARSED_READINGS_SQL}) p WHERE minute(ts) = 0),
lacking AS (SELECT * FROM h WHERE NOT EXISTS (FROM w WHERE w.site_name = h.site_name AND w.ts = h.ts)),
place AS (SELECT site_name, latitude AS lat, longitude AS lon FROM pv_sites
          WHERE latitude IS NOT NULL AND longitude IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY site_name ORDER BY latitude, longitude) = 1),
pair AS (SELECT a.site_name, b.site_name AS donor_site,
                2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
                  + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_km
         FROM place a JOIN place b ON a.site_name <> b.site_name),
lent AS (SELECT l.site_name, l.ts, p.donor_site, p.distance_km, {", ".join(f"w.{c}" for c in _VALUES)}
         FROM lacking l JOIN pair p USING (site_name) JOIN w ON w.site_name = p.donor_site AND w.ts = l.ts
         QUALIFY row_number() OVER (PARTITION BY l.site_name, l.ts ORDER BY p.distance_km, p.donor_site) = 1)
SELECT l.site_name, l.ts, donor_site, distance_km, {", ".join(_VALUES)}
FROM lacking l LEFT JOIN lent ON lent.site_name = l.site_name AND lent.ts = l.ts
"""
