"""From raw production readings and weather lines to one clean row per site and hour.

Plan shape (all sites at once):

* readings: parse, keep minute-0 rows, collapse each ``(site, ts)`` with a partial
  aggregate (repeats and corrections of a hot site are combined map-side before the
  shuffle); a site-hour whose rows disagree on the value is quarantined.
* weather: site from the folder name, time from its parts, NaN to NULL, distinct lines.
* the two are unioned and one window per site, ordered by time, carries the site
  attributes forward and places each weather hour inside or outside the site's span of
  readings. This is the dense hourly grid followed by the inner join, without ever
  building the grid: hours with no weather would be dropped by the join anyway.
* the register is joined for the panel rating (Spark broadcasts it when its measured
  size is under the broadcast threshold, and shuffles it otherwise).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliocast.functions.scalar import (
    clean_key,
    cyclic_features,
    empty_to_null,
    folder_of_path,
    hours_between,
    nan_to_null,
    parse_day_first,
    timestamp_from_parts,
)
from heliocast.operators.series import carry_forward, hourly_gaps, month_chunk
from heliocast.sources.tables import WEATHER_FILE_COLUMNS, WEATHER_MEASURES

# Site attributes repeated on each reading row, carried forward over gaps.
ATTRIBUTE_COLUMNS = ["site_id", "address", "public_url", "installation_date", "uid"]
WEATHER_FLAGS = ["cloud_fill_flag", "cloud_type", "fill_flag"]
# Readings after this time are in Wh, before it in kWh.
UNIT_CUTOFF = dt.datetime(2023, 10, 24, 0, 0)
UNIT_FACTOR = 0.001

CLEAN_COLUMNS = (
    ["site_name", "ts", "kwh", "kwh_normalised"]
    + WEATHER_MEASURES
    + ["cloud_type", "day_sine", "day_cosine", "year_sine", "year_cosine"]
)


def parse_readings(readings: DataFrame) -> DataFrame:
    """Add ``site``, ``ts``, ``kwh_text`` (commas removed, empty as NULL), ``kwh_value``
    and ``bad_value`` (text that is not a number) to the raw export."""
    kwh_text = empty_to_null(F.regexp_replace(F.col("kwh"), ",", ""))
    return (
        readings.withColumn("site", clean_key("site_name"))
        .withColumn("ts", parse_day_first("reading_date"))
        .withColumn("kwh_text", kwh_text)
        .withColumn("kwh_value", F.col("kwh_text").try_cast("double"))
        .withColumn("bad_value", F.col("kwh_text").isNotNull() & F.col("kwh_value").isNull())
    )


def _on_hour(df: DataFrame) -> DataFrame:
    return df.where(F.col("ts").isNotNull() & (F.minute("ts") == 0))


def _conflict(kmin, kmax, knn, n) -> F.Column:
    """Rows of one site-hour disagree: two different texts, or a value beside a NULL."""
    return F.coalesce(kmin != kmax, F.lit(False)) | ((knn > 0) & (knn < n))


def readings_quarantine(readings: DataFrame) -> DataFrame:
    """Raw production rows the clean build rejects, one row per rejected input row.

    Reasons, first match wins: ``bad_time`` (the date does not parse), ``bad_value``
    (the value is neither empty nor a number), ``conflict`` (an on-hour row whose
    site-hour holds another on-hour row with a different value text).
    """
    p = parse_readings(readings)
    # The per-hour figures come from a partial aggregate joined back, so the many rows
    # of a much-repeated site-hour never meet in one window task.
    per_hour = _on_hour(p).groupBy("site", "ts").agg(
        F.min("kwh_text").alias("_kmin"), F.max("kwh_text").alias("_kmax"),
        F.count("kwh_text").alias("_knn"), F.count(F.lit(1)).alias("_n"),
    ).select("site", "ts", _conflict(F.col("_kmin"), F.col("_kmax"), F.col("_knn"), F.col("_n"))
             .alias("conflict"))
    on_hour = _on_hour(p).join(per_hour, ["site", "ts"], "left")
    others = p.where(F.col("ts").isNull() | (F.minute("ts") != 0)).withColumn(
        "conflict", F.lit(False)
    )
    rows = on_hour.unionByName(others)
    reason = (
        F.when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(F.col("bad_value"), F.lit("bad_value"))
        .when(F.col("conflict"), F.lit("conflict"))
    )
    return (
        rows.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            F.col("site").alias("site_name"), "reading_date", "kwh", "loaded_at", "reason"
        )
    )


def kept_hours(readings: DataFrame) -> DataFrame:
    """One row per site and whole hour that the clean build reads.

    Identical repeats collapse; a site-hour whose rows disagree, or hold a value that
    is not a number, is left unread. A NULL value counts as 0. Attributes are the
    non-null value of the hour's rows (they repeat per site).
    """
    p = _on_hour(parse_readings(readings))
    for c in ATTRIBUTE_COLUMNS[1:]:
        p = p.withColumn(c, empty_to_null(F.col(c)))
    g = p.groupBy("site", "ts").agg(
        F.min("kwh_text").alias("_kmin"), F.max("kwh_text").alias("_kmax"),
        F.count("kwh_text").alias("_knn"), F.count(F.lit(1)).alias("_n"),
        F.max(F.col("bad_value").cast("int")).alias("_bad"),
        F.max("kwh_value").alias("_kwh"),
        *[F.max(c).alias(c) for c in ATTRIBUTE_COLUMNS],
    )
    keep = ~_conflict(F.col("_kmin"), F.col("_kmax"), F.col("_knn"), F.col("_n")) & (
        F.col("_bad") == 0
    )
    return g.where(keep).select(
        "site", "ts", F.coalesce(F.col("_kwh"), F.lit(0.0)).alias("kwh"), *ATTRIBUTE_COLUMNS
    )


def weather_lines(weather: DataFrame) -> DataFrame:
    """Weather lines with ``site_name`` and ``ts`` (NULL for an impossible date)."""
    return weather.select(
        folder_of_path("source_path").alias("site_name"),
        timestamp_from_parts("obs_year", "obs_month", "obs_day", "obs_hour", "obs_minute")
        .alias("ts"),
        *[nan_to_null(m).alias(m) for m in WEATHER_MEASURES],
        *WEATHER_FLAGS,
    )


INGEST_COLUMNS = ["site_name", "ts", *WEATHER_FILE_COLUMNS]


def ingest_weather(weather: DataFrame) -> DataFrame:
    """All weather lines as one typed table keyed by site and observation time.

    Impossible dates and lines without a site are left out; identical lines count once; every
    minute is kept.
    """
    lines = weather_lines(weather).dropna(subset=["site_name", "ts"])
    return lines.select(*INGEST_COLUMNS).distinct()


def impossible_dates(weather: DataFrame) -> DataFrame:
    """Per site, the number of weather lines whose time parts form no valid time.

    Lines whose path names no site are counted under NULL."""
    return (
        weather_lines(weather)
        .where(F.col("ts").isNull() | F.col("site_name").isNull())
        .groupBy("site_name")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def weather_hours(weather: DataFrame) -> DataFrame:
    """Distinct minute-0 weather lines."""
    return ingest_weather(weather).where(F.minute("ts") == 0)


def join_readings_weather(hours: DataFrame, wx: DataFrame) -> DataFrame:
    """Inner join of each weather hour with the site's dense, zero-filled readings grid.

    A weather hour inside a site's span of kept readings takes that hour's reading, or
    0 where the hour was missing; the attributes are the latest earlier non-null ones.
    Hours outside the span, and sites without readings, fall out.
    """
    measure_cols = WEATHER_MEASURES + WEATHER_FLAGS
    r = hours.select(
        F.col("site").alias("site_name"), "ts", F.lit(0).alias("_kind"), "kwh",
        *ATTRIBUTE_COLUMNS,
        *[F.lit(None).cast(wx.schema[c].dataType).alias(c) for c in measure_cols],
    )
    w = wx.select(
        "site_name", "ts", F.lit(1).alias("_kind"), F.lit(None).cast("double").alias("kwh"),
        *[F.lit(None).cast(hours.schema[c].dataType).alias(c) for c in ATTRIBUTE_COLUMNS],
        *measure_cols,
    )
    u = r.unionByName(w)
    # The span of kept readings per site, from the site-hours themselves (one small row
    # per site; the shuffle of the hourly aggregate is shared with the scan below).
    span = hours.groupBy(F.col("site").alias("site_name")).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    is_reading = F.col("_kind") == 0
    filled = carry_forward(
        u, "site_name", ["ts", "_kind"],
        {"_prev_ts": F.when(is_reading, F.col("ts")),
         "_prev_kwh": F.when(is_reading, F.col("kwh")),
         **{f"_a_{c}": F.col(c) for c in ATTRIBUTE_COLUMNS}},
        month_chunk("ts"),
    )
    inside = (F.col("_kind") == 1) & F.col("ts").between(F.col("_first"), F.col("_last"))
    kwh = F.when(F.col("_prev_ts") == F.col("ts"), F.col("_prev_kwh")).otherwise(F.lit(0.0))
    return filled.where(F.col("_kind") == 1).join(span, "site_name").where(inside).select(
        "site_name", "ts", kwh.alias("kwh"),
        *[F.col(f"_a_{c}").alias(c) for c in ATTRIBUTE_COLUMNS], *measure_cols
    )


def build_clean_table(readings: DataFrame, weather: DataFrame, sites: DataFrame,
                      cutoff: dt.datetime = UNIT_CUTOFF, factor: float = UNIT_FACTOR) -> DataFrame:
    """The clean hourly table: one row per site and hour with readings and weather.

    Rows with any NULL are dropped (attributes, measures, flags and the rating); kWh
    after ``cutoff`` is rescaled by ``factor``; ``kwh_normalised`` = kWh / rating, and a
    zero rating drops the row. Cyclic hour-of-day and day-of-year features are added.
    """
    joined = join_readings_weather(kept_hours(readings), weather_hours(weather))
    rating = sites.select("site_id", "maximum_power").where(F.col("site_id").isNotNull())
    rated = joined.join(rating, "site_id", "left")
    complete = rated.dropna()
    corrected = complete.withColumn(
        "kwh",
        F.when(F.col("ts") > F.lit(cutoff).cast("timestamp_ntz"), F.col("kwh") * F.lit(factor))
        .otherwise(F.col("kwh")),
    )
    normalised = corrected.withColumn(
        "kwh_normalised", F.try_divide(F.col("kwh"), F.col("maximum_power"))
    ).where(F.col("kwh_normalised").isNotNull() & (F.col("maximum_power") != 0))
    cyc = cyclic_features("ts")
    return normalised.select(
        "site_name", "ts", "kwh", "kwh_normalised", *WEATHER_MEASURES, "cloud_type",
        *[cyc[k].alias(k) for k in ["day_sine", "day_cosine", "year_sine", "year_cosine"]],
    )


def site_gap_summary(readings: DataFrame) -> DataFrame:
    """Per site: span of kept on-hour readings, expected, present and filled hours and
    the longest run of missing hours inside the span."""
    h = kept_hours(readings).select(F.col("site").alias("site_name"), "ts")
    return (
        hourly_gaps(h, "site_name", "ts", month_chunk("ts"))
        .withColumn("expected_hours", (hours_between("first_hour", "last_hour") + 1).cast("bigint"))
        .select(
            "site_name", "first_hour", "last_hour", "expected_hours",
            F.col("present_hours").cast("bigint").alias("present_hours"),
            (F.col("expected_hours") - F.col("present_hours")).cast("bigint").alias("filled_hours"),
            "longest_gap",
        )
    )
