"""Raw input tables, each read with a declared schema.

The production export, the weather files and the site register arrive as Parquet
tables (or, for weather, as the per-site CSV files they were cut from). Declaring the
schema up front keeps every run's types the same and lets the scan prune columns and
push filters into the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns of a weather file after its time parts, in file order.
WEATHER_FILE_COLUMNS = [
    "temperature", "alpha", "aerosol_optical_depth", "asymmetry", "clearsky_dhi",
    "clearsky_dni", "clearsky_ghi", "cloud_fill_flag", "cloud_type", "dew_point", "dhi",
    "dni", "fill_flag", "ghi", "ozone", "relative_humidity", "solar_zenith_angle", "ssa",
    "surface_albedo", "pressure", "precipitable_water", "wind_direction", "wind_speed",
    "uv_280_400", "uv_295_385",
]
WEATHER_CODES = ["cloud_fill_flag", "cloud_type", "fill_flag"]
WEATHER_MEASURES = [c for c in WEATHER_FILE_COLUMNS if c not in WEATHER_CODES]

READINGS_SCHEMA = StructType([
    StructField("site_name", StringType()),
    StructField("site_id", LongType()),
    StructField("reading_date", StringType()),
    StructField("kwh", StringType()),
    StructField("address", StringType()),
    StructField("public_url", StringType()),
    StructField("installation_date", StringType()),
    StructField("uid", StringType()),
    StructField("loaded_at", TimestampNTZType()),
])

_FILE_FIELDS = [StructField(c, IntegerType() if c in WEATHER_CODES else DoubleType())
                for c in WEATHER_FILE_COLUMNS]
WEATHER_SCHEMA = StructType(
    [StructField("source_path", StringType())]
    + [StructField(c, IntegerType())
       for c in ["obs_year", "obs_month", "obs_day", "obs_hour", "obs_minute"]]
    + _FILE_FIELDS
)

SITES_SCHEMA = StructType([
    StructField("site_name", StringType()),
    StructField("site_id", LongType()),
    StructField("address_orig", StringType()),
    StructField("address", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("location", StringType()),
    StructField("installation_date", StringType()),
    StructField("public_url", StringType()),
    StructField("manufacturer_name", StringType()),
    StructField("model_name", StringType()),
    StructField("maximum_power", DoubleType()),
])

CLOUD_CODES_SCHEMA = StructType([
    StructField("cloud_code", IntegerType()),
    StructField("description", StringType()),
])

SCHEMAS = {
    "pv_readings": READINGS_SCHEMA,
    "weather_obs": WEATHER_SCHEMA,
    "pv_sites": SITES_SCHEMA,
    "cloud_codes": CLOUD_CODES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV files with a header row as the table ``name``, with its declared types.

    Columns are found by header name, without surrounding white space, in any order; all
    files of ``path`` share one order. Empty cells and cells holding ``null`` are NULL, and so
    are cells that don't fit a declared type. Quotes inside a quoted cell are doubled.
    """
    cells = spark.read.options(header="true", escape='"', nullValue="null").csv(path)
    cells = cells.toDF(*[c.strip() for c in cells.columns])
    return cells.select(*[F.nullif(F.col(f.name), F.lit("")).try_cast(f.dataType).alias(f.name)
                          for f in SCHEMAS[name]])


_CSV_TIME_PARTS = ["Year", "Month", "Day", "Hour", "Minute"]


def _weather_csv_scan(spark: SparkSession, pattern: str) -> DataFrame:
    """Every line of the weather CSV files with ``source_path`` and ``_parsed`` (whether
    all five time parts are integers; preamble and header lines are not)."""
    csv_schema = StructType([StructField(p, IntegerType()) for p in _CSV_TIME_PARTS] + _FILE_FIELDS)
    raw = (
        spark.read.schema(csv_schema)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(pattern)
        .withColumn("_path", F.col("_metadata.file_path"))
    )
    parts = F.split(F.col("_path"), "/")
    n = F.size(parts)
    site = F.try_url_decode(F.replace(F.element_at(parts, n - 1), F.lit("+"), F.lit("%2B")))
    file_name = F.try_url_decode(F.replace(F.element_at(parts, n), F.lit("+"), F.lit("%2B")))
    parsed = F.lit(True)
    for p in _CSV_TIME_PARTS:
        parsed = parsed & F.col(p).isNotNull()
    return raw.withColumn("source_path", F.concat_ws("/", F.lit("weather"), site, file_name)
                          ).withColumn("_parsed", parsed)


def read_weather_csv(spark: SparkSession, pattern: str) -> DataFrame:
    """Read per-site weather CSV files (``<root>/<site>/<site>_<year>.csv``).

    Each file starts with two preamble lines before its header. One schema-first scan
    reads every file; preamble and header lines fail the typed time parts and are
    dropped. The file path becomes ``source_path`` relative to the folder above the
    site folders, so the site is the folder name, as in ``weather_obs``.
    """
    return _weather_csv_scan(spark, pattern).where(F.col("_parsed")).select(
        "source_path",
        F.col("Year").alias("obs_year"), F.col("Month").alias("obs_month"),
        F.col("Day").alias("obs_day"), F.col("Hour").alias("obs_hour"),
        F.col("Minute").alias("obs_minute"),
        *WEATHER_FILE_COLUMNS,
    )


# Lines of a delivered weather file that are not observations: two preamble lines and
# the header.
WEATHER_CSV_EXPECTED_REJECTS = 3


def weather_csv_file_report(spark: SparkSession, pattern: str) -> DataFrame:
    """Per weather CSV file: lines read, lines kept and lines rejected. A file rejecting
    more than its preamble and header has bad data lines (``bad_data``)."""
    per_file = _weather_csv_scan(spark, pattern).groupBy("source_path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_parsed")).alias("kept"))
    rejected = F.col("lines") - F.col("kept")
    return per_file.select(
        "source_path", F.element_at(F.split("source_path", "/"), 2).alias("site_name"),
        "lines", "kept", rejected.alias("rejected"),
        (rejected > WEATHER_CSV_EXPECTED_REJECTS).alias("bad_data"))
