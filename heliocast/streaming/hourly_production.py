"""Hourly production totals per site, maintained from the export read as a stream.

The export arrives as files in load order. Each micro-batch parses its rows, drops
rows already seen (state keyed by site, hour and a 64-bit hash of the raw row, so a
repeated row counts once however late it comes), and updates per-(site, hour) totals
kept in the state store. Updated totals are appended to the output table under their
batch id; a replayed batch after a restart overwrites its own folder, so nothing is
counted twice. The current table is the latest total per (site, hour).

No watermark is set: a row may arrive any number of days late and still update its
hour. State therefore grows with the number of distinct rows and site-hours; use the
RocksDB state store provider on a cluster so it lives on local disk, not in memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.functions.scalar import clean_key, empty_to_null, parse_day_first
from heliocast.sources.tables import READINGS_SCHEMA

RAW_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]


def parse_for_totals(readings: DataFrame) -> DataFrame:
    """Rows with a parseable time and a numeric or empty value, keyed by site and hour,
    with a hash of the raw row for de-duplication."""
    kwh_text = empty_to_null(F.regexp_replace(F.col("kwh"), ",", ""))
    value = kwh_text.try_cast("double")
    ts = parse_day_first("reading_date")
    return readings.select(
        clean_key("site_name").alias("site_name"),
        F.date_trunc("hour", ts).cast("timestamp_ntz").alias("hour"),
        F.coalesce(value, F.lit(0.0)).alias("kwh"),
        "loaded_at",
        F.xxhash64(*[F.col(c) for c in RAW_COLUMNS]).alias("row_hash"),
        (kwh_text.isNotNull() & value.isNull()).alias("_bad"),
        ts.isNull().alias("_no_time"),
    ).where(~F.col("_bad") & ~F.col("_no_time")).drop("_bad", "_no_time")


def totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("site_name", "hour").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("kwh").alias("kwh_sum"),
        F.max("loaded_at").alias("last_loaded"),
    )


def hourly_production_batch(readings: DataFrame) -> DataFrame:
    """The same totals computed over the whole table at once."""
    rows = parse_for_totals(readings).dropDuplicates(["site_name", "hour", "row_hash"])
    return totals(rows)


def start_hourly_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                        table_dir: str, files_per_batch: int = 1, available_now: bool = True):
    """Start the streaming job over the Parquet files landing in ``source_dir``."""
    stream = (
        spark.readStream.schema(READINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    rows = parse_for_totals(stream).dropDuplicates(["site_name", "hour", "row_hash"])
    agg = totals(rows)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(os.path.join(table_dir, f"batch_id={batch_id}")))

    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_hourly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current totals: for each (site, hour) the row of its latest batch."""
    log = spark.read.parquet(table_dir)
    latest = log.groupBy("site_name", "hour").agg(
        F.max_by(F.struct("readings", "kwh_sum", "last_loaded"), "batch_id").alias("_t"))
    return latest.select("site_name", "hour", F.col("_t.readings").cast("bigint").alias("readings"),
                         F.col("_t.kwh_sum").alias("kwh_sum"), F.col("_t.last_loaded").alias("last_loaded"))


def run_hourly_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                      table_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process every file available now, wait for the stream to finish, and return the
    current table. Running it again with the same folders resumes from the checkpoint."""
    query = start_hourly_stream(spark, source_dir, checkpoint_dir, table_dir, files_per_batch)
    query.awaitTermination()
    return read_hourly_table(spark, table_dir)


HOURLY_PRODUCTION_STREAM_SQL = """
WITH p AS (
  SELECT trim(site_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS site_name,
         date_trunc('hour', try_strptime(reading_date, '%d/%m/%Y %H:%M')) AS hour,
         nullif(replace(kwh, ',', ''), '') AS kt, loaded_at,
         md5(concat_ws('|', coalesce(site_name, '<n>'), coalesce(site_id::VARCHAR, '<n>'),
             coalesce(reading_date, '<n>'), coalesce(kwh, '<n>'), coalesce(address, '<n>'),
             coalesce(public_url, '<n>'), coalesce(installation_date, '<n>'), coalesce(uid, '<n>'),
             coalesce(loaded_at::VARCHAR, '<n>'))) AS row_key
  FROM pv_readings
),
d AS (
  SELECT DISTINCT site_name, hour, coalesce(try_cast(kt AS DOUBLE), 0.0) AS kwh, loaded_at, row_key
  FROM p WHERE hour IS NOT NULL AND (kt IS NULL OR try_cast(kt AS DOUBLE) IS NOT NULL)
)
SELECT site_name, hour, count(*) AS readings, sum(kwh) AS kwh_sum, max(loaded_at) AS last_loaded
FROM d GROUP BY site_name, hour
"""
