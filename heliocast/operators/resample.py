"""Calendar resampling per series: sums over days, Sunday-labelled weeks and months,
with every bucket inside a series' span present (empty buckets are 0), and pooled
means over all series.

Sums are pre-aggregated per (series, bucket) before any shuffle; the dense bucket
grid is generated per series from its bounds, so its size is the number of buckets
in the span, independent of the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def week_ending_sunday(day) -> Column:
    """The Sunday that ends the Monday-to-Sunday week holding ``day``."""
    d = F.col(day) if isinstance(day, str) else day
    return F.next_day(F.date_sub(d, 1), "SUN")


def _dense(sums: DataFrame, key: str, bucket: str, value: str, spine: Column) -> DataFrame:
    """Left join per-bucket sums onto a per-series grid given by ``spine``."""
    bounds = sums.groupBy(key).agg(F.min(bucket).alias("_lo"), F.max(bucket).alias("_hi"))
    grid = bounds.select(key, F.explode(spine).alias(bucket))
    return grid.join(sums, [key, bucket], "left").select(
        key, bucket, F.coalesce(F.col(value), F.lit(0.0)).alias(value)
    )


def daily_sum(df: DataFrame, key: str = "site_name", ts: str = "ts",
              value: str = "kwh") -> DataFrame:
    """Per series, one row per calendar day of its span; empty days are 0."""
    sums = df.groupBy(key, F.to_date(ts).alias("day")).agg(F.sum(value).alias(value))
    spine = F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 DAY"))
    return _dense(sums, key, "day", value, spine)


def weekly_sum(df: DataFrame, key: str = "site_name", ts: str = "ts", value: str = "kwh",
               since_year: int | None = 2017) -> DataFrame:
    """Per series, one row per Monday-to-Sunday week labelled by its Sunday; empty weeks
    are 0. Weeks whose label year is before ``since_year`` are dropped afterwards, so the
    first kept week may hold days of the year before."""
    sums = df.groupBy(key, week_ending_sunday(F.to_date(ts)).alias("week_end")).agg(
        F.sum(value).alias(value)
    )
    spine = F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 7 DAY"))
    out = _dense(sums, key, "week_end", value, spine)
    if since_year is not None:
        out = out.where(F.year("week_end") >= since_year)
    return out


def _monthly_dense(sums: DataFrame, key: str, value: str) -> DataFrame:
    bounds = sums.groupBy(key).agg(
        F.trunc(F.min("month_end"), "month").alias("_lo"),
        F.trunc(F.max("month_end"), "month").alias("_hi"),
    )
    grid = bounds.select(
        key, F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 MONTH")))
        .alias("_start"),
    ).select(key, F.last_day("_start").alias("month_end"))
    return grid.join(sums, [key, "month_end"], "left").select(
        key, "month_end", F.coalesce(F.col(value), F.lit(0.0)).alias(value)
    )


def monthly_sum(df: DataFrame, key: str = "site_name", ts: str = "ts",
                value: str = "kwh") -> DataFrame:
    """Per series, one row per calendar month of its span, labelled by its last day."""
    sums = df.groupBy(key, F.last_day(F.to_date(ts)).alias("month_end")).agg(
        F.sum(value).alias(value)
    )
    return _monthly_dense(sums, key, value)


def rebucket_weeks_to_months(weekly: DataFrame, key: str = "site_name",
                             value: str = "kwh") -> DataFrame:
    """Monthly sums of weekly sums: each week counts wholly in its Sunday's month."""
    sums = weekly.groupBy(key, F.last_day("week_end").alias("month_end")).agg(
        F.sum(value).alias(value)
    )
    return _monthly_dense(sums, key, value)


def pooled_mean(df: DataFrame, bucket: Column, bucket_name: str, cols: list[str],
                count_name: str = "rows") -> DataFrame:
    """Mean of ``cols`` per bucket over all series together; empty buckets are absent."""
    return df.groupBy(bucket.alias(bucket_name)).agg(
        F.count(F.lit(1)).alias(count_name), *[F.avg(c).alias(c) for c in cols]
    )
