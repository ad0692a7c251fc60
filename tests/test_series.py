"""Chunked series scans against whole-series windows on small hand-made series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from heliocast.functions.scalar import hours_between
from heliocast.operators.series import carry_forward, hourly_gaps, month_chunk

T0 = dt.datetime(2023, 1, 30, 22)


def h(n: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


def _rows():
    return [
        # Series A: values end in January, nothing in February or March, a NULL-only row in
        # April, then a value again; two rows share one time (kind breaks the tie).
        ("A", h(0), 0, 1.0, "x"),
        ("A", h(1), 0, None, None),
        ("A", h(3), 1, 2.0, None),
        ("A", h(3), 0, None, "y"),
        ("A", h(24 * 62), 0, None, None),
        ("A", h(24 * 62 + 5), 1, 3.0, None),
        ("A", h(24 * 62 + 6), 0, None, None),
        # Series B: starts with NULLs and has one row per month.
        ("B", h(0), 0, None, None),
        ("B", h(24 * 31), 0, 7.0, None),
        ("B", h(24 * 60), 0, None, "z"),
        ("B", h(24 * 90), 0, None, None),
        # Series C: one row only.
        ("C", h(5), 0, None, None),
    ]


def _frame(spark):
    return spark.createDataFrame(_rows(), "k string, ts timestamp_ntz, kind int, v double, s string")


def test_carry_forward_matches_whole_series_window(spark):
    df = _frame(spark)
    got = carry_forward(df, "k", ["ts", "kind"], {"fv": F.col("v"), "fs": F.col("s")},
                        month_chunk("ts"))
    upto = Window.partitionBy("k").orderBy("ts", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    want = df.select("*", F.last("v", ignorenulls=True).over(upto).alias("fv"),
                     F.last("s", ignorenulls=True).over(upto).alias("fs"))
    key = ["k", "ts", "kind"]
    assert got.columns == want.columns
    assert sorted(got.collect(), key=lambda r: tuple(r[c] for c in key)) == sorted(
        want.collect(), key=lambda r: tuple(r[c] for c in key))


def test_hourly_gaps_match_whole_series_lag(spark):
    df = _frame(spark).select("k", "ts").distinct()
    got = {r["k"]: r.asDict() for r in hourly_gaps(df, "k", "ts", month_chunk("ts")).collect()}
    w = Window.partitionBy("k").orderBy("ts")
    want = df.withColumn("_g", hours_between(F.lag("ts").over(w), F.col("ts")) - 1).groupBy("k").agg(
        F.min("ts").alias("first_hour"), F.max("ts").alias("last_hour"),
        F.count(F.lit(1)).alias("present_hours"),
        F.coalesce(F.max("_g"), F.lit(0)).cast("bigint").alias("longest_gap"))
    for r in want.collect():
        assert got[r["k"]] == r.asDict()
    assert got["C"]["longest_gap"] == 0
    assert got["A"]["longest_gap"] == 24 * 62 - 3 - 1
