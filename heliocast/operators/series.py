"""Ordered scans over long keyed series, cut into time chunks.

A window over a whole series puts all of that series into one task, so one long-lived
site would set the pace of the job. Here each series is cut into chunks by a coarse
function of time (its month, say): windows run per (series, chunk), and what a chunk
needs from the chunks before it comes from a small table with one row per
(series, chunk). No task holds more than one chunk of one series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliocast.functions.scalar import hours_between


def month_chunk(ts: str) -> Column:
    """The chunk of a row: the first instant of its month."""
    return F.date_trunc("month", F.col(ts))


def carry_forward(df: DataFrame, key: str, order: list[str], values: dict[str, Column],
                  chunk: Column) -> DataFrame:
    """Adds one column per entry of ``values``: the last non-null value of that expression
    over the rows of the row's series up to and including the row, in ``order``.

    ``chunk`` must not decrease along ``order`` within a series. Rows are shuffled once,
    by (series, chunk); the chunk-end values and the carry between chunks are computed on
    that same partitioning and on the small per-chunk table."""
    names = list(values)
    d = df.select("*", chunk.alias("_chunk"), *[e.alias(f"_v_{n}") for n, e in values.items()])
    upto = (Window.partitionBy(key, "_chunk").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = d.select(*df.columns, "_chunk", *[
        F.last(f"_v_{n}", ignorenulls=True).over(upto).alias(f"_l_{n}") for n in names])
    position = F.struct(*order)
    ends = local.groupBy(key, "_chunk").agg(
        *[F.max_by(f"_l_{n}", position).alias(f"_e_{n}") for n in names])
    before = (Window.partitionBy(key).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = ends.select(key, "_chunk", *[F.last(f"_e_{n}", ignorenulls=True).over(before)
                                         .alias(f"_c_{n}") for n in names])
    return local.join(carry, [key, "_chunk"], "left").select(
        *df.columns, *[F.coalesce(f"_l_{n}", f"_c_{n}").alias(n) for n in names])


def hourly_gaps(df: DataFrame, key: str, ts: str, chunk: Column) -> DataFrame:
    """Per series: first and last hour, row count and the longest run of missing whole
    hours between consecutive rows (0 when there is none).

    Gaps inside a chunk come from a lag per (series, chunk); the gap across a chunk
    border is from the last hour of one non-empty chunk to the first of the next."""
    d = df.select(key, ts, chunk.alias("_chunk"))
    w = Window.partitionBy(key, "_chunk").orderBy(ts)
    inner = d.withColumn("_gap", hours_between(F.lag(ts).over(w), F.col(ts)) - 1)
    chunks = inner.groupBy(key, "_chunk").agg(
        F.min(ts).alias("_lo"), F.max(ts).alias("_hi"), F.count(F.lit(1)).alias("_n"),
        F.max("_gap").alias("_inner"))
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    border = chunks.withColumn(
        "_border", hours_between(F.lag("_hi").over(by_chunk), F.col("_lo")) - 1)
    return border.groupBy(key).agg(
        F.min("_lo").alias("first_hour"), F.max("_hi").alias("last_hour"),
        F.sum("_n").alias("present_hours"),
        F.coalesce(F.greatest(F.max("_inner"), F.max("_border")), F.lit(0))
        .cast("bigint").alias("longest_gap"))
