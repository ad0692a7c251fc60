"""Operators that line up series which begin, end and report at different times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliocast.operators.series import carry_forward


def align_spans(hours: DataFrame, key: str, ts: str, columns: list[str]) -> DataFrame:
    """Every hour of each series from the time all ``columns`` have begun to the first end.

    ``hours`` has at most one row per series and hour. A column begins at its first non-null
    hour and ends at its last one. Hours inside the span without a row come back with NULLs; a
    series in which a column has no value, or whose span is empty, has no rows.
    """
    there = [F.when(F.col(c).isNotNull(), F.col(ts)) for c in columns]
    spans = hours.groupBy(key).agg(
        F.array(*[F.min(t) for t in there]).alias("firsts"),
        F.array(*[F.max(t) for t in there]).alias("lasts"),
    ).where(~F.exists("firsts", F.isnull)).select(
        key, F.array_max("firsts").alias("start"), F.array_min("lasts").alias("end"))
    grid = spans.where("start <= end").select(
        key, F.explode(F.sequence("start", "end", F.expr("interval 1 hour"))).alias(ts))
    return grid.join(hours, [key, ts], "left").select(key, ts, *columns)


def next_observation(rows: DataFrame, observations: DataFrame, key: str, ts: str,
                     values: list[str]) -> DataFrame:
    """``rows`` with the observation of the same series that comes first at or after ``ts``.

    Adds ``seen_at``, the observation's time, and its ``values``; all are NULL where no later
    observation exists. Of differing observations at one time, the smallest by ``values`` in
    order counts, NULLs last. Each series is scanned backwards in monthly chunks, so a
    long or busy series is shared out among tasks.
    """
    order = F.struct(*[part for v in values for part in (F.col(v).isNull(), F.col(v))])
    seen = observations.groupBy(key, ts).agg(
        F.min_by(F.struct(F.col(ts).alias("seen_at"), *values), order).alias("_seen"))
    row = F.struct(*rows.columns)
    both = rows.select(key, ts, row.alias("_row")).unionByName(
        seen.select(key, ts, "_seen"), allowMissingColumns=True)
    both = both.withColumns({
        "_back": -F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts)),
        "_is_row": F.col("_row").isNotNull()})
    found = carry_forward(both, key, ["_back", "_is_row"], {"_next": F.col("_seen")},
                          -(F.year(ts) * 12 + F.month(ts)))
    return found.where("_is_row").select("_row.*", "_next.*")


def idle_runs(days: DataFrame, key: str, day: str, idle: str, totals: list[str]) -> DataFrame:
    """The longest runs of neighbouring rows of a series, by ``day``, for which ``idle`` holds.

    Returns the first and last day of each run, the number of its days, the sums of
    ``totals`` and whether the run is ``ongoing``: it holds the last day of the series.
    """
    upto = Window.partitionBy(key).orderBy(day)
    marked = days.select("*", F.count_if(~F.col(idle)).over(upto).alias("_run"),
                         F.max(day).over(Window.partitionBy(key)).alias("_last"))
    return marked.where(idle).groupBy(key, "_run").agg(
        F.min(day).alias("start_day"), F.max(day).alias("end_day"),
        F.count(F.lit(1)).alias("idle_days"), *[F.sum(t).alias(t) for t in totals],
        (F.max(day) == F.max("_last")).alias("ongoing")).drop("_run")
