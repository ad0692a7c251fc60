"""Feature transforms: indicator columns, standardisation, per-series min-max scaling,
dense hourly panels, lag windows and future calendar frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliocast.functions.scalar import cyclic_features


def category_vocabulary(df: DataFrame, col: str, max_categories: int = 15) -> DataFrame:
    """Distinct values of ``col`` with their mapped code.

    Up to ``max_categories`` values each keep their own code. Beyond that, the
    ``max_categories − 1`` commonest (ties by smaller value) keep theirs and the rest map
    to −1 ('other'). The vocabulary has at most as many rows as distinct values."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(F.col("_c").desc(), F.col(col).asc())
    ranked = counts.withColumn("_r", F.row_number().over(w)).withColumn(
        "_k", F.count(F.lit(1)).over(Window.partitionBy())
    )
    code = F.when(
        (F.col("_k") <= max_categories) | (F.col("_r") < max_categories), F.col(col)
    ).otherwise(F.lit(-1))
    return ranked.select(F.col(col).alias("value"), code.cast("int").alias("code"))


def one_hot_long(df: DataFrame, keys: list[str], col: str, vocabulary: DataFrame) -> DataFrame:
    """One row per input row and vocabulary code: 1.0 where the row's value maps to
    the code, else 0.0. Values absent from the vocabulary count as 'other' (−1).

    Only the values that keep their own code reach the driver, as many as the vocabulary
    was limited to; each row is expanded by a narrow ``inline`` over that fixed list, with no join."""
    own = vocabulary.where(F.col("code").isNull() | (F.col("code") != -1))
    kept = [(r["value"], r["code"]) for r in own.collect()]
    has_other = bool(vocabulary.where(F.col("code") == -1).limit(1).collect())
    matches = [(F.col(col).eqNullSafe(F.lit(v)), c) for v, c in kept]
    cells = [F.struct(F.lit(c).cast("int").alias("code"), m.cast("double").alias("value"))
             for m, c in matches]
    if has_other:
        seen = F.lit(False)
        for m, _ in matches:
            seen = seen | m
        cells.append(F.struct(F.lit(-1).alias("code"), (~seen).cast("double").alias("value")))
    if not cells:
        return df.select(*keys, F.lit(None).cast("int").alias("code"),
                         F.lit(None).cast("double").alias("value")).where(F.lit(False))
    return df.select(*keys, F.inline(F.array(*cells)))


def fit_standardizer(df: DataFrame, cols: list[str]) -> DataFrame:
    """Mean and population deviation of each column, as rows ``(feature, mean, sd)``."""
    agg = df.agg(*[F.struct(F.lit(c).alias("feature"), F.avg(c).alias("mean"),
                            F.stddev_pop(c).alias("sd")).alias(c) for c in cols])
    return agg.select(F.inline(F.array(*[F.col(f"`{c}`") for c in cols])))


def fit_minmax_by_series(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per series and column, the least and greatest value: rows ``(key, column_name, lo, hi)``."""
    agg = df.groupBy(key).agg(*[
        F.struct(F.lit(c).alias("column_name"), F.min(c).cast("double").alias("lo"),
                 F.max(c).cast("double").alias("hi")).alias(c) for c in cols
    ])
    return agg.select(key, F.inline(F.array(*[F.col(f"`{c}`") for c in cols])))


def minmax_value(x, lo, hi) -> F.Column:
    return F.when(F.col(hi) == F.col(lo), F.lit(0.0)).otherwise(
        (F.col(x) - F.col(lo)) / (F.col(hi) - F.col(lo))
    )


def minmax_wide(df: DataFrame, key: str, cols: list[str], ranges: DataFrame) -> DataFrame:
    """Scale each column to [0, 1] with its series' range; the ranges table is pivoted
    to one row per series and joined on the key."""
    wide = ranges.groupBy(key).pivot("column_name", cols).agg(
        F.first(F.struct("lo", "hi"))
    )
    out = df.join(wide.select(key, *[F.col(f"`{c}`").alias(f"_r_{c}") for c in cols]), key, "left")
    for c in cols:
        lo, hi = F.col(f"_r_{c}.lo"), F.col(f"_r_{c}.hi")
        out = out.withColumn(c, F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo)))
    return out.drop(*[f"_r_{c}" for c in cols])


def invert_minmax(value: F.Column, lo: F.Column, hi: F.Column) -> F.Column:
    """Return a scaled value to original units."""
    return value * (hi - lo) + lo


def dense_hours(df: DataFrame, key: str, ts: str, cols: list[str]) -> DataFrame:
    """Per series, every hour from its first to its last row; missing hours come back with
    NULL columns. The hour grid is generated per series from its bounds."""
    bounds = df.groupBy(key).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    grid = bounds.select(
        key, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias(ts)
    )
    return grid.join(df.select(key, ts, *cols), [key, ts], "left")


def lag_windows(panel: DataFrame, key: str, ts: str, value: str, lags: int,
                horizon: int) -> DataFrame:
    """For each series and hour t of a dense panel: ``past`` = values at t − lags … t − 1
    (oldest first) and ``future`` = values at t … t + horizon − 1. Rows whose window leaves
    the series or holds a NULL are dropped; windows never cross series."""
    w = Window.partitionBy(key).orderBy(ts)
    past = F.array(*[F.lag(value, k).over(w) for k in range(lags, 0, -1)])
    future = F.array(F.col(value), *[F.lead(value, k).over(w) for k in range(1, horizon)])
    out = panel.select(key, ts, past.alias("past"), future.alias("future"))
    complete = F.forall("past", lambda x: x.isNotNull()) & F.forall(
        "future", lambda x: x.isNotNull()
    )
    return out.where(complete)


def future_frame(df: DataFrame, key: str, ts: str, horizon: int = 12) -> DataFrame:
    """Per series with last time T: steps 1 … horizon at T + step hours with hour, day of
    year and their cyclic forms."""
    last = df.groupBy(key).agg(F.max(ts).alias("_last"))
    steps = last.select(key, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    out = steps.select(
        key, F.col("step").cast("int").alias("step"),
        (F.col("_last") + F.make_dt_interval(hours=F.col("step"))).alias(ts),
    )
    cyc = cyclic_features(ts)
    return out.select(
        key, "step", ts, F.hour(ts).alias("hour"), F.dayofyear(ts).alias("dayofyear"),
        *[cyc[k].alias(k) for k in ["day_sine", "day_cosine", "year_sine", "year_cosine"]],
    )
