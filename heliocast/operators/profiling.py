"""Profiles of a table: column inventory, summary statistics, correlations, seasonal
box figures, histograms and autocorrelation. Each is one or a few distributed
aggregates; nothing gathers the rows of a table on the driver."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

import numpy as np

from heliocast.functions.scalar import equal_width_bin
from heliocast.operators.linalg import pairwise_moments
from heliocast.operators.quantiles import exact_quantiles


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the numeric columns of ``df`` in schema order, except ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position (1-based), name, Spark type, table rows, non-nulls.

    One aggregate counts the rows and every column's non-null values; NaN and the
    empty string count as values."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(cols)],
    )
    types = dict(df.dtypes)
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"), F.col(f"_nn{i}").alias("non_null"),
        )
        for i, c in enumerate(cols)
    ])
    return counts.select(F.col("_rows").alias("rows"), F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "position", "column_name", "data_type",
        "rows", "non_null",
    )


def melt(df: DataFrame, ids: list[str], cols: list[str], name: str = "column_name",
         value: str = "value") -> DataFrame:
    """Wide columns to ``(ids..., name, value)`` rows, keeping NULL values."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ids, cols, name, value
    )


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles and max per column.

    The table is melted to (column, value) rows and aggregated per column: a handful of
    aggregates keyed by column compile to one small generated method, where one wide
    aggregate of five functions per column would not."""
    values = melt(df, [], cols)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    long = names.join(values.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"),
    ), "column_name", "left").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).alias("count"), "mean", "std",
        "min", "max")
    quartiles = exact_quantiles(
        values, "column_name", "value", [0.25, 0.5, 0.75]
    ).groupBy("column_name").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("q"))
    quartiles = quartiles.toDF("column_name", "q25", "q50", "q75")
    return long.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max",
    )


def _pearson(x: str, y: str) -> tuple[F.Column, F.Column]:
    """Pairwise-complete Pearson r (NULL for a constant side) and its row count."""
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    n = F.regr_count(F.col(y), F.col(x))
    r = F.when((sxx > 0) & (syy > 0) & (n >= 2), sxy / F.sqrt(sxx * syy))
    return r, n


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over its pairwise-complete rows.

    One pass adds each Arrow batch's pairwise moment matrices (shifted by the column
    means for precision) and Spark sums them by pair. r is NULL when either side is
    constant over the pair's rows or fewer than two rows remain; the diagonal is 1."""
    stats = df.agg(*[F.struct(F.avg(c).alias("m"), (F.min(c) == F.max(c)).alias("const"))
                     .alias(f"c{i}") for i, c in enumerate(cols)]).first()
    shift = np.array([0.0 if s["m"] is None else float(s["m"]) for s in stats])
    constant = [bool(s["const"]) if s["const"] is not None else True for s in stats]
    mom = pairwise_moments(df, cols, shift)
    names = F.array(*[F.lit(c) for c in cols])
    consts = F.array(*[F.lit(c) for c in constant])
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    vy = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    xi, yj = F.col("i").cast("int") + 1, F.col("j").cast("int") + 1
    ok = (F.col("n") >= 2) & (vx > 0) & (vy > 0) & ~F.element_at(consts, xi) & ~F.element_at(consts, yj)
    r = F.when(ok & (F.col("i") == F.col("j")), F.lit(1.0)).when(
        ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(vx * vy)))
    )
    return mom.select(
        F.element_at(names, xi).alias("x"), F.element_at(names, yj).alias("y"),
        F.col("n").cast("bigint").alias("n"), r.alias("r"),
    )


def correlations_with(df: DataFrame, target: str, candidates: list[str]) -> DataFrame:
    """``(feature, r, n)`` of each candidate against ``target``, in one pass."""
    exprs = []
    for c in candidates:
        r, n = _pearson(c, target)
        exprs.append(F.struct(F.lit(c).alias("feature"), r.alias("r"), n.alias("n")).alias(c))
    wide = df.agg(*exprs)
    return wide.select(F.inline(F.array(*[F.col(f"`{c}`") for c in candidates])))


def top_correlated(df: DataFrame, target: str, candidates: list[str], n: int = 5) -> DataFrame:
    """The ``n`` candidates of largest |r| with the target (ties by name), signed r."""
    r = correlations_with(df, target, candidates).where(F.col("r").isNotNull())
    w = Window.orderBy(F.abs("r").desc(), F.col("feature").asc())
    return r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        F.col("rank").cast("int").alias("rank"), "feature", "r"
    )


def seasonal_box_stats(df: DataFrame, value: str, group: F.Column, group_name: str) -> DataFrame:
    """Box-plot figures per group: interpolated quartiles, whiskers at the furthest values
    inside 1.5 IQR of the quartiles, and the number of values outside."""
    g = df.select(group.alias(group_name), F.col(value).alias("v")).where(F.col("v").isNotNull())
    q = exact_quantiles(g, group_name, "v", [0.25, 0.5, 0.75])
    qs = q.groupBy(group_name).pivot("p", [0.25, 0.5, 0.75]).agg(F.first("q")).toDF(
        group_name, "q1", "median", "q3"
    )
    fences = qs.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "_lf", F.col("q1") - 1.5 * F.col("iqr")
    ).withColumn("_uf", F.col("q3") + 1.5 * F.col("iqr"))
    inside = (F.col("v") >= F.col("_lf")) & (F.col("v") <= F.col("_uf"))
    stats = g.join(fences, group_name).groupBy(group_name).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    return stats.join(fences, group_name).select(
        group_name, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def joint_histogram(df: DataFrame, x: str, y: str, by: F.Column, by_name: str,
                    bins: int = 20) -> DataFrame:
    """Counts per group and occupied (x_bin, y_bin) cell, plus both marginals.

    Ranges are per group; one grouping-sets aggregate yields cells and marginals."""
    base = df.select(by.alias(by_name), F.col(x).alias("_x"), F.col(y).alias("_y"))
    ranges = base.groupBy(by_name).agg(
        F.min("_x").alias("_xlo"), F.max("_x").alias("_xhi"),
        F.min("_y").alias("_ylo"), F.max("_y").alias("_yhi"),
    )
    binned = base.join(ranges, by_name).select(
        by_name,
        equal_width_bin("_x", "_xlo", "_xhi", bins).alias("x_bin"),
        equal_width_bin("_y", "_ylo", "_yhi", bins).alias("y_bin"),
    )
    counts = binned.groupingSets(
        [[by_name, "x_bin", "y_bin"], [by_name, "x_bin"], [by_name, "y_bin"]],
        by_name, "x_bin", "y_bin",
    ).agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_gid"))
    keep = (
        ((F.col("_gid") == 0) & F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
        | ((F.col("_gid") == 1) & F.col("x_bin").isNotNull())
        | ((F.col("_gid") == 2) & F.col("y_bin").isNotNull())
    )
    return counts.where(keep).select(by_name, "x_bin", "y_bin", "count")


def response_by_category(df: DataFrame, x: str, y: str, category: str,
                         bins: int = 20) -> DataFrame:
    """Statistics of ``y`` per category and equal-width bin of ``x`` (global range)."""
    lo, hi = df.agg(F.min(x), F.max(x)).first()
    binned = df.select(
        category, equal_width_bin(x, F.lit(lo), F.lit(hi), bins).alias("bin"), F.col(y).alias("_y")
    ).where(F.col("bin").isNotNull())
    return binned.groupBy(category, "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_y").alias("mean_output"),
        F.min("_y").alias("min_output"), F.max("_y").alias("max_output"),
    )


def autocorrelation(series: DataFrame, key: list[str], order: str, value: str,
                    max_lag: int) -> DataFrame:
    """r(h) for h = 1 … min(max_lag, n − 1) per series, lags counted in rows.

    r(h) = Σ (x_t − m)(x_{t+h} − m) / Σ (x_t − m)² with m the series mean. One window
    per series computes all lag products, then one aggregate per series."""
    part = Window.partitionBy(*key) if key else Window.partitionBy()
    ordered = part.orderBy(order)
    centred = series.select(
        *key, order, (F.col(value) - F.avg(value).over(part)).alias("_d"),
        F.count(F.lit(1)).over(part).alias("_n"),
    )
    lagged = centred.select(
        *key, "_n", (F.col("_d") * F.col("_d")).alias("_ss"),
        *[(F.col("_d") * F.lag("_d", h).over(ordered)).alias(f"_p{h}")
          for h in range(1, max_lag + 1)],
    )
    sums = lagged.groupBy(*key).agg(
        F.first("_n").alias("n"), F.sum("_ss").alias("_den"),
        *[F.sum(f"_p{h}").alias(f"_p{h}") for h in range(1, max_lag + 1)],
    )
    long = sums.select(
        *key, "n", "_den",
        F.inline(F.array(*[
            F.struct(F.lit(h).alias("lag"), F.col(f"_p{h}").alias("_num"))
            for h in range(1, max_lag + 1)
        ])),
    )
    return long.where(F.col("lag") <= F.col("n") - 1).select(
        *key, "lag", "n",
        F.when(F.col("_den") != 0, F.coalesce(F.col("_num"), F.lit(0.0)) / F.col("_den"))
        .alias("r"),
    )


def pooled_autocorrelation(series: DataFrame, order: str, value: str,
                           max_lag: int = 48) -> DataFrame:
    """Autocorrelation of one pooled series (its length is the number of buckets in the
    time span), with ±1.96/√n and ±2.576/√n bands."""
    acf = autocorrelation(series, [], order, value, max_lag)
    return acf.select(
        F.col("lag").cast("int").alias("lag"), "r",
        (F.lit(1.96) / F.sqrt("n")).alias("band95"),
        (F.lit(2.576) / F.sqrt("n")).alias("band99"),
    )


def acf_bartlett(series: DataFrame, key: str, order: str, value: str,
                 max_lag_cap: int = 40) -> DataFrame:
    """Per series, r(h) for h = 1 … min(floor(10·log10 n), n − 1) with Bartlett bands
    1.96·√((1 + 2·Σ_{j<h} r(j)²)/n). Series with n < 2 have no rows."""
    acf = autocorrelation(series, [key], order, value, max_lag_cap)
    limit = F.least(F.floor(F.lit(10.0) * F.log10(F.col("n"))), F.col("n") - 1)
    acf = acf.where(F.col("lag") <= limit)
    w = Window.partitionBy(key).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.sum(F.coalesce(F.col("r"), F.lit(0.0)) ** 2).over(w), F.lit(0.0))
    return acf.select(
        key, F.col("lag").cast("int").alias("lag"), "r",
        (F.lit(1.96) * F.sqrt((F.lit(1.0) + 2 * prior) / F.col("n"))).alias("band"),
    )


def bartlett_lag_cap(n_max: int) -> int:
    """The largest lag any series of at most ``n_max`` rows needs."""
    return max(1, int(math.floor(10 * math.log10(max(n_max, 1)))))
