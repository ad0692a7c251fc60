"""Train / validation / test assignments, per series by time or by a seeded hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliocast.functions.scalar import hash_uniform


def _numbered(df: DataFrame, key: str, ts: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(ts)
    return df.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(key))
    )


def _first_share(n: Column, frac: float) -> Column:
    """floor((n − 1)·frac): the number of leading rows that train."""
    return F.floor((n - F.lit(1)) * F.lit(frac))


def split_by_fraction(df: DataFrame, key: str = "site_name", ts: str = "ts",
                      frac: float = 0.8) -> DataFrame:
    """Per series the first floor((n − 1)·frac) rows are 'train', the rest 'test'."""
    t = _numbered(df, key, ts)
    split = F.when(F.col("_rn") <= _first_share(F.col("_n"), frac), "train").otherwise("test")
    return t.withColumn("split", split).drop("_rn", "_n")


def split_three_way(df: DataFrame, key: str = "site_name", ts: str = "ts",
                    train: float = 0.7, val: float = 0.1) -> DataFrame:
    """'train' for the first a = floor((n − 1)·train) rows; of the r = n − a left, the
    first floor((r − 1)·val) are 'val' and the rest 'test'."""
    t = _numbered(df, key, ts)
    a = _first_share(F.col("_n"), train)
    v = _first_share(F.col("_n") - a, val)
    split = (F.when(F.col("_rn") <= a, "train")
             .when(F.col("_rn") <= a + v, "val").otherwise("test"))
    return t.withColumn("split", split).drop("_rn", "_n")


def holdout_last(df: DataFrame, key: str = "site_name", ts: str = "week_end",
                 size: int = 52) -> DataFrame:
    """Last ``size`` rows 'test', the ``size`` before them 'val', the rest 'train'."""
    w = Window.partitionBy(key).orderBy(F.col(ts).desc())
    back = F.row_number().over(w)
    return df.withColumn("_back", back).withColumn(
        "split",
        F.when(F.col("_back") <= size, "test").when(F.col("_back") <= 2 * size, "val")
        .otherwise("train"),
    ).drop("_back")


def hashed_split(df: DataFrame, cols: list[str], seed: int = 42,
                 test: float = 0.2) -> DataFrame:
    """``test`` is true for about the given share of rows, fixed by the seed and
    ``cols`` alone, so the same in every run, partitioning and row order."""
    return df.withColumn("test", hash_uniform(seed, *cols) < F.lit(test))
