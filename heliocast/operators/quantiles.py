"""Exact and approximate quantiles per group, without gathering a group in one task.

Quantiles interpolate linearly at position p·(n−1), like ``percentile`` and DuckDB's
``quantile_cont``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliocast.operators.ranking import running_total


def exact_quantiles(df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Rows ``(group, p, n, q)`` with q the interpolated p-quantile of non-null values.

    Equal values of a group are counted first. Running totals over ranges of the counted
    values then tell which ranks each value holds, and the two values around every quantile
    are kept. Any number of groups of any size takes the same steps. NULL is a group.
    """
    values = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v"))
    counts = values.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    sizes = values.groupBy(F.col("g").alias("of")).agg(F.count(F.lit(1)).alias("n"))
    ranked = running_total(counts, ["v"], "c", by=["g"]).join(
        sizes, F.col("g").eqNullSafe(F.col("of")))

    def at(rank: F.Column) -> F.Column:
        holds = (F.col("before") <= rank) & (rank < F.col("before") + F.col("c"))
        return F.max(F.when(holds, F.col("v")))

    place = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    around = ranked.groupBy("g", "n").agg(
        *[at(F.floor(k)).alias(f"lo{i}") for i, k in enumerate(place)],
        *[at(F.ceil(k)).alias(f"hi{i}") for i, k in enumerate(place)])
    quantiles = [
        F.struct(F.lit(float(p)).alias("p"), F.col("n"),
                 (F.col(f"lo{i}") + (k - F.floor(k)) * (F.col(f"hi{i}") - F.col(f"lo{i}"))).alias("q"))
        for i, (p, k) in enumerate(zip(probs, place))]
    return around.select(F.col("g").alias(group), F.inline(F.array(*quantiles)))


def approx_quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float],
                     accuracy: int = 1000) -> DataFrame:
    """Rows ``(groups..., p, n, q)``: q a value of the group whose rank is within n/accuracy
    of p·n. Mergeable sketches per partition, so any group size works."""
    agg = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, probs, accuracy).alias("_qs"),
    )
    return agg.select(
        *groups, F.posexplode("_qs").alias("_i", "q"), "n"
    ).select(
        *groups, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1)
        .alias("p"), "n", "q",
    )
