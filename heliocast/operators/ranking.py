"""Global order without a global sort in one task: running totals over range partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliocast.session import materialize


def running_total(df: DataFrame, order: Sequence[str], value: Column | str,
                  by: Sequence[str] = (), name: str = "before") -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows that come before each row.

    Rows are ordered by the columns ``order`` within each group of ``by`` (NULL is a group
    of its own); ``order`` should leave no ties, since tied rows may swap places. The rows
    are range-partitioned by group and order and written once, each range is totalled, and
    only the totals, one row per range and group, are added up in order. A group that holds
    most of the rows thus spreads over many tasks. NULL values count as 0.
    """
    amount = F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0))
    placed = materialize(
        df.withColumn("_amount", amount).repartitionByRange(*by, *order)
        .withColumn("_range", F.spark_partition_id()), "ranges")
    totals = placed.groupBy("_range", *by).agg(F.sum("_amount").alias("_total"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_range").alias("_r"), *[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)],
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    same = F.col("_range") == F.col("_r")
    for i, column in enumerate(by):
        same = same & F.col(column).eqNullSafe(F.col(f"_by{i}"))
    return (
        placed.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
        .join(offsets, same)
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .select(*df.columns, name)
    )
