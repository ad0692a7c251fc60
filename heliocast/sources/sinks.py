"""Writers: whole tables and one folder per series."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the output at ``path`` with ``df`` as Parquet or headered CSV."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.format(fmt).save(path)


def write_by_series(df: DataFrame, path: str, key: str) -> None:
    """Write one folder per value of ``key`` (``key=<value>``), replacing earlier output.

    Rows are clustered on the key with a rebalance: adaptive execution splits the
    partition of a very large series into several tasks (each writes its own files in
    that folder) and merges the partitions of small series, so no task holds a hot
    series whole. Inside each task rows are sorted by key.
    """
    (
        df.hint("rebalance", key)
        .sortWithinPartitions(key)
        .write.mode("overwrite")
        .partitionBy(key)
        .parquet(path)
    )
