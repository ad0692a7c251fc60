"""Connected components of a link table, by joins and group-bys, or in one task for few links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliocast.session import materialize

FEW = 250_000  # links that one task ties together, in some 50 MB of memory


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All distinct ids of the links ``a`` to ``b``, and the smallest id that each is linked to."""
    ids, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    least = np.arange(len(ids))  # ids are sorted, so the smallest place has the smallest id
    while (least[a] != least[b]).any():
        low = np.minimum(least[a], least[b])
        for end in (least[a], least[b]):
            np.minimum.at(least, end, low)
        while (least[least] != least).any():
            least = least[least]
    return ids, ids[least]


def _tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = list(batches)
    if links:
        u, v = (np.concatenate([batch.column(i).to_numpy() for batch in links]) for i in (0, 1))
        ids, least = smallest_linked(u, v)
        yield pa.record_batch({"id": ids, "component": least})


def _point_at_least(pairs: DataFrame, least: DataFrame) -> DataFrame:
    """For every node u with smallest near id m, turn its pairs (u, v) into (v, m)."""
    return pairs.join(least, "u").where("v <> m").select(
        F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(links: DataFrame, few: int = FEW) -> DataFrame:
    """Rows (id, component) for every linked id of ``links`` (a, b): its smallest linked id.

    Alternates two steps until nothing changes: every node points its larger neighbours at
    the smallest id near it, then its smaller ones. Links end up as stars round the smallest
    id of each component after a number of passes that grows with the logarithm of its size.
    Each pass is written out, so a lost executor costs one pass at most. Up to ``few`` links
    need no passes, whose shuffles would take far longer than the links: one task ties them
    together. Links with a NULL end or between an id and itself count for nothing.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), "links")
    if edges.count() <= few:
        return edges.coalesce(1).mapInArrow(_tie, "id long, component long")
    state, now = None, ()
    while now != state:
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        down = _point_at_least(both.where("v > u"), least).distinct()
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        edges = materialize(
            _point_at_least(down, least)
            .unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)),
                        F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    roots = edges.select(F.col("v").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
