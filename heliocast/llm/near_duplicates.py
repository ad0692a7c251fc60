"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. A tree splits the documents again and again:
each node picks a few minwise hash functions, and documents whose smallest hash agrees go
to the same child, so similar documents tend to stay together. Nodes that have become small
are compared exhaustively, and independent trees are repeated until a similar pair meets in
one of them with the wanted recall. Links are confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliocast.llm.arrow_text import shingle_hashes, text_slices
from heliocast.llm.components import connected_components
from heliocast.session import materialize

HASHES = 128  # minwise hash functions per document
BRANCHES = 2  # functions that a node picks
PARITY = 8  # longs of a parity sketch
BLOCK = 1_000_000  # shingles of a block of documents that one task compares with another
_RANDOM = np.random.default_rng(3)
_FLIP = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32)
_TIMES = _RANDOM.integers(0, 2**31, HASHES, dtype=np.uint32) * 2 + 1


def trees_for(similarity: float, recall: float) -> int:
    """How many trees bring a pair of this similarity together with probability ``recall``."""
    met = 1.0
    for _ in range(100):  # chance that a pair is still together after one more level
        met = 1 - (1 - similarity * met) ** BRANCHES
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - met)))


def minwise(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``HASHES`` random orders over a set of 64-bit hashes."""
    low = np.full(HASHES, 2**32 - 1, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        part = short[at:at + 2048, None]
        np.minimum(low, ((part ^ _FLIP) * _TIMES).min(axis=0), out=low)
    return low


def parity(hashes: np.ndarray) -> np.ndarray:
    """A sketch with one bit for each of many bins: whether it holds an odd number of hashes.

    What two sets share cancels out, so their sketches differ in no more bits than the
    sets differ in members.
    """
    bins = np.bincount((hashes & np.uint64(64 * PARITY - 1)).astype(np.int64), minlength=64 * PARITY)
    return np.packbits(bins & 1).view(np.int64)


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                hashes, firsts = shingle_hashes(part, size)
                counts, digests, lows, planes, odds = [], [], [], [], []
                for a, b in zip(firsts[:-1], firsts[1:]):
                    found = np.unique(hashes[a:b])
                    counts.append(len(found))
                    digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                    low = minwise(found)
                    lows.append(low.view(np.int32))
                    # Two scrambled bits of each smallest value, packed into four longs.
                    bits = (low * np.uint32(0x9E3779B1)) >> np.uint32(30)
                    planes.append(np.packbits([bits & 1, bits >> 1]).view(np.int64))
                    odds.append(parity(found))
                n = len(counts)
                yield pa.record_batch({
                    "id": batch.column(0).slice(part.first, n),
                    "n_shingles": pa.array(counts, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "low": pa.FixedSizeListArray.from_arrays(
                        pa.array(np.concatenate(lows)), HASHES).cast(pa.list_(pa.int32())),
                    **{f"p{i}": pa.array(np.stack(planes)[:, i]) for i in range(4)},
                    **{f"odd{i}": pa.array(np.stack(odds)[:, i]) for i in range(PARITY)},
                })
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                hashes, firsts = shingle_hashes(part, size)
                found = [np.unique(hashes[a:b]).view(np.int64)
                         for a, b in zip(firsts[:-1], firsts[1:])]
                yield pa.record_batch({
                    "id": batch.column(0).slice(part.first, len(found)),
                    "shingles": pa.array(found, pa.list_(pa.int64())),
                })
    return run


def _check(similarity: float):
    """Keep the pairs of a cell whose full sets are similar enough."""
    share = Fraction(str(similarity))

    def run(sets: pa.Table, pairs: pa.Table) -> pa.Table:
        lists = sets.column("shingles").combine_chunks()
        flat, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
        found: dict[int, list[np.ndarray]] = {}
        for i, name in enumerate(sets.column("id").to_pylist()):
            found.setdefault(name, []).append(flat[bounds[i]:bounds[i + 1]])

        def linked(x: np.ndarray, y: np.ndarray) -> bool:
            both = np.sort(np.concatenate((x, y)), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            return shared * share.denominator >= share.numerator * (len(both) - shared)

        keep = [any(linked(x, y) for x in found[a] for y in found[b])
                for a, b in zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist())]
        return pairs.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _estimate(a: str, b: str) -> Column:
    """Estimated Jaccard similarity from two bits of each minwise hash."""
    differ = [F.col(f"{a}.p{i}").bitwiseXOR(F.col(f"{b}.p{i}")) for i in range(4)]
    apart = (F.bit_count(differ[0].bitwiseOR(differ[2]))
             + F.bit_count(differ[1].bitwiseOR(differ[3])))
    return 1 - apart / F.lit(HASHES * 0.75)


class _Join:
    """State of one similarity join: set representatives, their labels and found links."""

    def __init__(self, docs: DataFrame, sets: DataFrame, size: int, similarity: float):
        self.docs, self.size, self.similarity = docs, size, similarity
        self.sets = sets
        # A pair at the limit is overlooked when its estimate is 4.5 deviations too low.
        together = similarity + (1 - similarity) / 4
        self.margin = similarity - 4.5 * math.sqrt(together * (1 - together) / HASHES) / 0.75
        self.labels: DataFrame | None = None
        self.links: DataFrame | None = None
        self.full: DataFrame | None = None

    def label(self, nodes: DataFrame) -> DataFrame:
        """``nodes`` with ``label``: the component that each document belongs to so far."""
        if self.labels is None:
            return nodes.withColumn("label", F.col("id"))
        return nodes.join(self.labels, "id", "left").withColumn(
            "label", F.coalesce("component", "id")).drop("component")

    def near(self, a: DataFrame, b: DataFrame, on: Column, also: Column | bool = True) -> DataFrame:
        """Pairs of documents of different components whose sketches look alike."""
        apart = F.col("a.label") != F.col("b.label")
        longer = F.greatest("a.n_shingles", "b.n_shingles") * self.similarity
        close = (F.least("a.n_shingles", "b.n_shingles") >= longer - 1e-6) & (
            _estimate("a", "b") >= self.margin)
        return a.alias("a").join(b.alias("b"), on & apart & close & also).select(
            F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"),
            F.least("a.label", "b.label").alias("la"), F.greatest("a.label", "b.label").alias("lb"),
            _estimate("a", "b").alias("estimate"))

    def may_link(self) -> Column:
        """Whether the parity sketches of ``a`` and ``b`` leave room for a link; true for each link."""
        differ = sum(F.bit_count(F.col(f"a.odd{i}").bitwiseXOR(F.col(f"b.odd{i}")))
                     for i in range(PARITY))
        most = (1 - self.similarity) / (1 + self.similarity)  # share of both sizes
        return differ <= (F.col("a.n_shingles") + F.col("b.n_shingles")) * most + 1e-6

    def read_sets(self, pairs: DataFrame) -> DataFrame:
        """Full shingle sets of all documents in ``pairs``; each text is read once at most."""
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        if self.full is not None:
            ids = ids.join(self.full.select("id"), "id", "left_anti")
        ids = materialize(ids, "ids")
        if not ids.isEmpty():
            more = materialize(self.docs.join(ids, "id", "left_semi").select("id", "text").mapInArrow(
                _sets(self.size), "id long, shingles array<long>"), "sets")
            self.full = more if self.full is None else self.full.unionByName(more)
        return self.full

    def confirm(self, pairs: DataFrame, likely: DataFrame | None = None) -> bool:
        """Check pairs on their full shingle sets, keep the links and merge components.

        ``pairs`` (a, b) are distinct and written out. ``likely`` holds more pairs that may
        have to be checked later.
        """
        if pairs.isEmpty():
            return False
        sets = self.read_sets(pairs if likely is None else likely)
        # Ids fall into ``n`` blocks, and a task checks the pairs between two blocks. A set then
        # travels once to each task that needs it, not once for each of its pairs.
        n = max(6, math.ceil((sets.agg(F.sum(F.size("shingles"))).first()[0] or 0) / BLOCK))
        block = {end: F.pmod(F.xxhash64(end), F.lit(n)) for end in ("a", "b")}
        cells = pairs.withColumn("cell", block["a"] * n + block["b"])
        asked = cells.select(F.col("cell").alias("at"), F.explode(F.array("a", "b")).alias("id")).distinct()
        links = materialize(
            asked.join(sets, "id").groupBy("at").cogroup(cells.groupBy("cell"))
            .applyInArrow(_check(self.similarity), "a long, b long"), "found")
        if links.isEmpty():
            return False
        self.links = links if self.links is None else self.links.unionByName(links)
        self.labels = materialize(connected_components(self.links), "labels")
        return True


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 5, similarity: float = 0.75, recall: float = 0.9999,
                    small_node: int = 10_000_000) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the Jaccard similarity of their sets of ``shingle``-word runs
    is at least ``similarity``; ``component_id`` is the smallest id that links lead to, and
    the document with that id is ``kept``. Equal sets are joined first and count as one.

    In every node, documents are first compared with one pivot, which settles large groups
    of copies in linear time. What is left is counted as pairs between different components:
    a node with at most ``small_node`` of them is compared exhaustively, a larger one
    branches on two more minwise hashes. No node, pair or document is dropped.

    ``id_col`` holds integers. NULL and word-free texts have no shingles and no links. A
    repeated id gives a row for each of its rows, which share one component. Rows with a
    NULL id come back with their shingle count, without component, and are kept.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    planes = ", ".join([f"p{i} long" for i in range(4)] + [f"odd{i} long" for i in range(PARITY)])
    found = materialize(rows.mapInArrow(
        _describe(shingle),
        f"id long, n_shingles long, digest binary, low array<int>, {planes}"), "sketches")

    usable = found.where("id is not null and n_shingles > 0")
    first = usable.groupBy("digest").agg(F.min("id").alias("first"))
    twins = usable.select("id", "digest").join(first, "digest").select("id", "first").distinct()
    reps = materialize(
        usable.join(first, (usable.digest == first["digest"]) & (usable.id == first["first"]),
                    "left_semi").dropDuplicates(["id", "digest"]).drop("digest"), "representatives")

    join = _Join(rows.where("id is not null"), reps, shingle, similarity)
    trees = trees_for(similarity, recall)
    sketch = ["id", "n_shingles", *[f"p{i}" for i in range(4)]]
    nodes = reps.withColumn("node", F.explode(F.array(*[F.lit(-1 - t).cast("long")
                                                        for t in range(trees)])))
    level = 0
    while True:
        nodes = _branch(nodes, sketch)
        crowded = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        nodes = materialize(nodes.join(crowded.select("node"), "node", "left_semi"), "nodes")
        for turn in range(3):
            if not _meet_pivots(join, nodes, f"{level}.{turn}"):
                break
        nodes = join.label(nodes)
        groups = nodes.groupBy("node", "label").agg(F.count(F.lit(1)).alias("n"))
        crossing = materialize(
            groups.groupBy("node").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2)
                                       .alias("crossing")).where("crossing > 0"), "crossing")
        small = crossing.where(F.col("crossing") <= small_node) if level < HASHES else crossing
        _compare_all(join, nodes.join(small, "node", "left_semi"))
        large = crossing.join(small, "node", "left_anti")
        if large.isEmpty():
            break
        nodes = (nodes.join(large, "node", "left_semi").select("node", "id")
                 .join(reps, "id"))
        level += 1

    links = twins.select(F.col("id").alias("a"), F.col("first").alias("b"))
    if join.labels is not None:
        links = links.unionByName(join.labels.select(F.col("id").alias("a"),
                                                     F.col("component").alias("b")))
    groups = connected_components(links)
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        found.select("id", "n_shingles").join(groups, "id", "left")
        .withColumn("component_id", component)
        .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def _branch(nodes: DataFrame, sketch: list[str]) -> DataFrame:
    """Send each document of a node to one child for each hash function the node picks."""
    picks = F.array(*[F.pmod(F.xxhash64("node", F.lit(k)), F.lit(HASHES)).cast("int")
                      for k in range(BRANCHES)])
    return nodes.withColumn("pick", F.explode(F.array_distinct(picks))).select(
        F.xxhash64("node", "pick", F.get("low", F.col("pick"))).alias("node"), *sketch)


def _best(pairs: DataFrame) -> DataFrame:
    """The likeliest pair of any two components, written out, as equally likely ones may change places."""
    return materialize(pairs.groupBy("la", "lb").agg(
        F.max_by(F.struct("a", "b"), "estimate").alias("p")).select("p.*"), "best")


def _meet_pivots(join: _Join, nodes: DataFrame, turn: str) -> bool:
    """Compare every document with one document of its node, the same for the whole node."""
    nodes = join.label(nodes)
    order = F.struct(F.xxhash64("label", F.lit(turn)), F.col("id"))
    pivot = nodes.groupBy("node").agg(
        F.min_by(F.struct("id", "label", "n_shingles", *[f"p{i}" for i in range(4)]), order)
        .alias("pivot")).select("node", "pivot.*")
    pairs = materialize(join.near(nodes, pivot, F.col("a.node") == F.col("b.node")), "near")
    # One partner is enough to tie two components together.
    return join.confirm(_best(pairs), pairs)


def _compare_all(join: _Join, nodes: DataFrame) -> None:
    """Compare all documents of different components within each node."""
    # Documents that share several nodes are compared in the first of them.
    nodes = nodes.withColumn("nodes", F.collect_set("node").over(Window.partitionBy("id")))
    nodes = nodes.join(join.sets.select("id", *[f"odd{i}" for i in range(PARITY)]), "id")
    on = (F.col("a.node") == F.col("b.node")) & (F.col("a.id") < F.col("b.id"))
    first = F.col("a.node") == F.array_min(F.array_intersect("a.nodes", "b.nodes"))
    pairs = materialize(join.near(nodes, nodes, on, first & join.may_link()), "near")
    # First the likeliest pair of any two components; then all pairs that are still apart.
    if pairs.isEmpty():
        return
    best = _best(pairs)
    join.confirm(best)
    rest = pairs.select("a", "b").distinct().join(best, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        rest = join.label(rest.withColumnRenamed(end, "id")).withColumnsRenamed(
            {"id": end, "label": f"l{end}"})
    join.confirm(materialize(rest.where("la <> lb").select("a", "b"), "rest"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
