"""Which conversations begin alike: the trie of their shared first turns."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliocast.llm.ordered_hashes import joined_sha256
from heliocast.llm.slot_tables import SlotTable
from heliocast.operators.ranking import running_total
from heliocast.session import materialize

LANES = ["l0", "l1", "l2", "l3"]
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def _digest(depth: Column, lanes: list[Column]) -> list[Column]:
    """Two 64-bit halves that stand for a sequence of ``depth`` turns."""
    return [F.xxhash64(F.lit(half), depth, *lanes) for half in (0, 1)]


def _prefixes(turns: DataFrame, ids: DataFrame, block: int) -> DataFrame:
    """One row for each conversation and depth: the digest of its first turns and its parent's.

    A turn hashes with its place to four 32-bit numbers, and a sequence is the sum of its
    turns. Sums can be carried over, so a long conversation is cut into blocks of ``block``
    turns that are added up apart.
    """
    turn = F.concat(F.length("role"), F.lit(":"), "role", "text")
    rows = running_total(
        turns.select("id", "turn", F.md5(turn).alias("turn_digest"), F.octet_length("text").alias("bytes")),
        ["turn", "turn_digest"], F.lit(1), by=["id"], name="place")
    placed = F.md5(F.concat("place", F.lit(":"), "turn_digest"))
    rows = materialize(rows.select(
        "id", (F.col("place") + 1).alias("depth"), F.col("bytes").cast("long").alias("bytes"),
        *[F.conv(F.substring(placed, 8 * i + 1, 8), 16, 10).cast("long").alias(lane)
          for i, lane in enumerate(LANES)]
    ).withColumn("block", F.floor(F.col("depth") / block)), "turns")

    earlier = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.join(rows.where("block > 0").select("id").distinct(), "id", "left_semi")
        .groupBy("id", "block").agg(*[F.sum(lane).alias(lane) for lane in LANES])
        .select("id", "block", *[F.sum(lane).over(earlier).alias(f"{lane}_before") for lane in LANES])
        .where("block > 0"))
    inside = Window.partitionBy("id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.join(carried, ["id", "block"], "left").select("*", *[
        (F.coalesce(f"{lane}_before", F.lit(0)) + F.sum(lane).over(inside)).alias(f"{lane}_sum")
        for lane in LANES])
    a, b = _digest(F.col("depth"), [F.col(f"{lane}_sum") for lane in LANES])
    up_a, up_b = _digest(F.col("depth") - 1, [F.col(f"{lane}_sum") - F.col(lane) for lane in LANES])
    root_a, root_b = _digest(F.lit(0).cast("long"), [F.lit(0).cast("long")] * len(LANES))
    return materialize(
        sums.select("id", "depth", a.alias("a"), b.alias("b"), up_a.alias("up_a"), up_b.alias("up_b"),
                    "bytes")
        .unionByName(ids.select(
            "id", F.lit(0).cast("long").alias("depth"), root_a.alias("a"), root_b.alias("b"),
            F.lit(None).cast("long").alias("up_a"), F.lit(None).cast("long").alias("up_b"),
            F.lit(0).cast("long").alias("bytes"))), "prefixes")


def _nodes(prefixes: DataFrame) -> DataFrame:
    """The distinct prefixes, with their members and children counted."""
    nodes = prefixes.groupBy("a", "b").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.first(c).alias(c) for c in ("depth", "up_a", "up_b", "bytes")])
    nodes = materialize(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    return materialize(nodes.join(children, ["a", "b"], "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0).cast("long"))).withColumn(
        "leaves", (F.col("n_children") == 0).cast("long")).withColumn(
        "saved", (F.col("n_convs") - 1) * F.col("bytes")), "counted_nodes")


def _add_up(table: pa.Table, block: int) -> pa.Table:
    """Totals of each node and all below it in its block, over the nodes and figures of one shard.

    Every distinct digest gets a slot. Figures are scattered into flat arrays by slot and
    added to the parents' slots from the deepest level upwards.
    """
    def column(name: str) -> np.ndarray:
        return table[name].combine_chunks().fill_null(0).to_numpy(zero_copy_only=False)

    def digests(a: str, b: str) -> np.ndarray:
        return np.stack((column(a), column(b)), axis=1).view(np.uint64)

    slots = SlotTable(digests("a", "b"))
    depth = column("depth")[slots.rows]
    parent = np.where(depth % block > 0, slots.find(digests("up_a", "up_b")[slots.rows]), -1)
    totals = np.zeros((len(depth), 2), np.int64)
    np.add.at(totals, slots.slots, np.stack((column("leaves"), column("saved")), axis=1))
    order = np.argsort(-depth, kind="stable")
    cuts = np.flatnonzero(np.diff(depth[order])) + 1
    for level in np.split(order, cuts):
        level = level[parent[level] >= 0]
        np.add.at(totals, parent[level], totals[level])
    a, b = slots.digests.view(np.int64).T
    result = pa.table({"a": a, "b": b, "n_leaves": totals[:, 0], "saved_tokens": totals[:, 1]})
    return result.filter(pa.array(totals.any(axis=1)))


def _subtree_totals(prefixes: DataFrame, nodes: DataFrame, block: int, shard_rows: int) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of every node with all nodes below it.

    A node's own figures count in the shard of its smallest member. That shard holds the whole
    way of this member up to the root, so the totals of all shards only need adding up. Of a
    conversation cut into blocks, the figures of deeper blocks enter each block at its end.
    """
    shards = int(prefixes.count() // shard_rows) + 1
    place = F.floor(F.col("depth") / block)
    shard = F.pmod(F.xxhash64("id", place), F.lit(shards)).alias("shard")
    keys = ["a", "b", "up_a", "up_b", "depth"]
    none = F.lit(0).cast("long")

    ends = prefixes.where(F.col("depth") % block == block - 1)
    own = nodes.join(ends.select("id").distinct(), "id", "left_semi").groupBy(
        "id", place.alias("place")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    deeper = Window.partitionBy("id").orderBy(F.desc("place")).rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        ends.select("id", place.alias("place"), *keys)
        .unionByName(own, allowMissingColumns=True)
        .select("id", "place", *keys, *[F.sum(c).over(deeper).alias(c) for c in ("leaves", "saved")])
        .where("depth IS NOT NULL AND leaves IS NOT NULL"))
    figures = (
        prefixes.select(shard, *keys, none.alias("leaves"), none.alias("saved"))
        .unionByName(nodes.select(shard, *keys, "leaves", "saved"))
        .unionByName(carried.select(shard, *keys, "leaves", "saved")))
    parts = figures.groupBy("shard").applyInArrow(
        lambda table: _add_up(table, block), "a long, b long, n_leaves long, saved_tokens long")
    return parts.groupBy("a", "b").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _ends(prefixes: DataFrame) -> DataFrame:
    """For each node, the hash of the ids of the conversations that end there."""
    last = prefixes.groupBy("id").agg(F.max(F.struct("depth", "a", "b")).alias("end"))
    lists = last.groupBy("end.a", "end.b", F.shiftright("id", 12).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("id")), lambda i: i.cast("string")), ",")
        .alias("ids"))
    return joined_sha256(lists, ["a", "b"], ["part"], "ids", ",").withColumnRenamed("sha256", "ends_sha256")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      id_col: str = "conv_id", block: int = 4096,
                      shard_rows: int = 500_000) -> DataFrame:
    """The trie of all conversations: one row for each distinct sequence of first turns.

    ``turns`` holds ``turn``, ``role`` and ``text`` of each conversation; ``conversations``
    may name further ones that have no turns. Members of a node are the conversations that
    begin with its turns; the root, at depth 0, has them all. Columns:

    * ``conv_id``, the smallest member, which with ``depth`` names the node;
      ``parent_conv_id``, that of the parent; ``n_convs``, the members; ``n_children``;
    * ``n_leaves``, the nodes without children in the subtree, and ``saved_tokens``, the bytes
      of text that the subtree holds once instead of once for each member;
    * ``ends_sha256``, the hash of the ids, in order and joined by commas, of the members that
      have no further turn.

    Ids are whole numbers. Turns without an id belong to no conversation and are left out.
    Turns go by number, NULL first; those with one number by a hash of role and text, so row
    order does not matter, and repeated rows are turns of their own. NULL role or text counts as
    empty. Further columns are ignored. Without conversations there are no rows.
    """
    turns = turns.select(
        F.col(id_col).cast("long").alias("id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).where("id IS NOT NULL")
    ids = turns.select("id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(id_col).cast("long").alias("id")))
    prefixes = _prefixes(turns, ids.where("id IS NOT NULL").distinct(), block)
    nodes = _nodes(prefixes)
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("id").alias("parent_conv_id"))
    return (
        nodes.join(_subtree_totals(prefixes, nodes, block, shard_rows), ["a", "b"])
        .join(_ends(prefixes), ["a", "b"], "left")
        .join(parents, ["up_a", "up_b"], "left")
        .select(F.col("id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
                "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")))
