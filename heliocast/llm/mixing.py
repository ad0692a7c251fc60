"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.operators.ranking import running_total
from heliocast.session import materialize, settle

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``sizes`` (source, source_size, ...) with ``target``: the words that each source may give.

    Sources take ``weights`` in turn, in code point order with NULL last, and share the size
    of them all. No target is above ``most`` times its source; what is over goes to the
    others by weight, again and again until no target is above.
    """
    ranked = running_total(sizes.withColumn("_null", F.col("source").isNull()),
                           ["_null", "source"], F.lit(1), name="rank")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    shares = materialize(ranked.select(
        *sizes.columns, F.get(turn, (F.col("rank") % len(weights)).cast("int")).alias("w"),
        (F.col("source_size") * F.lit(float(most))).alias("most")), "sources")
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # the words for each unit of weight, once full sources have given their most
        over = F.col("w") * level >= F.col("most")
        left, weight, now = shares.agg(
            F.lit(float(total)) - F.coalesce(F.sum(F.when(over, F.col("most"))), F.lit(0.0)),
            F.sum(F.when(~over, F.col("w"))), F.count_if(over)).first()
        if now == full or not weight:
            break
        level, full = left / weight, now
    return shares.select(*sizes.columns,
                         F.least("most", F.col("w") * level).alias("target"))


def pareto_order(draw: Column, inclusion: Column) -> Column:
    """Random odds divided by inclusion odds; the lowest come first."""
    return draw / (1 - draw) * (1 - inclusion) / inclusion


def _ranked(sized: DataFrame, sources: DataFrame, typical: int) -> DataFrame:
    """Documents with the figures of their source, their ``order`` and whether a cut takes them.

    A cut takes the documents of a source that have at most ``gap`` words and come no later than ``last``.
    """
    length = F.col("size") / (F.col("size") + F.lit(typical))
    draw = (F.pmod("drawn", F.lit(2**40)) + 0.5) / F.lit(float(2**40))
    part = F.col("rate") - F.floor("rate")
    chance = part + F.least(part, 1 - part) * (length - F.col("mean_length"))
    at = F.struct("order", "drawn", "place")
    return (
        sized.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("order", pareto_order(draw, F.greatest(chance, F.lit(1e-12))))
        .withColumn("sampled", (F.col("size") > 0) & F.exists(
            "cuts", lambda cut: (F.col("size") <= cut["gap"]) & (at <= cut["last"]))))


def _source_cuts(sized: DataFrame, weights: Sequence[float], most: float, passes: int, typical: int) -> DataFrame:
    """One row per source: its size, target, and the cuts that sample its documents."""
    length = F.col("size") / (F.col("size") + F.lit(typical))
    targets = source_targets(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        # Millionths, so that the sum doesn't depend on the order of rows.
        F.sum(F.round(length * F.col("size") * 1_000_000).cast("decimal(38,0)")).alias("lengths")), weights, most)
    mean_length = F.try_divide(F.col("lengths").cast("double") / 1_000_000, "source_size")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    last = "struct<order: double, drawn: bigint, place: bigint>"
    sources = materialize(targets.select(
        "source", "source_size", "target", F.coalesce(mean_length, F.lit(0.0)).alias("mean_length"),
        rate.alias("rate"),
        # Words that the source still lacks after its whole copies.
        (F.col("target") - F.floor(rate) * F.col("source_size")).alias("gap"),
        F.array().cast(f"array<struct<gap: double, last: {last}>>").alias("cuts")), "targets")
    for _ in range(passes):
        fits = _ranked(sized, sources, typical).where("size > 0 and size <= gap and not sampled").select(
            "source", "order", "drawn", "place", "size", "gap")
        placed = running_total(fits, ["order", "drawn", "place"], "size", by=["source"])
        # Once one document doesn't fit, none after it does, so the last one taken tells them all.
        taken = placed.where("before + size <= gap").groupBy(F.col("source").alias("s")).agg(
            F.sum("size").alias("used"), F.max(F.struct("order", "drawn", "place")).alias("last"))
        cut = F.array(F.struct("gap", "last"))
        sources = materialize(sources.join(taken, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "mean_length", "rate",
            (F.col("gap") - F.coalesce("used", F.lit(0))).alias("gap"),
            F.when(F.col("last").isNull(), F.col("cuts")).otherwise(F.concat("cuts", cut)).alias("cuts")), "gaps")
    return sources


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: Sequence[float] = (1, 2, 3),
                most: float = 3.0, seed: int = 0, passes: int = 3,
                keep: Sequence[str] = (), typical: int = 200, key_col: str | None = None) -> DataFrame:
    """One row per document with ``copies``: how often the mix takes it.

    A source whose target is r times its size gives every document floor(r) times. The rest
    is sampled: documents are ranked by random odds divided by inclusion odds, and the lowest
    are taken as long as they fit the words still wanted. A long document may not fit where
    later ones do, so the words left over are filled in ``passes`` passes. ``taken`` counts a
    document's words with repeats, and never exceeds ``most`` (a whole number) times its size.

    Longer documents are likelier to be sampled: a document's chance lies above or below that of
    its source by how its length compares, one of ``typical`` words standing half way between none
    and endless. Chances times sizes still add up to the words wanted.

    Draws depend on ``seed``, id and text alone, so reruns agree in whatever order rows come. NULL texts have no words and
    are never sampled; NULL sources form a source. Repeated rows are separate documents.
    The columns ``keep`` of ``docs`` are returned too. They are written out once with the sizes,
    unless ``key_col`` names a column of integers that tells rows apart and is the same in every
    read: then ``docs`` are read again instead, so that whole texts may be kept without moving them.
    """
    measured = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(id_col, text_col, F.lit(seed)).alias("drawn"),
        (F.monotonically_increasing_id() if key_col is None else F.col(key_col).cast("long")).alias("place"), *keep)
    if key_col is None:
        measured = materialize(measured, "sizes")

    def cuts() -> DataFrame:
        sized = measured if key_col is None else materialize(measured.drop(*keep), "sizes")
        return _source_cuts(sized, weights, most, passes, typical)

    copies = (F.floor("rate") + F.col("sampled").cast("int")).cast("int")
    return _ranked(measured, settle(docs.sparkSession, cuts, "cuts"), typical).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (copies * F.col("size")).cast("long").alias("taken"), copies.alias("copies"), *keep)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the mix takes of every document of the ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
