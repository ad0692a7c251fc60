"""Document fingerprints from spot signatures, in Spark expressions alone.

Very common words stand all over ordinary prose and hardly anywhere in menus and lists. The chain
of content words after each run of common words is a signature. So are some of all chains, chosen
by their hash: they speak for texts with few common words, such as lists, code and other languages.
The set of a text's signatures is its fingerprint. Fingerprints are compared by Jaccard similarity,
which can only be high for sets of similar length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliocast.operators.ranking import running_total
from heliocast.session import materialize

# Very common English, German, French and Spanish words.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "das dem den der des die ein eine einen er es für im ist mit nicht sich sie und von zu "
    "au aux ce dans de du elle en est et il la le les par pas pour que qui sur un une "
    "al con del el la las los no para por se su una y").split()
CHAIN = 3  # content words in a signature
CHOSEN = 4  # one in so many of all chains is a signature wherever it stands
_BLOCK = 512  # neighbouring ids that share a window


def signatures(text: Column, anchors: Sequence[str] = ANCHORS, chain: int = CHAIN) -> Column:
    """The sorted set of hashed chains of ``chain`` content words (2 or 3).

    Chains after common words count, and of all others those whose hash is a multiple of
    ``CHOSEN``. The start of a text counts as a common word, and a chain may end early with the
    text, so every text with a content word has a signature. NULL and word-free texts have none.
    """
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    common = "|".join(sorted(set(anchors), key=lambda w: (-len(w), w)))
    spots = F.split(F.concat(F.lit(" "), F.trim(plain), F.lit(" ")), f" (?:{common})(?= )")
    spots = F.filter(spots, lambda part: F.length(part) > 1)

    def chains(parts: Column) -> Column:
        """Each part begins after common words; a short one goes on in the next ones."""
        return F.transform(parts, lambda part, i: F.hash(F.trim(F.substring_index(
            F.concat(part, *[F.coalesce(F.get(parts, i + k), F.lit("")) for k in range(1, chain)]),
            " ", chain + 1))))

    def chosen(words: Column) -> Column:
        """All chains of the text, thinned out by their hash."""
        every = F.transform(words, lambda word, i: F.hash(F.concat_ws(
            " ", word, *[F.get(words, i + k) for k in range(1, chain)])))
        return F.filter(every, lambda h: h % CHOSEN == 0)

    def both(parts: Column) -> Column:
        words = F.array(F.split(F.trim(F.array_join(parts, "")), " "))
        return F.concat(chains(parts), F.flatten(F.transform(words, chosen)))

    # One array in another, so that the text is split once and not for each of its parts.
    found = F.flatten(F.transform(F.array(spots), both))
    found = F.array_remove(F.array_distinct(found), F.hash(F.lit("")))
    return F.coalesce(F.sort_array(found), F.array().cast("array<int>"))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; two empty ones are equal."""
    shared = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(shared, F.size(a) + F.size(b) - shared), F.lit(1.0))


def fingerprint(found: Column) -> Column:
    """A signature set as text."""
    return F.array_join(found.cast("array<string>"), " ")


def similar_pairs(prints: DataFrame, threshold: float = 0.75, id_col: str = "doc_id",
                  set_col: str = "signatures") -> DataFrame:
    """Pairs (a, b, similarity) of texts whose signature sets reach ``threshold``.

    Equal sets are taken as one, named by their smallest id. Sets are partitioned by length, so
    that only those of the same or the next partition can reach the threshold. Within them, sets
    meet on their rarest signatures: two sets that are similar enough share one of the first
    (1 - threshold) of each. Empty sets and NULL ids are in no pair.
    """
    sets = materialize(prints.where(F.col(id_col).isNotNull() & (F.size(set_col) > 0)).groupBy(
        F.col(set_col).alias("found")).agg(F.min(id_col).alias("id")), "sets")
    rare = sets.select("id", F.explode("found").alias("s"))
    often = rare.groupBy("s").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ordered = rare.join(often, "s", "left").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "s"))).alias("o"))
    size = F.size("found")
    part = F.floor(F.log(size) / F.lit(-math.log(threshold)) + 1e-9).cast("int")
    first = (size - F.ceil(size * threshold - 1e-9) + 1).cast("int")
    heads = sets.join(ordered, "id").select(
        "id", size.alias("size"), part.alias("part"), F.explode(F.slice("o", F.lit(1), first)).alias("h"))
    heads = materialize(heads.where("h.n > 1").select("id", "size", "part", "h.s"), "heads")
    other = heads.withColumn("part", F.explode(F.array(F.col("part"), F.col("part") + 1)))
    a, b = heads.alias("a"), other.alias("b")
    close = F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * threshold - 1e-9
    met = a.join(b, (F.col("a.s") == F.col("b.s")) & (F.col("a.part") == F.col("b.part"))
                 & (F.col("a.id") != F.col("b.id")) & close)
    pairs = met.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
    left = sets.select(F.col("id").alias("a"), F.col("found").alias("fa"))
    right = sets.select(F.col("id").alias("b"), F.col("found").alias("fb"))
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", likeness(F.col("fa"), F.col("fb")).alias("similarity")).where(
        F.col("similarity") >= threshold)


def with_next(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``next``: the given columns of the row with the next higher ``id``.

    The last row gets the first. Rows are grouped by blocks of neighbouring ids, and the first
    row of each block visits the block before it, so no task sees more than one block at once.
    """
    rows = rows.withColumn("block", F.coalesce(F.floor(F.col("id") / _BLOCK), F.lit(-2**62)))
    firsts = materialize(rows.groupBy("block").agg(F.min("id").alias("first")), "blocks")
    ranked = materialize(running_total(firsts, ["block"], F.lit(1), name="rank"), "ranks")
    n = ranked.count()
    before = ranked.select(F.col("block").alias("to"), (F.pmod(F.col("rank") + 1, F.lit(max(n, 1)))).alias("rank"))
    visits = materialize(ranked.join(before, "rank").select("block", "first", "to"), "visits")
    tie = F.xxhash64(*columns)
    guests = rows.join(visits, "block").where(F.col("id").eqNullSafe(F.col("first")))
    guests = guests.withColumn("tie", tie).select(F.col("to").alias("block"), "id", "tie", *columns)
    order = Window.partitionBy("block").orderBy("guest", "id", "tie")
    both = rows.withColumn("tie", tie).select("block", "id", "tie", *columns).withColumn(
        "guest", F.lit(0)).unionByName(guests.withColumn("guest", F.lit(1)))
    return both.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("guest = 0").select(
        "id", *columns, "next")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text before and after its second half is replaced.

    The last half of a text's characters, rounded down, gives way to as many from the start of
    the next text by id (the first one follows the last). ``near_edited`` and ``near_next``
    compare the text's fingerprint with those of the edited and of the next text.
    NULL texts count as empty. Ids are integers; rows with equal ids follow in a fixed order.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).withColumn(
        "found", signatures(F.col("text")))
    pairs = with_next(rows, ["text", "found"]).withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                      F.substring(F.col("next.text"), F.lit(1), half))
    pairs = pairs.withColumn("edited", edited).withColumn("edited_found", signatures(F.col("edited")))
    return pairs.select(
        F.col("id").alias(id_col), "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("found")).alias("fingerprint"),
        fingerprint(F.col("edited_found")).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        likeness(F.col("found"), F.col("next.found")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table and of its edited texts."""
    return fingerprint_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
