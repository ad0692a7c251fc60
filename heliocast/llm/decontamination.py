"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Test questions and answers are normalised to lower-case words and cut into windows. All windows
go into an automaton that each normalised text runs through once; the words it hits are mapped
back to their place in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from heliocast.llm.arrow_text import text_slices
from heliocast.session import materialize

# ASCII letters in lower case, digits and all bytes above ASCII make words; the rest parts them.
_PLAIN = bytes(
    b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32
    for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


def windows(text: str | None, size: int) -> list[str]:
    """Runs of ``size`` words (or all words, if fewer) with a blank on either side."""
    found = [w.decode("latin-1") for w in words(text)]
    return [f" {' '.join(found[i:i + size])} " for i in range(max(1, len(found) - size + 1))] if found else []


def _automata(items: DataFrame, size: int, block: int) -> Iterator[ahocorasick.Automaton]:
    """Automata over all windows, each for items of about ``block`` characters of windows."""
    known: dict[str, set[str]] = {}
    length = 0

    def build() -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for window, names in known.items():
            automaton.add_word(window, (window.count(" ") - 1, sorted(names)))
        automaton.make_automaton()
        return automaton

    for name, text in items.toLocalIterator():
        for window in windows(text, size):
            length += 0 if window in known else len(window)
            known.setdefault(window, set()).update([] if name is None else [name])
        if length > block:
            yield build()
            known, length = {}, 0
    if known:
        yield build()


def _scan(shared: Broadcast | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value if shared else None
        for batch in batches:
            for part in text_slices(batch.column(2)):
                counts, items, spans = [], [], []
                for _, raw in part.texts():
                    plain = raw.translate(_PLAIN)
                    found = plain.split()
                    counts.append(len(found))
                    line = f" {b' '.join(found).decode('latin-1')} "
                    hits = list(automaton.iter(line)) if automaton and found else []
                    items.append(sorted({name for _, (_, names) in hits for name in names}))
                    spans.append(_places(raw, plain, line, hits) if hits else [])
                n = len(counts)
                yield pa.record_batch({
                    "row": batch.column(0).slice(part.first, n), "id": batch.column(1).slice(part.first, n),
                    "n_words": pa.array(counts, pa.int64()),
                    "items": pa.array(items, pa.list_(pa.string())),
                    "words": pa.array(spans, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))})
    return run


def _places(raw: bytes, plain: bytes, line: str, hits: list) -> list[dict[str, int]]:
    """Where the hit words stand in the original text, in characters, end exclusive."""
    blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    change = np.zeros(len(blanks) + 1, np.int64)
    last = np.searchsorted(blanks, [end for end, _ in hits])
    np.add.at(change, last, -1)
    np.add.at(change, last - [size for _, (size, _) in hits], 1)
    hit = np.flatnonzero(np.cumsum(change) > 0)
    inside = np.concatenate(([False], np.frombuffer(plain, np.uint8) != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)[hit]
    chars = np.concatenate(([0], np.cumsum(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)))
    return [{"begin": int(b), "end": int(e)} for b, e in chars[edges]]


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                   block: int = 20_000_000) -> DataFrame:
    """Every document with ``n_words``, the ``items`` found in it and the hit ``words``.

    An item is found where ``window`` of its consecutive words (all, if it has fewer) follow
    each other in a text; case and punctuation don't count. ``words`` holds the character
    offsets of each word in such a place, ``items`` the ids as sorted strings.

    Items of up to ``block`` characters of windows make one automaton, which is broadcast. A
    larger benchmark makes several, and texts are scanned once for each; results are the same.
    The document id may be of any type, a struct of all columns too. NULL texts have no words. Items without an id hit words but aren't listed.
    """
    spark = docs.sparkSession
    rows = docs.select(F.lit(None).cast("long").alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"))
    listed = items.select(F.col(item_col).cast("string"), F.col(item_text_col))
    place = StructType([StructField("begin", IntegerType()), StructField("end", IntegerType())])
    schema = StructType([
        StructField("row", LongType()), StructField("id", rows.schema["id"].dataType),
        StructField("n_words", LongType()), StructField("items", ArrayType(StringType())),
        StructField("words", ArrayType(place))])
    shared = [spark.sparkContext.broadcast(a) for a in _automata(listed, window, block)]
    if len(shared) > 1:
        rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "numbered")
    found = None
    for automaton in shared or [None]:
        part = rows.mapInArrow(_scan(automaton), schema)
        found = part if found is None else found.unionByName(part)
    if len(shared) > 1:
        found = found.groupBy("row").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"),
            *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
              for c in ("items", "words")])
    return found.select(F.col("id").alias(id_col), "n_words", "items", "words")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document of the ``documents`` table stands in ``benchmark`` items."""
    found = benchmark_hits(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.size("words").cast("long")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"), F.col("words").alias("hit_words"))
