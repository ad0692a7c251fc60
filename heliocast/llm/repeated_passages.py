"""Removal of byte passages that occur again anywhere in a corpus.

A suffix array would put equal passages side by side. Here, only their buckets are needed:
positions whose next ``length`` bytes are equal. They are found by bucket-pointer refinement.
Identifiers of short grams are doubled into identifiers of 128-byte grams, each from two
identifiers of the previous round. A sample of positions starts out in the bucket of its own
gram; buckets with more than one member are refined by the identifiers found at later offsets,
first for ranges of neighbouring positions at once, then for ever smaller ranges. Only what is
still unsettled goes on, with one witness for each kind of settled range that it may equal. Spark groups and counts the buckets; none is gathered in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.llm.arrow_text import Slice, mix, text_slices
from heliocast.session import materialize

GRAM = 128  # bytes of the grams whose identifiers name buckets
SEED_GRAM = 16  # bytes of the grams that choose the sampled positions
STEPS = (128, 16, 1)  # positions that one refinement settles together
NO_ID = -(2**63)  # stands for a NULL document id
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS = mix(np.arange(1, 64, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)


def gram_ids(data: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """Identifiers of the bytes from every position, for gram sizes that are powers of two.

    A gram's identifier comes from those of its halves, so each round reuses the last one.
    """
    ids, have, out = _LETTERS[data], 1, []
    factor = 0x9E3779B97F4A7C15
    for size in sizes:
        while have < size:
            longer = ids * np.uint64(factor)
            longer[:-have] += ids[have:]
            ids, have, factor = longer, have * 2, factor * factor % 2**64
        out.append(mix(ids))
    return out


def _sample(part: Slice, length: int) -> tuple[np.ndarray, ...]:
    """Cells of neighbouring positions: text, first and last position, and their anchor.

    The anchor of a position is the smallest short gram in the first ``reach`` bytes of the
    passage that starts there. It depends on the passage alone, so equal passages have equal
    anchors at equal distances.
    """
    reach = length - GRAM + 1
    short, ids = gram_ids(part.data, SEED_GRAM, GRAM)
    ranked = (short >> np.uint64(32) << np.uint64(32)) | np.arange(len(short), dtype=np.uint64)
    padded = np.full(-(-len(short) // reach) * reach + reach, 2**64 - 1, np.uint64)
    padded[:len(ranked)] = ranked
    blocks = padded.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    anchor = np.minimum(ahead[:len(short)], behind[reach - 1:reach - 1 + len(short)])
    text = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
    starts = np.flatnonzero(np.arange(len(short)) + length <= part.bounds[1:][text])
    anchor, text = (anchor[starts] & np.uint64(2**32 - 1)).astype(np.int64), text[starts]
    first = np.flatnonzero(np.concatenate((
        [True], (np.diff(anchor) != 0) | (np.diff(text) != 0)))[:len(starts)])
    last = np.concatenate((first[1:], [len(starts)])) - 1
    return text[first], starts[first], starts[last], anchor[first], ids[anchor[first]]


def _sampled(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(2)):
                if len(part.data) < length:
                    continue
                text, first, last, anchor, bucket = _sample(part, length)
                base = part.bounds[text]
                rows = pa.array(text + part.first)
                yield pa.record_batch({
                    "id": batch.column(0).take(rows), "mark": batch.column(1).take(rows),
                    "anchor": (anchor - base).astype(np.int32),
                    "near": (anchor - last).astype(np.int32),
                    "far": (anchor - first).astype(np.int32),
                    "bucket": bucket.view(np.int64)})
    return run


def _joined(ids: np.ndarray, begin: np.ndarray, size: int, turn: int) -> np.ndarray:
    """One identifier for ``size`` bytes from each position, from those at later offsets."""
    total = np.zeros(len(begin), np.uint64)
    offsets = [*range(0, size - GRAM, GRAM), size - GRAM]
    for k, offset in enumerate(offsets):
        total = mix(total + ids[begin + offset] * _FACTORS[2 * k + turn])
    return total.view(np.int64)


def _refined(length: int, step: int):
    """Cut each text's open ranges at multiples of ``step`` and name the buckets of each piece.

    ``core`` names the bytes that all passages of a piece share, ``whole`` and ``whole2`` all
    bytes that they cover. A piece whose covered bytes leave the text has no ``whole``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column(3)
            for part in text_slices(batch.column(2)):
                ids, = gram_ids(part.data, GRAM)
                rows = ranges.slice(part.first, len(part.bounds) - 1)
                anchor, near, far, witness = (np.asarray(f, np.int64) for f in rows.flatten().flatten())
                text = np.repeat(np.arange(len(rows)), rows.value_lengths())
                count = far // step - near // step + 1
                of = np.repeat(np.arange(len(anchor)), count)
                place = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
                low = (near[of] // step + place) * step  # piece: distances low..low+step-1
                base, end = part.bounds[text[of]], part.bounds[text[of] + 1]
                a = anchor[of] + base
                core = _joined(ids, a - low, length - step + 1, 0)
                wide = length + step - 1
                begin = a - low - step + 1
                inside = (begin >= base) & (begin + wide <= end)
                whole = np.zeros((2, len(of)), np.int64)
                for k in (0, 1):
                    whole[k, inside] = _joined(ids, begin[inside], wide, k)
                names = pa.array(text[of] + part.first)
                yield pa.record_batch({
                    "id": batch.column(0).take(names), "mark": batch.column(1).take(names),
                    "anchor": anchor[of].astype(np.int32),
                    "near": np.maximum(near[of], low).astype(np.int32),
                    "far": np.minimum(far[of], low + step - 1).astype(np.int32),
                    "witness": witness[of].astype(np.int32),
                    "low": low.astype(np.int32), "core": core,
                    "whole": pa.array(whole[0], mask=~inside),
                    "whole2": pa.array(whole[1], mask=~inside)})
    return run


def merge_runs(begins: Sequence[int], ends: Sequence[int]) -> list[tuple[int, int]]:
    """Maximal runs of the bytes that the given half-open ranges cover."""
    runs: list[tuple[int, int]] = []
    for begin, end in sorted(zip(begins, ends)):
        if runs and begin <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((begin, end))
    return runs


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(2)):
            removed, spans, sums = [], [], []
            for row, raw in part.texts():
                begins, ends = batch.column(3).slice(row, 1).flatten().flatten()
                runs = merge_runs(begins.to_pylist(), ends.to_pylist())
                digest, at = hashlib.sha256(), 0
                for begin, end in runs:
                    digest.update(raw[at:begin])
                    at = end
                digest.update(raw[at:])
                removed.append(sum(e - b for b, e in runs))
                spans.append([{"begin": b, "end": e} for b, e in runs])
                sums.append(digest.hexdigest())
            n = len(sums)
            yield pa.record_batch({
                "id": batch.column(0).slice(part.first, n), "mark": batch.column(1).slice(part.first, n),
                "n_removed": pa.array(removed, pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))),
                "kept_sha256": pa.array(sums, pa.string())})


def _shared(rows: DataFrame, *key: str) -> DataFrame:
    """The buckets with more than one member."""
    return rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")


def repeated_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """What is left of each text without bytes in ``length``-byte strings that start elsewhere.

    Texts are UTF-8 bytes, and passages don't cross them. Occurrences may overlap and may lie
    in the same text. Returns id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` of the remaining bytes, and the removed ``spans`` (byte offsets,
    end exclusive). ``length`` is at least 256.

    NULL and short texts lose nothing. Repeated rows are copies of each other: each counts as
    another place for the other, and comes back. Ids may be NULL.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM} bytes")
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))
    key = ["id", "mark"]
    cells = materialize(rows.where(F.octet_length("text") >= length).mapInArrow(
        _sampled(length), "id long, mark long, anchor int, near int, far int, bucket long"), "cells")
    open_cells = cells.join(_shared(cells, "bucket"), "bucket", "left_semi")

    def by_text(ranges: DataFrame, *columns: str) -> DataFrame:
        return ranges.groupBy(*key).agg(F.collect_set(F.struct(*columns)).alias("ranges"))

    span = ["anchor", "near", "far", "witness"]
    ranges = by_text(open_cells.withColumn("witness", F.lit(0)), *span)
    texts = materialize(rows.join(ranges, key), "texts")
    found = None
    for step in STEPS:
        source = texts if step == STEPS[0] else texts.drop("ranges").join(ranges, key)
        pieces = materialize(source.select(*key, "text", "ranges").mapInArrow(
            _refined(length, step),
            "id long, mark long, anchor int, near int, far int, witness int, low int, core long, "
            "whole long, whole2 long"), "pieces")
        bucket, whole = ["low", "core"], ["low", "whole", "whole2"]
        alive = pieces.join(_shared(pieces, *bucket), bucket, "left_semi")
        shared = _shared(pieces.where("whole is not null"), *whole).withColumn("shared", F.lit(True))
        alive = materialize(alive.join(shared, whole, "left"), "refined")
        done = alive.where("shared and witness = 0").select(
            *key, (F.col("anchor") - F.col("far")).alias("begin"),
            (F.col("anchor") - F.col("near") + length).alias("end"))
        found = done if found is None else found.unionByName(done)

        # Unsettled pieces may equal parts of settled ones: one of each kind stays as a witness.
        unsettled = alive.where("shared is null and witness = 0")
        settled = alive.where("shared or witness = 1").join(
            unsettled.select(*bucket).distinct(), bucket, "left_semi")
        fields = F.struct(*key, *span[:3])
        kinds = settled.where("whole is not null").groupBy(*whole).agg(
            F.min(fields).alias("piece")).select("piece.*")
        witnesses = kinds.unionByName(settled.where("whole is null").select(*key, *span[:3]))
        ranges = by_text(unsettled.select(*key, *span).unionByName(
            witnesses.withColumn("witness", F.lit(1))), *span)

    cut = texts.dropDuplicates(key).drop("ranges").join(by_text(found, "begin", "end"), key)
    cut = cut.select(*key, "text", "ranges").mapInArrow(
        _cut, "id long, mark long, n_removed long, spans array<struct<begin: int, end: int>>, "
              "kept_sha256 string")
    whole = rows.select(
        *key, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("sha256"))
    return whole.join(cut, key, "left").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"), "spans")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table without 400-byte passages that occur again."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
