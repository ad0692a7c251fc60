"""Language identification with unigram models that sum over all segmentations.

Each language has a probability for every piece of one fixed, public vocabulary. The chance of
a word is the sum over all ways to build it from pieces, found by the forward algorithm; a text
goes to the language that makes its words likeliest.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.llm.arrow_text import text_slices

LONGEST = 40  # bytes of a word scored at once; longer words are cut, and every part counts
_LETTERS = bytes(b if 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32
                 for b in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words(raw: bytes) -> list[bytes]:
    """Runs of letters (and bytes above ASCII) in lower case, A-Z only."""
    found = raw.translate(_LETTERS).split()
    if max(map(len, found), default=0) <= LONGEST:
        return found
    return [w[i:i + LONGEST] for w in found for i in range(0, len(w), LONGEST)]


class Pieces:
    """A vocabulary of byte strings that whole columns of candidates are looked up in."""

    BITS = 19

    def __init__(self, pieces: list[bytes]):
        self.longest = max(map(len, pieces))
        self.names = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            name = 0
            for byte in piece:
                name = (name * int(_STEP) + byte + 1) % 2**64
            self.names[i] = name
        self.size = len(pieces)
        self.tables = []
        left = np.arange(self.size)
        while len(left):  # pieces that fall on a taken place go to another table
            times = np.uint64(2 * len(self.tables) + 0xD1B54A32D192ED03)
            table = np.full(2**self.BITS, -1, np.int32)
            place = (self.names[left] * times) >> np.uint64(64 - self.BITS)
            table[place] = left
            self.tables.append((times, table))
            left = left[table[place] != left]

    def find(self, names: np.ndarray) -> np.ndarray:
        """The index of each named byte string, or ``size`` where it is no piece."""
        found = np.full(len(names), self.size)
        for times, table in self.tables:
            at = table[(names * times) >> np.uint64(64 - self.BITS)]
            hit = (at >= 0) & (self.names[at] == names)
            found[hit] = at[hit]
        return found


def public_pieces(model_file: str) -> list[bytes]:
    """Pieces of a sentencepiece vocabulary as bytes, and all single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    known = {model.id_to_piece(i).replace("▁", " ").encode()
             for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    return sorted(known | {bytes([b]) for b in range(256)})


def _matrix(group: list[bytes]) -> np.ndarray:
    """Words with the blank before them, as rows of equal length."""
    width = max(map(len, group)) + 1
    return np.frombuffer(b"".join(b" " + w.ljust(width - 1, b"\0") for w in group),
                         np.uint8).reshape(-1, width)


def _edges(pieces: Pieces, letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """From left to right: start, end, rows and pieces of all pieces found in the words."""
    for start in range(letters.shape[1]):
        name = np.zeros(len(letters), np.uint64)
        for end in range(start + 1, min(letters.shape[1], start + pieces.longest) + 1):
            name = name * _STEP + letters[:, end - 1] + np.uint64(1)
            found = pieces.find(name)
            rows = np.flatnonzero((found < pieces.size) & (letters[:, end - 1] > 0))
            if len(rows):
                yield start, end, rows, found[rows]


def word_chances(pieces: Pieces, chances: np.ndarray, known: list[bytes]) -> np.ndarray:
    """Log probability of each word in each language, over all its segmentations."""
    out = np.zeros((len(known), chances.shape[1]))
    order = np.argsort([len(w) for w in known], kind="stable")
    for at in range(0, len(order), 4096):
        rows = order[at:at + 4096]
        letters = _matrix([known[i] for i in rows])
        forward = np.zeros((letters.shape[1] + 1, len(rows), chances.shape[1]))
        forward[0] = 1
        for start, end, some, piece in _edges(pieces, letters):
            forward[end, some] += forward[start, some] * chances[piece]
        out[rows] = np.log(forward[(letters > 0).sum(axis=1), np.arange(len(rows))])
    return out


def fit_pieces(pieces: Pieces, counts: Counter, rounds: int = 4) -> np.ndarray:
    """Piece probabilities of one language by expectation maximisation over its words."""
    chance = np.full(pieces.size, 1 / pieces.size)
    known = sorted(counts, key=len)
    groups = [known[i:i + 4096] for i in range(0, len(known), 4096)]
    for _ in range(rounds):
        expected = np.full(pieces.size, 0.01)
        for group in groups:
            letters = _matrix(group)
            edges = list(_edges(pieces, letters))
            forward = np.zeros((letters.shape[1] + 1, len(group)))
            backward = np.zeros_like(forward)
            forward[0] = 1
            for start, end, some, piece in edges:
                forward[end, some] += forward[start, some] * chance[piece]
            length = (letters > 0).sum(axis=1)
            total = forward[length, np.arange(len(group))]
            backward[length, np.arange(len(group))] = [counts[w] for w in group] / total
            for start, end, some, piece in reversed(edges):
                flow = chance[piece] * backward[end, some]
                backward[start, some] += flow
                expected += np.bincount(piece, flow * forward[start, some], pieces.size)
        chance = expected / expected.sum()
    return chance


class LanguageModel(NamedTuple):
    languages: list[str]
    pieces: Pieces
    chances: np.ndarray  # piece x language


def learn_languages(labelled: DataFrame, model_file: str, per_language: int = 400,
                    id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Fit one unigram model per language on a bounded sample.

    About ``per_language`` texts of each language are drawn by a hash of their id, and read
    whole, one after the other. Rows without text or language are left out.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(2**30)).alias("draw"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    pieces = Pieces(public_pieces(model_file))
    languages = sorted(sizes)
    counts = {lang: Counter() for lang in languages}
    if languages:
        limit = F.create_map(*[F.lit(x) for lang in languages for x in (
            lang, int(2**30 * min(1.0, per_language / sizes[lang])))])
        sample = rows.where(F.col("draw") < limit[F.col("lang")])
        for lang, text in sample.select("lang", "text").toLocalIterator():
            counts[lang].update(words(text.encode()))
    chances = [fit_pieces(pieces, counts[lang]) for lang in languages]
    return LanguageModel(languages, pieces, np.array(chances).T.reshape(pieces.size, -1))


def _predict(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known: dict[bytes, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for batch in batches:
            for part in text_slices(batch.column(1)):
                if len(known) > 500_000:
                    known, scores = {}, scores[:0]
                texts = [words(raw) for _, raw in part.texts()]
                fresh = [w for w in set().union(*texts) if w not in known]
                if fresh and model.languages:
                    scores = np.concatenate((scores, word_chances(model.pieces, model.chances, fresh)))
                known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
                names, sure = [], []
                for found, (_, raw) in zip(texts, part.texts()):
                    name, score = None, 0.0
                    if found and model.languages and any(map(str.isalpha, raw.decode())):
                        total = scores[list(map(known.__getitem__, found))].sum(axis=0)
                        best = int(total.argmax())
                        name = model.languages[best]
                        score = float(1 / np.exp(total - total[best]).sum())
                    names.append(name or "und")
                    sure.append(score)
                yield pa.record_batch({
                    "id": batch.column(0).slice(part.first, len(names)),
                    "lang_pred": pa.array(names, pa.string()), "score": pa.array(sure, pa.float64())})
    return run


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Id, ``lang_pred`` and ``score`` (its probability among the languages) of every row.

    The whole text counts. NULL texts, and texts without a letter, are ``und`` with score 0;
    so is everything if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _predict(shared), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def fold(id_col: str, folds: int) -> Column:
    """A stable fold of each row, from the CRC-32 of its id written out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text in ``documents``; fold 2 of 4 is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.where(fold("doc_id", 4) != 2),
                            os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return predict_languages(docs, model).select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "lang_pred", "score")
