"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters with what it and its character runs say about toxic training texts. The network
reads overlapping windows of words in both directions, attention pools each window, and a text is
as toxic as its worst window. Training and scoring are plain numpy.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from heliocast.llm.arrow_text import mix, text_slices
from heliocast.llm.language import fold, words

WINDOW = 32  # words that the network reads at once
STRIDE = 16  # words between the starts of two windows
HIDDEN = 8  # units per direction
INPUTS = 6  # numbers per word
PADDING = 0  # row of the inputs that stands for no word
BUCKETS = 2**20  # hash buckets for evidence
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_buckets(known: list[bytes]) -> np.ndarray:
    """Hash buckets of each word: itself first, then its runs of three to five bytes.

    Runs include a mark at both ends of the word. Places beyond the word hold bucket
    ``BUCKETS``, which never has any evidence.
    """
    width = max(map(len, known)) + 2
    letters = np.frombuffer(b"".join((b"^" + w + b"$").ljust(width, b"\0") for w in known),
                            np.uint8).reshape(-1, width).T.astype(np.uint64)
    whole = np.zeros(len(known), np.uint64)
    for column in letters:
        whole = np.where(column > 0, whole * _STEP + column, whole)
    found = [(mix(whole) % BUCKETS).astype(np.int32)]
    for size in (3, 4, 5):
        for at in range(width - size + 1):
            name = np.full(len(known), size, np.uint64)
            for column in letters[at:at + size]:
                name = name * _STEP + column
            found.append(np.where(letters[at + size - 1] > 0, mix(name) % BUCKETS, BUCKETS).astype(np.int32))
    return np.stack(found, axis=1)


def text_buckets(found: list[bytes]) -> np.ndarray:
    """The distinct buckets of all words of a text."""
    return np.unique(word_buckets(sorted(set(found)))) if found else np.zeros(0, np.int32)


def gather_evidence(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Smoothed log odds that each bucket lends to the toxic class, from texts' buckets."""
    base = min(max(labels.mean(), 1e-3), 1 - 1e-3) if len(labels) else 0.5
    seen = np.zeros((2, BUCKETS + 1))
    for found, label in zip(texts, labels):
        seen[int(label), found] += 1
    n = seen.sum(axis=0)
    share = (seen[1] + 3 * base) / (n + 3)
    odds = np.log(share / (1 - share)) - np.log(base / (1 - base))
    odds[(n < 2) | (np.abs(odds) < 0.5)] = 0
    odds[BUCKETS] = 0
    return odds.astype(np.float32)


def word_inputs(evidence: np.ndarray, known: list[bytes]) -> np.ndarray:
    """What the network sees of each word: evidence of the word and of its runs, and its length."""
    out = np.zeros((len(known), INPUTS), np.float32)
    lengths = np.array([len(w) for w in known])
    order = np.argsort(lengths, kind="stable")
    for at in range(0, len(order), 4096):
        rows = order[at:at + 4096]
        found = evidence[word_buckets([known[i] for i in rows])]
        runs = found[:, 1:]
        out[rows] = np.stack((found[:, 0], runs.max(axis=1), runs.min(axis=1),
                              runs.sum(axis=1) / (lengths[rows] + 1), lengths[rows] / 10,
                              np.ones(len(rows))), axis=1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def initial_weights(seed: int = 0) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    shape = {"W": (2, INPUTS, 3 * HIDDEN), "U": (2, HIDDEN, 3 * HIDDEN), "b": (2, 3 * HIDDEN),
             "A": (2 * HIDDEN, HIDDEN), "v": (HIDDEN,), "w": (2 * HIDDEN,), "c": (1,)}
    return {k: (random.normal(0, 0.3, s) if k not in "bc" else np.zeros(s)).astype(np.float32)
            for k, s in shape.items()}


def forward(weights: dict[str, np.ndarray], x: np.ndarray, mask: np.ndarray,
            keep: list | None = None) -> np.ndarray:
    """Logits of windows: ``x`` is (steps, windows, inputs), ``mask`` tells where words are."""
    steps, n, _ = x.shape
    h = np.zeros((steps, n, 2 * HIDDEN), np.float32)
    for side, order in enumerate((range(steps), range(steps - 1, -1, -1))):
        given = x @ weights["W"][side] + weights["b"][side]
        U, state = weights["U"][side], np.zeros((n, HIDDEN), np.float32)
        for t in order:
            gates = _sigmoid(given[t, :, :2 * HIDDEN] + state @ U[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[t, :, 2 * HIDDEN:] + (reset * state) @ U[:, 2 * HIDDEN:])
            update = update * mask[t, :, None]
            if keep is not None:
                keep.append((side, t, state, gates, update, reset, new))
            state = state + update * (new - state)
            h[t, :, side * HIDDEN:(side + 1) * HIDDEN] = state
    key = np.tanh(h @ weights["A"])
    weight = np.exp(np.where(mask > 0, key @ weights["v"], -30))
    weight /= weight.sum(axis=0) + 1e-20
    pooled = np.einsum("tn,tnh->nh", weight, h)
    if keep is not None:
        keep.append((h, key, weight, pooled))
    return pooled @ weights["w"] + weights["c"][0]


def gradients(weights: dict[str, np.ndarray], x: np.ndarray, mask: np.ndarray,
              labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss, back through pooling and both directions."""
    keep: list = []
    error = (_sigmoid(forward(weights, x, mask, keep)) - labels).astype(np.float32) / len(labels)
    h, key, weight, pooled = keep.pop()
    grad = {k: np.zeros_like(v) for k, v in weights.items()}
    grad["w"], grad["c"] = pooled.T @ error, error.sum(keepdims=True)
    d_pooled = error[:, None] * weights["w"]
    d_h = weight[:, :, None] * d_pooled
    d_weight = np.einsum("tnh,nh->tn", h, d_pooled)
    d_score = weight * (d_weight - (weight * d_weight).sum(axis=0)) * (mask > 0)
    grad["v"] = np.einsum("tn,tnk->k", d_score, key)
    d_key = d_score[:, :, None] * weights["v"] * (1 - key**2)
    grad["A"] = np.einsum("tnh,tnk->hk", h, d_key)
    d_h += d_key @ weights["A"].T
    d_state, last = None, None
    for side, t, state, gates, update, reset, new in reversed(keep):
        if side != last:
            d_state, last = np.zeros_like(state), side
        U = weights["U"][side]
        d_out = d_state + d_h[t, :, side * HIDDEN:(side + 1) * HIDDEN]
        d_new = d_out * update * (1 - new**2)
        d_held = d_new @ U[:, 2 * HIDDEN:].T
        d_gates = np.concatenate((d_out * (new - state) * mask[t, :, None], d_held * state), axis=1)
        d_gates *= gates * (1 - gates)
        d_all = np.concatenate((d_gates, d_new), axis=1)
        grad["W"][side] += x[t].T @ d_all
        grad["b"][side] += d_all.sum(axis=0)
        grad["U"][side][:, :2 * HIDDEN] += state.T @ d_gates
        grad["U"][side][:, 2 * HIDDEN:] += (reset * state).T @ d_new
        d_state = d_out * (1 - update) + d_held * reset + d_gates @ U[:, :2 * HIDDEN].T
    return grad


def windows_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of each window, for texts of ``counts`` words one after another.

    Windows overlap by half and cover every word; a text without words has one empty window.
    """
    many = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(counts)), many)
    place = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    return np.repeat(np.cumsum(counts) - counts, many) + place * STRIDE, text


def _steps(inputs: np.ndarray, rows: np.ndarray, first: np.ndarray, end: np.ndarray):
    """Network inputs of windows over ``rows``, which point into ``inputs``."""
    at = first + np.arange(WINDOW)[:, None]
    mask = at < end
    padded = np.append(rows, PADDING)
    return inputs[padded[np.where(mask, at, len(rows))]], mask.astype(np.float32)


class ToxicityModel(NamedTuple):
    evidence: np.ndarray
    weights: dict[str, np.ndarray]
    scale: tuple[float, float]  # from the worst window's logit to the text's


class _Inputs:
    """Inputs of each distinct word, worked out once."""

    def __init__(self, evidence: np.ndarray):
        self.evidence, self.known = evidence, {b"": PADDING}
        self.rows = np.zeros((1, INPUTS), np.float32)

    def look_up(self, texts: list[list[bytes]]) -> np.ndarray:
        fresh = [w for w in set().union(*texts) if w not in self.known] if texts else []
        if fresh:
            new = word_inputs(self.evidence, fresh)
            self.known.update(zip(fresh, range(len(self.rows), len(self.rows) + len(fresh))))
            self.rows = np.concatenate((self.rows, new))
        return np.array([self.known[w] for found in texts for w in found], np.int64)


def worst_windows(weights: dict[str, np.ndarray], inputs: _Inputs, texts: list[list[bytes]],
                  ) -> tuple[np.ndarray, np.ndarray]:
    """The highest window logit of each text, and the first word of that window."""
    counts = np.array([len(t) for t in texts])
    rows = inputs.look_up(texts)
    first, text = windows_of(counts)
    end = np.cumsum(counts)[text]
    logits = np.concatenate([
        forward(weights, *_steps(inputs.rows, rows, first[i:i + 2048], end[i:i + 2048]))
        for i in range(0, len(first), 2048)])
    order = np.lexsort((-logits, text))
    best = order[np.searchsorted(text[order], np.arange(len(texts)))]
    return logits[best], first[best]


def train(texts: list[list[bytes]], labels: np.ndarray, rounds: int = 5, steps: int = 80,
          batch: int = 256, seed: int = 0) -> ToxicityModel:
    """Fit evidence and network on labelled texts.

    Evidence comes from the other half of the texts than the one it is used on, so that the
    network learns how far to trust it. A toxic text teaches through its worst window, a clean
    one through its worst and a random window; each round looks for the worst ones anew.
    """
    buckets = [text_buckets(t) for t in texts]
    evidence = gather_evidence(buckets, labels)
    weights = initial_weights(seed)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(evidence, weights, (0.0, -4.0 if labels.sum() == 0 else 4.0))
    random = np.random.default_rng(seed)
    half = random.random(len(texts)) < 0.5
    sides = []
    for mine in (half, ~half):
        other = np.flatnonzero(~mine)
        known = gather_evidence([buckets[i] for i in other], labels[other])
        chosen = np.flatnonzero(mine)
        if len(chosen):
            sides.append((_Inputs(known), [texts[i] for i in chosen], labels[chosen]))
    # The first round looks at words with much evidence instead of a network that knows nothing.
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in weights.items()}
    done, tops = 0, []
    for turn in range(rounds):
        xs, masks, ys, tops = [], [], [], []
        for inputs, mine, truth in sides:
            counts = np.array([len(t) for t in mine])
            rows = inputs.look_up(mine)
            first, text = windows_of(counts)
            end = np.cumsum(counts)
            if turn == 0:
                x, mask = _steps(inputs.rows, rows, first, end[text])
                value = (x[:, :, 0] + x[:, :, 1]).max(axis=0)
                order = np.lexsort((-value, text))
                worst = first[order[np.searchsorted(text[order], np.arange(len(mine)))]]
            else:
                logits, worst = worst_windows(weights, inputs, mine)
                tops.append((logits, truth))
            clean = np.flatnonzero(truth == 0)
            other = first[np.searchsorted(text, clean)] + STRIDE * (
                random.random(len(clean)) * np.maximum(1, (counts[clean] - WINDOW) // STRIDE + 1)
            ).astype(int)
            for begin, of in ((worst, np.arange(len(mine))), (other, clean)):
                x, mask = _steps(inputs.rows, rows, begin, end[of])
                xs.append(x), masks.append(mask), ys.append(truth[of])
        x, mask, y = np.concatenate(xs, 1), np.concatenate(masks, 1), np.concatenate(ys)
        toxic, clean = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
        for _ in range(steps):
            some = np.concatenate((random.choice(toxic, batch // 3), random.choice(clean, batch - batch // 3)))
            grad = gradients(weights, x[:, some], mask[:, some], y[some])
            done += 1
            for k, (mean, square) in moments.items():  # Adam
                mean += 0.1 * (grad[k] - mean)
                square += 0.01 * (grad[k]**2 - square)
                weights[k] -= 0.01 * (mean / (1 - 0.9**done)) / (np.sqrt(square / (1 - 0.99**done)) + 1e-8)
    tops = [(worst_windows(weights, inputs, mine)[0], truth) for inputs, mine, truth in sides]
    return ToxicityModel(evidence, weights, _scale(
        np.concatenate([t[0] for t in tops]), np.concatenate([t[1] for t in tops])))


def _scale(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn the worst window's logit into the text's log odds."""
    slope, shift = 1.0, 0.0
    for _ in range(100):  # Newton steps of a slightly damped logistic regression
        p = _sigmoid(slope * logits + shift)
        w = p * (1 - p)
        g = np.array([((p - labels) * logits).sum() + 0.1 * (slope - 1), (p - labels).sum() + 0.01 * shift])
        hess = np.array([[(w * logits**2).sum() + 0.1, (w * logits).sum()], [(w * logits).sum(), w.sum() + 0.01]])
        step = np.clip(np.linalg.solve(hess, g), -1, 1)
        slope, shift = slope - step[0], shift - step[1]
    return max(float(slope), 0.0), float(shift)


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    rows.sort(key=lambda r: (r["id"], r["text"] or ""))
    model = train([words((r["text"] or "").encode()) for r in rows],
                  np.array([r["label"] for r in rows], np.float32).reshape(-1))
    yield pa.record_batch({"model": pa.array([pickle.dumps(model)], pa.binary())})


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = 3000,
                   id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   ) -> ToxicityModel:
    """Train on at most ``most`` labelled texts, drawn by a hash of their id and read whole.

    Up to half of them are toxic. Rows of ``labels`` with a NULL id or label are left out. Texts
    that repeat an id count one by one. One task trains; only the model comes back to the driver.
    """
    drawn = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
    chosen = None
    for label in (0, 1):
        some = drawn.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(most // 2)
        chosen = some if chosen is None else chosen.unionByName(some)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), F.xxhash64("text")).limit(most)
    learned = rows.coalesce(1).mapInArrow(_train, "model binary").first()
    return pickle.loads(learned["model"]) if learned else train([], np.zeros(0, np.float32))  # no labelled text


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        slope, shift = model.scale
        inputs = _Inputs(model.evidence)
        for batch in batches:
            for part in text_slices(batch.column(1), 1 << 19):
                if len(inputs.known) > 500_000:
                    inputs = _Inputs(model.evidence)
                texts = [words(raw) for _, raw in part.texts()]
                logits, _ = worst_windows(model.weights, inputs, texts)
                yield pa.record_batch({
                    "id": batch.column(0).slice(part.first, len(texts)),
                    "score": _sigmoid(slope * logits.astype(float) + shift)})
    return run


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1) of every row; every word of every text is read.

    The id may be of any type, a struct of all columns too.
    NULL and word-free texts get the score of an empty window.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("score", DoubleType())])
    return rows.mapInArrow(_score(shared), schema).withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text in ``documents``; fold 1 of 3 is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    scores = toxicity_scores(docs, learn_toxicity(docs, labels))
    return scores.select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
