"""Toxicity and language models: gradients, segmentations, held-out accuracy and odd rows."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest

from heliocast.llm import language, toxicity


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    weights = {k: v.astype(float) for k, v in toxicity.initial_weights(1).items()}
    x, mask = rng.normal(size=(5, 4, toxicity.INPUTS)), np.ones((5, 4))
    mask[3:, 1] = 0
    y = np.array([0.0, 1, 1, 0])

    def loss():
        z = toxicity.forward(weights, x, mask)
        return np.mean(np.logaddexp(0, z) - y * z)

    found = toxicity.gradients(weights, x, mask, y)
    for name, values in weights.items():
        at = tuple(s // 2 for s in values.shape)
        values[at] += 1e-3
        high = loss()
        values[at] -= 2e-3
        assert found[name][at] == pytest.approx((high - loss()) / 2e-3, rel=0.02, abs=1e-4)
        values[at] += 1e-3


def test_windows_cover_every_word():
    counts = np.array([0, 1, 32, 33, 100])
    first, text = toxicity.windows_of(counts)
    begin = np.cumsum(counts) - counts
    for i, n in enumerate(counts):
        seen = {w for f in first[text == i] for w in range(f, f + toxicity.WINDOW)}
        assert set(range(begin[i], begin[i] + n)) <= seen


def made_up(rng, toxic):
    """Invented words; invented insults share a stem, most with an ending of their own."""
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 8))) for _ in range(rng.randrange(5, 300))]
    for _ in range(3 * toxic):
        words[rng.randrange(len(words))] = "zark" + "".join(rng.choice("aeio") for _ in range(3))
    return " ".join(words)


def test_toxicity_is_learned_from_stems(spark):
    rng = random.Random(7)
    rows = [(i, made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(None, None), (1, ""), (2, "?"), (3, "a" * 5000)], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(table, model).collect()}
    right = [(scores[i] >= 0.7) == bool(y) for i, _, y in rows if i >= 600]
    assert np.mean(right) > 0.95
    assert all(0 <= r["score"] < 0.7 for r in toxicity.toxicity_scores(odd, model).collect())


def test_toxicity_without_labels(spark):
    table = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = toxicity.learn_toxicity(table, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.toxicity_scores(table, model).first()["score"] < 0.1


def test_word_chance_sums_all_segmentations():
    names = sorted([b" ", b"a", b"b", b"ab", b" a", b"ba", b" ab"])
    pieces = language.Pieces(names)
    chance = np.linspace(0.05, 0.3, len(names))
    word = b" abab"
    total = 0.0
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
        parts = [word[a:b] for a, b in zip([0, *ends], ends)]
        total += np.prod([chance[names.index(p)] if p in names else 0 for p in parts])
    got = language.word_chances(pieces, chance[:, None], [b"abab"])
    assert np.exp(got[0, 0]) == pytest.approx(total)
    assert language.fit_pieces(pieces, Counter({b"abab": 3})).sum() == pytest.approx(1)


def test_languages_on_held_out_texts(spark):
    rng = random.Random(3)
    kinds = {"north": ["skog", "fjell", "snø", "ikke", "hverdag"], "south": ["playa", "sol", "mañana", "quiere", "casa"]}
    rows = [(i, " ".join(rng.choice(kinds[k]) for _ in range(rng.randrange(1, 30))), k)
            for i in range(200) for k in [rng.choice(sorted(kinds))]]
    odd = [(900, None, "north"), (901, "12 — 7!", "south"), (902, "", None), (903, "playa" * 900, None)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.learn_languages(table.where("doc_id < 100"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict_languages(table, model).collect()}
    assert np.mean([got[i] == k for i, _, k in rows if i >= 100]) > 0.98
    assert [got[i] for i in (900, 901, 902, 903)] == ["und", "und", "und", "south"]


def test_toxicity_is_trained_in_a_task(spark, monkeypatch):
    def here(*_):
        raise AssertionError("training ran on the driver")

    monkeypatch.setattr(toxicity, "train", here)
    table = spark.createDataFrame([(1, "good words", 0), (2, "bad words", 1)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert np.isfinite(model.scale).all()
