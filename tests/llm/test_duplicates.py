"""Near duplicates and repeated passages against brute force on small made-up texts."""

import hashlib
import random
import re

import pytest

from heliocast.llm import components
from heliocast.llm.components import connected_components
from heliocast.llm.near_duplicates import near_duplicates, trees_for
from heliocast.llm.repeated_passages import repeated_passages

SCHEMA = "doc_id long, text string, component_id string, row int"  # clashing extra columns


def made_up(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def corpus():
    """A family of near copies round the limit, exact copies, and odd rows."""
    rng = random.Random(4)
    base = made_up(rng, 200)
    texts = [base, base, base.upper(), *[edited(rng, base, k % 9) for k in range(40)]]
    texts += [made_up(rng, 120) for _ in range(20)]
    texts += [None, "", " \n\t", "one two", "ONE two", "one two three four five", "x " * 3000]
    rows = [(3 * i + 1, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "?", 0) for i, t in rows], SCHEMA)


def smallest_linked(links, ids):
    root = {i: i for i in ids}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def shingles(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    rows = corpus()
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = smallest_linked(links, sets)
    got = near_duplicates(frame(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_small_nodes_branch_to_the_same_result(spark):
    docs = frame(spark, corpus())
    whole = {tuple(r) for r in near_duplicates(docs).collect()}
    assert {tuple(r) for r in near_duplicates(docs, small_node=100).collect()} == whole


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
    got = near_duplicates(frame(spark, [(None, "a b c"), (2, "a b c"), (2, "a b c")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in got if r["doc_id"]) == [
        (2, 2, True), (2, 2, True)]
    assert [(r["component_id"], r["kept"]) for r in got if r["doc_id"] is None] == [(None, True)]


def test_more_recall_takes_more_trees():
    assert trees_for(0.75, 0.9) < trees_for(0.75, 0.9999)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in got} == {
        **{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 150)}}


def test_few_links_take_no_passes_and_agree_with_many(spark, monkeypatch):
    rng = random.Random(8)
    links = [(rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(130)]
    table = spark.createDataFrame([*links, (None, 3), (4, None), (999, 999)], "a long, b long")
    written, write = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, name: written.append(name) or write(df, name))
    few = {tuple(r) for r in connected_components(table).collect()}
    assert len(written) == 1
    links = [(a, b) for a, b in links if a != b]
    assert few == set(smallest_linked(links, {i for link in links for i in link}).items())
    assert {tuple(r) for r in connected_components(table, few=0).collect()} == few
    assert connected_components(table.limit(0)).count() == 0


def kept_bytes(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = {}
    for _, b in texts:
        for k in range(len(b) - length + 1):
            seen[b[k:k + length]] = seen.get(b[k:k + length], 0) + 1
    out = []
    for i, b in texts:
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        rest = bytes(x for x, g in zip(b, gone) if not g)
        out.append((i, len(b), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(rest).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [256, 400])
def test_repeated_passages_match_all_positions(spark, length):
    rng = random.Random(length)
    shared = made_up(rng, 130)
    rows = corpus() + [
        (1000, "é" * 700), (1001, made_up(rng, 50) + shared + made_up(rng, 50)), (1002, shared),
        (1003, shared[:length] + "?" + shared[1:length]), (1004, shared[5:length + 5]),
        (1005, "abc" * 300), (None, shared), (1002, shared)]
    got = repeated_passages(frame(spark, rows), length=length).drop("spans").collect()
    assert sorted(map(tuple, got), key=str) == kept_bytes(rows, length)


def test_repeated_passages_of_an_empty_table(spark):
    assert repeated_passages(frame(spark, [])).count() == 0
