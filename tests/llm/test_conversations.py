"""The conversation trie and repair against brute force, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import numpy as np

from heliocast.llm.conversation_repair import _walk, conversation_repairs, repair_conversations
from heliocast.llm.conversation_trie import conversation_trie
from heliocast.llm.slot_tables import SlotTable

TURNS = "conv_id long, turn int, role string, text string, id string, place int, depth int"


def turns_table(spark, conversations: dict[int | None, list[tuple]]):
    """Rows of all conversations, with further columns that share names with inner ones."""
    rows = [(c, *turn, "x", 1, 2) for c, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS).repartition(3)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    rows = set()

    def add(node: tuple) -> tuple[int, int]:
        below = [add(child) for child in children[node]]
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below)
        if node:
            saved += (len(members[node]) - 1) * len(node[-1][1].encode())
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(below), leaves, saved, sha(ends)))
        return leaves, saved

    add(())
    return rows


def test_trie_equals_brute_force(spark):
    draw = random.Random(5)
    conversations = {c: [(draw.choice("ua"), draw.choice(["", "é", "yes"])) for _ in range(draw.randrange(6))]
                     for c in range(-2, 60)}
    conversations[70] = conversations[71] = [("u", "on"), ("a", "on")] * 11
    conversations[72] = conversations[70][:9] + [("a", "off")] * 9
    numbered = {c: [(i, *turn) for i, turn in enumerate(turns)] for c, turns in conversations.items()}
    numbered[None] = [(0, "u", "left out")]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    want = trie(conversations)
    for block, shard_rows in ((4096, 500_000), (4, 40)):
        got = conversation_trie(turns_table(spark, numbered), ids, block=block, shard_rows=shard_rows)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_trie_of_null_and_repeated_turns(spark):
    turns = {1: [(None, None, None), (0, "u", "a"), (0, "u", "a")], 2: [(None, "", "")]}
    want = trie({1: [("", ""), ("u", "a"), ("u", "a")], 2: [("", "")]})
    assert set(map(tuple, conversation_trie(turns_table(spark, turns)).collect())) == want
    assert conversation_trie(turns_table(spark, {})).count() == 0


def test_slots_have_no_gaps_and_tell_digests_apart():
    draw = np.random.default_rng(3)
    digests = draw.integers(0, 40, (2000, 2)).astype(np.uint64)
    table = SlotTable(digests)
    distinct = {tuple(d) for d in digests.tolist()}
    assert sorted(set(table.slots)) == list(range(len(distinct)))
    assert (table.digests[table.slots] == digests).all()
    assert (table.find(digests) == table.slots).all()
    assert (table.find(digests + np.uint64(100)) == -1).all()


STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def cheapest(turns: list[tuple[str, str]]) -> tuple:
    """Faults, least cost, first letters and outcome, by a search over all sequences of edits."""
    seen, faults = set(), []
    for turn in turns:
        body = turn[1].strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if turn in seen
                      else "truncated" if body[-1] not in ".!?" else "")
        seen.add(turn)
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in (0, 3):
            return (*map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, out)
        for role in ("user", "assistant"):
            then = STEPS.get((state, role[0]))
            if then:
                heapq.heappush(heap, (cost + 2, audit + "I", i, then, (*out, (role, ""))))
                if i < len(turns) and faults[i] in ("", "truncated"):
                    heapq.heappush(heap, (cost + 2 + bool(faults[i]), audit + "R", i + 1, then,
                                          (*out, (role, turns[i][1]))))
        if i < len(turns):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state, out))
            then = STEPS.get((state, initials[i]))
            if then and faults[i] in ("", "truncated"):
                heapq.heappush(heap, (cost + bool(faults[i]), audit + "K", i + 1, then, (*out, turns[i])))


def made_up(draw: random.Random, n: int) -> list[tuple[str, str]]:
    # Invented turns with deliberate faults.
    return [(draw.choice(["user", "assistant", "system", "tool", ""]),
             draw.choice(["", " \n", f"Yes {i}.", f"No {i}", "Again!", f"Why {i}? "])) for i in range(n)]


def test_repairs_are_the_cheapest(spark):
    draw = random.Random(8)
    conversations = {c: made_up(draw, draw.randrange(1, 14)) for c in range(80)}
    conversations[90] = made_up(draw, 60)
    numbered = {c: [(2 * i, *turn) for i, turn in enumerate(turns)] for c, turns in conversations.items()}
    for part_turns in (4096, 3):
        repaired, report = repair_conversations(turns_table(spark, numbered), part_turns=part_turns)
        texts = defaultdict(list)
        for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.turn)):
            assert r.turn == len(texts[r.conv_id])
            texts[r.conv_id].append((r.role, r.text))
        rows = {r.conv_id: r for r in report.collect()}
        assert rows.keys() == conversations.keys()
        for c, turns in conversations.items():
            *figures, out = cheapest(turns)
            assert [*rows[c]][1:] == [len(turns) - 1, *figures], (c, turns)
            assert texts[c] == list(out)


def test_walk_over_many_checkpoints():
    draw = random.Random(2)
    symbols = "".join(draw.choice("suaoSUAO-") for _ in range(1000))
    cost, state, edits, roles, turns = _walk(symbols, 0, (0, 4, 2, 0), True)
    kept = "".join(symbols[t].lower() if r == "k" else r for r, t in zip(roles, turns) if r != "-")
    assert kept.lstrip("s") == "ua" * (len(kept.lstrip("s")) // 2) and len(edits) == len(turns)
    prices = {"K": 0, "R": 2, "D": 3, "I": 2}
    open_ends = sum(symbols[t].isupper() for e, t in zip(edits, turns) if e in "KR")
    assert cost == sum(prices[e] for e in edits) + open_ends


def test_repairs_of_odd_conversations(spark):
    turns = turns_table(spark, {1: [(None, None, None)], 2: [(None, "user", "Hi."), (3, "assistant", "Hi."), (3, "x", "b")],
                                None: [(0, "user", "left out")]})
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repairs(turns, ids).collect()}
    assert got == {
        1: (0, 1, 0, 0, 0, 3, "D", sha("")),
        2: (0, 0, 0, 1, 1, 3, "KKD", sha("user:Hi.\nassistant:Hi.")),
        3: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    assert conversation_repairs(turns_table(spark, {}), ids.limit(0)).count() == 0
