"""Repair of conversations whose turns don't alternate, by the cheapest sequence of edits."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliocast.llm.ordered_hashes import joined_sha256
from heliocast.operators.ranking import running_total
from heliocast.session import materialize

BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}

# A conversation may open with a system turn; user and assistant turns follow in pairs.
# States: nothing written yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the state after the turn that is due
DUE = "uuau"
KEPT = {(START, "s"): SYSTEM} | {(state, DUE[state]): NEXT[state] for state in STATES}

DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1
NEVER = 1 << 60
END = (0, 2 * INSERT, INSERT, 0)  # cost of the turns that are still due at the end

Costs = tuple[int, ...]


def _before(symbol: str, after: Costs) -> Costs:
    """Least cost from each state before a turn, given the least cost from each state after it.

    A turn's symbol is its role's initial, in capitals if its text is unfinished, or ``-`` if
    the turn must be deleted.
    """
    costs = [DELETE + c for c in after]
    if symbol.isalpha():
        role, extra = symbol.lower(), UNFINISHED * symbol.isupper()
        for state in STATES:
            cost = REROLE + after[NEXT[state]]
            kept = KEPT.get((state, role))
            if kept is not None:
                cost = min(cost, after[kept])
            costs[state] = min(costs[state], cost + extra)
    user, assistant = costs[USER], costs[ASSISTANT]
    costs[USER] = min(user, INSERT + assistant)
    costs[ASSISTANT] = min(assistant, INSERT + user)
    for state in (START, SYSTEM):
        costs[state] = min(costs[state], INSERT + costs[USER])
    return tuple(costs)


def _over(symbols: str, after: Costs) -> Costs:
    for symbol in reversed(symbols):
        after = _before(symbol, after)
    return after


def _walk(symbols: str, state: int, after: Costs, last: bool) -> tuple[int, int, str, str, list[int]]:
    """The cheapest edits from ``state``, of equals the first by letter.

    Costs are kept only at every square root of the length. Each block between two such
    checkpoints is worked out again when the walk reaches it. Returns the cost, the last
    state, the edits, the role that each leaves (``k`` as it was, ``-`` none), and the turn that
    each is about (an insertion: the turn that follows).
    """
    size = isqrt(len(symbols)) + 1
    checkpoints = [after]
    for first in range((len(symbols) - 1) // size * size, 0, -size):
        checkpoints.append(_over(symbols[first:first + size], checkpoints[-1]))
    edits, roles, turns = [], [], []
    total = None

    def insert(place: int) -> int:
        edits.append("I")
        roles.append(DUE[state])
        turns.append(place)
        return NEXT[state]

    for first in range(0, len(symbols), size):
        block = symbols[first:first + size]
        costs = [checkpoints.pop()]
        for symbol in reversed(block):
            costs.append(_before(symbol, costs[-1]))
        total = costs[-1][state] if total is None else total
        for place, symbol in enumerate(block, first):
            now, then = costs.pop(), costs[-1]
            while True:
                left = now[state]
                if left == DELETE + then[state]:
                    edit, role = "D", "-"
                elif left == INSERT + now[NEXT[state]]:
                    state = insert(place)
                    continue
                else:
                    left -= UNFINISHED * symbol.isupper()
                    kept = KEPT.get((state, symbol.lower()))
                    if kept is not None and left == then[kept]:
                        edit, role, state = "K", "k", kept
                    else:
                        edit, role, state = "R", DUE[state], NEXT[state]
                break
            edits.append(edit)
            roles.append(role)
            turns.append(place)
    while last and state in (SYSTEM, USER):
        state = insert(len(symbols))
    return total or 0, state, "".join(edits), "".join(roles), turns


def _matrix(symbols: str) -> list[int]:
    """Least costs through a part, by last state and then by first state."""
    ends = (tuple(0 if state == end else NEVER for state in STATES) for end in STATES)
    return [cost for after in ends for cost in _over(symbols, after)]


def _rows(function: Callable[..., Iterator[tuple]], schema: pa.Schema) -> Callable:
    """An Arrow task that turns each row into any number of rows."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [new for row in zip(*(c.to_pylist() for c in batch.columns)) for new in function(*row)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    return task


def _part_matrices(id: int, part: int, symbols: str) -> Iterator[tuple]:
    yield id, part, _matrix(symbols)


def _costs_after(id: int, parts: list[dict]) -> Iterator[tuple]:
    """The least cost from the end of each part but the last, worked out from the back."""
    after = END
    for part in reversed(parts):
        matrix = part["matrix"]
        after = tuple(min(matrix[len(STATES) * end + state] + after[end] for end in STATES)
                      for state in STATES)
        yield id, part["part"] - 1, list(after)


def _part_walks(id: int, part: int, initials: str, symbols: str, before: str | None,
                after: list[int] | None) -> Iterator[tuple]:
    """The walks through a part from each state in which it may begin."""
    turns = (before or "") + initials
    illegal = sum(turns[i:i + 2] not in ("su", "ua", "au") for i in range(len(turns) - 1))
    walks = [_walk(symbols, state, END if after is None else tuple(after), after is None)
             for state in (STATES if part else [START])]
    yield id, part, illegal, [dict(zip(("cost", "last", "edits", "roles", "turns"), w)) for w in walks]


def _first_states(id: int, parts: list[dict]) -> Iterator[tuple]:
    """The state in which each part but the first begins."""
    state = START
    for part in parts[:-1]:
        state = part["last"][state]
        yield id, part["part"] + 1, state


PART = [("id", pa.int64()), ("part", pa.int64())]
MATRICES = pa.schema([*PART, ("matrix", pa.list_(pa.int64()))])
COSTS = pa.schema([*PART, ("after", pa.list_(pa.int64()))])
WALK = pa.struct([("cost", pa.int64()), ("last", pa.int32()), ("edits", pa.string()),
                  ("roles", pa.string()), ("turns", pa.list_(pa.int64()))])
WALKS = pa.schema([*PART, ("illegal", pa.int64()), ("walks", pa.list_(WALK))])
STATES_AT = pa.schema([*PART, ("state", pa.int32())])


def _judged(rows: DataFrame) -> DataFrame:
    """Every turn's role initial and first fault: ``blank``, ``duplicate`` or ``truncated``."""
    body = F.rtrim("text", F.lit(BLANKS))
    content = F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))
    firsts = rows.groupBy("id", content.alias("content")).agg(F.min("place").alias("place")).select(
        "id", "place", F.lit(True).alias("first"))
    initial = F.substring("role", 1, 1)
    return rows.select("id", "place", "turn", initial.alias("initial"), body.alias("body")).select(
        "id", "place", "turn", F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
        .alias("initial"), (F.col("body") == "").alias("blank"),
        (~F.substring("body", -1, 1).isin(".", "!", "?")).alias("unfinished")
    ).join(firsts, ["id", "place"], "left").select(
        "id", "place", "turn", "initial",
        F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate")
        .when(F.col("unfinished"), "truncated").alias("fault"))


def _edit_plan(judged: DataFrame, part_turns: int) -> DataFrame:
    """The cheapest edits of every conversation, one row for each part of ``part_turns`` turns.

    Parts are priced apart, for each state in which they may begin and end. The prices of a
    conversation's parts, added up from its end, say what each part has still to come; with
    that, every part is walked on its own, and the walks that meet are joined.
    """
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "-")
              .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial")))
    turns = F.sort_array(F.collect_list(F.struct("place", "initial", symbol.alias("symbol"))))
    parts = judged.groupBy("id", F.floor(F.col("place") / part_turns).alias("part")).agg(turns.alias("turns"))
    in_order = Window.partitionBy("id").orderBy("part")
    parts = materialize(parts.select(
        "id", "part", F.array_join("turns.initial", "").alias("initials"),
        F.array_join("turns.symbol", "").alias("symbols")
    ).withColumn("before", F.lag(F.substring("initials", -1, 1)).over(in_order)), "parts")

    matrices = parts.where("part > 0").select("id", "part", "symbols").mapInArrow(
        _rows(_part_matrices, MATRICES), "id long, part long, matrix array<long>")
    after = matrices.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("part", "matrix"))).alias("parts")
    ).mapInArrow(_rows(_costs_after, COSTS), "id long, part long, after array<long>")
    walks = materialize(parts.join(after, ["id", "part"], "left").select(
        "id", "part", "initials", "symbols", "before", "after"
    ).mapInArrow(_rows(_part_walks, WALKS), "id long, part long, illegal long, walks array<struct<"
                 "cost: long, last: int, edits: string, roles: string, turns: array<long>>>"), "walks")

    long_ones = walks.where("part > 0").select("id").distinct()
    states = walks.join(long_ones, "id", "left_semi").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("part", F.col("walks.last").alias("last")))).alias("parts")
    ).mapInArrow(_rows(_first_states, STATES_AT), "id long, part long, state int")
    walk = F.get("walks", F.coalesce("state", F.lit(START)))
    return walks.join(states, ["id", "part"], "left").select("id", "part", "illegal", walk.alias("walk")).select(
        "id", "part", "illegal", "walk.*")


def repair_conversations(turns: DataFrame, id_col: str = "conv_id",
                         part_turns: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Conversations whose roles alternate, and a report on what was wrong with each.

    A sound conversation is empty, or has a system turn or none, then pairs of a user and an
    assistant turn. A turn is kept (free), given the role ``user`` or ``assistant`` (2), or deleted (3);
    an empty turn of either role can be inserted anywhere (2). Turns that are blank or repeat
    an earlier one must go; turns kept without a closing ``.``, ``!`` or ``?`` cost 1 more. The
    cheapest edits are made; of equally cheap ones, those whose letters (D, I, K and R for the role)
    come first. Roles go by their first letter.

    Returns the repaired turns (``conv_id``, ``turn`` from 0, ``role``, ``text``, ``edit``) and the
    report: ``gaps`` in the turn numbers, turns whose first fault is ``blank``, ``duplicate`` or
    ``truncated``, ``illegal`` pairs of neighbouring roles, and the ``cost`` and letters (``audit``)
    of the edits.

    Ids are whole numbers; turns without one belong to no conversation and are left out. Turns
    go by number, NULL first, then by role and text. NULL role or text counts as empty. Further
    columns are ignored. An empty table gives two empty ones.
    """
    rows = running_total(
        turns.select(F.col(id_col).cast("long").alias("id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text")).where("id IS NOT NULL"),
        ["turn", "role", "text"], F.lit(1), by=["id"], name="place")
    judged = materialize(_judged(rows), "judged")
    plan = materialize(_edit_plan(judged, part_turns), "plan")

    edits = F.arrays_zip(F.split("edits", "").alias("edit"), F.split("roles", "").alias("role"),
                         F.col("turns").alias("place"))
    left = F.filter(edits, lambda e: e["role"] != "-")
    earlier = Window.partitionBy("id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    made = plan.select("id", "part", left.alias("left")).withColumn(
        "offset", F.coalesce(F.sum(F.size("left")).over(earlier), F.lit(0))
    ).select("id", "part", "offset", F.posexplode("left").alias("at", "made")).select(
        "id", (F.col("offset") + F.col("at")).alias("new_turn"), "made.edit", F.col("made.role").alias("new_role"),
        (F.col("part") * part_turns + F.col("made.place")).alias("place"))
    role = F.when(F.col("new_role") == "u", ROLES["u"]).when(F.col("new_role") == "a", ROLES["a"])
    columns = [F.col("id").alias(id_col), F.col("new_turn").alias("turn")]
    repaired = (
        made.where("edit <> 'I'").join(rows.select("id", "place", "role", "text"), ["id", "place"])
        .select(*columns, F.coalesce(role, "role").alias("role"), "text", "edit")
        .unionByName(made.where("edit = 'I'").select(*columns, role.alias("role"), F.lit("").alias("text"), "edit")))

    def faults(name: str) -> Column:
        return F.count_if(F.col("fault") == name).alias(name)

    turn = F.col("turn").cast("long")
    gaps = F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    report = (
        judged.select("id", "turn").distinct().groupBy("id").agg(gaps)
        .join(judged.groupBy("id").agg(*map(faults, ("blank", "duplicate", "truncated"))), "id")
        .join(plan.groupBy("id").agg(
            F.sum("illegal").alias("illegal"), F.min_by("cost", "part").alias("cost"),
            F.array_join(F.sort_array(F.collect_list(F.struct("part", "edits")))["edits"], "").alias("audit")), "id")
        .withColumnRenamed("id", id_col))
    return repaired, report


def repair_digests(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``repaired_sha256`` of each repaired conversation: its ``role:text`` lines, joined by line feeds."""
    lines = repaired.select(id_col, "turn", F.concat("role", F.lit(":"), "text").alias("line"))
    return joined_sha256(lines, [id_col], ["turn"], "line", "\n").withColumnRenamed("sha256", "repaired_sha256")


def conversation_repairs(turns: DataFrame, conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The report and digest of :func:`repair_conversations` for each of ``conversations``.

    Those without any turn have zeros, no edits and the digest of an empty text.
    """
    repaired, report = repair_conversations(turns, id_col)
    ids = conversations.select(F.col(id_col).cast("long").alias(id_col)).where(F.col(id_col).isNotNull()).distinct()
    return (
        ids.join(report, id_col, "left").join(repair_digests(repaired, id_col), id_col, "left")
        .fillna(0).fillna("", ["audit"]).fillna(hashlib.sha256().hexdigest(), ["repaired_sha256"]))
