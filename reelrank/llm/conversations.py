"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Each turn may be kept (K, free), given the role that is due (R, 1) or
deleted (D, 2); an empty turn with the role that is due may be inserted anywhere (I, 5).
Blank turns, and turns whose role and text were seen before, must be deleted; a turn that
breaks off and is not deleted costs 5 more. Among equally cheap repairs, the one whose
edits spell the smallest string wins.

The edits form a lattice of turns and states. An auction finds the cheapest way through it:
a path grows along arcs that its nodes' prices allow, and shrinks, raising a price, where
none does. All cheapest ways then run along arcs that use up the difference in price of
their ends, and the smallest string is read off these.

Turns are put in order by ranges and cut into pieces of at most PIECE turns. Each piece is
solved for every state in which it can be entered and left; two passes over the pieces pick
the states. So a conversation of any length is solved in parallel, in bounded memory.

Turns are ordered by number (null first), then role, then a digest of the text. A null or
blank text is blank; a null or other role can't be kept. Rows without a conversation id
form one conversation. An empty table gives empty results; other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.llm.stored import stored

PIECE = 256
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"
# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
OPEN, SYSTEM, USER, ASSISTANT = range(4)
DUE = {OPEN: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}


class Repair(NamedTuple):
    """``edits``: one row per edit (conv_id, step, edit, role, text), ordered by ``step``; a deleted
    turn has no text. ``report``: per conversation, its faults and the cost of the repair."""

    edits: DataFrame
    report: DataFrame


def keeps(state: int, initial: str) -> int | None:
    """State after a turn is kept, or None where its role is not allowed."""
    if initial == "s":
        return SYSTEM if state == OPEN else None
    return DUE[state] if initial == {USER: "u", ASSISTANT: "a"}[DUE[state]] else None


def lattice(initials: str, faults: str, last: bool, leave: int) -> tuple[list[list[tuple]], int]:
    """Arcs (cost, edit, node) out of each node 4 * turns done + state, and the goal's number.

    The goal stands behind state ``leave``, or behind every sound end of the last piece.
    """
    n = len(initials)
    goal, arcs = 4 * n + 4, []
    for at in range(n + 1):
        for state in range(4):
            out = []
            if at < n:
                out.append((DELETE, "D", 4 * at + 4 + state))
                more = BROKEN_OFF if faults[at] == "t" else 0
                if faults[at] not in "bd":
                    kept = keeps(state, initials[at])
                    if kept is not None:
                        out.append((more, "K", 4 * at + 4 + kept))
                    out.append((more + REROLE, "R", 4 * at + 4 + DUE[state]))
            if at < n or last:
                out.append((INSERT, "I", 4 * at + DUE[state]))
            if at == n and (state in (OPEN, ASSISTANT) if last else state == leave):
                out.append((0, "", goal))
            arcs.append(out)
    return [*arcs, []], goal


def towards(arcs: list[list[tuple]], goal: int) -> list[list[tuple]]:
    """Only those arcs from which the goal can be reached."""
    back = [[] for _ in arcs]
    for node, out in enumerate(arcs):
        for _, _, to in out:
            back[to].append(node)
    reached, waiting = {goal}, [goal]
    while waiting:
        for node in back[waiting.pop()]:
            if node not in reached:
                reached.add(node)
                waiting.append(node)
    return [[arc for arc in out if arc[2] in reached] if node in reached else [] for node, out in enumerate(arcs)]


def auction(arcs: list[list[tuple]], start: int, goal: int, price: list[int]) -> int:
    """Cost of the cheapest way; raises ``price`` until the way's arcs are tight.

    No price ever exceeds the cost of an arc plus the price at its end, so the prices may
    be used again for another start.
    """
    path = [start]
    while path[-1] != goal:
        node = path[-1]
        lowest, ahead = min((cost + price[to], to) for cost, _, to in arcs[node])
        if price[node] < lowest:
            price[node] = lowest
            if len(path) > 1:
                path.pop()
        else:
            path.append(ahead)
    return price[start] - price[goal]


def spelled(arcs: list[list[tuple]], start: int, goal: int, price: list[int]) -> str:
    """The smallest string of edits on any cheapest way."""
    tight = towards([[arc for arc in out if price[node] == arc[0] + price[arc[2]]]
                     for node, out in enumerate(arcs)], goal)
    edits, node = [], start
    while node != goal:
        _, edit, node = min(tight[node], key=lambda arc: arc[1])
        edits.append(edit)
    return "".join(edits)


@functools.lru_cache(maxsize=50_000)
def solve(initials: str, faults: str, first: bool, last: bool) -> tuple[list[int], list[int], list[int], list[str]]:
    """Ways through a piece: state entered in, state left in, cost and edits of each."""
    found = []
    for leave in (OPEN,) if last else range(4):
        arcs, goal = lattice(initials, faults, last, leave)
        arcs, price = towards(arcs, goal), [0] * len(arcs)
        for enter in (OPEN,) if first else range(4):
            if arcs[enter]:
                found.append((enter, leave, auction(arcs, enter, goal, price), spelled(arcs, enter, goal, price)))
    return tuple(map(list, zip(*found)))


def applied(edits: str, initials: str, state: int) -> tuple[list[str | None], list[int | None]]:
    """The new role that each edit gives, and the turn in the piece that it is about."""
    roles, turns, at = [], [], 0
    for edit in edits:
        turns.append(None if edit == "I" else at)
        if edit in "KRI":
            state = SYSTEM if edit == "K" and initials[at] == "s" else DUE[state]
        roles.append(ROLES[state] if edit in "RI" else None)
        at += edit != "I"
    return roles, turns


WAYS = pa.schema([("enter", pa.list_(pa.int32())), ("leave", pa.list_(pa.int32())),
                  ("cost", pa.list_(pa.int32())), ("ways", pa.list_(pa.string()))])
CHOSEN = pa.schema([("paid", pa.int64()), ("edits", pa.list_(pa.string())), ("roles", pa.list_(pa.string())),
                    ("turns", pa.list_(pa.int32()))])


def with_columns(batch: pa.RecordBatch, schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    found = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, f.type) for c, f in zip(found, schema))],
                                      schema=pa.schema([*batch.schema, *schema]))


def choose_ways(batches):
    """From a conversation's last piece to its first: the best way on from each state entered in."""
    ahead = {}
    for batch in batches:
        rows = []
        for initials, faults, first, last in zip(*(batch[c].to_pylist() for c in ("initials", "faults", "first", "last"))):
            if last:
                ahead = {OPEN: 0}
            best = {}
            for enter, leave, cost, edits in zip(*solve(initials, faults, first, last)):
                if leave in ahead:
                    best[enter] = min(best.get(enter, (float("inf"),)), (cost + ahead[leave], edits, leave, cost))
            ahead = {enter: way[0] for enter, way in best.items()}
            rows.append((list(best), *([way[i] for way in best.values()] for i in (2, 3, 1))))
        yield with_columns(batch, WAYS, rows)


def follow_ways(batches):
    """From a conversation's first piece to its last: the way taken, and what each edit does."""
    state = OPEN
    for batch in batches:
        rows = []
        for first, initials, *ways in zip(*(batch[c].to_pylist() for c in ("first", "initials", *WAYS.names))):
            state = OPEN if first else state
            at = ways[0].index(state)
            edits = ways[3][at]
            rows.append((ways[2][at], list(edits), *applied(edits, initials, state)))
            state = ways[1][at]
        yield with_columns(batch.drop_columns(WAYS.names), CHOSEN, rows)


def marked(turns: DataFrame) -> DataFrame:
    """Turns in order (``row``), with their role's initial and first fault, without their texts."""
    marks = turns.select("conv_id", "turn", "role", "content", (F.trim("text", F.lit(SPACE)) == "").alias("blank"),
                         F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).isin(".", "!", "?").alias("ended"))
    order = ["conv_id", "turn", "role", "content"]
    marks = stored(marks.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("row", F.monotonically_increasing_id()), "turns")
    news = marks.groupBy("content").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("new"))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    fault = F.when(F.col("blank"), "b").when(F.col("new").isNull(), "d").when(~F.col("ended"), "t").otherwise("-")
    return marks.join(news, "row", "left").select("conv_id", "row", "turn", "role", "content",
                                                  initial.alias("initial"), fault.alias("fault"))


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> Repair:
    """Find and apply the cheapest edits that make every conversation sound.

    The report counts ``gaps`` (turn numbers missing between the lowest and the highest), turns by
    their first fault (``blank``, ``duplicate``, ``truncated``), and ``illegal`` pairs of neighbours.
    """
    turns = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                         F.coalesce(text_col, F.lit("")).alias("text"))
    content = F.unhex(F.md5(F.to_json(F.struct("conv_id", "role", "text"))))
    turns = turns.withColumn("content", content)
    marks = stored(marked(turns), "marks")
    pieces = marks.groupBy("conv_id", F.floor(F.col("row") / PIECE).alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct("row", "role", "content", "initial", "fault"))).alias("members"))
    along = Window.partitionBy("conv_id").orderBy("piece")
    pieces = pieces.select("conv_id", "piece", "members", *(F.array_join(f"members.{c}", "").alias(f"{c}s") for c in ("initial", "fault")))
    before = F.lag(F.right("initials", F.lit(1))).over(along)
    pieces = pieces.select("*", F.coalesce(before, F.lit("")).alias("before"), before.isNull().alias("first"),
                           F.lead("piece").over(along).isNull().alias("last"))
    solved = pieces
    for step, added, dropped, order in ((choose_ways, WAYS, [], F.desc("piece")), (follow_ways, CHOSEN, WAYS.names, F.asc("piece"))):
        schema = T.StructType([*solved.drop(*dropped).schema, *from_arrow_schema(added)])
        solved = solved.repartition("conv_id").sortWithinPartitions("conv_id", order).mapInArrow(step, schema)
    solved = stored(solved, "repairs")

    pairs = F.concat("before", "initials")
    illegal = F.size(F.filter(F.sequence(F.lit(1), F.length(pairs)), lambda i: (i > 1) & ~F.substring(pairs, i - 1, F.lit(2)).isin("su", "ua", "au")))
    faults = [(F.length("faults") - F.length(F.replace("faults", F.lit(c)))).alias(name)
              for c, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))]
    counted = solved.select("conv_id", *faults, illegal.alias("illegal"), F.col("paid").alias("cost"))
    counted = counted.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")))
    spans = marks.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = spans.join(counted.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")

    edits = solved.select("conv_id", "piece", "members", F.posexplode(F.arrays_zip("edits", "roles", "turns")).alias("at", "e"))
    member = F.get("members", F.col("e.turns"))
    edits = edits.select("conv_id", (F.col("piece") * 4 * PIECE + F.col("at")).alias("step"), F.col("e.edits").alias("edit"),
                         F.coalesce("e.roles", member["role"]).alias("role"), member["content"].alias("content"))
    texts = turns.groupBy("content").agg(F.first("text").alias("text"))
    stays = F.col("edit").isin("K", "R")
    read = edits.where(stays).join(texts, "content").select("conv_id", "step", "edit", "role", "text")
    rest = edits.where(~stays).select("conv_id", "step", "edit", "role", F.when(F.col("edit") == "I", "").alias("text"))
    return Repair(read.unionByName(rest), report)


def digests(edits: DataFrame) -> DataFrame:
    """Per conversation, its edits as a string (``audit``) and the SHA-256 of the repaired turns
    as lines ``role:text``. Turns are streamed, so that a long conversation needs little memory."""
    def run(batches):
        started, conv, audit, digest = False, None, [], None

        def done():
            return pa.RecordBatch.from_arrays([pa.array([conv], ids), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])],
                                              names=["conv_id", "audit", "repaired_sha256"])

        ids = None
        for batch in batches:
            ids = batch.schema.field(0).type
            for key, edit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "role", "text"))):
                if not started or key != conv:
                    if started:
                        yield done()
                    started, conv, audit, digest, lines = True, key, [], hashlib.sha256(), 0
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
        if started:
            yield done()

    ordered = edits.select("conv_id", "step", "edit", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "step")
    schema = edits.select("conv_id").schema.add("audit", "string").add("repaired_sha256", "string")
    return ordered.mapInArrow(run, schema)
