"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from reelrank.llm import conversations

DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cheapest cost and smallest edits of (initial, fault) turns, by keeping the best way into each state."""
    best = {"": (0, "")}

    def insert(best):
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                new = (cost + 5, edits + "I")
                best[DUE[state]] = min(best.get(DUE[state], (9**9,)), new)
        return best

    for initial, fault in turns:
        after = {}
        for state, (cost, edits) in insert(best).items():
            ways = [(state, 2, "D")]
            if fault not in "bd":
                broken = 5 * (fault == "t")
                ways.append((DUE[state], 1 + broken, "R"))
                if initial == DUE[state] or initial == "s" and state == "":
                    ways.append((initial, broken, "K"))
            for to, more, edit in ways:
                after[to] = min(after.get(to, (9**9,)), (cost + more, edits + edit))
        best = after
    best = insert(best)
    return min(best[state] for state in ("", "a") if state in best)


@pytest.mark.parametrize("n", range(4))
def test_every_short_conversation_gets_the_cheapest_smallest_repair(n):
    for turns in itertools.product(itertools.product("sua-", "bt-"), repeat=n):
        ways = conversations.solve("".join(t[0] for t in turns), "".join(t[1] for t in turns), True, True)
        assert (ways[2][0], ways[3][0]) == plain_repair(list(turns)), turns


def test_long_conversation_needs_no_more_than_its_arcs_allow():
    rng = random.Random(5)
    turns = [(rng.choice("sua-"), rng.choice("bdt---")) for _ in range(conversations.PIECE)]
    ways = conversations.solve("".join(t[0] for t in turns), "".join(t[1] for t in turns), True, True)
    assert (ways[2][0], ways[3][0]) == plain_repair(turns)


def plain(rows: list[tuple]) -> dict:
    """Faults, cost, edits and digest of one conversation whose (turn, role, text) rows are in order."""
    seen, turns, lines, state = set(), [], [], ""
    for _, role, text in rows:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "b" if not bare else "d" if (role, text) in seen else "-" if bare[-1] in ".!?" else "t"
        seen.add((role, text))
        turns.append((role[0] if role and role[0] in "sua" else "-", fault))
    cost, audit = plain_repair(turns)
    at = iter(rows)
    for edit in audit:
        row = next(at) if edit != "I" else (None, None, "")
        if edit == "D":
            continue
        state = row[1][0] if edit == "K" else DUE[state]
        lines.append(f"{row[1] if edit == 'K' else {'u': 'user', 'a': 'assistant'}[state]}:{row[2]}")
    numbers = {r[0] for r in rows if r[0] is not None}
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns)), "cost": cost,
            **{name: sum(t[1] == name[0] for t in turns) for name in ("blank", "duplicate", "truncated")},
            "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def test_repairs_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE", 8)
    rng = random.Random(4)
    texts = ["Fine.", "And so on", "", " \n", "Really?", "Is it ", "No! \t"]
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.choice([1, 2, 5, 9, 70])):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", ""])
            rows.append((conv, turn + turn // 7, role, f"{turn % 31} {rng.choice(texts)}" if rng.random() < 0.8 else rng.choice(texts)))
    rows += [(100, None, "user", "Who?"), (100, 3, None, "Me."), (100, 4, "assistant", None), (101, 2, "user", "So.")] + [(101, 3, "user", "So.")] * 40
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, step string")
    found = conversations.repair(turns.repartition(7))
    got = {}
    for part in (found.report, conversations.digests(found.edits)):
        for r in part.collect():
            got.setdefault(r.conv_id, {}).update(r.asDict())
    for conv in {r[0] for r in rows}:
        mine = got.pop(conv)
        assert mine.pop("conv_id") == conv
        assert mine == plain([r[1:] for r in rows if r[0] == conv]), conv
    assert not got


def test_no_conversations(spark):
    found = conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.edits.collect() == found.report.collect() == conversations.digests(found.edits).collect() == []
