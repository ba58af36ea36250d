"""Repaired conversations against a search through all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np

from cohortkit.llm import conversation_repair
from cohortkit.llm.conversation_repair import conversation_digests, repair_conversations
from cohortkit.llm.turn_edits import cheapest_edits


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, letters and repaired lines of the cheapest edits of (role, text, fault), by trying them in order of cost."""
    heap, best, found = [(0, "", 0, "", ())], None, []
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if best is not None and cost > best:
            break
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best, found = cost, [*found, (audit, lines)]
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        push = lambda more, letter, role=None, text="", step=1: heapq.heappush(
            heap, (cost + more, audit + letter, at + step, roles + (role or "")[:1], lines + ((f"{role}:{text}",) if role is not None else ())))
        for role in ("user", "assistant"):
            push(5, "I", role, step=0)
        if at < len(turns):
            role, text, fault = turns[at]
            push(2, "D")
            if fault not in ("blank", "duplicate"):
                stays = 5 * (fault == "truncated")
                if role[:1] in ("s", "u", "a"):
                    push(stays, "K", role, text)
                for new in ("user", "assistant"):
                    push(stays + 1, "R", new, text)
    return best, *min(found)


def test_repairs_equal_a_search_through_all_edits(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", 1)  # conversations of several pieces
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?  \n", "cut off", "", " \t", None, "Well. then", "ü."]
    rows = []
    for c in [None, *range(60)]:
        numbers = sorted(rng.sample(range(12), rng.randint(1, 6)))
        rows += [(c, n if rng.random() > 0.1 else None, rng.choice(["system", "user", "user", "assistant", "assistant", None, "tool"]), rng.choice(texts)) for n in numbers]
    rows += rows[:40]  # repeated rows
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], "conv_id long, turn long, role string, text string, id string, place int").repartition(4)
    found, repaired = repair_conversations(turns)
    placed = {}
    for r in repaired.orderBy("place", "part").collect():
        placed.setdefault(r["id"], []).append(f"{r['role']}:{r['text']}")
    got = {r["id"]: r for r in found.collect()}
    digests = {r["id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    assert len(got) == found.count() == 61
    for c in got:
        own = [(n, r or "", t or "") for i, n, r, t in rows if i == c]
        numbers = {n for n, *_ in own if n is not None}
        assert got[c]["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        # Turns of one number and role may stand in either order: keep conversations in which that does not matter.
        if len({(n, r) for n, r, _ in own}) < len(set(own)):
            continue
        seen, faults = set(), []
        for n, role, text in sorted(own, key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2])):
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "truncated" if text.rstrip()[-1] not in ".!?" else None
            seen.add((role, text))
            faults.append((role, text, fault))
        roles = [r[:1] for r, *_ in faults]
        cost, audit, lines = cheapest(faults)
        assert (got[c]["cost"], got[c]["audit"], tuple(placed.get(c, ()))) == (cost, audit, lines)
        assert [got[c][f] for f in ("blank", "duplicate", "truncated")] == [[f for *_, f in faults].count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[c]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert digests.get(c) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_no_turns_and_very_long_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert [t.count() for t in repair_conversations(none)] == [0, 0]
    sound = np.tile([3, 6], 200_000)
    cost, edits, tail = cheapest_edits(sound)
    assert (cost, set(edits), tail) == (0, {"K"}, "")
    assert cheapest_edits(sound[:-1])[0] == 2
