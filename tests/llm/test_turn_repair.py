"""Repaired conversations against a search over all edits.  Every conversation here is made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import flowlearn.llm.turn_repair as module
from flowlearn.llm.turn_repair import conversation_digests, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string"
PREFIX = re.compile("s?(ua)*u?")


def _search(rows: list[tuple]) -> tuple:
    """Cheapest edits by uniform-cost search: the first complete repair found is the cheapest and least in the alphabet."""
    faults, seen = [], set()
    for role, text in rows:
        last = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("b" if not last else "d" if (role, text) in seen else "t" if last not in ".!?" else "")
        seen.add((role, text))
    agenda = [(0, "", 0, ())]
    while agenda:
        cost, audit, i, out = heapq.heappop(agenda)
        roles = "".join(role[:1] for role, _ in out)
        if not PREFIX.fullmatch(roles) or audit.endswith("III"):
            continue
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        for role in ("user", "assistant"):
            heapq.heappush(agenda, (cost + 5, audit + "I", i, (*out, (role, ""))))
        if i < len(rows):
            heapq.heappush(agenda, (cost + 2, audit + "D", i + 1, out))
            if faults[i] not in ("b", "d"):
                extra = 5 * (faults[i] == "t")
                heapq.heappush(agenda, (cost + extra, audit + "K", i + 1, (*out, rows[i])))
                for role in ("user", "assistant"):
                    heapq.heappush(agenda, (cost + extra + 1, audit + "R", i + 1, (*out, (role, rows[i][1]))))
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    text = "\n".join(f"{role}:{text}" for role, text in out)
    return (*(faults.count(f) for f in "bdt"), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


def _found(spark, rows: list[tuple]) -> dict:
    report, turns = repair_turns(spark.createDataFrame(rows, SCHEMA))
    digests = {r["conv_id"]: r["digest"] for r in conversation_digests(turns).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    return {r["conv_id"]: (*r[2:], digests.get(r["conv_id"], nothing)) for r in report.collect()}


def _conversations(n: int, most: int, seed: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "cut off", " ", "Why? ", "Well. and", "One.", "Two.", "Three."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool"]
    return {c: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, most))] for c in range(n)}


def test_repairs_equal_a_search_over_all_edits(spark):
    made = _conversations(250, 6, 1)
    rows = [(c, t, *row) for c, turns in made.items() for t, row in enumerate(turns)]
    random.Random(0).shuffle(rows)
    assert _found(spark, rows) == {c: _search(turns) for c, turns in made.items()}


def test_pieces_change_nothing(spark, monkeypatch):
    made = _conversations(12, 9, 2) | {99: [("user", f"{i}.") if i % 3 else ("assistant", f"{i}") for i in range(400)]}
    rows = [(c, t, *row) for c, turns in made.items() for t, row in enumerate(turns)]
    whole = _found(spark, rows)
    monkeypatch.setattr(module, "PIECE_BITS", 1)
    monkeypatch.setattr(module, "ROUNDS", 0)
    assert _found(spark, rows) == whole
    assert all(whole[c] == _search(turns) for c, turns in made.items() if c != 99)


def test_odd_rows(spark):
    rows = [(1, None, "user", "A."), (1, 0, "assistant", "B."), (1, 5, None, None), (2, None, "user", "x" * 100_000 + "."),
            (None, 1, "user", "A."), (None, 1, "user", "A."), (3, 2, "user", "A."), (3, 9, "assistant", "B.")]
    report, turns = repair_turns(spark.createDataFrame(rows, SCHEMA))
    assert {r["conv_id"]: (r["gaps"], r["audit"]) for r in report.collect()} == {
        1: (4, "KKD"), 2: (0, "D"), None: (0, "DD"), 3: (6, "KK")}
    assert turns.where("conv_id = 3").orderBy("position", "part").select("role", "text").collect() == [("user", "A."), ("assistant", "B.")]
    report, turns = repair_turns(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == conversation_digests(turns).count() == 0
