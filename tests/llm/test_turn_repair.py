"""Repaired conversations against a plain search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

from shoplens.llm.turn_repair import _ROW_EDITS, COMPLETE, START, lightest, repair

GOOD = re.compile("(s?(ua)+)?")


def plain_faults(rows: list[tuple[str, str]]) -> list[str]:
    out = []
    for i, (role, text) in enumerate(rows):
        out.append("blank" if not text.strip() else "duplicate" if (role, text) in rows[:i] else "" if text.strip()[-1] in ".!?" else "truncated")
    return out


def plain_repair(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest of all edits with at most one empty turn in each gap (two at the end)."""
    faults, best = plain_faults(rows), None
    ways = []
    for (role, _), fault in zip(rows, faults):
        late = 5 if fault == "truncated" else 0
        ways.append([(2, "D", "")] + ([] if fault in ("blank", "duplicate") else [(late, "K", role[0]), (1 + late, "R", "u"), (1 + late, "R", "a")]))
        ways.append([(0, "", ""), (5, "I", "u"), (5, "I", "a")])
    for choice in product([(0, "", ""), (5, "I", "u")], *ways):
        if GOOD.fullmatch("".join(c[2] for c in choice)):
            found = sum(c[0] for c in choice), "".join(c[1] for c in choice)
            best = found if best is None else min(best, found)
    return best or (0, "")


def test_repairs_match_plain_search(spark):
    rnd = random.Random(7)
    convs = {c: [(rnd.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rnd.choice(["Yes.", "No!", "So", " ", "Why?", "Go. "]))
                 for _ in range(rnd.randint(1, 5))] for c in range(120)}
    turns = spark.createDataFrame([(c, t, *row, "x") for c, rows in convs.items() for t, row in enumerate(rows)],
                                  "conv_id long, turn long, role string, text string, place string")
    report, repaired = repair(turns)
    got = {r.conv_id: r for r in report.collect()}
    for c, rows in convs.items():
        faults = plain_faults(rows)
        assert (got[c].cost, got[c].edits) == plain_repair(rows)
        assert [got[c][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    left = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        left[r.conv_id] = left.get(r.conv_id, "") + r.role[0]
    assert all(GOOD.fullmatch(roles) for roles in left.values())


def test_long_conversations_are_repaired_in_pieces(spark):
    rnd = random.Random(9)
    said = [(rnd.choice(["user", "assistant"]) if rnd.random() < 0.1 else ["user", "assistant"][i % 2], f"Line {i}" + rnd.choice("..., ")) for i in range(3000)]
    turns = spark.createDataFrame([(c, t, *row) for c in (1, 2, 3) for t, row in enumerate(said)], "conv_id long, turn long, role string, text string")
    report, repaired = repair(turns)
    steps = [_ROW_EDITS[role[0], None if text.strip()[-1] == "." else "truncated"] for role, text in said]
    (cost, edits, _), = lightest(steps, START, COMPLETE, True, True).values()
    illegal = sum(a[0] == b[0] for a, b in zip(said, said[1:]))
    assert [(r.cost, r.edits, r.illegal, r.gaps) for r in report.collect()] == [(cost, edits, illegal, 0)] * 3
    roles = [r.role for r in repaired.where("conv_id = 2").orderBy("place").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_missing_values_and_no_rows(spark):
    rows = [(1, None, "user", "A."), (1, 5, None, None), (1, 7, "assistant", "B."), (None, 1, "user", "C."), (2, 1, "user", "D."), (2, 1, "user", "D.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: tuple(r)[1:] for r in repair(turns)[0].collect()}
    assert got == {1: (1, 1, 0, 0, 2, 2, "KDK"), None: (0, 0, 0, 0, 0, 2, "D"), 2: (0, 0, 1, 0, 1, 4, "DD")}
    report, repaired = repair(turns.limit(0))
    assert report.count() == repaired.count() == 0
