"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import random

import numpy as np

from shoplens.llm.repetition import collapse_runs, runs
from shoplens.llm.suffix_tree import SuffixTree


def plain_runs(codes: list[int]) -> list[tuple[int, int, int]]:
    """The smallest period of every stretch that some period fits and no neighbour prolongs."""
    found = {}
    for p in range(1, len(codes) // 3 + 1):
        i = 0
        while i + p < len(codes):
            start = i
            while i + p < len(codes) and codes[i] == codes[i + p]:
                i += 1
            if i - start + p >= max(24, 3 * p):
                found.setdefault((start, i - start + p), p)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_plain_search():
    rnd = random.Random(1)
    for _ in range(600):
        few, codes = rnd.choice([1, 2, 3, 5]), []
        while len(codes) < rnd.choice([10, 30, 80, 200]):
            unit = [rnd.randrange(few) for _ in range(rnd.randint(1, 12))]
            codes += (unit * 8)[:rnd.randint(1, len(unit) * 6)] if rnd.random() < 0.5 else [rnd.randrange(few * 3) for _ in range(8)]
        assert [tuple(r) for r in runs(np.array(codes)).tolist()] == plain_runs(codes)


def test_tree_finds_common_extensions():
    codes = np.random.default_rng(3).integers(0, 3, 200)
    tree, seq = SuffixTree(codes), codes.tolist()
    i, j = np.triu_indices(200, 1)
    want = [next((k for k in range(200 - b) if seq[a + k] != seq[b + k]), 200 - b) for a, b in zip(i.tolist(), j.tolist())]
    assert tree.common(i, j).tolist() == want


def test_documents_lose_their_repeats(spark):
    unit = "the quick brown fox jumps over it"
    rows = [(1, f"Start {unit} {unit}\n{unit} {unit} end"), (2, None), (3, ""), (None, "a\xa0b  c"), (3, "x " * 30), (4, " ".join(map(str, range(70_000))))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as runs", "2 as collapsed")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.collapsed) for r in collapse_runs(docs).collect()]
    assert got == [(1, [(1, 28, 7)], (1, 28, 7), f"Start {unit} end"), (2, [], None, ""), (3, [], None, ""), (None, [], None, "a\xa0b c"),
                   (3, [(0, 30, 1)], (0, 30, 1), "x"), (4, [], None, rows[5][1])]
    assert collapse_runs(docs.limit(0)).count() == 0
