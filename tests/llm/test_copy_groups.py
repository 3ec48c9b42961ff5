"""Groups of near-copies against comparisons of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from invented import sentence

from shoplens.llm import copy_groups as groups


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def least_linked(sets: list[set]) -> list[int]:
    first = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and first[a] != first[b]:
            low, high = sorted((first[a], first[b]))
            first = [low if f == high else f for f in first]
    return first


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    found = []
    for _ in range(200):
        both = rng.integers(0, 2 ** 63, 60, dtype=np.uint64)
        values = groups.signatures(np.concatenate([both[:45], both[15:]]), np.array([0, 45, 90]), 120)
        found.append((values[0] == values[1]).mean())
    # Independent hash functions would deviate by 0.046.
    assert abs(np.mean(found) - 0.5) < 0.01 and np.std(found) < 0.04


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK", 4)
    rnd = random.Random(5)
    texts = [None, "", " \n", "one", "ONE", "a b", "B a"]
    for _ in range(12):
        words = sentence(rnd, rnd.choice([3, 80, 200]))
        for _ in range(rnd.choice([1, 4, 30])):
            copy = list(words)
            for _ in range(rnd.choice([0, 1, 2, 4]) * len(words) // 80):
                copy[rnd.randrange(len(copy))] = "".join(rnd.choices("xyz", k=5))
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    sets = [shingles(t) for t in texts]
    want = {i: (len(s), f, f == i) for i, (s, f) in enumerate(zip(sets, least_linked(sets)))}
    assert {r.doc_id: tuple(r)[1:] for r in groups.copy_groups(docs).collect()} == want


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "A b c d"), (7, "A b c d"), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, groups.copy_groups(docs).collect()), key=str) == [
        (7, 2, 7, True), (7, 2, 7, True), (None, 0, None, True), (None, 2, 7, False)]
    assert groups.copy_groups(docs.limit(0)).count() == 0
