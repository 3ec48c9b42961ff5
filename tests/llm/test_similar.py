"""Near copies of documents and lines against comparisons of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
from invented import sentence
from pyspark.sql import functions as F
from shoplens.llm.near_documents import drop_near_copies, near_copies
from shoplens.llm.similar import FILTER_BITS, may_match, similar_in_block


def edited(rnd: random.Random, words: list[str], changes: int) -> list[str]:
    words = list(words)
    for _ in range(changes):
        words[rnd.randrange(len(words))] = "".join(rnd.choices("xyz", k=5))
    return words


def classes_of(items: list[set], threshold: float) -> list[int]:
    """The first member of each item's class, by comparing all pairs."""
    parent = list(range(len(items)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(range(len(items)), 2):
        if items[a] and len(items[a] & items[b]) >= threshold * len(items[a] | items[b]):
            x, y = sorted((find(a), find(b)))
            parent[y] = x
    return [find(x) for x in range(len(items))]


def shingles(units, k: int) -> set:
    return {tuple(units[i:i + k]) for i in range(max(1, len(units) - k + 1))} if units else set()


def test_documents_match_brute_force(spark):
    rnd = random.Random(5)
    texts = [None, "", " \n", "one", "one"]
    for _ in range(25):
        words = sentence(rnd, rnd.choice([3, 60, 150, 400]))
        texts += [" ".join(edited(rnd, words, c)) for c in (0, 0, 1, 2, 5)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    want = classes_of([shingles((t or "").split(), 5) for t in texts], 0.8)
    got = {r.doc_id: r.class_id for r in near_copies(docs).collect()}
    assert got == dict(enumerate(want))
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, near_copies(docs).collect()), key=str) == [(7, 7, 0, 3), (7, 7, 0, 3), (None, 7, 0, 3), (None, None, 0, 1)]
    assert sorted(map(tuple, drop_near_copies(docs).collect()), key=str) == [(7, "a b c d e f"), (None, None)]
    assert near_copies(docs.limit(0)).count() == drop_near_copies(docs.limit(0)).count() == 0


def test_one_of_equal_texts_without_a_word_stays(spark):
    docs = spark.createDataFrame([(2, ""), (1, ""), (3, None), (4, None), (5, " "), (6, "a")], "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_copies(docs).collect()) == [1, 3, 5, 6]


def test_links_within_a_class_are_compared_once_if_uncounted(monkeypatch):
    """Made-up near-copies, all alike: a forest connects them after one comparison per text, not per pair."""
    texts = [f"{'the same long line of text again and again ' * 4}{i}" for i in range(40)]
    rows = pd.DataFrame({"grp": 1, "key": [b"%02d" % i for i in range(40)], "own": 0, "text": texts, "i": 0, "j": 0})
    compared, real = [], np.intersect1d
    monkeypatch.setattr(np, "intersect1d", lambda *a, **k: (compared.append(1), real(*a, **k))[1])
    every = similar_in_block(rows, 8, "char", 0.8)
    assert len(compared) == 780 and set(every.links) == {39}
    compared.clear()
    few = similar_in_block(rows, 8, "char", 0.8, counted=False)
    assert len(compared) == 39 and few.root.tolist() == every.root.tolist() and few.key.tolist() == every.key.tolist()


def test_filter_finds_a_key_with_hash_zero(spark):
    keys = spark.createDataFrame([(194350146,)], "key long")
    assert keys.select(F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS))).first()[0] == 0
    assert keys.where(may_match("key", keys)).count() == 1
