"""Vector search, dated lists and archive revisits against plain versions."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F
from shoplens.llm.revisits import resolve_revisits
from shoplens.llm.url_lists import entries_by_span, judge_captures
from shoplens.llm.urls import canonical
from shoplens.llm.vector_search import nearest

DAY = datetime(2024, 1, 1)


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((4000, 24)) + 2 * rng.standard_normal((20, 24))[rng.integers(0, 20, 4000)]
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [1.0, None] * 12), (5200, [1.0]), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    assert sorted(found) == list(range(0, 4000, 50)) and all(len(f) == 5 for f in found.values())
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q, got in found.items():
        near = units @ units[q]
        near[q] = -2
        best = np.lexsort((np.arange(4000), -near.round(12)))[:5]
        hits += len({*best} & {i for i, _ in got})
        assert all(abs(near[i] - s) < 1e-12 for i, s in got)
    assert hits >= 0.9 * 5 * len(found)
    assert [i for i, _ in found[100]] == [101, 102, 103, 104, 105]
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_captures_follow_the_list_of_their_day(spark):
    changes = [("ads", "Bad.com", 0, True), ("ads", "bad.com", 50, False), ("ads", "bad.com", 200, True), ("ads", "bad.com", 210, True),
               ("adult", "ok.org/x/", 10, True), (None, "ok.org", 1, True), ("ads", "com", None, True)]
    captures = [(1, "http://a.bad.com/p", 0), (2, "http://bad.com", 49), (3, "http://bad.com", 50), (4, "https://BAD.com:8080/", 900),
                (5, "http://ok.org/x/y.html?z", 10), (6, "http://ok.org/xy", 10), (7, None, 5), (8, "http://bad.com", None), (9, "http://notbad.com", 1)]
    day = lambda n: None if n is None else DAY + timedelta(days=n)
    lists = spark.createDataFrame([(a, b, day(c), d) for a, b, c, d in changes], "list string, entry string, changed_at timestamp, listed boolean")
    pages = spark.createDataFrame([(a, b, day(c)) for a, b, c in captures], "page_id long, url string, fetched_at timestamp")
    got = {r.page_id: r.lists for r in judge_captures(pages, lists).collect()}
    assert got == {1: ["ads"], 2: ["ads"], 3: [], 4: ["ads"], 5: ["adult"], 6: [], 7: [], 8: [], 9: []}
    assert judge_captures(pages.limit(0), lists).count() == 0
    assert not any(r.blocked for r in judge_captures(pages, lists.limit(0)).collect())


def test_a_stray_date_adds_one_span(spark):
    times = spark.createDataFrame([(DAY,), (DAY + timedelta(days=1),), (datetime(9990, 1, 1),), (None,)], "at timestamp")
    entries = spark.createDataFrame([("a", DAY, None), ("b", DAY, DAY + timedelta(days=5)), ("c", DAY + timedelta(days=90), None)],
                                    "entry string, since timestamp, until timestamp")
    assert sorted(r.entry for r in entries_by_span(entries, times).collect()) == ["a", "a", "b", "c"]


def test_canonical_addresses(spark):
    urls = ["http://www.A.com:80/x/?b=2&a=1#top", "https://a.com/x?a=1&b=2", "https://a.com:444/x", "nonsense", None]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(canonical(F.col("u"))).collect()]
    assert got == ["a.com/x?a=1&b=2", "a.com/x?a=1&b=2", "a.com:444/x", None, None]


def test_revisits_take_the_latest_earlier_response(spark):
    page = "http://a.com/x"
    records = [(1, page, 0, 200, {"ETag": '"1"', "Content-Length": "9", "Age": "1"}), (2, page, 5, 200, {"ETag": '"2"'}),
               (3, page + "/", 3, 304, {"etag": 'W/"1"', "Content-Length": "0", "Age": "7"}), (4, page, 5, 304, {}), (5, page, 90, 304, {"etag": '"1"'}),
               (6, "http://b.com", 3, 304, None), (7, None, 3, 304, {}), (8, page, None, 304, {}), (3, page, 3, 304, {})]
    rows = [(i, u, None if t is None else DAY + timedelta(hours=t), s, h) for i, u, t, s, h in records]
    table = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>")
    got = resolve_revisits(table).collect()
    assert sorted((r.record_id, r.response_id or 0, r.outcome) for r in got) == [
        (3, 1, "resolved"), (3, 1, "resolved"), (4, 1, "resolved"), (5, 2, "changed"), (6, 0, "unknown"), (7, 0, "unknown"), (8, 0, "unknown")]
    merged = next(r.headers for r in got if r.record_id == 3 and r.url.endswith("/"))
    assert merged == {"etag": 'W/"1"', "content-length": "9", "age": "7"}
    assert resolve_revisits(table.limit(0)).count() == 0
