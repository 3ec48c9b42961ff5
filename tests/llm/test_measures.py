"""Quality measures and cutoffs, mixing, and the language model against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import comb, isclose, log, log10

from invented import sentence
from pyspark.sql import functions as F
from shoplens.llm import class_model, mixing, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    found = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if found[w] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_version(spark):
    rnd = random.Random(2)
    texts = [None, "", " \t\n", "a " * 8, "a " * 9, "a b c d e f g h\n" * 3, "\xa0| é\x85 <<"]
    texts += ["".join(w + rnd.choice([" ", "\n", " \t"]) for w in rnd.choices(["a", "b", "c#", "dé"], k=rnd.randint(0, 60))) for _ in range(300)]
    rows = spark.createDataFrame([*enumerate(texts)], "i int, t string").select("i", quality.text_measures(F.col("t")).alias("m")).collect()
    for r in rows:
        m = r.m
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_lines, m.n_dup_lines, m.n_repeat_words) == measures(texts[r.i])


def test_binomial_chance_is_exact(spark):
    cases = [(k, n, p) for n in (5, 60, 900) for k in (0, 1, 3, 8) for p in (0.005, 0.05) if k < n * p]
    for k, n, p in cases:
        got = spark.range(1).select(quality.log_chance_of_at_most(F.lit(k), F.lit(n), p)).first()[0]
        assert isclose(got, log(sum(comb(n, j) * p ** j * (1 - p) ** (n - j) for j in range(k + 1))), rel_tol=1e-9)


def test_cutoffs_spare_good_documents(spark):
    good = " ".join(f"w{i}" for i in range(60))
    docs = [(i, good + f" {i}", "en") for i in range(3000)] + [(i, "# ".join([good]) + " ###" * 60, "en") for i in range(3000, 3050)]
    docs += [(9000, good + " ###" * 60, None), (None, good, "en"), (9001, None, "en")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i,) for i in range(2900)] + [(None,)], "doc_id long")
    kept = {r.doc_id for r in quality.keep_good(frame, labels).collect()}
    assert kept >= {*range(3000), None} and not kept & {*range(3000, 3050), 9001}
    assert quality.keep_good(frame.limit(0), labels).count() == 0
    unlabelled = {r.doc_id for r in quality.keep_good(frame.where("lang is null"), labels.limit(0)).collect()}
    assert unlabelled <= {9000}


def test_small_languages_get_cutoffs(spark):
    good = " ".join(f"w{i}" for i in range(60))
    docs = [(i, f"{good} {i}", "abcd"[i % 4]) for i in range(4 * 220)] + [(1000 + i, good + " ###" * 60, "abcd"[i]) for i in range(4)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.keep_good(frame, frame.where("doc_id < 1000").select("doc_id")).collect()}
    assert kept == {*range(4 * 220)}


def test_targets_stop_at_three_times_the_size(spark):
    rows = [("b", 100), ("a", 10), (None, 1000), ("c", 0)]
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    # Weights a 1, b 2, c 3, none 1: a stops at 30, c at 0, b at 300; the rest goes to the last.
    assert got == {"a": 30.0, "b": 300.0, "c": 0.0, None: 780.0}


def test_mix_repeats_rows_and_reruns_agree(spark):
    docs = spark.createDataFrame([(i, "a b c", None if i % 2 else "s", i) for i in range(400)] + [(None, None, "s", 1)],
                                 "doc_id long, text string, source string, n int")
    plan = {r.doc_id: r.copies for r in mixing.mix_plan(docs).collect()}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({d: n for d, n in plan.items() if n})
    assert abs(3 * sum(n for d, n in plan.items() if d is not None and d % 2 == 0) - 400) < 100
    assert mixing.mix(docs.limit(0)).count() == 0


def test_sources_come_near_their_targets(spark):
    rnd = random.Random(11)
    docs = spark.createDataFrame([(i, "w " * rnd.choice([5, 20, 60, 200]), rnd.choice("aabcccccd")) for i in range(600)], "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(plan) == 4 and all(abs(r.taken - r.target) <= 100 for r in plan)


def test_model_beats_single_words_on_held_out_texts(spark):
    rnd = random.Random(4)
    tongues = [sorted({*sentence(rnd, 400)}) for _ in range(3)]
    texts = [" ".join(rnd.choices(rnd.choice(tongues), k=40)) for _ in range(900)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (5, "NEVER seen")], "doc_id long, text string")
    rows = class_model.learn_and_score(docs, F.expr("doc_id < 700 and text not like 'N%'")).collect()
    seen = Counter(w for t in texts[:700] for w in [*t.lower().split(), ""])
    total = log10(seen.total() + len(seen) + 1)
    assert len(rows) == 902
    for r in rows:
        if r.doc_id is not None and r.n_tokens > 3:
            tokens = [*texts[r.doc_id].lower().split(), ""]
            assert isclose(r.base_score, sum(log10(seen[w] + 1) - total for w in tokens), rel_tol=1e-9)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in seen for w in tokens), seen.total())
    held = [r for r in rows if r.doc_id is not None and r.doc_id >= 700]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.95
    assert {(r.n_tokens, r.n_known) for r in rows if r.doc_id is None} == {(1, 1)}


def fitted(docs):
    lexicon = class_model.read_lexicon(class_model.word_counts(docs.select(F.col("text").cast("binary"))))
    placed = class_model.placed_texts(docs.withColumn("id", F.lit(1)), lexicon, "id", "text", F.lit(True))
    return lexicon, *class_model.fit(placed, lexicon)


def test_class_pairs_chances_sum_to_one(spark):
    _, model, _ = fitted(spark.createDataFrame([("a b a c",), ("b a",)], "text string"))
    assert abs((10 ** model.steps).sum(axis=1) - 1).max() < 1e-9


def test_rare_words_follow_their_neighbours(spark):
    rnd = random.Random(6)
    tongues = [[f"{t}{i}" for i in range(2200)] for t in "ab"]
    texts = []
    for i in range(4000):
        text = rnd.choices(tongues[i % 2], k=40)
        if i < 20:
            text[20] = ["laking", "roking"][i % 2]
        texts.append((" ".join(text),))
    lexicon, model, _ = fitted(spark.createDataFrame(texts, "text string"))
    places = [1 + lexicon.codes.tolist().index(class_model.code_of(w)) for w in ("laking", "roking")]
    assert min(places) > class_model.WORDS
    assert model.place[places[0]] != model.place[places[1]]


def test_words_that_are_not_held_score_alike(spark, monkeypatch):
    """With room for few words, the others take the way over joins and must come to the same counts."""
    rnd = random.Random(9)
    docs = spark.createDataFrame([(i, " ".join(sentence(rnd, 30))) for i in range(300)] + [(300, ""), (301, None), (302, "x\u00a0y")], "doc_id long, text string")
    learn = F.expr("doc_id % 7 <> 2")
    held = {r.doc_id: r for r in class_model.learn_and_score(docs, learn).collect()}
    monkeypatch.setattr(class_model, "HELD_WORDS", 40)
    for r in class_model.learn_and_score(docs, learn).collect():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id].n_tokens, held[r.doc_id].n_known, held[r.doc_id].train_tokens)
        assert isclose(r.base_score, held[r.doc_id].base_score, rel_tol=1e-9)


def test_model_of_no_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert class_model.learn_and_score(docs.limit(0), F.lit(True)).count() == 0
    rows = class_model.learn_and_score(docs, F.lit(False)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 3, 0, 0), (2, 1, 0, 0)]
