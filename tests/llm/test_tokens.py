"""Encoding and counting against the libraries whose results they must equal."""

from __future__ import annotations

import random

import tiktoken
from tokenizers import Tokenizer

from shoplens.llm.byte_bpe import Encoder, decode_tokens, encode_texts, read_ranks
from shoplens.llm.chunks import PATTERN, vocabulary_file
from shoplens.llm.token_counts import TokenCounter, count_tokens

RANKS, MODEL = vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("byte_bpe_50k.json")
PARTS = ["a", "the", " ", "  ", "\n", "\t", "'s", "'", "é", "\xa0", "日本", "𝒳", "1", "²", "!", "##", "\x1c", "th", "er", "<|endoftext|>", "\x85"]


def odd_texts() -> list[str]:
    """Corrupted text made up for these tests."""
    rnd = random.Random(3)
    mixed = ["".join(rnd.choices(PARTS, k=rnd.randint(0, 25))) for _ in range(3000)]
    return [*mixed, "", " ", "a" * 3000, " " * 2000 + "x", "ab" * 2000, "-" * 2001]


def test_encoder_equals_library():
    ranks = read_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    encoder = Encoder(ranks)
    for text in odd_texts():
        assert encoder.encode(text) == library.encode_ordinary(text)


def test_counter_equals_library():
    library = Tokenizer.from_file(MODEL)
    with open(MODEL, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    texts = odd_texts()
    assert [counter.count(t) for t in texts] == [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_round_trip_with_clashing_columns(spark):
    rows = [(1, "Grüße, it's 3 o'clock", 5, "x"), (None, None, 6, "y"), (1, "", 7, None), (1, "", 7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int, row string")
    got = decode_tokens(encode_texts(docs, RANKS), RANKS).collect()
    assert [bytes(r.bytes).decode() for r in got] == [r[1] or "" for r in rows]
    assert [(r.doc_id, r.row) for r in got] == [(r[0], r[3]) for r in rows]
    assert [r.tokens for r in got][1:] == [[], [], []]


def test_counts_of_null_empty_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, "é a"), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in count_tokens(docs, MODEL).collect()] == [(1, 0, 0), (None, 4, 2), (3, 0, 0)]
    assert count_tokens(docs.limit(0), MODEL).count() == 0
