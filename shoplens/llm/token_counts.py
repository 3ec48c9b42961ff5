"""Token counts of texts under a ``tokenizers`` vocabulary, mostly without merging.

Most pre-tokens are vocabulary strings that encode alone as one token. Which
strings do is found once, by encoding the vocabulary; they then count as one
wherever they occur, and only other pre-tokens go through the merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.chunks import PATTERN, Memory, chunks, pretokens


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The strings that are one pre-token and that ``tokenizer`` encodes as one token."""
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    texts = [t for t in texts if t and "�" not in t and PATTERN.fullmatch(t)]
    return frozenset(t for t, e in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)) if len(e) == 1)


class TokenCounter:
    """Counts the tokens of texts under a ``tokenizers`` vocabulary.

    Added tokens written in a text (``<|endoftext|>``) are one token each, as
    the library reads them by default. A copy sent to another process knows
    the whole tokens, but starts with nothing remembered.
    """

    def __init__(self, model: str, whole: frozenset[str] | None = None):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.whole = model, whole_tokens(self.tokenizer) if whole is None else whole
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = Memory(self.count_merged)
        self.first, self.later = Memory(self.count_chunk), Memory(lambda chunk: self.count_chunk(" " + chunk))

    def __reduce__(self):
        return TokenCounter, (self.model, self.whole)

    def count_merged(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def count_chunk(self, chunk: str) -> int:
        return sum(1 if p in self.whole else self.pieces[p] for p in pretokens(chunk))

    def count(self, text: str) -> int:
        if any(a in text for a in self.added):
            return self.count_merged(text)
        parts = chunks(text)
        return self.first[parts[0]] + sum(map(self.later.__getitem__, parts[1:]))


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every whole text; a NULL text counts as empty.

    ``vocabulary`` is the path of a byte-level BPE ``tokenizers`` file, read on
    the driver. No begin, end or other special tokens are added.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(file.read()))

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = shared.value.count
        for batch in batches:
            counts = [count(t.as_py()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count_batches, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)
