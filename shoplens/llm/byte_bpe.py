"""Exact byte-level BPE encoding by backtracking over longest matches, and decoding.

A token sequence is the one that BPE merges give if and only if every two
adjacent tokens are: merging the bytes of the pair must give the pair back.
So the encoder walks over a piece with the longest token that fits, checks it
against the token before it, and on a clash tries the next shorter token or
steps back. No position is tried again after it failed, which makes the time
linear in the length of the piece. The trie of an Aho-Corasick automaton finds
the longest tokens; it holds bytes as Latin-1 characters, one for one.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.chunks import Memory, chunks, pretokens


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge(data: bytes, ranks: dict[bytes, int]) -> Iterator[tuple[int, list[bytes]]]:
    """The parts of a short string by the definition of BPE: join the pair of least rank until none is left.

    Yields the parts at the start (with -1) and after each join (with its rank).
    """
    parts = [data[i:i + 1] for i in range(len(data))]
    yield -1, parts
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            return
        parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2:]]
        yield rank, parts


class Encoder:
    """Token ids of texts under ``ranks``, without special tokens.

    A copy sent to another process starts with nothing remembered.
    """

    def __init__(self, ranks: dict[bytes, int], whole: dict[str, int] | None = None):
        self.ranks = ranks
        # A token that its own bytes don't merge into can never come out of an encoding.
        self.whole = whole or {t.decode("latin-1"): r for t, r in ranks.items() if [*merge(t, ranks)][-1][1] == [t]}
        self.tokens = {rank: token for token, rank in self.whole.items()}
        self.longest = max(map(len, self.whole))
        self.finder = ahocorasick.Automaton()
        for token, rank in self.whole.items():
            self.finder.add_word(token, rank)
        self.edges = Memory(self.edge_parts, 60_000)
        self.fits = Memory(self.stay_apart)
        self.first = Memory(self.encode_chunk)
        self.later = Memory(lambda chunk: self.encode_chunk(" " + chunk))

    def __reduce__(self):
        return Encoder, (self.ranks, self.whole)

    def prefix(self, text: str) -> str:
        """The longest token that begins ``text``, or nothing."""
        n = self.finder.longest_prefix(text)
        while n and text[:n] not in self.whole:
            n -= 1
        return text[:n]

    def edge_parts(self, rank: int) -> tuple[list, list]:
        """The first and last parts that the token has while it is merged, each with the rank that ends it."""
        left, right = [], []
        for at, parts in merge(self.tokens[rank].encode("latin-1"), self.ranks):
            for seen, part in ((left, parts[0]), (right, parts[-1])):
                if not seen or seen[-1][0] != part:
                    if seen:
                        seen[-1][1] = at
                    seen.append([part, len(self.ranks)])
        return left, right

    def stay_apart(self, pair: int) -> bool:
        """Whether the merges of two adjacent tokens, given as one number, never join parts of both.

        Joins happen in order of rank, from the left among equals. So the parts
        beside the border join if their pair comes before the join that ends either.
        """
        left, right = divmod(pair, len(self.ranks))
        lefts, rights = self.edges[left][1], self.edges[right][0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            joined = self.ranks.get(a + b)
            if joined is not None and joined < a_ends and joined <= b_ends:
                return False
            if a_ends == b_ends == len(self.ranks):
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: str) -> list[int]:
        """The tokens of one match of the split pattern, as bytes in Latin-1."""
        whole, fits, size, limit = self.whole, self.fits, len(self.ranks), self.longest
        dead = bytearray(len(piece) + 1)
        out: list[int] = []
        at, token = 0, self.prefix(piece[:limit])
        while True:
            end = at + len(token)
            if token and not dead[end] and (not out or fits[out[-1] * size + whole[token]]):
                out.append(whole[token])
                if end == len(piece):
                    return out
                at, token = end, self.prefix(piece[end:end + limit])
            elif len(token) > 1:
                token = self.prefix(token[:-1])
            else:
                dead[at] = 1
                token = self.tokens[out.pop()]
                at -= len(token)
                token = self.prefix(token[:-1])

    def encode_chunk(self, chunk: str) -> bytes:
        found = array("i")
        for piece in pretokens(chunk):
            data = piece if piece.isascii() else piece.encode("utf-8").decode("latin-1")
            rank = self.whole.get(data)
            found.extend(self.encode_piece(data) if rank is None else (rank,))
        return found.tobytes()

    def encode_bytes(self, text: str) -> bytes:
        """The ids as 32-bit integers, one after the other."""
        if not text:
            return b""
        parts = chunks(text)
        return self.first[parts[0]] + b"".join(map(self.later.__getitem__, parts[1:]))

    def encode(self, text: str) -> list[int]:
        return array("i", self.encode_bytes(text)).tolist()


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", out: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``out``, an array that is empty for a NULL or empty text.

    ``vocabulary`` is the path of a rank file, read on the driver. A column
    that is already called ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(read_ranks(vocabulary)))
    kept = [c for c in docs.columns if c != out]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in kept]).alias("row"), F.col(text_col).alias("text"))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [shared.value.encode_bytes(t.as_py() or "") for t in part.column(1)]
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(found), np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["row", "tokens"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(encode_batches, f"row {kind}, tokens array<int>").select(
        *[F.col("row")[c].alias(c) for c in kept], F.col("tokens").alias(out))


def decode_tokens(encoded: DataFrame, vocabulary: str, tokens_col: str = "tokens", out: str = "bytes") -> DataFrame:
    """``encoded`` with the bytes that the ids in ``tokens_col`` stand for in ``out``; NULL ids give NULL."""
    tokens: list[bytes | None] = []
    for token, rank in sorted(read_ranks(vocabulary).items(), key=lambda item: item[1]):
        tokens += [*[None] * (rank - len(tokens)), token]
    shared = encoded.sparkSession.sparkContext.broadcast(pa.array(tokens, pa.binary()))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        out = [pa.array([], pa.binary())]
        for start in range(0, len(ids), 500):
            part = ids.slice(start, 500)
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(part), 0).to_pylist()]).astype(np.int32)
            joined = pc.binary_join(pa.ListArray.from_arrays(ends, shared.value.take(part.flatten())), b"")
            out.append(pc.if_else(part.is_valid(), joined, None))
        return pa.concat_arrays(out)

    return encoded.withColumn(out, decode(F.col(tokens_col)))
