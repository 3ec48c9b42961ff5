"""Find stretches of words that repeat with a period, and collapse them to their first period.

Runs are found as follows. Every run has a root, its period's rotation that is
a Lyndon word, and that root is the longest Lyndon word at its place if words
are compared in one order or in the reverse. So each place gives two candidates,
which the common extensions of two suffix trees, of the words and of their
reversal, prolong in both directions. Trees are built only over passages in which
every eight words occur again within a third of the passage, as in any run that counts here.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.minhash import mix
from shoplens.llm.suffix_tree import SuffixTree

#: The least length of a run in words and in periods.
WORDS, PERIODS = 24, 3
#: A run of 3 periods and 24 words repeats each window of at most this many words.
WINDOW = 8

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _next(rank: list[int], smaller: bool) -> np.ndarray:
    """For each place the distance to the next one with a smaller (or greater) rank; 0 if there is none."""
    out, open_places = [0] * len(rank), []
    for i, r in enumerate(rank):
        while open_places and (rank[open_places[-1]] > r) == smaller:
            j = open_places.pop()
            out[j] = i - j
        open_places.append(i)
    return np.array(out)


def _runs(codes: np.ndarray) -> np.ndarray:
    """Rows of (start, length, period), in order of start and period."""
    n = len(codes)
    ahead, back = SuffixTree(codes), SuffixTree(codes[::-1])
    rank = ahead.rank.tolist()
    periods = np.concatenate([_next(rank, True)[:n], _next(rank, False)[:n]])
    starts = np.tile(np.arange(n), 2)
    fits = (periods > 0) & (periods * PERIODS <= n)
    starts, periods = starts[fits], periods[fits]
    right = ahead.common(starts, starts + periods)
    left = back.common(n - starts, n - starts - periods)
    found = np.stack([starts - left, left + periods + right, periods], axis=1)
    found = found[found[:, 1] >= np.maximum(WORDS, PERIODS * periods)]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _stretches(marked: np.ndarray) -> list[tuple[int, int]]:
    """Where ``marked`` windows follow each other long enough for a run: (first, after the last)."""
    edges = np.flatnonzero(np.diff(marked, prepend=False, append=False))
    return [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a + WINDOW - 1 >= WORDS]


def runs(codes: np.ndarray) -> np.ndarray:
    """All runs of ``codes`` (a number per word) as rows of (start, length, period), by start, then period.

    A run is a stretch of at least 24 words and three periods that no neighbour
    prolongs; its period is its smallest.
    """
    none = np.empty((0, 3), np.int64)
    if len(codes) < WORDS:
        return none
    windows, step = mix(codes.astype(np.uint64) + np.uint64(1)), 1
    while step < WINDOW:
        windows = mix(windows[:-step] * np.uint64(3) + windows[step:])
        step *= 2
    order = np.argsort(windows, kind="stable")
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    if not len(same):
        return none
    # How far each window is from the nearest equal one.
    near = np.full(len(windows), len(codes))
    near[order[same]] = apart = order[same + 1] - order[same]
    near[order[same + 1]] = np.minimum(near[order[same + 1]], apart)
    found = []
    for a, b in _stretches(near * PERIODS <= len(codes)):
        for first, last in _stretches(near[a:b] * PERIODS <= b - a + WINDOW - 1):
            part = np.unique(codes[a + first:a + last + WINDOW - 1], return_inverse=True)[1]
            found.append(_runs(part) + [a + first, 0, 0])
    return np.concatenate(found) if found else none


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, runs, strongest, collapsed)`` per document.

    ``runs`` lists (start, length, period) of every run, counted in words from
    0, by start, then period. ``strongest`` is the run with the most periods
    (ties: the first, then the one with the smallest period), NULL without runs.
    ``collapsed`` holds the words, joined by single spaces, without those that a
    run has after its first period. Words are separated by ASCII white space.
    A NULL text counts as empty. Repeated rows stay, and no other column is read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, strongest, collapsed = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                numbers: dict[bytes, int] = {}
                stretches = runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)).tolist()
                if stretches:
                    gone = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in stretches:
                        gone[start + period] += 1
                        gone[start + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
                found.append([dict(zip(("start", "length", "period"), r)) for r in stretches])
                strongest.append(max(found[-1], key=lambda r: Fraction(r["length"], r["period"]), default=None))
                collapsed.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(_RUN)), pa.array(strongest, _RUN), pa.array(collapsed, pa.binary()).cast(pa.string())],
                [id_col, "runs", "strongest", "collapsed"])

    run = "struct<start:bigint,length:bigint,period:bigint>"
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary").alias("text")).mapInArrow(
        scan, f"`{id_col}` {kind}, runs array<{run}>, strongest {run}, collapsed string")
