"""Shingle sets and MinHash signatures of many texts at once, with numpy.

A batch of texts is one byte buffer with offsets, as Arrow holds it. Units
(words or characters) are hashed by a sum over their bytes, shingles by a sum
over their units, both modulo 2**64, so no step loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once, so that most temporary arrays fit the processor's cache.
SLICE_BYTES = 1 << 18

_RANDOM = np.random.Generator(np.random.PCG64(20))
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of runs of rows; a run has about ``size`` bytes, or one longer text.

    A null text counts as empty.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def shingles(data: np.ndarray, offsets: np.ndarray, k: int, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` units in each text, and each text's offsets into them.

    ``unit`` is "word" (runs without white space) or "char" (code points). A
    text with fewer than ``k`` units has one shingle of all of them; a text
    without units has none.
    """
    units, bounds = (_words if unit == "word" else _characters)(data, offsets)
    counts = np.diff(bounds)
    rows = np.where(counts > 0, np.maximum(counts - k + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(rows)])
    if not out[-1]:
        return np.empty(0, np.uint64), out
    total = _runs(units, k)
    for row in np.flatnonzero((counts > 0) & (counts < k)):
        total[bounds[row]] = (units[bounds[row]:bounds[row + 1]] * powers(counts[row])).sum(dtype=np.uint64)
    return mix(total[np.repeat(bounds[:-1] - out[:-1], rows) + np.arange(out[-1])]), out


def _runs(units: np.ndarray, k: int) -> np.ndarray:
    """Per unit the hash of the ``k`` units from it on (zeros past the end), put together from runs of half the length."""
    if k == 1:
        return units.copy()
    half = _runs(units, k // 2)
    total = half * powers(k // 2 + 1)[-1]
    total[:-(k // 2)] += half[k // 2:]
    if k % 2:
        total *= _STEP
        total[:-(k - 1)] += units[k - 1:]
    return total


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and each text's offsets into them."""
    full = ~_IS_SPACE[data]
    starts = full.copy()
    starts[1:] &= ~full[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    starts[inner] = full[inner]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(at[0], len(data)) - np.repeat(at, np.diff(at, append=len(data)))
    codes = _BYTE_CODES[data[at[0]:]] * powers(int(place.max()) + 1)[place]
    codes *= full[at[0]:]
    return mix(np.add.reduceat(codes, at - at[0])), np.searchsorted(at, offsets)


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points, and each text's offsets into them."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    if len(points) < len(data):
        offsets = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    return points.astype(np.uint64) + np.uint64(1), offsets


def signatures(hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values (32 bits) of each text; a text without shingles gets zeros.

    The i-th hash function is h1 + i * h2 over the two halves of a shingle's hash.
    """
    out = np.zeros((len(offsets) - 1, n), np.uint32)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        starts = offsets[filled]
        value, step = (hashes >> np.uint64(32)).astype(np.uint32), hashes.astype(np.uint32) | np.uint32(1)
        for i in range(n):
            out[filled, i] = np.minimum.reduceat(value, starts)
            value += step
    return out


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` MinHash values; keys of different bands differ."""
    bands = signature.shape[1] // rows
    values = signature[:, :bands * rows].reshape(-1, bands, rows).astype(np.uint64)
    keys = (values * powers(rows + 1)[1:]).sum(axis=2, dtype=np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
    return mix(mix(keys) + np.arange(bands, dtype=np.uint64)).view(np.int64)


@cache
def least_matches(n: int, threshold: float, tolerance: float) -> int:
    """Matches that a pair needs among its first ``n`` MinHash values to stay a candidate.

    With a uniform prior on the similarity, the posterior chance of reaching
    ``threshold`` after m matches is P(Binomial(n + 1, threshold) <= m).
    """
    chance = 0.0
    for m in range(n + 2):
        chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        if chance >= tolerance:
            return m
    return n
