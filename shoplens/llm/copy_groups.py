"""Groups of near-copies: SuperMinHash signatures, bands, checks against hubs, union-find.

1. Each text gets a SuperMinHash signature, and texts that share a band of it are
   candidates. Bands that hold the same texts count once.
2. Near-copies mostly stem from one text, which shares bands with most others.
   Each band's texts are compared with this hub alone, so a band of a million
   copies costs a million comparisons.
3. Where a band's texts are still in several groups, those outside the hub's
   group are compared with all others of the band, in blocks of bounded size.
   So every pair that shares a band is compared or already connected.

All comparisons are exact, on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm import minhash
from shoplens.llm.similar import may_match
from shoplens.operators.components import components_of_links
from shoplens.session import staged

#: Words per shingle, and the least Jaccard similarity of a link in percent.
WORDS, PERCENT = 3, 85
#: A pair at the threshold shares one of 20 bands of 6 values with a chance of 99.99 %.
BANDS, ROWS = 20, 6
#: Texts per block, and texts per comparison job aimed at when small bands are put together.
BLOCK, PACKED = 256, 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def signatures(hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """SuperMinHash: ``n`` values of each set of hashes; a set without hashes gets the greatest value.

    Each element ranks all n places in an order of its own, and its rank at a
    place, with a random fraction, is its value there; the least value counts.
    Elements take one more place per step, and a set whose places are all
    filled stops, since later ranks are greater. Large sets need one step.
    """
    sets = len(offsets) - 1
    out = np.full(sets * n, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    codes = minhash.powers(n + 1)[1:]
    order = None
    for step in range(n):
        if not len(owner):
            break
        drawn = minhash.mix(hashes + codes[step])
        pick = step + (drawn % np.uint64(n - step)).astype(np.int64)
        if step:
            if order is None:
                order = np.tile(np.arange(n, dtype=np.int16), (len(owner), 1))
                order[rows, 0], order[rows, first] = first, 0
                order = order[rows]
            at = np.arange(len(owner))
            place = order[at, pick]
            order[at, pick] = order[:, step]
            order[:, step] = place
        else:
            place = pick
        np.minimum.at(out, owner * n + place, (np.uint64(step) << np.uint64(56)) | (drawn >> np.uint64(8)))
        open_sets = (out.reshape(sets, n) == np.iinfo(np.uint64).max).any(axis=1)
        stay = open_sets[owner]
        if step:
            order = order[stay]
        else:
            first = pick[stay]
            rows = np.arange(stay.sum())
        owner, hashes = owner[stay], hashes[stay]
    return out.reshape(sets, n)


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, hashes, offsets)`` of the distinct shingles of runs of texts, A-Z in lower case."""
    for first, data, offsets in minhash.text_slices(texts):
        hashes, bounds = minhash.shingles(_LOWER[data], offsets, words, "word")
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield first, hashes[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """``(id, key, n, bands)``: the number of shingles and the band keys of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in _shingle_sets(batch.column(2), words):
                counts = np.diff(bounds)
                found = minhash.band_keys(signatures(hashes, bounds, BANDS * ROWS), ROWS)[counts > 0]
                starts = np.concatenate([[0], np.cumsum((counts > 0) * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), batch.column(1).slice(first, len(counts)), pa.array(counts, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(starts), pa.array(found.ravel()))], ["id", "key", "n", "bands"])

    return docs.mapInArrow(sign, f"id {docs.schema['id'].dataType.simpleString()}, key binary, n bigint, bands array<bigint>")


def _sets(texts: DataFrame, words: int) -> DataFrame:
    """``(key, shingles)`` for ``texts`` of (key, text)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in _shingle_sets(batch.column(1), words):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))], ["key", "shingles"])

    return texts.mapInArrow(read, "key binary, shingles array<bigint>")


def _linked_in_band(own: list[np.ndarray], others: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) of linked sets, i of ``own`` and j of ``others``."""
    sizes = np.array([len(s) for s in others])
    every, starts = np.concatenate(others), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    for i, mine in enumerate(own):
        place = np.minimum(np.searchsorted(mine, every), len(mine) - 1)
        common = np.add.reduceat(mine[place] == every, starts, dtype=np.int64)
        for j in np.flatnonzero(100 * common >= percent * (sizes + len(mine) - common)):
            yield i, int(j)


def _compare(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between each band's outer texts of block i and its texts of block j."""
    found = []
    for _, band in rows.groupby("band"):
        sets = [np.sort(s.view(np.uint64)) for s in band.shingles]
        keys, blocks, outer = band.key.to_numpy(), band.own.to_numpy(), band.outer.to_numpy()
        i, j = band.i.iloc[0], band.j.iloc[0]
        a, b = np.flatnonzero(outer & (blocks == i)), np.flatnonzero(blocks == j)
        if len(a) and len(b):
            root: dict[int, int] = {}

            def find(x: int) -> int:
                while root.setdefault(x, x) != x:
                    x = root[x]
                return x

            for x, y in _linked_in_band([sets[k] for k in a], [sets[k] for k in b], percent):
                x, y = find(int(a[x])), find(int(b[y]))
                if x != y:
                    root[x] = y
                    found.append((keys[x], keys[y]))
    return pd.DataFrame(found, columns=["a", "b"])


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)``: one row per document.

    Two texts are linked if the sets of their ``words``-word shingles, with A-Z
    in lower case, have a Jaccard similarity of at least ``percent``. Documents
    that are linked, directly or through a chain, have the least id among them
    as ``component_id``, and the one with that id is ``kept``. A text with fewer
    words is one shingle. A document without a word (NULL text included) is
    linked to nothing. Rows that repeat an id are judged by their own texts, and
    a NULL id never names a component that has another id. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(F.col(text_col).cast("binary"))).alias("key"), F.col(text_col).alias("text"))
    signed = staged(_signed(texts, words), "copy-signatures")
    keyed = signed.where("n > 0")
    rows = keyed.select("key", "n", "bands").dropDuplicates(["key"]).select("key", "n", F.explode("bands").alias("band"))
    same = F.struct(F.count("*").alias("texts"), F.bit_xor(F.xxhash64("key")).alias("x"), F.sum(F.xxhash64("key").cast("decimal(38,0)")).alias("s"))
    bands = rows.groupBy("band").agg(same.alias("members")).where("members.texts > 1").groupBy("members").agg(F.min("band").alias("band"))
    bands = staged(bands.select("band", F.col("members.texts").alias("texts")), "copy-bands")
    members = staged(rows.where(may_match("band", bands)).join(bands, "band"), "copy-members")

    weights = staged(members.groupBy("key").agg(F.sum("texts").alias("weight")), "copy-weights")
    hubs = staged(members.join(weights, "key").groupBy("band").agg(F.max(F.struct("weight", "key", "n")).alias("h"))
                  .select("band", F.col("h.key").alias("hub"), F.col("h.n").alias("m")), "copy-hubs")
    near = (100 * F.least("n", "m") >= percent * F.greatest("n", "m")) & (F.col("key") != F.col("hub"))
    pairs = members.join(hubs, "band").where(near).select("key", "hub").distinct()
    sets = staged(_sets(texts.where(may_match("key", weights)).dropDuplicates(["key"]).select("key", "text"), words), "copy-shingles")
    common = F.size(F.array_intersect("shingles", "others"))
    star = (pairs.join(sets, "key").join(sets.select(F.col("key").alias("hub"), F.col("shingles").alias("others")), "hub")
            .where(100 * common >= percent * (F.size("shingles") + F.size("others") - common)).select("key", "hub"))
    groups = staged(components_of_links(staged(star, "copy-hub-links"), "key", "hub").toDF("key", "grp"), "copy-hub-groups")

    grouped = members.select("band", "key").join(groups, "key", "left").select("band", "key", F.coalesce("grp", "key").alias("grp"))
    open_bands = staged(grouped.groupBy("band").agg(F.min("grp").alias("a"), F.max("grp").alias("b")).where("a <> b").select("band"), "copy-open-bands")
    hub_groups = hubs.join(groups, F.col("hub") == F.col("key"), "left").select("band", F.coalesce("grp", "hub").alias("main"))
    left = grouped.join(open_bands, "band").join(hub_groups, "band").select("band", "key", (F.col("grp") != F.col("main")).alias("outer"))
    sizes = left.groupBy("band").agg(F.ceil(F.count_if("outer") / BLOCK).cast("int").alias("outers"), F.ceil(F.count_if(~F.col("outer")) / BLOCK).cast("int").alias("inners"))
    part = F.pmod(F.xxhash64("key"), F.when(F.col("outer"), F.col("outers")).otherwise(F.col("inners"))).cast("int")
    placed = staged(left.join(staged(sizes, "copy-block-counts"), "band")
                    .withColumn("own", F.when(F.col("outer"), part).otherwise(part + F.col("outers"))), "copy-blocks")
    # Outer blocks meet each other and all inner ones; inner blocks meet outer ones only.
    met = F.explode(F.sequence(F.lit(0), F.when(F.col("outer"), F.col("outers") + F.col("inners")).otherwise(F.col("outers")) - 1))
    pack = F.pmod(F.xxhash64("band"), F.lit(max(1, placed.count() // PACKED)))
    dealt = (placed.select("*", met.alias("other")).join(sets, "key")
             .select(pack.alias("pack"), "band", "key", "own", "outer", "shingles", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _compare(rows, percent)

    rest = staged(dealt.groupBy("pack", "i", "j").applyInPandas(compare, "a binary, b binary"), "copy-block-links")
    first = groups.select(F.col("key"), "grp")
    ends = (rest.join(first.toDF("a", "ga"), "a", "left").join(first.toDF("b", "gb"), "b", "left")
            .select(F.coalesce("ga", "a").alias("a"), F.coalesce("gb", "b").alias("b")))
    merged = staged(components_of_links(staged(ends, "copy-group-links")).toDF("grp", "top"), "copy-merged-groups")

    final = (keyed.select("id", "key").join(groups, "key", "left").withColumn("grp", F.coalesce("grp", "key")).join(merged, "grp", "left")
             .select("id", "key", F.coalesce("top", "grp").alias("grp")))
    least = staged(final.groupBy("grp").agg(F.min("id").alias("component_id"), F.count("*").alias("size")).where("size > 1"), "copy-components")
    known = staged(final.join(least, "grp").select("key", "component_id").distinct(), "copy-classes")
    return (signed.join(known, (signed["key"] == known["key"]) & (signed["n"] > 0), "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
