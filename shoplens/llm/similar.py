"""Groups of similar texts: shared MinHash bands, Bayesian pruning, exact Jaccard, components.

1. Texts that share a band key are candidates. Each band links its texts to
   its least text, so a band costs one link per text, however many share it.
2. The components of these links are groups: texts of different groups share
   no band. Only the texts of groups are shuffled. Up to here a 64-bit hash
   stands for a text; should two texts share one, they are compared needlessly.
3. A group's texts are dealt into blocks of bounded size, and every pair of
   blocks is one small job, which small groups share: it compares MinHash
   values in steps, drops pairs that are unlikely to reach the threshold, and
   computes the exact Jaccard similarity of the rest. It returns counts and a
   spanning forest of the links, at most two rows per text, never the pairs.
4. The components of the forests are the classes of similar texts.

Texts are known by a 128-bit digest, so exact copies are one text here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from shoplens.llm import minhash
from shoplens.operators.components import components_of_links
from shoplens.session import staged

#: Bits per key, and the most and fewest bits, of the filter that keeps rows without a match out of a shuffle: 8 MB at most.
BITS_PER_KEY, FILTER_BITS, LEAST_BITS = 16, 1 << 26, 1 << 20
#: Texts per block: a job compares at most this many with as many others.
BLOCK = 400
#: Texts per job aimed at when small groups are put together; a job for each would cost more than its comparisons.
PACKED = 256
#: MinHash values compared per step, and the chance below which a pair is dropped.
STEP, VALUES, TOLERANCE = 16, 128, 0.001


def digest(text: str | Column) -> Column:
    """The identity of a text, as 16 bytes."""
    return F.unhex(F.md5(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary")))


def hash_filter(few: DataFrame, hashed: Column) -> Broadcast:
    """A bitmap of 64-bit hashes in ``few``, sized by their number up to a limit, for ``may_hold``; built on the executors and broadcast."""
    size = min(FILTER_BITS, max(LEAST_BITS, 1 << (BITS_PER_KEY * few.count()).bit_length()))
    parts = (few.select(F.pmod(hashed, F.lit(size)).alias("h")).groupBy(F.expr("bitmap_bucket_number(h)").alias("b"))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(h))").alias("bits")).collect())
    bits = np.zeros((size // 8 // 4096 + 2, 4096), np.uint8)
    for part in parts:
        bits[part.b] = np.frombuffer(part.bits, np.uint8)
    return few.sparkSession.sparkContext.broadcast((size, bits))


def may_hold(held: tuple[int, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Which ``hashes`` may be in a ``hash_filter``: false alarms happen, misses do not."""
    size, bits = held
    h = hashes % size
    # Spark keeps 0 apart, as bit 0 of bucket 0.
    bucket, bit = np.where(h > 0, 1 + (h - 1) // 32768, 0), np.where(h > 0, (h - 1) % 32768, 0)
    return (bits[bucket, bit // 8] >> (bit % 8)) & 1 == 1


def may_match(column: str, few: DataFrame, few_column: str | None = None) -> Column:
    """True where ``column`` may occur in ``few``: false alarms happen, misses do not.

    Use it before an exact join to keep most rows out of the shuffle.
    """
    shared = hash_filter(few, F.xxhash64(few_column or column))

    @F.pandas_udf("boolean")
    def known(hashed: pd.Series) -> pd.Series:
        return pd.Series(may_hold(shared.value, hashed.to_numpy()))

    return known(F.xxhash64(column))


def text_bands(texts: pa.Array, k: int, unit: str, bands: int, rows: int) -> Iterator[tuple[int, pa.ListArray]]:
    """``(first row, band keys of each text)``, some texts at a time; a text without units has none."""
    for first, data, offsets in minhash.text_slices(texts):
        hashes, bounds = minhash.shingles(data, offsets, k, unit)
        found = minhash.band_keys(minhash.signatures(hashes, bounds, bands * rows), rows)
        filled = np.diff(bounds) > 0
        starts = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
        yield first, pa.ListArray.from_arrays(pa.array(starts), pa.array(found[filled].ravel()))


def band_rows(texts: DataFrame, k: int, unit: str, bands: int, rows: int) -> DataFrame:
    """``texts`` with ``bands`` in place of its last column, the text: its band keys, none for a text without units."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found in text_bands(batch.column(batch.num_columns - 1), k, unit, bands, rows):
                yield pa.RecordBatch.from_arrays([*(c.slice(first, len(found)) for c in batch.columns[:-1]), found], [*batch.schema.names[:-1], "bands"])

    return texts.mapInArrow(sign, StructType([*texts.schema.fields[:-1], StructField("bands", ArrayType(LongType()))]))


def _node(rows: DataFrame) -> Column:
    return F.col("node") if "node" in rows.columns else F.xxhash64("key")


def candidate_groups(signed: DataFrame) -> DataFrame:
    """``(node, grp)`` for texts that share a band with another text, directly or through a chain.

    ``node`` is a hash of the key; ``signed`` may bring its own.
    """
    rows = signed.select(_node(signed).alias("node"), F.explode("bands").alias("band"))
    shared = staged(rows.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most"))
                    .where("least <> most").select("band", "least"), "shared-bands")
    links = rows.where(may_match("band", shared)).join(shared, "band").select(F.col("node").alias("a"), F.col("least").alias("b"))
    return staged(components_of_links(links).toDF("node", "grp"), "candidate-groups")


def verified_links(texts: DataFrame, groups: DataFrame, k: int, unit: str, threshold: float, counted: bool = True) -> DataFrame:
    """``(key, links, root)``: per text and block pair, its links and the least text that they connect it to.

    ``texts`` holds (key, text), copies included; every pair of different
    texts of a group with a Jaccard similarity of at least ``threshold`` is counted.
    With their own ``node``, only texts that may be in a group are expected. Unless links are
    ``counted``, those between texts that others connect already are left out.
    """
    sizes = groups.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    placed = staged(groups.join(sizes, "grp").withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int")), "blocks")
    packs = F.pmod(F.xxhash64("grp"), F.lit(max(1, placed.count() // PACKED)))
    near = texts if "node" in texts.columns else texts.withColumn("node", F.xxhash64("key")).where(may_match("node", placed))
    one_each = near.dropDuplicates(["key"])
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (one_each.join(placed, "node").select("*", other.alias("other"))
             .select(packs.alias("pack"), "grp", "key", "own", "text", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return similar_in_block(rows, k, unit, threshold, counted)

    return staged(dealt.groupBy("pack", "i", "j").applyInPandas(compare, "key binary, links bigint, root binary"), "links")


def shingle_sets(texts: pd.Series, k: int, unit: str) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles."""
    found = []
    for _, data, offsets in minhash.text_slices(pa.array(texts, pa.large_string())):
        hashes, bounds = minhash.shingles(data, offsets, k, unit)
        found += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return found


def similar_in_block(rows: pd.DataFrame, k: int, unit: str, threshold: float, counted: bool = True) -> pd.DataFrame:
    """Compare the texts of a group's block i with those of its block j, or with each other if i = j.

    Unless links are ``counted``, pairs that other links connect already are passed over.
    """
    rows = rows.sort_values("key", ignore_index=True)
    sets = shingle_sets(rows.text, k, unit)
    sizes = np.array([len(s) for s in sets])
    values = minhash.signatures(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)]), VALUES)
    group = pd.factorize(rows.grp)[0]
    members, counts = np.argsort(group, kind="stable"), np.bincount(group)
    within = [np.stack(np.triu_indices(n, 1)) + first for n, first in zip(counts, np.cumsum(counts) - counts)]
    a, b = members[np.concatenate(within, axis=1)]
    if rows.i.iloc[0] != rows.j.iloc[0]:
        own = rows.own.to_numpy()
        keep = own[a] != own[b]
        a, b = a[keep], b[keep]
    keep = np.minimum(sizes[a], sizes[b]) >= threshold * np.maximum(sizes[a], sizes[b])
    a, b = a[keep], b[keep]
    matches = np.zeros(len(a), np.int64)
    for done in range(0, VALUES, STEP):
        step = values[:, done:done + STEP]
        matches += (step[a] == step[b]).sum(axis=1)
        keep = matches >= minhash.least_matches(done + STEP, threshold, TOLERANCE)
        a, b, matches = a[keep], b[keep], matches[keep]
    links, root = np.zeros(len(sets), np.int64), list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        if not counted and find(x) == find(y):
            continue
        common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
        if common >= threshold * (sizes[x] + sizes[y] - common):
            links[[x, y]] += 1
            x, y = find(x), find(y)
            root[max(x, y)] = min(x, y)
    linked = np.flatnonzero(links)
    keys = rows.key.to_numpy()
    return pd.DataFrame({"key": keys[linked], "links": links[linked], "root": [keys[find(x)] for x in linked]})
