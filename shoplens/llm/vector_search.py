"""Nearest neighbours by cosine: an inverted list index with an adaptive scan of dimensions.

Vectors go to the list of their nearest centre, and a query searches the
lists of its nearest centres. Vectors are rotated at random, so that the
distance over the first d of D dimensions, scaled by D / d, estimates the
whole one. A list is scanned in blocks of columns; after each, candidates
whose estimate is too large to be chance are abandoned. Scores of what is
left are exact, on the vectors as given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import staged

#: The centres are fitted on at most this many vectors, those with the least hashes; all vectors are indexed.
SAMPLE = 20_000
#: Vectors per list aimed at, most lists, and the share of lists that a query searches (at least 8). The share
#: finds over 90 % of the nearest even where vectors barely cluster; well-clustered ones need far less.
PER_LIST, MAX_LISTS, PROBED = 400, 2048, 0.7
#: Vectors and queries that meet in one block at most, about.
BLOCK = 4000
#: Columns per step, and how many standard deviations above the limit an estimate must lie to abandon a candidate.
COLUMNS, CAUTION = 16, 2.1


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, v)`` without vectors that are NULL, zero or hold NULL or non-finite components, and without repeated rows.

    Vectors whose length is not the most common one take no part either.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("id is not null")
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.where(fine).distinct()
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (common.n if common else 0))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of k-means over unit vectors."""
    centres = sample[np.random.default_rng(1).permutation(len(sample))[:lists]]
    for _ in range(rounds):
        near = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-30), centres)
    return centres


def scan(vectors: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that hold each query's ``k`` nearest, ties included, found from rotated unit vectors."""
    n, size = vectors.shape
    first = min(n, 16 * k)
    near = 2 - 2 * queries @ vectors[:first].T
    limit = np.partition(near, min(k, first) - 1, axis=1)[:, min(k, first) - 1] if n > k else np.full(len(queries), 4.0)
    limit = np.maximum(limit, 0) + 1e-5
    head_v, head_q = vectors[:, :COLUMNS], queries[:, :COLUMNS]
    partial = (head_q ** 2).sum(axis=1)[:, None] + (head_v ** 2).sum(axis=1) - 2 * head_q @ head_v.T
    done = min(COLUMNS, size)

    def allowed(done: int) -> np.ndarray:
        return limit if done == size else limit * done / size * (1 + CAUTION / done ** 0.5) ** 2 + 1e-5

    q, v = np.nonzero(partial <= allowed(done)[:, None])
    partial = partial[q, v]
    while done < size:
        step = slice(done, done + COLUMNS)
        partial = partial + ((queries[q, step] - vectors[v, step]) ** 2).sum(axis=1)
        done = min(done + COLUMNS, size)
        keep = partial <= allowed(done)[q]
        q, v, partial = q[keep], v[keep], partial[keep]
    order = np.lexsort((partial, q))
    q, v, partial = q[order], v[order], partial[order]
    starts = np.searchsorted(q, np.arange(len(queries)))
    last = partial[np.minimum(starts + k, np.searchsorted(q, np.arange(len(queries)), "right")) - 1] if len(q) else limit
    keep = partial <= last[q] + 1e-5
    return q[keep], v[keep]


def _each(count: str):
    """One row for each number from 0 to below ``count``."""
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            probed_share: float = PROBED) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows of ``vectors`` found nearest to each row of ``queries``.

    Nearness is the cosine in double precision; ties go to the smaller id. A
    row with the query's own id is no candidate. See ``usable`` for vectors
    that take no part. Equal vectors are searched once: of each, the k + 1
    least ids can be among the nearest, and no others.
    """
    spark = vectors.sparkSession
    asked = staged(usable(queries, id_col, vector_col), "queries")
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    different = staged(usable(vectors, id_col, vector_col).withColumn("r", first).where(F.col("r") <= k + 1)
                       .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    sample = different.orderBy(F.xxhash64("v"), "v").limit(SAMPLE).select("v").toArrow()["v"].to_pylist()
    if not sample:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    sample = unit_rows(np.array(sample))
    lists = max(1, min(MAX_LISTS, different.count() // PER_LIST, len(sample) // 8))
    probed = min(lists, max(8, round(lists * probed_share)))
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((sample.shape[1],) * 2))[0]
    shared = spark.sparkContext.broadcast((fit_centres(sample, lists), turn))

    def placed(rows: DataFrame, count: int) -> DataFrame:
        """``rows`` of (key, v, ...) once for each of the ``count`` nearest centres, as ``list``."""

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    units = unit_rows(np.array(batch.column("v").to_pylist(), float))
                    order = np.argsort(-(units @ shared.value[0].T), axis=1, kind="stable")[:, :count]
                    yield batch.append_column("lists", pa.array(order.tolist(), pa.list_(pa.int32())))

        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        return rows.mapInArrow(place, f"{kinds}, lists array<int>").withColumn("list", F.explode("lists")).drop("lists")

    held = staged(placed(different, 1), "lists")
    wanted = staged(placed(asked.groupBy("v").agg(F.min("id").alias("asked")), probed), "probes")
    parts = (held.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
             .join(wanted.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("chunks")), "list"))
    parts = staged(parts, "list-sizes")
    own_block, own_chunk = F.pmod(F.xxhash64("v"), "blocks").cast("int"), F.pmod(F.xxhash64("v"), "chunks").cast("int")
    left = held.join(parts, "list").select("list", own_block.alias("block"), _each("chunks").alias("chunk"), "v", "ids")
    right = wanted.join(parts, "list").select("list", _each("blocks").alias("block"), own_chunk.alias("chunk"), "v", "asked")

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"asked": [], "ids": [], "score": []})
        v, q = np.stack(vectors.v.to_numpy()), np.stack(queries.v.to_numpy())
        turned = [(unit_rows(x) @ shared.value[1]).astype(np.float32) for x in (v, q)]
        at_q, at_v = scan(*turned, k + 1)
        a, b = v[at_v], q[at_q]
        score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
        return pd.DataFrame({"asked": queries.asked.to_numpy()[at_q], "ids": vectors.ids.to_numpy()[at_v], "score": score})

    group = ["list", "block", "chunk"]
    found = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInPandas(search, "asked bigint, ids array<bigint>, score double")
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "id")
    top = staged(found.select("asked", F.explode("ids").alias("id"), "score").withColumn("r", F.row_number().over(best))
                 .where(F.col("r") <= k + 1).groupBy("asked").agg(F.collect_list(F.struct("r", "id", "score")).alias("top")), "nearest")
    same = asked.join(asked.groupBy("v").agg(F.min("id").alias("asked")), "v").select(F.col("id").alias("query_id"), "asked")
    others = F.slice(F.filter(F.array_sort("top"), lambda t: t["id"] != F.col("query_id")), 1, k)
    return (same.join(top, "asked").select("query_id", F.posexplode(others).alias("at", "t"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("t.id").alias("id"), F.col("t.score").alias("score")))
