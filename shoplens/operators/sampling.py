"""Reproducible labelling, sampling and numbering of rows.

Randomness comes from an MD5 hash of a salt and the row's key, so a result
never depends on how rows are split into partitions or on their order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import md5_bucket


def assign_weighted(key: str | Column, salt: str, labels: Sequence[object], weights: Sequence[int]) -> Column:
    """A label drawn by integer percentage ``weights`` from the hash of ``key``."""
    if sum(weights) != 100:
        raise ValueError("weights must add up to 100")
    bucket = md5_bucket(salt, key) % 100
    expr = None
    bound = 0
    for label, w in zip(labels, weights):
        bound += w
        expr = (F.when(bucket < bound, F.lit(label)) if expr is None else expr.when(bucket < bound, F.lit(label)))
    return expr


def sample_fraction(df: DataFrame, key: str | Column, percent: int, salt: str) -> DataFrame:
    """Rows whose hashed key falls below ``percent`` out of 100."""
    return df.where(md5_bucket(salt, key) % 100 < percent)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "pick_rank", salts: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with their rank.

    A window over a whole group would put a very large group into one task.
    Instead rows are first ranked within ``(group, salt)`` slices, keeping
    ``k`` per slice, and the at most ``k * salts`` survivors of a group are
    ranked again. ``order`` must be a total order (end it with a unique id).
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    kept = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return kept.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def dense_ids(df: DataFrame, order: Sequence[Column], out: str = "new_id", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` (a total order) without a one-partition window.

    Rows are range-partitioned on the order and checkpointed to the shared
    checkpoint folder, so partition contents are fixed. Per-partition counts
    (one row per partition) give each partition's offset, and each row adds
    its position inside its sorted partition.
    """
    from shoplens.session import shared_dir

    shared_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_mono"))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_offset") + local + 1)
            .drop("_pid", "_mono", "_offset"))
