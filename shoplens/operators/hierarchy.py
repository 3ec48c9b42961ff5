"""Climbing a self-referencing hierarchy to its roots in O(log depth) joins.

Pointer jumping: every node keeps an ancestor and the number of parent steps
to it. One round joins the table with itself on that ancestor and doubles the
distance covered, so ``d`` levels need about ``log2(d)`` rounds, each one an
ordinary distributed join. A node whose climb never ends is on, or leads
into, a cycle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import shared_dir


def climb_to_root(nodes: DataFrame, id_col: str = "cat_id", parent_col: str = "cat_pai",
                  checkpoint_every: int = 2) -> DataFrame:
    """``(id, root_id, depth, in_cycle)`` for every node.

    The climb stops at a node whose parent is NULL or missing; that node is
    the root and ``depth`` counts the steps taken. Nodes that revisit a node
    get ``in_cycle`` true and NULL root and depth. ``nodes`` must have one
    row per id.
    """
    shared_dir(nodes.sparkSession)
    total = nodes.count()
    ids = nodes.select(F.col(id_col).alias("_pid"))
    edges = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    # done: the root is reached; cyc: the climb revisits a node (the pointer came
    # back to the node itself, or reached a node already known to cycle).
    state = (edges.join(ids, F.col("parent") == F.col("_pid"), "left")
             .select("id",
                     F.when(F.col("_pid").isNotNull(), F.col("parent")).otherwise(F.col("id")).alias("anc"),
                     F.when(F.col("_pid").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("d"),
                     F.col("_pid").isNull().alias("done"),
                     F.coalesce(F.col("parent") == F.col("id"), F.lit(False)).alias("cyc")))
    rounds = max(1, math.ceil(math.log2(max(total, 2)))) + 1
    for i in range(rounds):
        other = state.select(F.col("id").alias("_aid"), F.col("anc").alias("_aanc"), F.col("d").alias("_ad"),
                             F.col("done").alias("_adone"), F.col("cyc").alias("_acyc"))
        # Settled rows pass through; only rows still climbing join, so the
        # roots that settled rows point at never become a hot join key.
        settled = state.where(F.col("done") | F.col("cyc"))
        climbing = state.where(~F.col("done") & ~F.col("cyc")).join(other, F.col("anc") == F.col("_aid"), "left")
        state = settled.unionByName(climbing.select(
            "id", F.col("_aanc").alias("anc"), (F.col("d") + F.col("_ad")).alias("d"),
            F.col("_adone").alias("done"),
            F.coalesce(F.col("_acyc") | (F.col("_aanc") == F.col("id")), F.lit(False)).alias("cyc")))
        if (i + 1) % checkpoint_every == 0:
            state = state.checkpoint(eager=True)
            if state.where(~F.col("done") & ~F.col("cyc")).limit(1).count() == 0:
                break
    # A row still climbing after enough rounds to cover every node also cycles.
    in_cycle = ~F.col("done")
    return state.select(F.col("id").alias(id_col),
                        F.when(in_cycle, F.lit(None)).otherwise(F.col("anc")).alias("root_id"),
                        F.when(in_cycle, F.lit(None)).otherwise(F.col("d")).cast("int").alias("depth"),
                        in_cycle.alias("in_cycle"))
