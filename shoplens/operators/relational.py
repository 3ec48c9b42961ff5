"""Relational building blocks used across the jobs.

* ``distinct_by`` removes repeated rows that share an id. It is a hash
  aggregate, so copies are merged map-side before the shuffle and a key
  repeated a huge number of times costs one row per map task.
* ``parent_label`` climbs a self-referencing hierarchy a fixed number of
  levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key value; rows sharing a key are assumed to be copies."""
    return df.dropDuplicates(list(keys))


def parent_label(categories: DataFrame, levels: int = 1, id_col: str = "cat_id",
                 parent_col: str = "cat_pai", label_col: str = "cat_nome",
                 out: str = "category") -> DataFrame:
    """Each category with the label of the ancestor ``levels`` steps up.

    A missing parent stops the climb at the last category reached, so a root
    keeps its own label. ``levels=1`` is one self-join.
    """
    parents = categories.select(F.col(id_col).alias("_pid"), F.col(parent_col).alias("_ppar"),
                                F.col(label_col).alias("_plabel"))
    cur = categories.select(F.col(id_col), F.col(parent_col).alias("_up"), F.col(label_col).alias(out))
    for _ in range(levels):
        cur = (cur.join(parents, F.col("_up") == F.col("_pid"), "left")
               .select(id_col,
                       F.when(F.col("_pid").isNotNull(), F.col("_ppar")).alias("_up"),
                       F.coalesce(F.col("_plabel"), F.col(out)).alias(out)))
    return cur.select(id_col, out)


def sorted_small(df: DataFrame, *order) -> DataFrame:
    """Sort a result whose size is bounded by design (months, methods, codes) in one task.

    A global ``orderBy`` samples its input in an extra job to choose range
    boundaries. For results with a bounded number of rows, merging the final
    partitions and sorting them in one task is cheaper. Only the stage after
    the last shuffle runs in one task, and it holds partial aggregates only.
    Use ``orderBy`` for results that grow with the data.
    """
    return df.coalesce(1).sortWithinPartitions(*order)
