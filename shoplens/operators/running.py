"""Global running totals without moving every row into one partition.

A window ordered over a whole table has no partition key, so Spark gathers
all rows in a single task. Here the values are first collapsed to distinct
values (tied rows share one running value anyway), the distinct values are
split into ranges at approximate quantiles, each range is summed, and the
range sums are accumulated into offsets. The running value of a row is its
range's offset plus a window over its own range only. Every step is a
distributed aggregate or join; only the small table of range cut points and
offsets is broadcast, and its size is the number of ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total_desc(df: DataFrame, value: str, out: str = "running_total",
                       total: str | None = "grand_total", ranges: int = 64,
                       rel_error: float = 0.001) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows whose value is >= this row's.

    Rows with a NULL value get a NULL running total and are left out of the
    sums. ``total`` names an optional column with the sum over all rows.
    The result is exact; ``ranges`` and ``rel_error`` only affect balance.
    ``df`` is checkpointed first (to the shared checkpoint folder) because the
    quantile pass and the final join both read it.
    """
    from shoplens.session import shared_dir

    shared_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    per_value = (df.where(F.col(value).isNotNull())
                 .groupBy(value).agg(F.sum(value).alias("_tie_sum")))
    cuts = sorted(set(per_value.approxQuantile(value, [i / ranges for i in range(1, ranges)], rel_error)))
    cut_col = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    # Range index 0 holds the largest values; ties always share a range.
    bucketed = per_value.withColumn(
        "_range", F.size(F.filter(cut_col, lambda c: c >= F.col(value).cast("double"))))
    range_sums = bucketed.groupBy("_range").agg(F.sum("_tie_sum").alias("_range_sum"))
    # One row per range: this window is bounded by ``ranges``.
    ordered = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(range_sums.schema["_range_sum"].dataType)
    offsets = range_sums.select("_range", F.coalesce(F.sum("_range_sum").over(ordered), zero).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(F.col(value).desc())
    per_value = (bucketed.join(F.broadcast(offsets), "_range")
                 .select(value, (F.col("_offset") + F.sum("_tie_sum").over(within)).alias(out)))
    result = df.join(per_value, value, "left")
    if total:
        result = result.withColumn(total, range_sums.select(F.sum("_range_sum")).scalar())
    return result
