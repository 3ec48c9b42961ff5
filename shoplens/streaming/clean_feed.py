"""Keep the clean layout current while the legacy shop stays in use.

Orders, order lines, payments and coupon uses arrive as streams, each at its own
pace; the other tables are moved once, when the feed starts. Two steps, each
with its own checkpoint, carry the rows:

1. Every stream drops repeats, however late they come, and judges its rows by all
   rules that need no order. Orders are settled by that; the others have arrived.
2. Arrived rows are joined with settled orders. The join keeps both sides in its
   state, so a row waits until its order is there, and comes out once.

Files are written by Spark's file sink, which commits each batch once, so a run
that was stopped goes on without losing or repeating a row.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.model import LEGACY_SCHEMAS, RULES
from shoplens.plans.clean_layout import CLEAN_TABLES, REASONS, TABLE, CleanTable, conform, migrate
from shoplens.sources.tables import load_shop, table_path
from shoplens.sources.writers import read_text, write_table, write_text
from shoplens.streaming.jobs import stream_table

ORDERS = "pedido"
#: The streamed tables that belong to an order.
PARTS = ("item_pedido", "pagamento", "pedido_cupom")
MISSING_ORDER = "foreign_key:pedido_id"

FIGURES = "table_name string, rows_in bigint, kept bigint, merged bigint, quarantined bigint"


def _static_tables(spark: SparkSession, folder: str, out: str) -> str:
    """The folder of the tables that don't stream, moved by the first run that gets this far."""
    named = os.path.join(out, "static_tables")
    moved = read_text(spark, named)
    if moved is None:
        moved = os.path.join(out, "static", uuid.uuid4().hex)
        migrate(load_shop(spark, folder), moved, tables=tuple(t for t in CLEAN_TABLES if t.name not in (ORDERS, *PARTS)))
        write_text(spark, named, moved)
    return os.path.join(moved, "clean")


def _judged(rows: DataFrame, table: CleanTable, static: str, now: datetime) -> DataFrame:
    """Clean columns of a stream's distinct rows, with the rules that they break by themselves or by a static table."""
    spark, out = rows.sparkSession, conform(rows.dropDuplicates(list(RULES[table.source].key)), table, now)
    for column, parent in table.references.items():
        if parent != ORDERS:
            known = spark.read.parquet(os.path.join(static, parent)).select(F.col("id").alias(f"_{column}"))
            missing = F.col(column).isNotNull() & F.col(f"_{column}").isNull()
            out = out.join(known, F.col(column) == F.col(f"_{column}"), "left").withColumn(
                REASONS, F.when(missing, F.array_append(REASONS, F.lit(f"foreign_key:{column}"))).otherwise(F.col(REASONS)))
    return out.select(*table.columns, REASONS)


def _written(spark: SparkSession, path: str) -> DataFrame | None:
    """What a stream has committed at ``path``, or None if there is nothing yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _run_all(streams: dict[str, DataFrame], out: str, kind: str) -> None:
    """Append what has arrived in each stream to ``out/kind/<name>``, all at once."""
    started = []
    try:
        for name, rows in streams.items():
            by_outcome = rows.withColumn("outcome", F.when(F.size(REASONS) == 0, "kept").otherwise("quarantined"))
            started.append(by_outcome.writeStream.format("parquet").partitionBy("outcome").option("path", os.path.join(out, kind, name))
                           .option("checkpointLocation", os.path.join(out, "checkpoints", kind, name)).trigger(availableNow=True).start())
        for query in started:
            query.awaitTermination()
    finally:
        for query in started:
            query.stop()


def _follow(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(path)


def clean_layout_feed(spark: SparkSession, folder: str, out: str, max_files: int | None = None, now: datetime | None = None) -> DataFrame:
    """Carry all rows that have arrived into the clean tables under ``out``; the figures per streamed table.

    ``out/orders/pedido`` and ``out/settled/<table>`` hold the rows with
    ``outcome`` kept or quarantined and the rules that they break. Rows whose
    order has not arrived are counted as quarantined and listed under
    ``out/waiting``, but a later call on the same folder settles them once the
    order is there. Rows that share a key are taken for repeats. ``max_files``
    limits the files per batch.
    """
    now = now or datetime.now()
    static = _static_tables(spark, folder, out)
    streams = {t: _judged(stream_table(spark, folder, t, max_files), TABLE[t], static, now) for t in (ORDERS, *PARTS)}
    _run_all({ORDERS: streams.pop(ORDERS)}, out, "orders")
    _run_all(streams, out, "arrived")
    settled_orders = os.path.join(out, "orders", ORDERS)
    if _written(spark, settled_orders) is not None:
        waves = {}
        for t in PARTS:
            arrived = os.path.join(out, "arrived", t)
            if _written(spark, arrived) is not None:
                orders = _follow(spark, settled_orders, max_files).select(F.col("id").alias("_order"), (F.col("outcome") == "kept").alias("_kept"))
                joined = _follow(spark, arrived, max_files).join(orders, F.col("pedido_id") == F.col("_order"))
                waves[t] = joined.select(*TABLE[t].columns, F.when(F.col("_kept"), F.col(REASONS)).otherwise(
                    F.array_append(REASONS, F.lit(MISSING_ORDER))).alias(REASONS))
        _run_all(waves, out, "settled")
    run, report = uuid.uuid4().hex, []
    for t in (ORDERS, *PARTS):
        table = TABLE[t]
        rows_in = spark.read.schema(LEGACY_SCHEMAS[t]).parquet(table_path(folder, t)).count()
        done = _written(spark, os.path.join(out, "orders" if t == ORDERS else "settled", t))
        counts = {r.outcome: r["count"] for r in done.groupBy("outcome").count().collect()} if done is not None else {}
        kept, refused = counts.get("kept", 0), counts.get("quarantined", 0)
        arrived = None if t == ORDERS else _written(spark, os.path.join(out, "arrived", t))
        if arrived is not None:
            left = arrived.drop("outcome") if done is None else arrived.drop("outcome").join(done.select(*table.key), list(table.key), "left_anti")
            waiting = write_table(left.withColumn(REASONS, F.array_append(REASONS, F.lit(MISSING_ORDER))), os.path.join(out, "waiting", t, run),
                                  description=f"Rows of {t} whose order had not arrived")
            refused += spark.read.parquet(waiting).count()
        report.append((t, rows_in, kept, rows_in - kept - refused, refused))
    return spark.createDataFrame(report, FIGURES)
