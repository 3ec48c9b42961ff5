"""Price history of products, rebuilt from the prices frozen on order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.relational import distinct_by
from shoplens.plans import common
from shoplens.session import staged
from shoplens.sources.tables import Shop


def product_price_history(shop: Shop) -> DataFrame:
    """One row per product and period: an unbroken run of lines sold at one price.

    Lines are dealt to slices by product and time, so a best seller's lines are
    sorted in many tasks. Runs are found within a slice. Whether a slice goes on
    with the last price of the one before, and how many periods came before it,
    follows from one row per product and slice. A price that returns later
    opens a new period. Undated orders and lines without a price are left out.
    """
    orders = common.orders(shop, ("id_pedido", "dt_pedido")).dropna().withColumnRenamed("id_pedido", "pedido_id")
    lines = distinct_by(shop["item_pedido"].dropna(subset=["preco_unitario"]), ["id_item"]).join(orders, "pedido_id")
    placed = lines.select(F.col("produto_id").alias("product_id"), "dt_pedido", "id_item", "preco_unitario", "quantidade")
    sliced = staged(placed.repartitionByRange("product_id", "dt_pedido", "id_item").withColumn("slice", F.spark_partition_id()), "price-slices")

    inside = Window.partitionBy("slice", "product_id").orderBy("dt_pedido", "id_item")
    changed = (~F.col("preco_unitario").eqNullSafe(F.lag("preco_unitario").over(inside))).cast("int")
    runs = staged(sliced.withColumn("changed", changed).withColumn("run", F.sum("changed").over(inside)).groupBy("slice", "product_id", "run")
                  .agg(F.first("preco_unitario").alias("unit_price"), F.min("dt_pedido").alias("valid_from"), F.count("*").alias("lines"),
                       F.sum("quantidade").alias("units")), "price-runs")

    before = Window.partitionBy("product_id").orderBy("slice")
    borders = (runs.groupBy("slice", "product_id")
               .agg(F.max("run").alias("n"), F.min_by("unit_price", "run").alias("first"), F.max_by("unit_price", "run").alias("last"))
               .withColumn("goes_on", F.coalesce(F.col("first") == F.lag("last").over(before), F.lit(False)).cast("int"))
               .select("slice", "product_id", (F.sum(F.col("n") - F.col("goes_on")).over(before) - F.col("n")).alias("earlier")))
    periods = staged(runs.join(borders, ["slice", "product_id"]).groupBy("product_id", (F.col("run") + F.col("earlier")).alias("period"))
                     .agg(F.first("unit_price").alias("unit_price"), F.min("valid_from").alias("valid_from"), F.sum("lines").alias("lines"),
                          F.sum("units").alias("units")), "price-periods")
    later = periods.select("product_id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(later, ["product_id", "period"], "left").select("product_id", "period", "unit_price", "valid_from", "valid_to", "lines", "units")


# DuckDB statement restating the history.

PRODUCT_PRICE_HISTORY_SQL = """
WITH l AS (SELECT i.*, o.dt_pedido AS sold_at FROM (SELECT DISTINCT * FROM item_pedido) i
           JOIN (SELECT DISTINCT id_pedido, dt_pedido FROM pedido) o ON o.id_pedido = i.pedido_id
           WHERE o.dt_pedido IS NOT NULL AND i.preco_unitario IS NOT NULL),
c AS (SELECT *, preco_unitario IS DISTINCT FROM lag(preco_unitario) OVER (PARTITION BY produto_id ORDER BY sold_at, id_item) AS new FROM l),
p AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY produto_id ORDER BY sold_at, id_item) AS period FROM c),
g AS (SELECT produto_id AS product_id, period, min(preco_unitario) AS unit_price, min(sold_at) AS valid_from, count(*) AS lines,
             CAST(sum(quantidade) AS BIGINT) AS units FROM p GROUP BY ALL)
SELECT product_id, period, unit_price, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY period) AS valid_to, lines, units FROM g
"""
