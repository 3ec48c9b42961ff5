"""Merge the customer records of one person into one, and move what belongs to them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.analytics import customer_identity_clusters
from shoplens.sources.tables import Shop, table_path
from shoplens.sources.writers import mark_complete, write_table

#: Tables that refer to customers, by cliente_id.
BELONGINGS = ("pedido", "endereco_cliente", "avaliacao_produto")


def merge_customers(shop: Shop, out: str) -> DataFrame:
    """One row per person, with the records merged and the orders, addresses and reviews moved.

    Customers that share an email or tax id, directly or through others, are one
    person, who keeps the least id. Each detail is the first one on record, by
    sign-up time (unknown last), then id. Under ``out`` lie the four tables as
    they are after the merge, in the legacy layout, so that every job can run on
    them, and ``customer_map``, which gives each old id its new one. Rows of
    customers that don't exist stay as they are and are not counted.
    """
    spark, known = shop.spark, shop["tb_cliente"]

    def written(rows: DataFrame, name: str, description: str) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(write_table(rows, table_path(out, name), description=description))

    clusters = customer_identity_clusters(shop).select("id_cliente", F.col("cluster_id").alias("new_id"))
    ids = written(known.select("id_cliente").distinct().join(clusters, "id_cliente", "left")
                  .select(F.col("id_cliente").alias("old_id"), F.coalesce("new_id", "id_cliente").alias("new_id")),
                  "customer_map", "The id of the person that each customer id belongs to")
    # Few ids change, so the large tables are joined with those alone.
    moved = written(ids.where("old_id <> new_id"), "changed_ids", "The customer ids that were merged into another")

    def renamed(rows: DataFrame, column: str) -> DataFrame:
        changes = moved.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
        joined = rows.join(changes, F.col(column) == F.col("_old"), "left")
        return joined.select(*[F.coalesce("_new", column).alias(c) if c == column else F.col(c) for c in rows.columns])

    records = known.withColumn("record_id", F.col("id_cliente")).distinct()
    place = (F.col("dt_cadastro").isNull().alias("late"), F.col("dt_cadastro").alias("at"), F.col("record_id").alias("id"))
    details = [c for c in known.columns if c not in ("id_cliente", "dt_cadastro")]
    firsts = [F.min(F.when(F.col(c).isNotNull(), F.struct(*place, F.col(c).alias("v"))))["v"].alias(c) for c in details]
    people = (renamed(records, "id_cliente").groupBy("id_cliente")
              .agg(*firsts, F.min("dt_cadastro").alias("dt_cadastro"), F.count_distinct("record_id").alias("merged_records")))
    people = written(people.select(*known.columns, "merged_records"), "tb_cliente", "Customers, one row per person")
    counts = {}
    for table in BELONGINGS:
        rows = written(renamed(shop[table], "cliente_id"), table, f"{table} with the customer ids of persons")
        rows = rows.select("id_pedido", "cliente_id").distinct() if table == "pedido" else rows
        counts[table] = rows.groupBy(F.col("cliente_id").alias("id_cliente")).agg(F.count("*").alias(table))
    mark_complete(spark, os.path.join(out, "run"), {"tables": ["tb_cliente", *BELONGINGS]})
    for table in BELONGINGS:
        people = people.join(counts[table], "id_cliente", "left")
    return people.select(F.col("id_cliente").alias("customer_id"), "merged_records", F.col("nome").alias("name"), "email", F.col("cpf").alias("tax_id"),
                         F.col("dt_cadastro").alias("signed_up_at"),
                         *[F.coalesce(t, F.lit(0)).alias(c) for t, c in zip(BELONGINGS, ("orders", "addresses", "reviews"))])
