"""Steps that move legacy tables toward the clean layout.

Each step returns the rows the clean layout accepts and, where rows are
refused, the refused rows with their reasons, so nothing disappears
silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import rtrim_blanks
from shoplens.model import CUSTOMER_STATUS_ROWS
from shoplens.operators.hierarchy import climb_to_root
from shoplens.plans import common
from shoplens.sources.tables import Shop


def conform_orders(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """Legacy orders as clean orders: ``(kept, quarantined)``.

    Repeated rows become one; NULL freight or discount is backfilled with
    0.00 and flagged; rows with no date or delivery address, or a negative
    amount, are quarantined with a list of reasons.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    ords = common.distinct_by(shop["pedido"], ["id_pedido"])
    clean = ords.select(
        F.col("id_pedido").alias("id"), "cliente_id", "endereco_entrega_id", "status_id",
        F.col("dt_pedido").alias("data_pedido"),
        F.coalesce("valor_frete", zero).alias("valor_frete"), F.coalesce("valor_desconto", zero).alias("valor_desconto"),
        F.col("obs").alias("observacao"),
        (F.col("valor_frete").isNull() | F.col("valor_desconto").isNull()).alias("backfilled"))
    reasons = F.filter(F.array(
        F.when(F.col("data_pedido").isNull(), F.lit("not_null:data_pedido")),
        F.when(F.col("endereco_entrega_id").isNull(), F.lit("not_null:endereco_entrega_id")),
        F.when(F.col("valor_frete") < 0, F.lit("check:valor_frete")),
        F.when(F.col("valor_desconto") < 0, F.lit("check:valor_desconto"))), lambda r: r.isNotNull())
    judged = clean.withColumn("reasons", reasons)
    kept = judged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = judged.where(F.size("reasons") > 0)
    return kept, quarantined


def customer_status_lookup(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """``(customers with status_id, lookup table)`` from the inline status code.

    Codes compare after trailing blanks are removed; case matters. Unknown or
    NULL codes get a NULL status id.
    """
    lookup = shop.spark.createDataFrame([(i, label, code) for i, code, label in CUSTOMER_STATUS_ROWS],
                                        "id bigint, descricao string, codigo string")
    custs = common.distinct_by(shop["tb_cliente"].select("id_cliente", "status"), ["id_cliente"])
    keyed = custs.join(F.broadcast(lookup.select(F.col("codigo").alias("_code"), F.col("id").alias("status_id"))),
                       rtrim_blanks("status") == F.col("_code"), "left")
    return keyed.select("id_cliente", F.col("status").alias("status_code"), "status_id"), lookup.drop("codigo")


def deduplicate_reviews(shop: Shop) -> DataFrame:
    """One review per (customer, product): the latest date (NULL oldest), then the highest id.

    ``max_by`` is an ordinary aggregate, so a pair with very many reviews is
    reduced map-side rather than sorted in one task.
    """
    reviews = shop["avaliacao_produto"]
    cols = reviews.columns
    rank = F.struct(F.col("dt_avaliacao").isNotNull(), F.col("dt_avaliacao"), F.col("id_avaliacao"))
    best = (reviews.groupBy("cliente_id", "produto_id")
            .agg(F.max_by(F.struct(*cols), rank).alias("r")))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def category_roots(shop: Shop) -> DataFrame:
    """Every category with its top ancestor, depth and whether its climb cycles."""
    cats = shop["categoria"].select("cat_id", "cat_pai", "cat_nome")
    roots = climb_to_root(cats)
    names = cats.select(F.col("cat_id").alias("root_id"), F.col("cat_nome").alias("root_name"))
    return roots.join(names, "root_id", "left").select("cat_id", "root_id", "root_name", "depth", "in_cycle")



# DuckDB statements restating the migration steps.

CONFORM_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM pedido),
c AS (SELECT id_pedido AS id, cliente_id, endereco_entrega_id, status_id, dt_pedido AS data_pedido,
             CAST(COALESCE(valor_frete, 0) AS DECIMAL(10,2)) AS valor_frete,
             CAST(COALESCE(valor_desconto, 0) AS DECIMAL(10,2)) AS valor_desconto, obs AS observacao,
             (valor_frete IS NULL OR valor_desconto IS NULL) AS backfilled FROM o)
SELECT * FROM c WHERE data_pedido IS NOT NULL AND endereco_entrega_id IS NOT NULL
  AND valor_frete >= 0 AND valor_desconto >= 0
"""

CUSTOMER_STATUS_LOOKUP_SQL = """
SELECT id_cliente, status AS status_code,
       CAST(CASE rtrim(status) WHEN 'A' THEN 1 WHEN 'I' THEN 2 WHEN 'B' THEN 3 END AS BIGINT) AS status_id
FROM (SELECT DISTINCT id_cliente, status FROM tb_cliente)
"""

REVIEW_DEDUP_SQL = """
SELECT id_avaliacao, produto_id, cliente_id, nota, comentario, dt_avaliacao FROM (
  SELECT *, row_number() OVER (PARTITION BY cliente_id, produto_id
                               ORDER BY dt_avaliacao DESC NULLS LAST, id_avaliacao DESC) AS rn
  FROM avaliacao_produto) WHERE rn = 1
"""
