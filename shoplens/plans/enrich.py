"""Enrichment and preparation steps applied to existing tables.

These are the table-level steps of loading new shop data: stamping prices
on lines, computing amounts due, drawing reproducible labels and samples,
numbering rows and building display codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import line_value, md5_bucket, round_half_up
from shoplens.operators.running import running_total_desc
from shoplens.operators.sampling import assign_weighted, dense_ids, sample_fraction, top_k_per_group
from shoplens.plans import common, duck
from shoplens.sources.tables import Shop

#: Order status ids 1-6 and their shares in percent (awaiting payment, paid,
#: picking, shipped, delivered, cancelled).
STATUS_WEIGHTS = ((1, 2, 3, 4, 5, 6), (5, 10, 5, 8, 62, 10))


def weighted_status(shop: Shop) -> DataFrame:
    """Every distinct order with a status drawn by fixed weights from its id."""
    ids = shop["pedido"].select("id_pedido").distinct()
    labels, weights = STATUS_WEIGHTS
    return ids.select(F.col("id_pedido").alias("order_id"),
                      assign_weighted("id_pedido", "os", labels, weights).cast("bigint").alias("assigned_status_id"))


def stock_sample(shop: Shop, percent: int = 70) -> DataFrame:
    """Stock rows kept with probability ``percent``/100 from their pair key."""
    key = F.col("produto_id") * 10 + F.col("deposito_id")
    return sample_fraction(shop["estoque_produto"], key, percent, "sk")


def orders_per_customer_sample(shop: Shop, k: int = 2) -> DataFrame:
    """``k`` distinct orders per customer, chosen by hash without replacement."""
    ords = shop["pedido"].select("cliente_id", "id_pedido").distinct()
    picked = top_k_per_group(ords.withColumn("_h", md5_bucket("pk", "id_pedido")), ["cliente_id"],
                             [F.col("_h").asc(), F.col("id_pedido").asc()], k)
    return picked.select(F.col("cliente_id").alias("customer_id"), F.col("id_pedido").alias("order_id"),
                         F.col("pick_rank").cast("int").alias("pick_rank"))


def customer_surrogate_ids(shop: Shop) -> DataFrame:
    """Dense ids 1..n for distinct customers in sign-up order (NULL dates last)."""
    custs = common.distinct_by(shop["tb_cliente"].select("id_cliente", "dt_cadastro"), ["id_cliente"])
    numbered = dense_ids(custs, [F.col("dt_cadastro").asc_nulls_last(), F.col("id_cliente").asc()])
    return numbered.select("id_cliente", "new_id")


def price_snapshot(shop: Shop) -> DataFrame:
    """Each distinct line with its product's current list price (NULL if unknown)."""
    ln = common.lines(shop, ("id_item", "produto_id", "preco_unitario"))
    prices = shop["produto"].select(F.col("id_produto").alias("produto_id"), F.col("preco_venda").alias("snapshot_price"))
    return (ln.join(prices, "produto_id", "left")
            .select("id_item", F.col("produto_id").alias("product_id"), F.col("preco_unitario").alias("unit_price"),
                    "snapshot_price"))


def order_totals(shop: Shop) -> DataFrame:
    """Amount due per order not awaiting payment: lines + freight - discount."""
    per_order = (common.lines(shop, ("id_item", "pedido_id", "quantidade", "preco_unitario"))
                 .groupBy(F.col("pedido_id").alias("id_pedido")).agg(F.sum(line_value()).alias("items")))
    ords = (common.orders(shop, ("id_pedido", "status_id", "valor_frete", "valor_desconto"))
            .where(F.col("status_id") != 1))
    zero = F.lit(0).cast("decimal(10,2)")
    items = F.coalesce(F.col("items"), zero)
    due = items + F.coalesce(F.col("valor_frete"), zero) - F.coalesce(F.col("valor_desconto"), zero)
    return (ords.join(per_order, "id_pedido", "left")
            .select(F.col("id_pedido").alias("order_id"), items.cast("decimal(38,2)").alias("items_total"),
                    due.cast("decimal(38,2)").alias("amount_due")))


def customer_codes(shop: Shop, width: int = 13) -> DataFrame:
    """Padded customer codes and title-cased display names per distinct customer."""
    custs = common.distinct_by(shop["tb_cliente"].select("id_cliente", "nome"), ["id_cliente"])
    digits = F.col("id_cliente").cast("string")
    code = F.concat(F.lit("C"), F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0")))
    collapsed = F.regexp_replace(F.regexp_replace(F.col("nome"), r"^\s+|\s+$", ""), r"\s+", " ")
    return custs.select("id_cliente", code.alias("customer_code"), F.initcap(collapsed).alias("display_name"))


def running_revenue_total(shop: Shop) -> DataFrame:
    """Per product: revenue, running total over products with at least that revenue, grand total."""
    sales = common.product_sales(shop).where(F.col("revenue").isNotNull())
    run = running_total_desc(sales, "revenue")
    return run.select(F.col("produto_id").alias("product_id"), round_half_up("revenue", 2).alias("revenue"),
                      round_half_up("running_total", 2).alias("running_total"),
                      round_half_up("grand_total", 2).alias("grand_total"))


# DuckDB statements restating the enrichment jobs.

def _duck_h(salt: str, key: str) -> str:
    return f"CAST(('0x' || substr(md5('{salt}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"


WEIGHTED_LABEL_ASSIGN_SQL = f"""
SELECT id_pedido AS order_id,
       CAST(CASE WHEN b < 5 THEN 1 WHEN b < 15 THEN 2 WHEN b < 20 THEN 3 WHEN b < 28 THEN 4 WHEN b < 90 THEN 5 ELSE 6 END
            AS BIGINT) AS assigned_status_id
FROM (SELECT DISTINCT id_pedido, {_duck_h('os', 'id_pedido')} % 100 AS b FROM pedido)
"""

HASH_SAMPLE_SQL = f"""
SELECT produto_id, deposito_id, qtd_disponivel, qtd_reservada FROM estoque_produto
WHERE {_duck_h('sk', '10 * produto_id + deposito_id')} % 100 < 70
"""

PER_GROUP_SAMPLE_SQL = f"""
SELECT customer_id, order_id, pick_rank FROM (
  SELECT cliente_id AS customer_id, id_pedido AS order_id,
         CAST(row_number() OVER (PARTITION BY cliente_id ORDER BY {_duck_h('pk', 'id_pedido')}, id_pedido) AS INTEGER)
         AS pick_rank
  FROM (SELECT DISTINCT cliente_id, id_pedido FROM pedido)) WHERE pick_rank <= 2
"""

SURROGATE_IDS_SQL = """
SELECT id_cliente, CAST(row_number() OVER (ORDER BY dt_cadastro ASC NULLS LAST, id_cliente) AS BIGINT) AS new_id
FROM (SELECT DISTINCT id_cliente, dt_cadastro FROM tb_cliente)
"""

PRICE_SNAPSHOT_SQL = """
SELECT l.id_item, l.produto_id AS product_id, l.preco_unitario AS unit_price, pr.preco_venda AS snapshot_price
FROM (SELECT DISTINCT id_item, produto_id, preco_unitario FROM item_pedido) l
LEFT JOIN produto pr ON pr.id_produto = l.produto_id
"""

ORDER_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT id_pedido, status_id, valor_frete, valor_desconto FROM pedido WHERE status_id <> 1),
l AS (SELECT pedido_id, SUM(quantidade * preco_unitario) AS items FROM (SELECT DISTINCT * FROM item_pedido) GROUP BY 1)
SELECT o.id_pedido AS order_id, CAST(COALESCE(l.items, 0) AS DECIMAL(38,2)) AS items_total,
       CAST(COALESCE(l.items, 0) + COALESCE(o.valor_frete, 0) - COALESCE(o.valor_desconto, 0) AS DECIMAL(38,2)) AS amount_due
FROM o LEFT JOIN l ON l.pedido_id = o.id_pedido
"""

RUNNING_REVENUE_TOTAL_SQL = f"""
WITH s AS (SELECT produto_id, SUM(quantidade * preco_unitario) AS revenue FROM {duck.SOLD_LINES} l
           GROUP BY 1 HAVING SUM(quantidade * preco_unitario) IS NOT NULL)
SELECT produto_id AS product_id, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(revenue) OVER (ORDER BY revenue DESC) AS DECIMAL(38,2)) AS running_total,
       CAST(SUM(revenue) OVER () AS DECIMAL(38,2)) AS grand_total
FROM s
"""
