"""Data audits: jobs that return the rows behind known defects of the data.

None of them changes its inputs. Each removes repeated rows by id before
counting, and pre-aggregates the large side before joining where the result
is per product, order or pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import rtrim_blanks
from shoplens.model import CUSTOMER_CODES
from shoplens.plans import common
from shoplens.session import shared_dir
from shoplens.sources.tables import Shop


def price_drift(shop: Shop) -> DataFrame:
    """Per product, lines whose frozen unit price differs from the current list price.

    Lines are first counted per (product, unit price), which folds even a
    very popular product into a few rows before the join to products.
    """
    per_price = (common.lines(shop, ("id_item", "produto_id", "preco_unitario"))
                 .where(F.col("preco_unitario").isNotNull())
                 .groupBy("produto_id", "preco_unitario").agg(F.count("*").alias("n")))
    products = (shop["produto"].where(F.col("preco_venda").isNotNull())
                .select(F.col("id_produto").alias("produto_id"), F.col("preco_venda").alias("list_price")))
    drift = F.col("preco_unitario") != F.col("list_price")
    per_product = (per_price.join(products, "produto_id")
                   .groupBy("produto_id", "list_price")
                   .agg(F.sum("n").alias("lines_total"),
                        F.sum(F.when(drift, F.col("n")).otherwise(0)).alias("lines_drifted"),
                        F.min(F.when(drift, F.col("preco_unitario"))).alias("min_unit_price"),
                        F.max(F.when(drift, F.col("preco_unitario"))).alias("max_unit_price")))
    return (per_product.where(F.col("lines_drifted") > 0)
            .select(F.col("produto_id").alias("product_id"), "list_price",
                    F.col("lines_total").cast("bigint").alias("lines_total"),
                    F.col("lines_drifted").cast("bigint").alias("lines_drifted"),
                    "min_unit_price", "max_unit_price"))


def multi_coupon(shop: Shop) -> DataFrame:
    """Orders carrying two or more distinct coupons, with the order's discount."""
    multi = (shop["pedido_cupom"].select("pedido_id", "cupom_id").distinct()
             .groupBy("pedido_id").agg(F.count("*").alias("coupons"))
             .where(F.col("coupons") >= 2))
    discounts = common.orders(shop, ("id_pedido", "valor_desconto")).withColumnRenamed("id_pedido", "pedido_id")
    return (multi.join(discounts, "pedido_id", "left")
            .select(F.col("pedido_id").alias("order_id"), "coupons", F.col("valor_desconto").alias("discount")))


def duplicate_reviews(shop: Shop) -> DataFrame:
    """Customer and product pairs reviewed more than once."""
    return (shop["avaliacao_produto"].groupBy("cliente_id", "produto_id")
            .agg(F.count("*").alias("reviews"), F.min("id_avaliacao").alias("first_review_id"),
                 F.max("id_avaliacao").alias("last_review_id"))
            .where(F.col("reviews") >= 2)
            .select(F.col("cliente_id").alias("customer_id"), F.col("produto_id").alias("product_id"),
                    "reviews", (F.col("reviews") - 1).alias("surplus"), "first_review_id", "last_review_id"))


def customer_status_codes(shop: Shop) -> DataFrame:
    """Customers per status code (trailing blanks removed), flagging unknown codes."""
    per_code = (common.distinct_by(shop["tb_cliente"].select("id_cliente", "status"), ["id_cliente"])
                .groupBy(rtrim_blanks("status").alias("status")).agg(F.count("*").alias("customers")))
    known = F.coalesce(F.col("status").isin(list(CUSTOMER_CODES)), F.lit(False))
    return per_code.select("status", "customers", known.alias("known"))


def undated_payments(shop: Shop) -> DataFrame:
    """Payments without a date, counted and summed by approval state."""
    return (shop["pagamento"].where(F.col("dt_pagamento").isNull())
            .groupBy(F.col("aprovado").alias("approved"))
            .agg(F.count("*").alias("payments"), F.sum("valor").cast("decimal(38,2)").alias("amount")))


def over_reserved(shop: Shop) -> DataFrame:
    """Stock rows whose reserved quantity exceeds the available quantity."""
    return (shop["estoque_produto"].where(F.col("qtd_reservada") > F.col("qtd_disponivel"))
            .select(F.col("produto_id").alias("product_id"), F.col("deposito_id").alias("warehouse_id"),
                    F.col("qtd_disponivel").alias("available"), F.col("qtd_reservada").alias("reserved"),
                    (F.col("qtd_reservada") - F.col("qtd_disponivel")).alias("excess")))


def order_before_signup(shop: Shop) -> DataFrame:
    """Orders placed before their customer's sign-up."""
    ords = common.orders(shop, ("id_pedido", "cliente_id", "dt_pedido")).where(F.col("dt_pedido").isNotNull())
    custs = (common.distinct_by(shop["tb_cliente"].select("id_cliente", "dt_cadastro"), ["id_cliente"])
             .where(F.col("dt_cadastro").isNotNull()))
    # An aggregate on the join key would keep Spark from splitting customers with very many orders.
    shared_dir(shop.spark)
    custs = custs.checkpoint(eager=True)
    return (ords.join(custs, F.col("cliente_id") == F.col("id_cliente"))
            .where(F.col("dt_pedido") < F.col("dt_cadastro"))
            .select(F.col("id_pedido").alias("order_id"), F.col("cliente_id").alias("customer_id"),
                    F.col("dt_pedido").alias("ordered_at"), F.col("dt_cadastro").alias("signed_up_at"),
                    F.datediff(F.col("dt_cadastro").cast("date"), F.col("dt_pedido").cast("date"))
                    .alias("gap_days")))


def delivery_address_mismatch(shop: Shop) -> DataFrame:
    """Orders whose delivery address is missing, unknown or another customer's."""
    ords = common.orders(shop, ("id_pedido", "cliente_id", "endereco_entrega_id"))
    addrs = shop["endereco_cliente"].select(F.col("id_endereco"), F.col("cliente_id").alias("address_owner_id"))
    joined = ords.join(addrs, F.col("endereco_entrega_id") == F.col("id_endereco"), "left")
    problem = (F.when(F.col("endereco_entrega_id").isNull(), "null")
               .when(F.col("id_endereco").isNull(), "unknown")
               .when(~F.col("address_owner_id").eqNullSafe(F.col("cliente_id")), "other_customer"))
    return (joined.select(F.col("id_pedido").alias("order_id"), F.col("cliente_id").alias("customer_id"),
                          F.col("endereco_entrega_id").alias("address_id"), "address_owner_id",
                          problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def negative_payments(shop: Shop) -> DataFrame:
    """Payments with a negative amount, beside the order's discount."""
    discounts = common.orders(shop, ("id_pedido", "valor_desconto"))
    return (shop["pagamento"].where(F.col("valor") < 0)
            .join(discounts, F.col("pedido_id") == F.col("id_pedido"), "left")
            .select(F.col("id_pagamento").alias("payment_id"), F.col("pedido_id").alias("order_id"),
                    F.col("valor").alias("amount"), F.col("valor_desconto").alias("order_discount")))


def unverified_reviews(shop: Shop) -> DataFrame:
    """Reviews by customers who never ordered the reviewed product (any status)."""
    bought = (shop["item_pedido"].select("pedido_id", "produto_id")
              .join(shop["pedido"].select(F.col("id_pedido").alias("pedido_id"), "cliente_id"), "pedido_id")
              .select("cliente_id", "produto_id").distinct())
    return (shop["avaliacao_produto"].select("id_avaliacao", "cliente_id", "produto_id", "nota")
            .join(bought, ["cliente_id", "produto_id"], "left_anti")
            .select(F.col("id_avaliacao").alias("review_id"), F.col("cliente_id").alias("customer_id"),
                    F.col("produto_id").alias("product_id"), F.col("nota").alias("score")))


def coupon_validity(shop: Shop) -> DataFrame:
    """Coupon uses on orders placed after the coupon expired or while it is inactive."""
    uses = shop["pedido_cupom"].select("pedido_id", "cupom_id").distinct()
    coupons = shop.code("cupom_desconto").select(F.col("id_cupom").alias("cupom_id"), F.col("codigo").alias("code"),
                                                 "dt_validade", "ativo")
    ords = common.orders(shop, ("id_pedido", "dt_pedido")).withColumnRenamed("id_pedido", "pedido_id")
    flagged = (uses.join(coupons, "cupom_id").join(ords, "pedido_id")
               .select(F.col("pedido_id").alias("order_id"), F.col("cupom_id").alias("coupon_id"), "code",
                       F.coalesce(F.col("dt_pedido").cast("date") > F.col("dt_validade"), F.lit(False))
                       .alias("expired"),
                       F.coalesce(~F.col("ativo"), F.lit(False)).alias("inactive")))
    return flagged.where(F.col("expired") | F.col("inactive"))


def payment_delays(shop: Shop, max_days: int = 30) -> DataFrame:
    """Dated payments made before their order, or more than ``max_days`` days after it."""
    ords = common.orders(shop, ("id_pedido", "dt_pedido")).where(F.col("dt_pedido").isNotNull())
    pays = shop["pagamento"].where(F.col("dt_pagamento").isNotNull())
    delay = F.datediff(F.col("dt_pagamento").cast("date"), F.col("dt_pedido").cast("date"))
    problem = (F.when(F.col("dt_pagamento") < F.col("dt_pedido"), "before_order")
               .when(delay > max_days, "late"))
    return (pays.join(ords, F.col("pedido_id") == F.col("id_pedido"))
            .select(F.col("id_pagamento").alias("payment_id"), F.col("pedido_id").alias("order_id"),
                    F.col("dt_pedido").alias("ordered_at"), F.col("dt_pagamento").alias("paid_at"),
                    delay.alias("delay_days"), problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def duplicate_stock_pairs(shop: Shop) -> DataFrame:
    """Product and warehouse pairs stored more than once, with the spread of their quantities."""
    return (shop["estoque_produto"].groupBy("produto_id", "deposito_id")
            .agg(F.count("*").alias("rows"), F.min("qtd_disponivel").alias("min_available"),
                 F.max("qtd_disponivel").alias("max_available"), F.min("qtd_reservada").alias("min_reserved"),
                 F.max("qtd_reservada").alias("max_reserved"))
            .where(F.col("rows") > 1)
            .withColumnRenamed("produto_id", "product_id").withColumnRenamed("deposito_id", "warehouse_id"))


def main_addresses(shop: Shop) -> DataFrame:
    """Customers whose addresses do not include exactly one main address (NULL is not main)."""
    return (shop["endereco_cliente"].groupBy(F.col("cliente_id").alias("customer_id"))
            .agg(F.count("*").alias("addresses"), F.count_if(F.col("principal")).alias("main_addresses"))
            .where(F.col("main_addresses") != 1))


#: Audits beyond the standard run, for defects the extracts are known to carry.
EXTRA_AUDITS = {
    "payment_delay_audit": payment_delays,
    "duplicate_stock_pair_audit": duplicate_stock_pairs,
    "main_address_audit": main_addresses,
}


AUDITS = {
    "price_drift_audit": price_drift,
    "multi_coupon_audit": multi_coupon,
    "duplicate_review_audit": duplicate_reviews,
    "customer_status_audit": customer_status_codes,
    "undated_payment_audit": undated_payments,
    "over_reserved_audit": over_reserved,
    "order_before_signup_audit": order_before_signup,
    "delivery_address_mismatch_audit": delivery_address_mismatch,
    "negative_payment_audit": negative_payments,
    "unverified_review_audit": unverified_reviews,
}


# DuckDB statements restating each audit.

PAYMENT_DELAY_AUDIT_SQL = """
WITH o AS (SELECT DISTINCT id_pedido, dt_pedido FROM pedido WHERE dt_pedido IS NOT NULL),
j AS (SELECT p.id_pagamento AS payment_id, p.pedido_id AS order_id, o.dt_pedido AS ordered_at,
             p.dt_pagamento AS paid_at,
             CAST(date_diff('day', CAST(o.dt_pedido AS DATE), CAST(p.dt_pagamento AS DATE)) AS INTEGER) AS delay_days
      FROM pagamento p JOIN o ON o.id_pedido = p.pedido_id WHERE p.dt_pagamento IS NOT NULL)
SELECT *, CASE WHEN paid_at < ordered_at THEN 'before_order' ELSE 'late' END AS problem
FROM j WHERE paid_at < ordered_at OR delay_days > 30
"""

DUPLICATE_STOCK_PAIR_AUDIT_SQL = """
SELECT produto_id AS product_id, deposito_id AS warehouse_id, CAST(COUNT(*) AS BIGINT) AS rows,
       MIN(qtd_disponivel) AS min_available, MAX(qtd_disponivel) AS max_available,
       MIN(qtd_reservada) AS min_reserved, MAX(qtd_reservada) AS max_reserved
FROM estoque_produto GROUP BY 1, 2 HAVING COUNT(*) > 1
"""

MAIN_ADDRESS_AUDIT_SQL = """
SELECT cliente_id AS customer_id, CAST(COUNT(*) AS BIGINT) AS addresses,
       CAST(COUNT(*) FILTER (WHERE principal) AS BIGINT) AS main_addresses
FROM endereco_cliente GROUP BY 1 HAVING COUNT(*) FILTER (WHERE principal) <> 1
"""

PRICE_DRIFT_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT * FROM item_pedido WHERE preco_unitario IS NOT NULL),
j AS (SELECT l.*, pr.preco_venda FROM l JOIN produto pr ON pr.id_produto = l.produto_id
      WHERE pr.preco_venda IS NOT NULL)
SELECT produto_id AS product_id, preco_venda AS list_price, CAST(COUNT(*) AS BIGINT) AS lines_total,
       CAST(COUNT(*) FILTER (WHERE preco_unitario <> preco_venda) AS BIGINT) AS lines_drifted,
       MIN(preco_unitario) FILTER (WHERE preco_unitario <> preco_venda) AS min_unit_price,
       MAX(preco_unitario) FILTER (WHERE preco_unitario <> preco_venda) AS max_unit_price
FROM j GROUP BY produto_id, preco_venda HAVING COUNT(*) FILTER (WHERE preco_unitario <> preco_venda) > 0
"""

MULTI_COUPON_AUDIT_SQL = """
WITH m AS (SELECT pedido_id, COUNT(DISTINCT cupom_id) AS coupons FROM pedido_cupom GROUP BY 1 HAVING COUNT(DISTINCT cupom_id) >= 2),
o AS (SELECT DISTINCT id_pedido, valor_desconto FROM pedido)
SELECT m.pedido_id AS order_id, CAST(m.coupons AS BIGINT) AS coupons, o.valor_desconto AS discount
FROM m LEFT JOIN o ON o.id_pedido = m.pedido_id
"""

DUPLICATE_REVIEW_AUDIT_SQL = """
SELECT cliente_id AS customer_id, produto_id AS product_id, CAST(COUNT(*) AS BIGINT) AS reviews,
       CAST(COUNT(*) - 1 AS BIGINT) AS surplus, MIN(id_avaliacao) AS first_review_id, MAX(id_avaliacao) AS last_review_id
FROM avaliacao_produto GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

CUSTOMER_STATUS_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT id_cliente, rtrim(status) AS status FROM tb_cliente)
SELECT status, CAST(COUNT(*) AS BIGINT) AS customers, COALESCE(status IN ('A', 'I', 'B'), false) AS known
FROM c GROUP BY status
"""

UNDATED_PAYMENT_AUDIT_SQL = """
SELECT aprovado AS approved, CAST(COUNT(*) AS BIGINT) AS payments, CAST(SUM(valor) AS DECIMAL(38,2)) AS amount
FROM pagamento WHERE dt_pagamento IS NULL GROUP BY 1
"""

OVER_RESERVED_AUDIT_SQL = """
SELECT produto_id AS product_id, deposito_id AS warehouse_id, qtd_disponivel AS available,
       qtd_reservada AS reserved, qtd_reservada - qtd_disponivel AS excess
FROM estoque_produto WHERE qtd_reservada > qtd_disponivel
"""

ORDER_BEFORE_SIGNUP_AUDIT_SQL = """
WITH o AS (SELECT DISTINCT id_pedido, cliente_id, dt_pedido FROM pedido),
c AS (SELECT DISTINCT id_cliente, dt_cadastro FROM tb_cliente)
SELECT o.id_pedido AS order_id, o.cliente_id AS customer_id, o.dt_pedido AS ordered_at, c.dt_cadastro AS signed_up_at,
       CAST(date_diff('day', CAST(o.dt_pedido AS DATE), CAST(c.dt_cadastro AS DATE)) AS INTEGER) AS gap_days
FROM o JOIN c ON c.id_cliente = o.cliente_id WHERE o.dt_pedido < c.dt_cadastro
"""

DELIVERY_ADDRESS_MISMATCH_AUDIT_SQL = """
WITH o AS (SELECT DISTINCT id_pedido, cliente_id, endereco_entrega_id FROM pedido),
j AS (SELECT o.*, a.id_endereco, a.cliente_id AS owner FROM o LEFT JOIN endereco_cliente a
      ON a.id_endereco = o.endereco_entrega_id),
f AS (SELECT id_pedido AS order_id, cliente_id AS customer_id, endereco_entrega_id AS address_id, owner AS address_owner_id,
             CASE WHEN endereco_entrega_id IS NULL THEN 'null' WHEN id_endereco IS NULL THEN 'unknown'
                  WHEN owner IS DISTINCT FROM cliente_id THEN 'other_customer' END AS problem FROM j)
SELECT * FROM f WHERE problem IS NOT NULL
"""

NEGATIVE_PAYMENT_AUDIT_SQL = """
WITH o AS (SELECT DISTINCT id_pedido, valor_desconto FROM pedido)
SELECT p.id_pagamento AS payment_id, p.pedido_id AS order_id, p.valor AS amount, o.valor_desconto AS order_discount
FROM pagamento p LEFT JOIN o ON o.id_pedido = p.pedido_id WHERE p.valor < 0
"""

UNVERIFIED_REVIEW_AUDIT_SQL = """
SELECT a.id_avaliacao AS review_id, a.cliente_id AS customer_id, a.produto_id AS product_id, a.nota AS score
FROM avaliacao_produto a
WHERE NOT EXISTS (SELECT 1 FROM item_pedido ip JOIN pedido p ON p.id_pedido = ip.pedido_id
                  WHERE p.cliente_id = a.cliente_id AND ip.produto_id = a.produto_id)
"""

COUPON_VALIDITY_AUDIT_SQL = """
WITH u AS (SELECT DISTINCT pedido_id, cupom_id FROM pedido_cupom),
o AS (SELECT DISTINCT id_pedido, dt_pedido FROM pedido),
f AS (SELECT u.pedido_id AS order_id, u.cupom_id AS coupon_id, c.codigo AS code,
             COALESCE(CAST(o.dt_pedido AS DATE) > c.dt_validade, false) AS expired,
             COALESCE(NOT c.ativo, false) AS inactive
      FROM u JOIN cupom_desconto c ON c.id_cupom = u.cupom_id JOIN o ON o.id_pedido = u.pedido_id)
SELECT * FROM f WHERE expired OR inactive
"""
