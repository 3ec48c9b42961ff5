"""Small queries, one per building block the reports are made of.

Each is a useful query in its own right (large order lines, paid orders,
buyers per month, ...) and shows one relational step on its own: a
projection, a comparison, list membership, a range, boolean logic, an inner
or lookup or bridge join, a one-level hierarchy, an aggregate of each kind,
a sort, a top-k, a scalar subquery, date or decimal arithmetic, a case
expression and a coalesce.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import line_value, month_of, ratio_half_up
from shoplens.model import PAID_STATUSES, STATUS_CANCELLED
from shoplens.operators.relational import parent_label
from shoplens.plans import common
from shoplens.sources.tables import Shop


def line_values(shop: Shop) -> DataFrame:
    """Distinct order lines with their value (quantity times frozen unit price)."""
    return common.lines(shop).withColumn("value", line_value())


def large_lines(shop: Shop, threshold: str = "1000.00") -> DataFrame:
    """Lines worth at least ``threshold``; a NULL value is not large."""
    return line_values(shop).where(F.col("value") >= F.lit(Decimal(threshold)))


def paid_orders(shop: Shop) -> DataFrame:
    """Distinct orders whose status is paid, picking, shipped or delivered."""
    return (common.labelled_orders(shop, ("id_pedido", "cliente_id", "dt_pedido"))
            .where(F.col("status").isin(list(PAID_STATUSES))))


def mid_score_reviews(shop: Shop, low: int = 2, high: int = 4) -> DataFrame:
    """Reviews scored from ``low`` to ``high`` inclusive."""
    return shop["avaliacao_produto"].where(F.col("nota").between(low, high))


def open_payments(shop: Shop) -> DataFrame:
    """Payments needing follow-up: dated but not approved (false or unknown), or approved but undated."""
    not_approved = ~F.coalesce(F.col("aprovado"), F.lit(False))
    return shop["pagamento"].where((F.col("dt_pagamento").isNotNull() & not_approved)
                                   | (F.col("aprovado") & F.col("dt_pagamento").isNull()))


def lines_with_orders(shop: Shop) -> DataFrame:
    """Distinct lines beside their order's customer and date; lines of missing orders drop out."""
    ords = common.orders(shop, ("id_pedido", "cliente_id", "dt_pedido")).withColumnRenamed("id_pedido", "pedido_id")
    return line_values(shop).join(ords, "pedido_id").select("id_item", "pedido_id", "cliente_id", "dt_pedido",
                                                             "produto_id", "value")


def orders_with_status(shop: Shop) -> DataFrame:
    """Distinct orders with their status label; unknown status ids drop out."""
    return common.labelled_orders(shop, ("id_pedido", "cliente_id", "dt_pedido"))


def category_parents(shop: Shop) -> DataFrame:
    """Each category with its parent's name, or its own when it has no known parent."""
    return (parent_label(shop.code("categoria"), 1)
            .join(shop["categoria"].select("cat_id", "cat_nome"), "cat_id")
            .select("cat_id", "cat_nome", F.col("category").alias("parent_name")))


def coupon_orders(shop: Shop) -> DataFrame:
    """Orders and the codes of the coupons they used, through the coupon-use table."""
    uses = shop["pedido_cupom"].select("pedido_id", "cupom_id").distinct()
    coupons = shop.code("cupom_desconto").select(F.col("id_cupom").alias("cupom_id"), F.col("codigo").alias("code"))
    ords = common.orders(shop, ("id_pedido", "valor_desconto")).withColumnRenamed("id_pedido", "pedido_id")
    return (uses.join(coupons, "cupom_id").join(ords, "pedido_id")
            .select(F.col("pedido_id").alias("order_id"), F.col("cupom_id").alias("coupon_id"), "code",
                    F.col("valor_desconto").alias("discount")))


def product_month_revenue(shop: Shop) -> DataFrame:
    """Units and revenue per product and month, over distinct lines of distinct orders."""
    ords = common.orders(shop, ("id_pedido", "dt_pedido")).select(F.col("id_pedido").alias("pedido_id"),
                                                                    month_of("dt_pedido").alias("month"))
    return (common.lines(shop).join(ords, "pedido_id")
            .groupBy(F.col("produto_id").alias("product_id"), "month")
            .agg(F.sum("quantidade").cast("bigint").alias("units"),
                 F.sum(line_value()).cast("decimal(38,2)").alias("revenue")))


def payment_counts(shop: Shop) -> DataFrame:
    """Per payment method: payment rows and how many carry a date."""
    return (shop["pagamento"].groupBy(F.col("forma_id").alias("method_id"))
            .agg(F.count("*").alias("payments"), F.count("dt_pagamento").alias("dated")))


def monthly_buyers(shop: Shop) -> DataFrame:
    """Exact number of distinct customers ordering in each month (NULL dates form one month)."""
    return (shop["pedido"].groupBy(month_of("dt_pedido").alias("month"))
            .agg(F.count_distinct("cliente_id").alias("buyers")))


def customer_cancellations(shop: Shop) -> DataFrame:
    """Per customer: orders with a known status and how many were cancelled."""
    return (common.labelled_orders(shop, ("id_pedido", "cliente_id"))
            .groupBy(F.col("cliente_id").alias("customer_id"))
            .agg(F.count("*").alias("orders"), F.count_if(F.col("status") == STATUS_CANCELLED).alias("cancelled")))


def method_mean_amount(shop: Shop) -> DataFrame:
    """Exact mean payment amount per method, rounded half away from zero to cents."""
    return (shop["pagamento"].groupBy(F.col("forma_id").alias("method_id"))
            .agg(F.sum("valor").alias("_s"), F.count("valor").alias("_n"))
            .select("method_id", ratio_half_up("_s", "_n", 2, num_scale=2).alias("mean_amount")))


def last_orders(shop: Shop) -> DataFrame:
    """Each customer's latest order time beside the latest order time of all customers."""
    last = (shop["pedido"].groupBy(F.col("cliente_id").alias("customer_id"))
            .agg(F.max("dt_pedido").alias("last_order_at")))
    return last.withColumn("latest_in_data", last.select(F.max("last_order_at")).scalar())


def frequent_reviewers(shop: Shop, min_reviews: int = 3) -> DataFrame:
    """Customers with at least ``min_reviews`` review rows."""
    return (shop["avaliacao_produto"].groupBy(F.col("cliente_id").alias("customer_id"))
            .agg(F.count("*").alias("reviews")).where(F.col("reviews") >= min_reviews))


def order_values(shop: Shop) -> DataFrame:
    """Distinct orders with their items value (NULL when no line has a price)."""
    per = (common.lines(shop).groupBy(F.col("pedido_id").alias("id_pedido"))
           .agg(F.sum(line_value()).cast("decimal(38,2)").alias("items_value")))
    return common.orders(shop, ("id_pedido", "cliente_id", "dt_pedido")).join(per, "id_pedido")


def largest_orders(shop: Shop, n: int = 10) -> DataFrame:
    """The ``n`` orders with the highest items value, ties by order id."""
    return order_values(shop).orderBy(F.col("items_value").desc_nulls_last(), F.col("id_pedido").asc()).limit(n)


def orders_by_date(shop: Shop) -> DataFrame:
    """Distinct orders sorted by date (undated last), then id."""
    return common.orders(shop, ("id_pedido", "cliente_id", "dt_pedido")).orderBy(
        F.col("dt_pedido").asc_nulls_last(), F.col("id_pedido").asc())


def latest_month_orders(shop: Shop) -> DataFrame:
    """Distinct orders placed in the month of the latest order in the data."""
    latest = shop["pedido"].select(F.max(month_of("dt_pedido"))).scalar()
    return common.orders(shop, ("id_pedido", "cliente_id", "dt_pedido")).where(month_of("dt_pedido") == latest)


def payment_lag(shop: Shop) -> DataFrame:
    """Hours from order to payment for dated payments of dated orders."""
    ords = common.orders(shop, ("id_pedido", "dt_pedido")).withColumnRenamed("id_pedido", "pedido_id")
    lag = (F.unix_micros(F.col("dt_pagamento").cast("timestamp")) - F.unix_micros(F.col("dt_pedido").cast("timestamp")))
    return (shop["pagamento"].where(F.col("dt_pagamento").isNotNull()).join(ords, "pedido_id")
            .where(F.col("dt_pedido").isNotNull())
            .select(F.col("id_pagamento").alias("payment_id"), F.col("pedido_id").alias("order_id"),
                    F.floor(lag / F.lit(3_600_000_000)).cast("bigint").alias("lag_hours")))


def order_size_bands(shop: Shop) -> DataFrame:
    """Orders banded by items value: small below 100, medium below 1000, large otherwise, unknown when NULL."""
    v = F.col("items_value")
    band = (F.when(v.isNull(), "unknown").when(v < 100, "small").when(v < 1000, "medium").otherwise("large"))
    return order_values(shop).select("id_pedido", "items_value", band.alias("band"))


def order_charges(shop: Shop) -> DataFrame:
    """Per distinct order: freight and discount with NULL read as zero, and the net charge."""
    zero = F.lit(Decimal("0.00"))
    ords = common.orders(shop, ("id_pedido", "valor_frete", "valor_desconto"))
    freight, discount = F.coalesce("valor_frete", zero), F.coalesce("valor_desconto", zero)
    return ords.select("id_pedido", freight.alias("freight"), discount.alias("discount"),
                       (freight - discount).alias("net_charge"))


BLOCKS = {
    "line_values": line_values, "large_lines": large_lines, "paid_orders": paid_orders,
    "mid_score_reviews": mid_score_reviews, "open_payments": open_payments, "lines_with_orders": lines_with_orders,
    "orders_with_status": orders_with_status, "category_parents": category_parents, "coupon_orders": coupon_orders,
    "product_month_revenue": product_month_revenue, "payment_counts": payment_counts,
    "monthly_buyers": monthly_buyers, "customer_cancellations": customer_cancellations,
    "method_mean_amount": method_mean_amount, "last_orders": last_orders, "frequent_reviewers": frequent_reviewers,
    "largest_orders": largest_orders, "orders_by_date": orders_by_date, "latest_month_orders": latest_month_orders,
    "payment_lag": payment_lag, "order_size_bands": order_size_bands, "order_charges": order_charges,
}


# DuckDB statements restating each query.

_LINES = "(SELECT DISTINCT * FROM item_pedido)"
_LABELLED = ("(SELECT DISTINCT p.id_pedido, p.cliente_id, p.dt_pedido, p.status_id, s.descricao AS status "
             "FROM pedido p JOIN status_pedido s ON s.id_status = p.status_id)")

LINE_VALUES_SQL = f"SELECT *, quantidade * preco_unitario AS value FROM {_LINES}"
LARGE_LINES_SQL = f"SELECT *, quantidade * preco_unitario AS value FROM {_LINES} WHERE quantidade * preco_unitario >= 1000"
PAID_ORDERS_SQL = (f"SELECT id_pedido, cliente_id, dt_pedido, status_id, status FROM {_LABELLED} "
                   "WHERE status IN ('Paid', 'Picking', 'Shipped', 'Delivered')")
MID_SCORE_REVIEWS_SQL = "SELECT * FROM avaliacao_produto WHERE nota BETWEEN 2 AND 4"
OPEN_PAYMENTS_SQL = ("SELECT * FROM pagamento WHERE (dt_pagamento IS NOT NULL AND NOT COALESCE(aprovado, false)) "
                     "OR (aprovado AND dt_pagamento IS NULL)")
LINES_WITH_ORDERS_SQL = (f"SELECT l.id_item, l.pedido_id, o.cliente_id, o.dt_pedido, l.produto_id, "
                         f"l.quantidade * l.preco_unitario AS value FROM {_LINES} l "
                         f"JOIN (SELECT DISTINCT id_pedido, cliente_id, dt_pedido FROM pedido) o ON o.id_pedido = l.pedido_id")
ORDERS_WITH_STATUS_SQL = f"SELECT id_pedido, cliente_id, dt_pedido, status_id, status FROM {_LABELLED}"
COUPON_ORDERS_SQL = ("SELECT u.pedido_id AS order_id, u.cupom_id AS coupon_id, c.codigo AS code, o.valor_desconto AS discount "
                     "FROM (SELECT DISTINCT pedido_id, cupom_id FROM pedido_cupom) u "
                     "JOIN cupom_desconto c ON c.id_cupom = u.cupom_id "
                     "JOIN (SELECT DISTINCT id_pedido, valor_desconto FROM pedido) o ON o.id_pedido = u.pedido_id")
PRODUCT_MONTH_REVENUE_SQL = (f"SELECT l.produto_id AS product_id, CAST(date_trunc('month', o.dt_pedido) AS DATE) AS month, "
                             f"CAST(SUM(l.quantidade) AS BIGINT) AS units, "
                             f"CAST(SUM(l.quantidade * l.preco_unitario) AS DECIMAL(38,2)) AS revenue "
                             f"FROM {_LINES} l JOIN (SELECT DISTINCT id_pedido, dt_pedido FROM pedido) o "
                             f"ON o.id_pedido = l.pedido_id GROUP BY 1, 2")
PAYMENT_COUNTS_SQL = ("SELECT forma_id AS method_id, CAST(COUNT(*) AS BIGINT) AS payments, "
                      "CAST(COUNT(dt_pagamento) AS BIGINT) AS dated FROM pagamento GROUP BY 1")
MONTHLY_BUYERS_SQL = ("SELECT CAST(date_trunc('month', dt_pedido) AS DATE) AS month, "
                      "CAST(COUNT(DISTINCT cliente_id) AS BIGINT) AS buyers FROM pedido GROUP BY 1")
CUSTOMER_CANCELLATIONS_SQL = (f"SELECT cliente_id AS customer_id, CAST(COUNT(*) AS BIGINT) AS orders, "
                              f"CAST(COUNT(*) FILTER (WHERE status = 'Cancelled') AS BIGINT) AS cancelled "
                              f"FROM {_LABELLED} GROUP BY 1")


def _mean_sql() -> str:
    from shoplens.plans import duck

    return (f"SELECT forma_id AS method_id, {duck.ratio('SUM(valor)', 'COUNT(valor)', 2, num_scale=2)} AS mean_amount "
            "FROM pagamento GROUP BY 1")


METHOD_MEAN_AMOUNT_SQL = _mean_sql()
LAST_ORDERS_SQL = ("SELECT cliente_id AS customer_id, MAX(dt_pedido) AS last_order_at, "
                   "(SELECT MAX(dt_pedido) FROM pedido) AS latest_in_data FROM pedido GROUP BY 1")
FREQUENT_REVIEWERS_SQL = ("SELECT cliente_id AS customer_id, CAST(COUNT(*) AS BIGINT) AS reviews "
                          "FROM avaliacao_produto GROUP BY 1 HAVING COUNT(*) >= 3")
_VALUES = (f"(SELECT o.id_pedido, o.cliente_id, o.dt_pedido, CAST(v.items_value AS DECIMAL(38,2)) AS items_value "
           f"FROM (SELECT DISTINCT id_pedido, cliente_id, dt_pedido FROM pedido) o JOIN "
           f"(SELECT pedido_id, SUM(quantidade * preco_unitario) AS items_value FROM {_LINES} GROUP BY 1) v "
           f"ON v.pedido_id = o.id_pedido)")
LARGEST_ORDERS_SQL = f"SELECT * FROM {_VALUES} ORDER BY items_value DESC NULLS LAST, id_pedido LIMIT 10"
ORDERS_BY_DATE_SQL = ("SELECT DISTINCT id_pedido, cliente_id, dt_pedido FROM pedido "
                      "ORDER BY dt_pedido NULLS LAST, id_pedido")
LATEST_MONTH_ORDERS_SQL = ("SELECT DISTINCT id_pedido, cliente_id, dt_pedido FROM pedido "
                           "WHERE date_trunc('month', dt_pedido) = (SELECT MAX(date_trunc('month', dt_pedido)) FROM pedido)")
PAYMENT_LAG_SQL = ("SELECT p.id_pagamento AS payment_id, p.pedido_id AS order_id, "
                   "CAST(floor((epoch_us(p.dt_pagamento) - epoch_us(o.dt_pedido)) / 3600000000) AS BIGINT) AS lag_hours "
                   "FROM pagamento p JOIN (SELECT DISTINCT id_pedido, dt_pedido FROM pedido) o ON o.id_pedido = p.pedido_id "
                   "WHERE p.dt_pagamento IS NOT NULL AND o.dt_pedido IS NOT NULL")
ORDER_SIZE_BANDS_SQL = (f"SELECT id_pedido, items_value, CASE WHEN items_value IS NULL THEN 'unknown' "
                        f"WHEN items_value < 100 THEN 'small' WHEN items_value < 1000 THEN 'medium' ELSE 'large' END AS band "
                        f"FROM {_VALUES}")
ORDER_CHARGES_SQL = ("SELECT id_pedido, COALESCE(valor_frete, 0.00) AS freight, COALESCE(valor_desconto, 0.00) AS discount, "
                     "COALESCE(valor_frete, 0.00) - COALESCE(valor_desconto, 0.00) AS net_charge "
                     "FROM (SELECT DISTINCT id_pedido, valor_frete, valor_desconto FROM pedido)")
