"""Customer, product and operations analyses built on the shop's fact tables.

Facts are reduced to one row per order or per (customer, month) before
they meet dimensions, so every join is one row per key on at least one side
and hot customers or products are merged map-side by partial aggregation.
Global rankings use range-partitioned numbering, never a one-partition
window over all customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import line_value, month_of, ratio_half_up, round_half_up
from shoplens.model import STATUS_CANCELLED
from shoplens.operators.sampling import dense_ids
from shoplens.plans import common, duck, enrich
from shoplens.session import shared_dir
from shoplens.sources.tables import Shop

def _money0() -> F.Column:
    return F.lit(0).cast("decimal(38,2)")


def order_values(shop: Shop) -> DataFrame:
    """Exact items value per order over its distinct lines (NULL prices skipped)."""
    return (common.lines(shop, ("id_item", "pedido_id", "quantidade", "preco_unitario"))
            .groupBy(F.col("pedido_id").alias("id_pedido"))
            .agg(F.sum(line_value()).alias("value"), F.sum("quantidade").alias("units")))


def live_orders(shop: Shop, cols=("id_pedido", "cliente_id", "dt_pedido")) -> DataFrame:
    """Distinct orders with a known status other than cancelled."""
    return common.orders_in(shop, exclude=[STATUS_CANCELLED], cols=cols)


def payment_reconciliation(shop: Shop) -> DataFrame:
    """Amount due of each order beside its approved payments, classified."""
    due = enrich.order_totals(shop)
    paid = (shop["pagamento"].where(F.col("aprovado"))
            .groupBy(F.col("pedido_id").alias("order_id")).agg(F.sum("valor").alias("paid")))
    joined = due.join(paid, "order_id", "left").withColumn("paid", F.coalesce(F.col("paid"), _money0())
                                                           .cast("decimal(38,2)"))
    outcome = (F.when(F.col("paid") == F.col("amount_due"), "match")
               .when((F.col("paid") == 0) & (F.col("amount_due") != 0), "unpaid")
               .when((F.col("paid") > 0) & (F.col("paid") < F.col("amount_due")), "short")
               .otherwise("over"))
    return joined.select("order_id", "amount_due", "paid", outcome.alias("outcome"))


def customer_lifetime_summary(shop: Shop) -> DataFrame:
    """One row per customer: orders, revenue, first and last order, reviews, addresses."""
    custs = shop["tb_cliente"].select("id_cliente").distinct()
    ords = common.orders(shop, ("id_pedido", "cliente_id", "dt_pedido"))
    per_order = (ords.groupBy(F.col("cliente_id").alias("id_cliente"))
                 .agg(F.count("*").alias("orders"), F.min("dt_pedido").alias("first_order_at"),
                      F.max("dt_pedido").alias("last_order_at")))
    revenue = (order_values(shop).join(live_orders(shop, ("id_pedido", "cliente_id")), "id_pedido")
               .groupBy(F.col("cliente_id").alias("id_cliente")).agg(F.sum("value").alias("revenue")))
    reviews = (shop["avaliacao_produto"].groupBy(F.col("cliente_id").alias("id_cliente"))
               .agg(F.count("*").alias("reviews")))
    addresses = (shop["endereco_cliente"].groupBy(F.col("cliente_id").alias("id_cliente"))
                 .agg(F.count("*").alias("addresses")))
    out = (custs.join(per_order, "id_cliente", "left").join(revenue, "id_cliente", "left")
           .join(reviews, "id_cliente", "left").join(addresses, "id_cliente", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(F.col("id_cliente").alias("customer_id"), F.coalesce("orders", zero).alias("orders"),
                      F.coalesce(F.col("revenue"), _money0()).cast("decimal(38,2)").alias("revenue"),
                      "first_order_at", "last_order_at", F.coalesce("reviews", zero).alias("reviews"),
                      F.coalesce("addresses", zero).alias("addresses"))


def _month_index(month: str) -> F.Column:
    return F.year(month) * 12 + F.month(month)


def monthly_cohort_retention(shop: Shop) -> DataFrame:
    """Share of each first-order-month cohort ordering in each later month."""
    active = (shop["pedido"].where(F.col("dt_pedido").isNotNull())
              .select("cliente_id", month_of("dt_pedido").alias("month")).distinct())
    cohorts = active.groupBy("cliente_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    counts = (active.join(cohorts, "cliente_id")
              .groupBy("cohort_month", (_month_index("month") - _month_index("cohort_month")).alias("months_since"))
              .agg(F.count("*").alias("active")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", F.col("months_since").cast("int").alias("months_since"), "active", "cohort_size",
                    ratio_half_up(F.col("active") * 100, "cohort_size", 2, precision=10).alias("retention_pct")))


def _quintile(position: F.Column, n: F.Column) -> F.Column:
    """Score 5..1 of a 0-based ``position`` among ``n`` rows split like ``ntile(5)``."""
    q = F.floor(n / 5)
    r = n % 5
    big = r * (q + 1)
    group = F.when(position < big, F.floor(position / (q + 1))).otherwise(r + F.floor((position - big) / q))
    return (5 - group).cast("int")


def rfm_segments(shop: Shop) -> DataFrame:
    """Recency, frequency and monetary quintile scores of every buying customer.

    Each ranking numbers customers with range-partitioned ids, so no window
    gathers all customers in one task.
    """
    anchor = shop["pedido"].select(F.max("dt_pedido")).scalar()
    ords = live_orders(shop).where(F.col("dt_pedido").isNotNull())
    values = order_values(shop).select("id_pedido", "value")
    per_customer = (ords.join(values, "id_pedido", "left")
                    .groupBy("cliente_id")
                    .agg(F.max("dt_pedido").alias("_last"), F.count("*").alias("frequency"),
                         F.coalesce(F.sum("value"), _money0()).cast("decimal(38,2)").alias("monetary"))
                    .select("cliente_id", F.datediff(anchor.cast("date"), F.col("_last").cast("date"))
                            .alias("recency_days"), "frequency", "monetary"))
    # Every ranking below reads it again.
    shared_dir(shop.spark)
    per_customer = per_customer.checkpoint(eager=True)
    n = per_customer.select(F.count("*")).scalar()
    scored = per_customer
    for col, order, out in (("recency_days", F.col("recency_days").asc(), "r_score"),
                            ("frequency", F.col("frequency").desc(), "f_score"),
                            ("monetary", F.col("monetary").desc(), "m_score")):
        ranked = dense_ids(per_customer.select("cliente_id", col), [order, F.col("cliente_id").asc()], out="_pos")
        scored = scored.join(ranked.select("cliente_id", _quintile(F.col("_pos") - 1, n).alias(out)), "cliente_id")
    return scored.select(F.col("cliente_id").alias("customer_id"), "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def category_monthly_revenue(shop: Shop) -> DataFrame:
    """Revenue and orders per category label and order month (non-cancelled)."""
    ords = live_orders(shop, ("id_pedido", "dt_pedido")).select(
        F.col("id_pedido").alias("pedido_id"), month_of("dt_pedido").alias("month"))
    ln = common.lines(shop, ("id_item", "pedido_id", "produto_id", "quantidade", "preco_unitario"))
    per = (ln.join(ords, "pedido_id").join(common.category_labels(shop), "produto_id")
           .groupBy("category", "month")
           .agg(F.count_distinct("pedido_id").alias("orders"), F.sum(line_value()).alias("revenue")))
    return per.select("category", "month", "orders", round_half_up("revenue", 2).alias("revenue"))


def gross_margin_by_category(shop: Shop) -> DataFrame:
    """Revenue, cost of goods and margin per category label (non-cancelled, priced lines)."""
    costs = (shop["produto"].where(F.col("preco_custo").isNotNull())
             .select(F.col("id_produto").alias("produto_id"), "preco_custo"))
    # Lines are summed per product before they meet the costs, so a best seller is no hot join key.
    per_product = (common.sold_lines(shop).where(F.col("preco_unitario").isNotNull())
                   .groupBy("produto_id").agg(F.sum(line_value()).alias("revenue"), F.sum("quantidade").alias("units"))
                   .join(costs, "produto_id")
                   .select("produto_id", "revenue", (F.col("units") * F.col("preco_custo")).alias("cost")))
    per = (per_product.join(common.category_labels(shop), "produto_id")
           .groupBy("category").agg(F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost")))
    margin = F.col("revenue") - F.col("cost")
    return per.select("category", F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                      F.col("cost").cast("decimal(38,2)").alias("cost"), margin.cast("decimal(38,2)").alias("margin"),
                      F.when(F.col("revenue") != 0,
                             ratio_half_up(margin * 100, "revenue", 2, num_scale=2, den_scale=2, precision=10))
                      .alias("margin_pct"))


def stock_cover_days(shop: Shop, days: int = 90) -> DataFrame:
    """Days of demand each product's net stock covers, from the last ``days`` days of sales."""
    stock = shop["estoque_produto"]
    both = F.col("qtd_disponivel").isNotNull() & F.col("qtd_reservada").isNotNull()
    net = (stock.groupBy(F.col("produto_id"))
           .agg(F.sum(F.when(both, F.col("qtd_disponivel") - F.col("qtd_reservada"))).cast("bigint")
                .alias("net_stock")))
    anchor = shop["pedido"].select(F.max("dt_pedido")).scalar()
    recent = (live_orders(shop, ("id_pedido", "dt_pedido"))
              .where((F.col("dt_pedido") > anchor - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("dt_pedido") <= anchor))
              .select(F.col("id_pedido").alias("pedido_id")))
    units = (common.lines(shop, ("id_item", "pedido_id", "produto_id", "quantidade"))
             .join(recent, "pedido_id", "left_semi")
             .groupBy("produto_id").agg(F.sum("quantidade").cast("bigint").alias("units_90d")))
    out = net.join(units, "produto_id", "left").withColumn("units_90d", F.coalesce("units_90d", F.lit(0).cast("bigint")))
    cover = F.when(F.col("units_90d") > 0,
                   ratio_half_up(F.col("net_stock") * days, "units_90d", 1, precision=20))
    return out.select(F.col("produto_id").alias("product_id"), "net_stock", "units_90d", cover.alias("cover_days"))


def order_status_funnel_monthly(shop: Shop) -> DataFrame:
    """Orders per month and status, with each status's share of the month."""
    ords = common.orders(shop, ("id_pedido", "status_id", "dt_pedido"))
    labels = shop.code("status_pedido").select(F.col("id_status").alias("status_id"), F.col("descricao").alias("status"))
    per = (ords.join(labels, "status_id", "left")
           .groupBy(month_of("dt_pedido").alias("month"), "status_id", "status").agg(F.count("*").alias("orders")))
    # Window over the aggregated (month, status) rows only: a handful per month.
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return per.select("month", "status_id", "status", "orders",
                      ratio_half_up(F.col("orders") * 100, month_total, 2, precision=10).alias("share_pct"))


def repeat_purchase_rate(shop: Shop) -> DataFrame:
    """Per month, buyers who bought in an earlier month versus first-time buyers."""
    active = (live_orders(shop).where(F.col("dt_pedido").isNotNull())
              .select("cliente_id", month_of("dt_pedido").alias("month")).distinct())
    first = active.groupBy("cliente_id").agg(F.min("month").alias("_first"))
    per = (active.join(first, "cliente_id")
           .groupBy("month").agg(F.count("*").alias("buyers"),
                                 F.count_if(F.col("month") == F.col("_first")).alias("new_buyers")))
    returning = F.col("buyers") - F.col("new_buyers")
    return per.select("month", "buyers", "new_buyers", returning.alias("returning_buyers"),
                      ratio_half_up(returning * 100, "buyers", 2, precision=10).alias("returning_pct"))


def revenue_by_state(shop: Shop) -> DataFrame:
    """Non-cancelled revenue and orders by the delivery address's state."""
    per_order = order_values(shop).join(live_orders(shop, ("id_pedido", "endereco_entrega_id")), "id_pedido")
    states = shop["endereco_cliente"].select(F.col("id_endereco").alias("endereco_entrega_id"),
                                             F.upper(F.trim(F.col("uf"))).alias("state"))
    per = (per_order.join(states, "endereco_entrega_id", "left")
           .groupBy("state").agg(F.count("*").alias("orders"), F.sum("value").alias("revenue")))
    return per.select("state", "orders", round_half_up("revenue", 2).alias("revenue"))


def top_customers_by_revenue(shop: Shop, n: int = 100) -> DataFrame:
    """The ``n`` customers with the most non-cancelled revenue."""
    per_customer = (order_values(shop).join(live_orders(shop, ("id_pedido", "cliente_id")), "id_pedido")
                    .groupBy("cliente_id").agg(F.count("*").alias("orders"), F.sum("value").alias("revenue"))
                    .where(F.col("revenue").isNotNull()))
    top = per_customer.orderBy(F.col("revenue").desc(), F.col("cliente_id").asc()).limit(n)
    names = common.distinct_by(shop["tb_cliente"].select("id_cliente", "nome"), ["id_cliente"])
    # The window sees only the ``n`` rows kept by the top-k.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("revenue").desc(),
                                                                        F.col("cliente_id").asc())))
    return (ranked.join(names, F.col("cliente_id") == F.col("id_cliente"), "left")
            .select(F.col("rank").cast("int").alias("rank"), F.col("cliente_id").alias("customer_id"),
                    F.col("nome").alias("name"), "orders", round_half_up("revenue", 2).alias("revenue")))


def installment_mix_by_method(shop: Shop) -> DataFrame:
    """How approved payments of each method split across installment counts."""
    per = (shop["pagamento"]
           .where(F.col("aprovado") & F.col("forma_id").isNotNull() & F.col("parcelas").isNotNull())
           .groupBy(F.col("forma_id").alias("method_id"), F.col("parcelas").alias("installments"))
           .agg(F.count("*").alias("payments"), F.sum("valor").cast("decimal(38,2)").alias("amount")))
    # Window over aggregated rows: one per (method, installment count).
    total = F.sum("payments").over(Window.partitionBy("method_id"))
    return per.select("method_id", "installments", "payments", "amount",
                      ratio_half_up(F.col("payments") * 100, total, 2, precision=10).alias("share_pct"))


def rating_vs_sales(shop: Shop) -> DataFrame:
    """Review statistics beside units and revenue sold, per product."""
    reviews = (shop["avaliacao_produto"].groupBy("produto_id")
               .agg(F.count("*").alias("reviews"), F.sum("nota").alias("_s"), F.count("nota").alias("_n")))
    sales = common.product_sales(shop)
    known = shop["produto"].select(F.col("id_produto").alias("produto_id")).distinct()
    both = reviews.join(sales, "produto_id", "full_outer").join(known, "produto_id", "left_semi")
    return both.select(F.col("produto_id").alias("product_id"),
                       F.coalesce("reviews", F.lit(0).cast("bigint")).alias("reviews"),
                       ratio_half_up("_s", "_n", 2, precision=10).alias("avg_rating"),
                       F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
                       F.when(F.col("units").isNull(), _money0()).otherwise(round_half_up("revenue", 2)).alias("revenue"))


def approx_distinct_buyers_monthly(shop: Shop, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per month from mergeable HLL sketches."""
    return (shop["pedido"].groupBy(month_of("dt_pedido").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("cliente_id", lg_k)).cast("bigint").alias("buyers_estimate")))


def approx_order_value_quantiles(shop: Shop, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of items value per order, by month."""
    ords = common.orders(shop, ("id_pedido", "dt_pedido")).where(F.col("dt_pedido").isNotNull())
    per = (order_values(shop).join(ords, "id_pedido")
           .groupBy(month_of("dt_pedido").alias("month"))
           .agg(F.count("*").alias("orders"),
                F.percentile_approx("value", [0.25, 0.5, 0.75, 0.95], accuracy).alias("q")))
    return per.select("month", "orders", *[F.col("q")[i].cast("decimal(38,2)").alias(name)
                                           for i, name in enumerate(["p25", "p50", "p75", "p95"])])


def approx_top_products(shop: Shop, n: int = 20) -> DataFrame:
    """The ``n`` products with most units sold over all line rows.

    Units are summed per product with map-side partial aggregation and the top
    ``n`` are kept per partition (``TakeOrderedAndProject``), so memory stays
    bounded by the spilling hash aggregate and ``n`` rows per task; the
    estimates are exact.
    """
    top = (shop["item_pedido"].groupBy("produto_id").agg(F.sum("quantidade").cast("bigint").alias("units_estimate"))
           .orderBy(F.col("units_estimate").desc(), F.col("produto_id").asc()).limit(n))
    # The window sees only the ``n`` kept rows.
    w = Window.orderBy(F.col("units_estimate").desc(), F.col("produto_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("produto_id").alias("product_id"),
                      "units_estimate")


# DuckDB statements restating the analyses.

_LIVE = """(SELECT DISTINCT p.id_pedido, p.cliente_id, p.dt_pedido, p.endereco_entrega_id FROM pedido p
  JOIN status_pedido sp ON sp.id_status = p.status_id WHERE sp.descricao <> 'Cancelled')"""
_VALUES = """(SELECT pedido_id AS id_pedido, SUM(quantidade * preco_unitario) AS value, SUM(quantidade) AS units
  FROM (SELECT DISTINCT * FROM item_pedido) GROUP BY 1)"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH o AS (SELECT DISTINCT id_pedido, status_id, valor_frete, valor_desconto FROM pedido WHERE status_id <> 1),
d AS (SELECT o.id_pedido, CAST(COALESCE(v.value, 0) + COALESCE(o.valor_frete, 0) - COALESCE(o.valor_desconto, 0)
                               AS DECIMAL(38,2)) AS due FROM o LEFT JOIN {_VALUES} v ON v.id_pedido = o.id_pedido),
p AS (SELECT pedido_id, SUM(valor) AS paid FROM pagamento WHERE aprovado GROUP BY 1),
j AS (SELECT d.id_pedido AS order_id, d.due AS amount_due, CAST(COALESCE(p.paid, 0) AS DECIMAL(38,2)) AS paid
      FROM d LEFT JOIN p ON p.pedido_id = d.id_pedido)
SELECT *, CASE WHEN paid = amount_due THEN 'match' WHEN paid = 0 AND amount_due <> 0 THEN 'unpaid'
               WHEN paid > 0 AND paid < amount_due THEN 'short' ELSE 'over' END AS outcome FROM j
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH c AS (SELECT DISTINCT id_cliente FROM tb_cliente),
o AS (SELECT cliente_id, COUNT(*) AS orders, MIN(dt_pedido) AS f, MAX(dt_pedido) AS l
      FROM (SELECT DISTINCT id_pedido, cliente_id, dt_pedido FROM pedido) GROUP BY 1),
r AS (SELECT lo.cliente_id, SUM(v.value) AS revenue FROM {_LIVE} lo JOIN {_VALUES} v ON v.id_pedido = lo.id_pedido GROUP BY 1),
a AS (SELECT cliente_id, COUNT(*) AS n FROM avaliacao_produto GROUP BY 1),
e AS (SELECT cliente_id, COUNT(*) AS n FROM endereco_cliente GROUP BY 1)
SELECT c.id_cliente AS customer_id, CAST(COALESCE(o.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(r.revenue, 0) AS DECIMAL(38,2)) AS revenue, o.f AS first_order_at, o.l AS last_order_at,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS reviews, CAST(COALESCE(e.n, 0) AS BIGINT) AS addresses
FROM c LEFT JOIN o ON o.cliente_id = c.id_cliente LEFT JOIN r ON r.cliente_id = c.id_cliente
LEFT JOIN a ON a.cliente_id = c.id_cliente LEFT JOIN e ON e.cliente_id = c.id_cliente
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH act AS (SELECT DISTINCT cliente_id, {duck.month('dt_pedido')} AS month FROM pedido WHERE dt_pedido IS NOT NULL),
coh AS (SELECT cliente_id, MIN(month) AS cohort_month FROM act GROUP BY 1),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM coh GROUP BY 1),
g AS (SELECT coh.cohort_month, (year(act.month) * 12 + month(act.month)) - (year(coh.cohort_month) * 12 + month(coh.cohort_month))
             AS months_since, COUNT(*) AS active
      FROM act JOIN coh USING (cliente_id) GROUP BY 1, 2)
SELECT g.cohort_month, CAST(months_since AS INTEGER) AS months_since, CAST(active AS BIGINT) AS active,
       CAST(cohort_size AS BIGINT) AS cohort_size, {duck.ratio('100 * active', 'cohort_size', 2, out='DECIMAL(10,2)')}
       AS retention_pct
FROM g JOIN sz USING (cohort_month)
"""

RFM_SEGMENTS_SQL = f"""
WITH anchor AS (SELECT MAX(dt_pedido) AS a FROM pedido),
o AS (SELECT * FROM {_LIVE} WHERE dt_pedido IS NOT NULL),
c AS (SELECT o.cliente_id, MAX(o.dt_pedido) AS last, COUNT(*) AS frequency,
             CAST(COALESCE(SUM(v.value), 0) AS DECIMAL(38,2)) AS monetary
      FROM o LEFT JOIN {_VALUES} v ON v.id_pedido = o.id_pedido GROUP BY 1)
SELECT cliente_id AS customer_id,
       CAST(date_diff('day', CAST(last AS DATE), CAST((SELECT a FROM anchor) AS DATE)) AS INTEGER) AS recency_days,
       CAST(frequency AS BIGINT) AS frequency, monetary,
       CAST(6 - ntile(5) OVER (ORDER BY date_diff('day', CAST(last AS DATE), CAST((SELECT a FROM anchor) AS DATE)),
                                        cliente_id) AS INTEGER) AS r_score,
       CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, cliente_id) AS INTEGER) AS f_score,
       CAST(6 - ntile(5) OVER (ORDER BY monetary DESC, cliente_id) AS INTEGER) AS m_score
FROM c
"""

STOCK_COVER_DAYS_SQL = f"""
WITH anchor AS (SELECT MAX(dt_pedido) AS a FROM pedido),
n AS (SELECT produto_id, CAST(SUM(CASE WHEN qtd_disponivel IS NOT NULL AND qtd_reservada IS NOT NULL
                                  THEN qtd_disponivel - qtd_reservada END) AS BIGINT) AS net_stock
      FROM estoque_produto GROUP BY 1),
u AS (SELECT l.produto_id, SUM(l.quantidade) AS units FROM (SELECT DISTINCT * FROM item_pedido) l
      WHERE l.pedido_id IN (SELECT id_pedido FROM {_LIVE} WHERE dt_pedido > (SELECT a FROM anchor) - INTERVAL 90 DAY
                            AND dt_pedido <= (SELECT a FROM anchor)) GROUP BY 1),
j AS (SELECT n.produto_id, n.net_stock, CAST(COALESCE(u.units, 0) AS BIGINT) AS units_90d
      FROM n LEFT JOIN u ON u.produto_id = n.produto_id)
SELECT produto_id AS product_id, net_stock, units_90d,
       CASE WHEN units_90d > 0 THEN {duck.ratio('net_stock * 90', 'units_90d', 1, out='DECIMAL(20,1)')} END AS cover_days
FROM j
"""

ORDER_STATUS_FUNNEL_MONTHLY_SQL = f"""
WITH g AS (SELECT {duck.month('o.dt_pedido')} AS month, o.status_id, sp.descricao AS status, COUNT(*) AS orders
           FROM (SELECT DISTINCT id_pedido, status_id, dt_pedido FROM pedido) o
           LEFT JOIN status_pedido sp ON sp.id_status = o.status_id GROUP BY 1, 2, 3),
t AS (SELECT *, SUM(orders) OVER (PARTITION BY month) AS total FROM g)
SELECT month, status_id, status, CAST(orders AS BIGINT) AS orders,
       {duck.ratio('100 * orders', 'total', 2, out='DECIMAL(10,2)')} AS share_pct FROM t
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH act AS (SELECT DISTINCT cliente_id, {duck.month('dt_pedido')} AS month FROM {_LIVE} WHERE dt_pedido IS NOT NULL),
f AS (SELECT cliente_id, MIN(month) AS first FROM act GROUP BY 1),
g AS (SELECT month, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE month = first) AS new_buyers
      FROM act JOIN f USING (cliente_id) GROUP BY 1)
SELECT month, CAST(buyers AS BIGINT) AS buyers, CAST(new_buyers AS BIGINT) AS new_buyers,
       CAST(buyers - new_buyers AS BIGINT) AS returning_buyers,
       {duck.ratio('100 * (buyers - new_buyers)', 'buyers', 2, out='DECIMAL(10,2)')} AS returning_pct FROM g
"""

REVENUE_BY_STATE_SQL = f"""
SELECT upper(trim(a.uf)) AS state, CAST(COUNT(*) AS BIGINT) AS orders, {duck.round2('SUM(v.value)')} AS revenue
FROM {_VALUES} v JOIN {_LIVE} lo ON lo.id_pedido = v.id_pedido
LEFT JOIN endereco_cliente a ON a.id_endereco = lo.endereco_entrega_id GROUP BY 1
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH c AS (SELECT lo.cliente_id, COUNT(*) AS orders, SUM(v.value) AS revenue
           FROM {_VALUES} v JOIN {_LIVE} lo ON lo.id_pedido = v.id_pedido GROUP BY 1 HAVING SUM(v.value) IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, cliente_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, r.cliente_id AS customer_id, n.nome AS name, CAST(orders AS BIGINT) AS orders,
       {duck.round2('revenue')} AS revenue
FROM r LEFT JOIN (SELECT DISTINCT id_cliente, nome FROM tb_cliente) n ON n.id_cliente = r.cliente_id
WHERE rank <= 100
"""

INSTALLMENT_MIX_BY_METHOD_SQL = f"""
WITH g AS (SELECT forma_id AS method_id, parcelas AS installments, COUNT(*) AS payments, SUM(valor) AS amount
           FROM pagamento WHERE aprovado AND forma_id IS NOT NULL AND parcelas IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, SUM(payments) OVER (PARTITION BY method_id) AS total FROM g)
SELECT method_id, installments, CAST(payments AS BIGINT) AS payments, CAST(amount AS DECIMAL(38,2)) AS amount,
       {duck.ratio('100 * payments', 'total', 2, out='DECIMAL(10,2)')} AS share_pct FROM t
"""

RATING_VS_SALES_SQL = f"""
WITH r AS (SELECT produto_id, COUNT(*) AS reviews, SUM(nota) AS s, COUNT(nota) AS n FROM avaliacao_produto GROUP BY 1),
s AS (SELECT produto_id, SUM(quantidade) AS units, SUM(quantidade * preco_unitario) AS revenue
      FROM {duck.SOLD_LINES} l GROUP BY 1),
j AS (SELECT COALESCE(r.produto_id, s.produto_id) AS product_id, r.reviews, r.s, r.n, s.units, s.revenue
      FROM r FULL OUTER JOIN s ON s.produto_id = r.produto_id)
SELECT product_id, CAST(COALESCE(reviews, 0) AS BIGINT) AS reviews,
       {duck.ratio('s', 'n', 2, out='DECIMAL(10,2)')} AS avg_rating,
       CAST(COALESCE(units, 0) AS BIGINT) AS units,
       CASE WHEN units IS NULL THEN CAST(0 AS DECIMAL(38,2)) ELSE {duck.round2('revenue')} END AS revenue
FROM j WHERE product_id IN (SELECT id_produto FROM produto)
"""


def customer_identity_clusters(shop: Shop) -> DataFrame:
    """Customers sharing an e-mail (trimmed, lower-cased) or tax id, directly or through a chain.

    One row per customer in a cluster of two or more, labelled by the least id.
    """
    from shoplens.operators.components import connected_components

    custs = shop["tb_cliente"].select("id_cliente", "email", "cpf")
    email = F.lower(F.trim(F.col("email")))
    edges = (custs.where(F.col("email").isNotNull()).select("id_cliente", F.concat(F.lit("e:"), email).alias("ident"))
             .unionByName(custs.where(F.col("cpf").isNotNull())
                          .select("id_cliente", F.concat(F.lit("c:"), F.col("cpf")).alias("ident"))))
    comps = connected_components(edges, node="id_cliente")
    sizes = comps.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return (comps.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select("id_cliente", F.col("component").alias("cluster_id"), "cluster_size"))
