"""Fact-table views shared by the reports and analyses.

The extracts repeat some rows (same id, same values). Every view here
removes those copies with a hash aggregate on the id, which merges copies
map-side, before anything is summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import line_value, month_of
from shoplens.model import STATUS_CANCELLED
from shoplens.operators.relational import distinct_by
from shoplens.sources.tables import Shop


def orders(shop: Shop, cols: Sequence[str] = ("id_pedido", "cliente_id", "status_id", "dt_pedido")) -> DataFrame:
    """Distinct orders, projected to ``cols`` (which must include id_pedido)."""
    return distinct_by(shop["pedido"].select(*cols), ["id_pedido"])


def lines(shop: Shop, cols: Sequence[str] = ("id_item", "pedido_id", "produto_id", "quantidade", "preco_unitario"),
          ) -> DataFrame:
    """Distinct order lines, projected to ``cols`` (which must include id_item)."""
    return distinct_by(shop["item_pedido"].select(*cols), ["id_item"])


def statuses(shop: Shop) -> DataFrame:
    """Order status code table."""
    return shop.code("status_pedido")


def labelled_orders(shop: Shop, cols: Sequence[str] = ("id_pedido", "cliente_id", "dt_pedido")) -> DataFrame:
    """Orders with a known status, with its label as ``status``.

    The status filter runs before the copies are removed, so fewer rows reach
    the shuffle; an unknown status id drops the order.
    """
    raw = shop["pedido"].select(*dict.fromkeys([*cols, "status_id"]))
    known = raw.join(statuses(shop).select(F.col("id_status").alias("status_id"),
                                           F.col("descricao").alias("status")), "status_id")
    return distinct_by(known.select(*dict.fromkeys([*cols, "status_id", "status"])), ["id_pedido"])


def orders_in(shop: Shop, labels: Sequence[str] | None = None, exclude: Sequence[str] | None = None,
              cols: Sequence[str] = ("id_pedido",)) -> DataFrame:
    """Distinct orders whose status label is in ``labels`` or not in ``exclude``."""
    st = statuses(shop)
    if labels is not None:
        st = st.where(F.col("descricao").isin(list(labels)))
    if exclude is not None:
        st = st.where(~F.col("descricao").isin(list(exclude)))
    keep = st.select(F.col("id_status").alias("status_id"))
    raw = shop["pedido"].select(*dict.fromkeys([*cols, "status_id"]))
    return distinct_by(raw.join(keep, "status_id", "left_semi").select(*cols), ["id_pedido"])


def sold_lines(shop: Shop, cols: Sequence[str] = ("pedido_id", "produto_id", "quantidade", "preco_unitario"),
               ) -> DataFrame:
    """Distinct lines of distinct orders that are not cancelled (known status)."""
    live = orders_in(shop, exclude=[STATUS_CANCELLED]).withColumnRenamed("id_pedido", "pedido_id")
    ln = lines(shop, dict.fromkeys(["id_item", *cols, "pedido_id"]))
    return ln.join(live, "pedido_id", "left_semi").select(*cols)


def with_value(df: DataFrame, out: str = "value") -> DataFrame:
    return df.withColumn(out, line_value())


def product_sales(shop: Shop) -> DataFrame:
    """Units and exact revenue per product over non-cancelled orders."""
    return (sold_lines(shop, ("produto_id", "quantidade", "preco_unitario"))
            .groupBy("produto_id")
            .agg(F.sum("quantidade").cast("bigint").alias("units"), F.sum(line_value()).alias("revenue")))


def order_month(df: DataFrame, ts: str = "dt_pedido", out: str = "month") -> DataFrame:
    return df.withColumn(out, month_of(ts))


def category_labels(shop: Shop, levels: int | None = 1) -> DataFrame:
    """Product id with its category label, climbing ``levels`` levels.

    ``levels=None`` climbs to the top ancestor however deep; a category in or
    under a cycle then has a NULL label. Products whose category is NULL or
    unknown are absent.
    """
    from shoplens.operators.relational import parent_label

    if levels is None:
        from shoplens.plans.migration import category_roots

        labels = category_roots(shop).select("cat_id", F.col("root_name").alias("category"))
    else:
        labels = parent_label(shop.code("categoria"), levels)
    return (shop["produto"].select("id_produto", "categoria_id")
            .join(labels, F.col("categoria_id") == F.col("cat_id"))
            .select(F.col("id_produto").alias("produto_id"), "category"))
