"""Loading operations on hand-built rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from shopdata import customer, line, order
from shoplens.model import LEGACY_SCHEMAS
from shoplens.plans import loading


def _df(spark, table, rows):
    return spark.createDataFrame(rows, LEGACY_SCHEMAS[table])


def test_cascade_delete_takes_lines_and_respects_blockers(spark, tmp_path):
    tables = {
        "pedido": _df(spark, "pedido", [order(1, customer=7), order(2, customer=7), order(3, customer=8)]),
        "item_pedido": _df(spark, "item_pedido", [line(10, 1), line(11, 1), line(20, 2), line(30, 3)]),
        "tb_cliente": _df(spark, "tb_cliente", [customer(7), customer(8), customer(9)]),
        "endereco_cliente": _df(spark, "endereco_cliente", [(1, 9, "Rua", None, None, None, "C", "SP", "0", True),
                                                            (2, 9, "Rua", None, None, None, "C", "SP", "0", False)]),
        "pagamento": _df(spark, "pagamento", [(1, 2, 1, Decimal("5.00"), None, True, 1)]),
        "avaliacao_produto": _df(spark, "avaliacao_produto", []),
        "pedido_cupom": _df(spark, "pedido_cupom", []),
    }
    orders = spark.createDataFrame([(1,), (2,), (99,)], "id long")
    customers = spark.createDataFrame([(7,), (9,)], "id long")
    got = sorted(tuple(r) for r in loading.cascade_delete(tables, orders, customers, str(tmp_path / "out")).collect())
    # customer 7 still has order 2 (blocked by its payment); customer 9 has no orders or reviews
    assert got == [("customer", 7, "blocked", 0), ("customer", 9, "deleted", 2),
                   ("order", 1, "deleted", 2), ("order", 2, "blocked", 0)]
    left = spark.read.parquet(str(tmp_path / "out" / "item_pedido"))
    assert sorted(r[0] for r in left.select("id_item").collect()) == [20, 30]


def test_insert_if_absent_twice_adds_nothing_more(spark):
    target = spark.createDataFrame([(1, 1), (1, 1), (2, 1)], "pedido_id bigint, cupom_id bigint")
    batch = spark.createDataFrame([(2, 1), (3, 1), (3, 1), (3, 2)], "pedido_id bigint, cupom_id bigint")
    once, added = loading.insert_if_absent(target, batch, ["pedido_id", "cupom_id"])
    twice, again = loading.insert_if_absent(once, batch, ["pedido_id", "cupom_id"])
    assert sorted(tuple(r) for r in added.collect()) == [(3, 1), (3, 2)]
    assert again.count() == 0
    assert sorted(tuple(r) for r in twice.collect()) == [(1, 1), (1, 1), (2, 1), (3, 1), (3, 2)]


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, 5, None), (2, 5, Decimal("3.00"))],
                                 "id_pedido bigint, cliente_id bigint, valor_frete decimal(10,2)")
    got = loading.apply_defaults(rows, "pedido", datetime(2026, 1, 1)).collect()
    assert [r["valor_frete"] for r in got] == [None, Decimal("3.00")]
    assert all(r["valor_desconto"] == Decimal("0.00") and r["dt_pedido"] == datetime(2026, 1, 1) for r in got)
    assert all(r["status_id"] is None for r in got)
