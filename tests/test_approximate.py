"""Approximate jobs stay inside their stated error bounds."""

from __future__ import annotations

import os

import duckdb

from conftest import sf
from shopdata import make_shop
from shoplens import jobs
from shoplens.plans import discovery


def _con(folder):
    con = duckdb.connect()
    for t in ("pedido", "item_pedido"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def test_distinct_buyers_within_five_percent(spark):
    folder = sf("sf0.01")
    exact = dict(_con(folder).execute(
        "SELECT CAST(date_trunc('month', dt_pedido) AS DATE), COUNT(DISTINCT cliente_id) FROM pedido GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in jobs.approx_distinct_buyers_monthly(spark, folder).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_order_value_quantiles_are_real_values_near_rank(spark):
    folder = sf("sf0.01")
    rows = _con(folder).execute("""
        WITH l AS (SELECT DISTINCT * FROM item_pedido),
        o AS (SELECT DISTINCT id_pedido, dt_pedido FROM pedido WHERE dt_pedido IS NOT NULL)
        SELECT CAST(date_trunc('month', o.dt_pedido) AS DATE), SUM(l.quantidade * l.preco_unitario)
        FROM l JOIN o ON o.id_pedido = l.pedido_id GROUP BY o.id_pedido, 1""").fetchall()
    by_month = {}
    for m, v in rows:
        by_month.setdefault(m, []).append(v)
    for r in jobs.approx_order_value_quantiles(spark, folder).collect():
        values = sorted(v for v in by_month[r["month"]] if v is not None)
        assert r["orders"] == len(by_month[r["month"]])
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            got = r[name]
            assert got in values
            ranks = [i for i, v in enumerate(values) if v == got]
            target = p * len(values)
            assert min(abs(i - target) for i in ranks) <= 0.01 * len(values) + 1


def test_top_products_cover_heavy_hitters(spark):
    folder = sf("sf0.01")
    exact = dict(_con(folder).execute("SELECT produto_id, SUM(quantidade) FROM item_pedido GROUP BY 1").fetchall())
    total = sum(exact.values())
    got = [tuple(r) for r in jobs.approx_top_products(spark, folder).collect()]
    assert [r[0] for r in got] == list(range(1, 21))
    ids = {r[1] for r in got}
    assert all(p in ids for p, u in exact.items() if u > 0.01 * total)
    for _, p, est in got:
        assert abs(est - exact[p]) <= 0.001 * total


def test_an_empty_string_is_a_value(spark):
    shop = make_shop(spark, status_pedido=[(1, ""), (2, "Paid"), (3, None), (4, "")])
    got = {r.column_name: r.distinct_estimate for r in discovery.approx_column_cardinality(shop, ["status_pedido"]).collect()}
    assert got == {"id_status": 4, "descricao": 2}
