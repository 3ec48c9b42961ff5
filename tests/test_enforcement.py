"""Constraint enforcement on planted defects, and the root climb on real categories."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from conftest import sf
from shopdata import customer, line, make_shop, order, product
from shoplens import jobs
from shoplens.plans import enforcement


def test_quarantine_spreads_to_children(spark, tmp_path):
    cats = [(1, "Root", None), (2, "Child", 1), (3, "Lost", 9999), (4, "Under lost", 3), (5, "Deeper", 4)]
    shop = make_shop(
        spark, categoria=cats,
        tb_cliente=[customer(1), customer(2), customer(2)],
        produto=[product(10, category=2), product(11, category=5)],
        pedido=[order(100, customer=1, status=2), order(101, customer=2, status=2), order(102, customer=1, status=9)],
        item_pedido=[line(1000, 100, product=10), line(1001, 100, product=11), line(1002, 101, product=10),
                     line(1003, 100, product=10, qty=0)])
    out = str(tmp_path / "run")
    written = enforcement.enforce_constraints(shop, out)
    counts = {(r[0], r[1]): r[2] for r in enforcement.enforcement_counts(spark, written).collect()}
    assert counts[("categoria", "valid")] == 2
    assert counts[("categoria", "foreign_key:cat_pai")] == 3
    assert counts[("tb_cliente", "primary_key")] == 2
    assert counts[("produto", "foreign_key:categoria_id")] == 1
    assert counts[("pedido", "foreign_key:cliente_id")] == 1
    assert counts[("pedido", "foreign_key:status_id")] == 1
    assert counts[("pedido", "valid")] == 1
    valid_lines = {r[0] for r in spark.read.parquet(written["item_pedido"][0]).select("id_item").collect()}
    assert valid_lines == {1000}
    assert counts[("item_pedido", "check:quantidade")] == 1


def test_every_row_is_valid_or_quarantined(spark):
    folder = sf("odd")
    counts = jobs.constraint_enforcement(spark, folder)
    valid = {r[0]: r[2] for r in counts.where(F.col("rule") == "valid").collect()}
    con = duckdb.connect()
    for t, n_valid in valid.items():
        total = con.execute(f"SELECT COUNT(*) FROM read_parquet('{os.path.join(folder, t + '.parquet')}')").fetchone()[0]
        assert n_valid <= total
    assert len(valid) == 12


def test_category_roots_match_a_walk(spark):
    folder = sf("sf0.01")
    rows = duckdb.connect().execute(
        f"SELECT cat_id, cat_pai, cat_nome FROM read_parquet('{os.path.join(folder, 'categoria.parquet')}')").fetchall()
    parent = {r[0]: r[1] for r in rows}
    name = {r[0]: r[2] for r in rows}
    expected = {}
    for c in parent:
        seen, cur, depth = {c}, c, 0
        while parent[cur] is not None and parent[cur] in parent:
            cur = parent[cur]
            if cur in seen:
                expected[c] = (None, None, None, True)
                break
            seen.add(cur)
            depth += 1
        else:
            expected[c] = (cur, name[cur], depth, False)
    got = {r[0]: tuple(r[1:]) for r in jobs.category_root_climb(spark, folder).collect()}
    assert got == expected
    assert any(v[3] for v in got.values())


def test_raw_ingest_rejects_values_that_do_not_fit(spark, tmp_path):
    from shoplens.model import TABLES

    # made-up customers and addresses for this test; one name is too long
    shop = make_shop(spark, tb_cliente=[customer(1, name="x" * 151), customer(2, status="A  ")],
                     endereco_cliente=[(1, 2, "Rua", "1", None, None, "Cidade", "sp ", "01000-000", True)])
    folder = str(tmp_path / "raw")
    for t in TABLES:
        shop[t].write.parquet(os.path.join(folder, f"{t}.parquet"))
    written = enforcement.ingest_raw_tables(spark, folder, str(tmp_path / "out"))
    counts = {(r[0], r[1]): r[2] for r in enforcement.ingest_counts(spark, written).collect()}
    assert counts[("tb_cliente", "loaded")] == 1 and counts[("tb_cliente", "rejected")] == 1
    rejected = spark.read.parquet(written["tb_cliente"][1]).collect()
    assert rejected[0]["id_cliente"] == 1 and list(rejected[0]["failed_rules"]) == ["length:nome"]
    loaded = spark.read.parquet(written["tb_cliente"][0]).collect()
    assert loaded[0]["status"] == "A"
    address = spark.read.parquet(written["endereco_cliente"][0]).collect()[0]
    assert address["uf"] == "sp" and address["principal"] is True
