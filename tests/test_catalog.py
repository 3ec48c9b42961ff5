"""The recovered catalog: references on every data set, identifying sets against a plain search."""

from __future__ import annotations

from itertools import combinations

import duckdb
import pytest
from conftest import sf
from shopdata import customer, make_shop

from shoplens.model import FOREIGN_KEYS, LEGACY_SCHEMAS
from shoplens.plans import identifying
from shoplens.plans.catalog import catalog_document
from shoplens.sources.tables import load_shop

NAMED = {("produto", "fornecedor_id", "fornecedor", "id_fornecedor"), ("estoque_produto", "deposito_id", "deposito", "id_deposito"),
         ("pagamento", "forma_id", "forma_pagamento", "id_forma")}


def plain_sets(path: str, columns: list[str]) -> tuple[list, list]:
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t AS SELECT DISTINCT * FROM read_parquet('{path}')")
    total, found = con.execute("SELECT count(*) FROM t").fetchone()[0], {}
    for size in (1, 2):
        for s in combinations(columns, size):
            if not any((c,) in found for c in s):
                full = " AND ".join(f"{c} IS NOT NULL" for c in s)
                rows, values = con.execute(f"SELECT count(*), count(DISTINCT ({', '.join(s)}, 0)) FROM t WHERE {full}").fetchone()
                if rows and rows == values:
                    found[s] = rows
    return [list(s) for s, n in found.items() if n == total], [list(s) for s, n in found.items() if n < total]


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_catalog_is_recovered(spark, folder):
    got = {r.table_name: r for r in catalog_document(load_shop(spark, sf(folder))).collect()}
    assert set(got) == set(LEGACY_SCHEMAS)
    found = {(t, k.column, k.parent_table, k.parent_column) for t, r in got.items() for k in r.foreign_keys}
    assert found == {(k.child, k.column, k.parent, k.parent_column) for k in FOREIGN_KEYS} | NAMED
    assert {t for t, r in got.items() for k in r.foreign_keys if k.kind == "many-to-many"} == {"estoque_produto", "pedido_cupom"}
    for t, r in got.items():
        assert (r["keys"], r.unique_sets) == plain_sets(f"{sf(folder)}/{t}.parquet", [c.name for c in r.columns])


def test_nulls_and_repeats(spark):
    shop = make_shop(spark, tb_cliente=[customer(1, cpf="7"), customer(1, cpf="7"), customer(2), customer(3)])
    row = {r.table_name: r for r in catalog_document(shop).collect()}["tb_cliente"]
    assert row.row_count == 4 and row["keys"] == [["id_cliente"], ["email"]] and row.unique_sets == [["cpf"]]
    assert [c.name for c in row.columns if c.nullable] == ["cpf", "telefone"]


def test_large_tables_are_tried_in_part_first(spark, monkeypatch):
    """With a trial of a few rows and a quarter of the values, the sets found are those of the whole table."""
    people = [customer(i, cpf=None if i % 3 else str(i), name=f"n{i % 20}", status="AIB"[i % 3]) for i in range(200)] + [customer(7, cpf=None, name="n7", status="I")]
    shop = make_shop(spark, tb_cliente=people)
    whole = identifying.identifying_sets(shop, ["tb_cliente"])
    assert whole == {("tb_cliente", ("id_cliente",)): identifying.Identity(True, True), ("tb_cliente", ("email",)): identifying.Identity(True, True),
                     ("tb_cliente", ("cpf",)): identifying.Identity(False, False)}
    monkeypatch.setattr(identifying, "TRIAL_ROWS", 50)
    monkeypatch.setattr(identifying, "TRIAL_VALUES", 0.25)
    assert identifying.identifying_sets(shop, ["tb_cliente"]) == whole
