"""The move to the clean layout: every row is accounted for, and the clean tables obey the clean rules."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest
from conftest import assert_same, duck_rows, sf, spark_rows
from pyspark.sql import functions as F
from shopdata import customer, make_shop, order, product

from shoplens.model import LEGACY_SCHEMAS
from shoplens.plans import clean_layout
from shoplens.sources.tables import load_shop


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_counts_match_sql_and_tables_obey_rules(spark, tmp_path, folder):
    out = str(tmp_path / "run")
    report = clean_layout.migrate(load_shop(spark, sf(folder)), out)
    assert_same(spark_rows(report), duck_rows(sf(folder), clean_layout.CLEAN_LAYOUT_MIGRATION_COUNTS_SQL, LEGACY_SCHEMAS))
    clean = {name: spark.read.parquet(os.path.join(out, "clean", name)) for name in os.listdir(os.path.join(out, "clean"))}
    assert len(clean) == 16
    for r in report.collect():
        table = clean_layout.TABLE[r.table_name]
        rows = clean[r.table_name]
        assert rows.columns == list(table.columns) and rows.count() == r.kept
        assert rows.select(*table.key).distinct().count() == r.kept
        assert rows.where(" or ".join(f"{c} is null" for c in [*table.key, *table.required, *table.backfill])).count() == 0
        for column, parent in table.references.items():
            assert rows.dropna(subset=[column]).join(clean[parent].select(F.col("id").alias(column)), column, "left_anti").count() == 0
        refused = spark.read.parquet(os.path.join(out, "quarantine", r.table_name))
        assert refused.count() == r.quarantined and refused.where("size(failed_rules) = 0").count() == 0


def test_quarantine_spreads_only_as_far_as_it_must(spark, tmp_path):
    when = datetime(2024, 3, 5, 10, 0)
    shop = make_shop(
        spark, fornecedor=[(1, "Mill", "1", None, None)],
        # 1 and 2 are each other's parent; 4 to 6 hang on a missing one.
        categoria=[(1, "a", 2), (2, "b", 1), (3, "c", 1), (4, "d", 99), (5, "e", 4), (6, "f", 5)],
        tb_cliente=[customer(1), customer(1), customer(2, status="B "), customer(3, status="x"), customer(4, cpf="7"), customer(5, cpf="7"), customer(6, status=None)],
        endereco_cliente=[(i, i, "Rua A", "1", None, None, "Cidade", "SP  ", "01000-000", None) for i in (1, 2, 3)],
        produto=[product(1, category=3), product(2, category=6), product(3)],
        # The same order with and without freight is two different rows.
        pedido=[order(1, customer=1, address=1, freight=None), order(2, customer=2, address=2), order(2, customer=2, address=2, freight=None),
                order(3, customer=1, address=3), order(4, customer=1, address=1, when=None)],
        pagamento=[(1, 1, 9, Decimal(1), None, None, None), (2, 3, 1, Decimal(1), when, True, 1)])
    out = str(tmp_path / "run")
    got = {r.table_name: tuple(r)[1:] for r in clean_layout.migrate(shop, out, now=when).collect()}
    assert got["categoria"] == (6, 3, 0, 3, 0)
    assert got["cliente"] == (7, 2, 1, 4, 0)
    assert got["endereco"] == (3, 2, 0, 1, 2)
    assert got["produto"] == (3, 2, 0, 1, 0)
    assert got["pedido"] == (5, 1, 0, 4, 1)
    reasons = {t: {r.id: sorted(r.failed_rules) for r in spark.read.parquet(f"{out}/quarantine/{t}").collect()} for t in ("cliente", "pedido", "pagamento", "categoria")}
    assert reasons["cliente"] == {3: ["foreign_key:status_id"], 4: ["unique:cpf"], 5: ["unique:cpf"], 6: ["not_null:status_id"]}
    assert reasons["pedido"] == {2: ["unique:id"], 3: ["foreign_key:endereco_entrega_id"], 4: ["not_null:data_pedido"]}
    assert reasons["pagamento"] == {1: ["foreign_key:forma_id"], 2: ["foreign_key:forma_id", "foreign_key:pedido_id"]}
    assert set(reasons["categoria"]) == {4, 5, 6}
