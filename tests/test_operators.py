"""Operators checked against brute-force answers on small generated rows."""

from __future__ import annotations

import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopdata import order
from shoplens.model import LEGACY_SCHEMAS
from shoplens.operators.hierarchy import climb_to_root
from shoplens.operators.running import running_total_desc
from shoplens.operators.sampling import dense_ids, top_k_per_group
from shoplens.sources.tables import SchemaMismatch, typed_scan


def test_running_total_matches_brute_force_with_ties(spark):
    rnd = random.Random(7)
    values = [Decimal(rnd.choice([1, 2, 3, 5, 8, 13, 100, 250])) + Decimal(rnd.randint(0, 3)) / 4 for _ in range(500)]
    values += [None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v decimal(12,2)")
    got = {r["id"]: (r["running_total"], r["grand_total"]) for r in running_total_desc(df, "v", ranges=7).collect()}
    total = sum(v for v in values if v is not None)
    for i, v in enumerate(values):
        expected = None if v is None else sum(w for w in values if w is not None and w >= v)
        assert got[i] == (expected, total)


def test_dense_ids_match_sorted_order(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, 1, 2, 3, 4])) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, k int")
    got = {r["id"]: r["new_id"] for r in dense_ids(df, [F.col("k").asc_nulls_last(), F.col("id").asc()],
                                                     partitions=5).collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[0]))
    assert got == {r[0]: n + 1 for n, r in enumerate(expected)}


def test_top_k_per_group_with_a_hot_group(spark):
    rows = [(0, i, (i * 7919) % 1000) for i in range(2000)] + [(g, i, i % 5) for g in range(1, 20) for i in range(3)]
    df = spark.createDataFrame(rows, "g int, id int, h int")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.col("h"), F.col("id")], 2, salts=16)
                 .select("g", "id", "pick_rank").collect())
    expected = []
    for g in sorted({r[0] for r in rows}):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))[:2]
        expected += [(g, m[1], n + 1) for n, m in enumerate(members)]
    assert got == sorted(expected)


def test_climb_to_root_depths_and_cycles(spark):
    chain = [(i, i - 1 if i > 1 else None) for i in range(1, 40)]
    rows = chain + [(100, 9999), (101, 100), (900, 901), (901, 900), (902, 900),
                    (910, 911), (911, 912), (912, 910), (913, 912), (920, 920)]
    df = spark.createDataFrame(rows, "cat_id long, cat_pai long")
    got = {r["cat_id"]: (r["root_id"], r["depth"], r["in_cycle"]) for r in climb_to_root(df).collect()}
    for i in range(1, 40):
        assert got[i] == (1, i - 1, False)
    assert got[100] == (100, 0, False) and got[101] == (100, 1, False)
    for c in (900, 901, 902, 910, 911, 912, 913, 920):
        assert got[c] == (None, None, True)


def test_typed_scan_refuses_other_types(spark, tmp_path):
    path = str(tmp_path / "pedido.parquet")
    spark.createDataFrame([(1, "x")], "id_pedido int, obs string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        typed_scan(spark, path, LEGACY_SCHEMAS["pedido"], "pedido")


@pytest.mark.parametrize("odd_file", ["a", "z"])
@pytest.mark.parametrize("change", [lambda df: df.drop("valor_frete"), lambda df: df.withColumn("valor_frete", F.lit("1"))])
def test_typed_scan_checks_every_file(spark, tmp_path, odd_file, change):
    """One file of two lacks a column or has another type, whichever is listed first."""
    rows = spark.createDataFrame([order(1)], LEGACY_SCHEMAS["pedido"])
    for name, df in (("m", rows), (odd_file, change(rows))):
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    with pytest.raises(SchemaMismatch, match="valor_frete"):
        typed_scan(spark, str(tmp_path), LEGACY_SCHEMAS["pedido"], "pedido")


@pytest.mark.parametrize("others", [0, 20])
def test_typed_scan_checks_replaced_files(spark, tmp_path, others):
    rows = spark.createDataFrame([order(1)], LEGACY_SCHEMAS["pedido"])
    for i in range(others + 1):
        pq.write_table(rows.toArrow(), tmp_path / f"{i}.parquet")
    assert typed_scan(spark, str(tmp_path), LEGACY_SCHEMAS["pedido"], "pedido").count() == others + 1
    pq.write_table(rows.drop("valor_frete").toArrow(), tmp_path / "0.parquet")
    with pytest.raises(SchemaMismatch, match="valor_frete"):
        typed_scan(spark, str(tmp_path), LEGACY_SCHEMAS["pedido"], "pedido")
