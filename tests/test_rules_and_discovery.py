"""Integrity rules on planted defects, and discovery against brute force."""

from __future__ import annotations

import itertools
import os
from decimal import Decimal

import duckdb

from conftest import sf
from shopdata import coupon, customer, make_shop
from shoplens import jobs
from shoplens.model import TABLES
from shoplens.plans import enrich, integrity


def test_null_tax_ids_never_collide(spark):
    shop = make_shop(spark, tb_cliente=[customer(1), customer(2), customer(3, cpf="1"), customer(4, cpf="1")])
    got = [tuple(r) for r in integrity.unique_violations(shop).collect()]
    assert got == [("tb_cliente", "cpf", "1", 2)]


def test_exactly_one_discount(spark):
    shop = make_shop(spark, cupom_desconto=[coupon(1, "A", pct="10"), coupon(2, "B", fixed="5"),
                                            coupon(3, "C", pct="10", fixed="5"), coupon(4, "D")])
    got = sorted(tuple(r) for r in integrity.check_rule_violations(shop).collect())
    assert got == [("cupom_desconto", "check:one_discount", "3"), ("cupom_desconto", "check:one_discount", "4")]


def _frames(folder):
    con = duckdb.connect()
    return {t: con.execute(f"SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')").df() for t in TABLES}


def test_candidate_keys_match_brute_force(spark):
    folder = sf("sf0.001")
    got = {(r[0], tuple(r[1])) for r in jobs.candidate_keys(spark, folder).collect()}
    expected = set()
    for t, df in _frames(folder).items():
        cols = list(df.columns)
        n = len(df)

        def is_key(cs):
            sub = df[list(cs)]
            return not sub.isna().any().any() and not sub.duplicated().any()
        singles = {c for c in cols if is_key([c])}
        expected |= {(t, (c,)) for c in cols if c in singles}
        for a, b in itertools.combinations([c for c in cols if c not in singles], 2):
            if n and is_key([a, b]):
                expected.add((t, (a, b)))
    assert got == expected


def test_foreign_key_discovery_matches_brute_force(spark):
    folder = sf("sf0.001")
    got = {tuple(r[:6]): (r[6], r[7]) for r in jobs.foreign_key_discovery(spark, folder).collect()}
    frames = _frames(folder)
    bigint = {(t, c) for t, df in frames.items() for c in df.columns if str(df[c].dtype) in ("int64", "Int64")}
    assert got, "some containment must be found"
    parents = set()
    for t, df in frames.items():
        first = df.columns[0]
        if (t, first) in bigint:
            parents.add((t, first))
        for c in df.columns:
            if (t, c) in bigint and not df[c].isna().any() and not df[c].duplicated().any():
                parents.add((t, c))
    expected = set()
    for pt, pc in parents:
        parent_values = set(frames[pt][pc].dropna())
        for ct, cc in bigint:
            if (ct, cc) != (pt, pc) and set(frames[ct][cc].dropna()) & parent_values:
                expected.add((ct, cc, pt, pc))
    assert {k[:4] for k in got} == expected
    for (ct, cc, pt, pc, cd, contained), (containment, coverage) in got.items():
        child = set(frames[ct][cc].dropna())
        parent = set(frames[pt][pc].dropna())
        assert (ct, cc) in bigint and (pt, pc) in bigint
        assert cd == len(child) and contained == len(child & parent) > 0
        assert abs(containment - contained / len(child)) < 1e-12
        assert abs(coverage - contained / len(parent)) < 1e-12


def test_approx_cardinality_within_bounds(spark):
    folder = sf("sf0.01")
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_column_cardinality(spark, folder).collect()}
    for t, df in _frames(folder).items():
        for c in df.columns:
            rows, est = got[(t, c)]
            exact = df[c].dropna().nunique()
            assert rows == len(df)
            if exact < 100:
                assert est == exact, (t, c)
            elif exact > 1000:
                assert abs(est - exact) <= 0.05 * exact, (t, c)


def test_code_formatting(spark):
    # made-up names with odd spacing and case for this test
    shop = make_shop(spark, tb_cliente=[customer(7, name="  joão   da SILVA "), customer(12345678901234, name=None)])
    got = {r[0]: (r[1], r[2]) for r in enrich.customer_codes(shop).collect()}
    assert got == {7: ("C0000000000007", "João Da Silva"), 12345678901234: ("C12345678901234", None)}


def test_order_totals_can_be_negative(spark):
    from shopdata import line, order
    shop = make_shop(spark, pedido=[order(1, freight="1.00", discount="50.00"), order(2, status=1)],
                     item_pedido=[line(1, 1, price="10.00"), line(1, 1, price="10.00")])
    assert [tuple(r) for r in enrich.order_totals(shop).collect()] == [(1, Decimal("10.00"), Decimal("-39.00"))]


def test_structure_recovery_finds_declared_foreign_keys(spark):
    from shoplens.model import FOREIGN_KEYS

    doc = jobs.structure_recovery(spark, sf("sf0.01")).collect()
    found = {(r["table_name"], f["column"], f["parent_table"]) for r in doc for f in r["foreign_keys"]}
    declared = {(fk.child, fk.column, fk.parent) for fk in FOREIGN_KEYS}
    assert found == declared
    kinds = {(r["table_name"], f["column"]): f["kind"] for r in doc for f in r["foreign_keys"]}
    assert {edge for edge, kind in kinds.items() if kind == "many-to-many"} >= {("pedido_cupom", "pedido_id"), ("pedido_cupom", "cupom_id")}
    assert {r["table_name"] for r in doc} == set(TABLES)
