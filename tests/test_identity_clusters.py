"""Identity clusters against a union-find over the same rows."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

from conftest import sf
from shopdata import customer, make_shop
from shoplens import jobs
from shoplens.operators import components
from shoplens.operators.components import components_of_links, connected_components
from shoplens.plans import analytics


def _union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for cid, email, cpf in rows:
        find(cid)
        for ident in ((None if email is None else "e:" + email.strip(" ").lower()), (None if cpf is None else "c:" + cpf)):
            if ident is None:
                continue
            if ident in owner:
                a, b = find(owner[ident]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[ident] = cid
    groups = {}
    for cid in {r[0] for r in rows}:
        groups.setdefault(find(cid), set()).add(cid)
    return {c: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g}


def test_clusters_match_union_find(spark):
    folder = sf("odd")
    rows = duckdb.connect().execute(
        f"SELECT id_cliente, email, cpf FROM read_parquet('{os.path.join(folder, 'tb_cliente.parquet')}')").fetchall()
    got = {r[0]: (r[1], r[2]) for r in jobs.customer_identity_clusters(spark, folder).collect()}
    assert got == _union_find(rows)


def test_chain_through_email_and_tax_id(spark):
    # made-up contact data for this test
    shop = make_shop(spark, tb_cliente=[customer(5, email="A@x.com", cpf="111"), customer(9, email=" a@x.com"),
                                        customer(7, email="b@x.com", cpf="111"), customer(8, email="c@x.com"),
                                        customer(5, email="A@x.com", cpf="111")])
    got = sorted(tuple(r) for r in analytics.customer_identity_clusters(shop).collect())
    assert got == [(5, 5, 3), (7, 5, 3), (9, 5, 3)]


def test_long_chain_is_one_component(spark):
    rows = [(i, i // 2) for i in range(300)] + [(i, 1000 + (i + 1) // 2) for i in range(300)] + [(900, None), (901, None)]
    got = connected_components(spark.createDataFrame(rows, "node long, ident long"))
    assert {(r.node, r.component) for r in got.collect()} == {(i, 0) for i in range(300)}


def test_links_match_union_find(spark):
    links = [((i * 7919) % 400, (i * 104729 + 13) % 400) for i in range(260)] + [(5, 5), (None, 3), (3, None)]
    parent = list(range(400))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            x, y = sorted((find(a), find(b)))
            parent[y] = x
    linked = {x for a, b in links if None not in (a, b) and a != b for x in (a, b)}
    got = components_of_links(spark.createDataFrame(links, "a long, b long"))
    assert {(r.node, r.component) for r in got.collect()} == {(x, find(x)) for x in linked}


def test_stars_and_chains_become_one_component_each(spark):
    star = [(f"a{i:03}", "a000") for i in range(1, 200)]
    chain = [(f"b{i:03}", f"b{i + 1:03}") for i in range(99)]
    links = spark.createDataFrame([*star, *chain, ("a007", "a007"), (None, "a001"), ("c", "c")], "a string, b string")
    got = {r.node: r.component for r in components_of_links(links).collect()}
    assert got == {**{f"a{i:03}": "a000" for i in range(200)}, **{f"b{i:03}": "b000" for i in range(100)}}


def test_links_held_by_one_task_need_one_round():
    """A chain becomes a star around its first node, whatever its length."""
    links = pd.DataFrame({"u": range(1000), "v": range(1, 1001), "hu": 0, "hv": 0})
    stars = components._stars(links)
    assert set(zip(stars.u, stars.v)) == {(0, i) for i in range(1, 1001)} | {(i, 0) for i in range(1, 1001)}
