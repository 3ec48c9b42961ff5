"""Price periods and merged customers: against SQL, and by the laws that they must keep."""

from __future__ import annotations

from datetime import datetime

import pytest
from conftest import assert_same, duck_rows, sf, spark_rows
from pyspark.sql import functions as F
from shopdata import customer, line, make_shop, order

from shoplens.plans import histories, merging
from shoplens.sources.tables import load_shop


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_price_history_matches_sql(spark, folder):
    got = histories.product_price_history(load_shop(spark, sf(folder)))
    assert_same(spark_rows(got), duck_rows(sf(folder), histories.PRODUCT_PRICE_HISTORY_SQL))


def test_a_price_that_returns_opens_a_period(spark):
    days = [datetime(2024, 3, d) for d in range(1, 7)]
    prices = ["1.00", "1.00", "2.00", "1.00", "1.00", None]
    shop = make_shop(spark, pedido=[*[order(i, when=d) for i, d in enumerate(days)], order(9, when=None)],
                     item_pedido=[*[line(i, i, qty=i + 1, price=p) for i, p in enumerate(prices)], line(0, 0), line(50, 9), line(51, 77)][:6])
    got = sorted((r.period, str(r.unit_price), r.valid_from, r.valid_to, r.lines, r.units) for r in histories.product_price_history(shop).collect())
    assert got == [(1, "1.00", days[0], days[2], 2, 3), (2, "2.00", days[2], days[3], 1, 3), (3, "1.00", days[3], None, 2, 9)]


def test_merged_customers_keep_their_belongings(spark, tmp_path):
    shop = load_shop(spark, sf("odd"))
    people = merging.merge_customers(shop, str(tmp_path / "merged")).cache()
    for column in (F.col("tax_id"), F.lower(F.trim("email"))):
        assert people.select(column.alias("v")).dropna().groupBy("v").count().where("count > 1").count() == 0
    ids = shop["tb_cliente"].select(F.col("id_cliente").alias("cliente_id")).distinct()
    counts = [shop["pedido"].select("id_pedido", "cliente_id").distinct(), shop["endereco_cliente"], shop["avaliacao_produto"]]
    sums = people.agg(F.sum("merged_records"), F.sum("orders"), F.sum("addresses"), F.sum("reviews")).first()
    assert tuple(sums) == (ids.count(), *[rows.join(ids, "cliente_id", "left_semi").count() for rows in counts])
    again = load_shop(spark, str(tmp_path / "merged"))
    assert again["pedido"].count() == shop["pedido"].count() and again["tb_cliente"].count() == people.count()


def test_details_come_from_the_first_record(spark, tmp_path):
    early, late = datetime(2020, 1, 1), datetime(2021, 1, 1)
    records = [customer(3, email="A@x.org ", cpf="1", name=None, signup=early), customer(2, email="a@x.org", name="Bo", signup=late),
               customer(5, email="b@x.org", cpf="1", name="Cy", signup=None), customer(7, email="c@x.org", name="Di", signup=None)]
    shop = make_shop(spark, tb_cliente=[*records, records[0]], pedido=[order(1, customer=5), order(1, customer=5), order(2, customer=3), order(3, customer=99)])
    got = {r.customer_id: tuple(r)[1:] for r in merging.merge_customers(shop, str(tmp_path / "merged")).collect()}
    assert got == {2: (3, "Bo", "A@x.org ", "1", early, 2, 0, 0), 7: (1, "Di", "c@x.org", None, None, 0, 0, 0)}
    orders = load_shop(spark, str(tmp_path / "merged"))["pedido"]
    assert sorted((r.id_pedido, r.cliente_id) for r in orders.collect()) == [(1, 2), (1, 2), (2, 2), (3, 99)]
