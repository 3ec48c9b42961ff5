"""Category reports on a hand-worked shop."""

from __future__ import annotations

from datetime import date, datetime

from shopdata import line, make_shop, order, product
from shoplens.plans import analytics, blocks

CATEGORIES = [(1, "Home", None), (2, "Lamps", 1), (3, "Desk lamps", 2), (4, "Stray", 99)]


def shop(spark):
    april = datetime(2024, 4, 1)
    return make_shop(
        spark, categoria=CATEGORIES,
        produto=[product(11, category=1, cost="4.00"), product(12, category=2), product(13, category=3), product(14, category=4), product(15)],
        pedido=[order(1), order(2, when=april), order(3, status=6)],
        item_pedido=[line(1, 1, 11), line(2, 1, 12, qty=2), line(3, 1, 13), line(4, 2, 13, qty=3), line(5, 2, 14), line(6, 3, 11, qty=50),
                     line(7, 2, 15), line(1, 1, 11)])


def test_names_climb_one_level(spark):
    got = {r.cat_id: r.parent_name for r in blocks.category_parents(shop(spark)).collect()}
    assert got == {1: "Home", 2: "Home", 3: "Lamps", 4: "Stray"}


def test_revenue_per_category_and_month(spark):
    got = {(r.category, r.month): r.revenue for r in analytics.category_monthly_revenue(shop(spark)).collect()}
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    assert got == {("Home", march): 30, ("Lamps", march): 10, ("Lamps", april): 30, ("Stray", april): 10}


def test_margin_per_category(spark):
    got = {r.category: (r.revenue, r.cost, r.margin) for r in analytics.gross_margin_by_category(shop(spark)).collect()}
    assert got == {"Home": (30, 6, 24), "Lamps": (40, 4, 36), "Stray": (10, 1, 9)}
