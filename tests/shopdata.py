"""Build small shops from hand-written rows for edge-case tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from shoplens.model import LEGACY_SCHEMAS
from shoplens.sources.tables import Shop

STATUS_ROWS = [(1, "Awaiting payment"), (2, "Paid"), (3, "Picking"), (4, "Shipped"), (5, "Delivered"),
               (6, "Cancelled")]


def make_shop(spark, **rows) -> Shop:
    """A shop whose tables hold the given rows (tuples in table column order).

    Missing tables are empty, except the order statuses, which default to the
    six business statuses.
    """
    rows.setdefault("status_pedido", STATUS_ROWS)
    frames = {t: spark.createDataFrame(rows.get(t, []), LEGACY_SCHEMAS[t]) for t in LEGACY_SCHEMAS}
    return Shop(spark, None, frames)


def order(id_, customer=1, status=2, when=datetime(2024, 3, 5, 10, 0), freight="0.00", discount="0.00",
          address=None):
    money = (lambda v: None if v is None else Decimal(v))
    return (id_, customer, address, status, when, money(freight), money(discount), None)


def line(id_, order_id, product=1, qty=1, price="10.00"):
    return (id_, order_id, product, qty, None if price is None else Decimal(price))


def product(id_, name="p", category=None, cost="1.00", price="10.00"):
    return (id_, f"SKU{id_}", name, None, category, 1, Decimal(cost), Decimal(price), True,
            datetime(2024, 1, 1))


def customer(id_, status="A", email=None, cpf=None, name="Ana", signup=datetime(2023, 1, 1)):
    return (id_, name, email or f"c{id_}@example.com", cpf, None, signup, status)


def coupon(id_, code, pct=None, fixed=None, valid=date(2030, 1, 1), active=True):
    return (id_, code, None if pct is None else Decimal(pct), None if fixed is None else Decimal(fixed), valid, active)
