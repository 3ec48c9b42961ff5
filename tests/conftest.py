"""Shared fixtures: one local Spark session and DuckDB comparisons."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest

from shoplens.model import TABLES
from shoplens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    yield session
    session.stop()


def duck_rows(folder: str, sql: str, tables=TABLES) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def normal(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, list):
        return tuple(normal(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _row_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same(spark_result: list[tuple], duck_result: list[tuple], ordered: bool = False):
    a = [tuple(normal(v) for v in r) for r in spark_result]
    b = [tuple(normal(v) for v in r) for r in duck_result]
    if not ordered:
        a, b = sorted(a, key=_row_key), sorted(b, key=_row_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
