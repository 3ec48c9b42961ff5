"""Column functions against exact Python arithmetic."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from shoplens.functions.columns import md5_bucket, month_of, ratio_half_up


def _half_up(fr: Fraction, scale: int) -> Decimal:
    sign = -1 if fr < 0 else 1
    q = (abs(fr) * 10 ** scale * 2 + 1) // 2
    return Decimal(sign * int(q)).scaleb(-scale)


def test_ratio_half_up_is_exact(spark):
    rnd = random.Random(11)
    rows = [(Decimal("41.00"), 40), (Decimal("100.00"), 20001), (Decimal("-0.05"), 2), (Decimal("1.00"), 0),
            (None, 3), (Decimal("7.00"), None)]
    rows += [(Decimal(rnd.randint(-10 ** 9, 10 ** 9)) / 100, rnd.randint(-30000, 30000) or 1) for _ in range(2000)]
    df = spark.createDataFrame(rows, "n decimal(20,2), d bigint")
    for scale in (0, 1, 2, 4):
        got = df.select("n", "d", ratio_half_up("n", "d", scale, num_scale=2).alias("r")).collect()
        for n, d, r in got:
            if n is None or d is None or d == 0:
                assert r is None
            else:
                assert r == _half_up(Fraction(n) / d, scale), (n, d, scale, r)


def test_known_cases(spark):
    row = spark.range(1).select(ratio_half_up(F.lit(Decimal("41.00")), F.lit(40), 2, num_scale=2).alias("a"),
                                ratio_half_up(F.lit(Decimal("100.00")), F.lit(20001), 2, num_scale=2).alias("b"),
                                md5_bucket("42:x", F.lit(7)).alias("h"),
                                month_of(F.lit("2024-03-31 23:59:59").cast("timestamp_ntz")).alias("m")).first()
    assert row["a"] == Decimal("1.03") and row["b"] == Decimal("0.00")
    assert row["h"] == 1644105554
    assert str(row["m"]) == "2024-03-01"
