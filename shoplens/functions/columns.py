"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(ts: str | Column) -> Column:
    """First day of the month of a timestamp, as a date (NULL stays NULL)."""
    return F.trunc(col(ts).cast("date"), "month")


def line_value(quantity: str | Column = "quantidade", price: str | Column = "preco_unitario") -> Column:
    """Exact value of an order line: quantity times unit price."""
    return col(quantity).cast("decimal(10,0)") * col(price)


def _unscaled(c: Column, scale: int) -> Column:
    """The exact integer ``c * 10**scale`` as decimal(38,0)."""
    if scale:
        c = c * F.lit(Decimal(10) ** scale)
    return c.cast("decimal(38,0)")


def ratio_half_up(num: str | Column, den: str | Column, scale: int,
                  num_scale: int = 0, den_scale: int = 0, precision: int = 38) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` and ``den`` are exact numbers with at most ``num_scale`` and
    ``den_scale`` decimals. Spark's decimal division keeps six decimals at
    most before a second rounding, which can round a value that lies just
    below a half upward; here the quotient is taken in integers:
    ``sign * ((2*|n| + d) div (2*d))`` with ``n`` and ``d`` scaled to
    integers. A zero or NULL denominator gives NULL.
    """
    n = _unscaled(col(num), num_scale) * F.lit(Decimal(10) ** (den_scale + scale))
    d = _unscaled(col(den), den_scale) * F.lit(Decimal(10) ** num_scale)
    n = n.cast("decimal(38,0)")
    d = d.cast("decimal(38,0)")
    two = F.lit(Decimal(2))
    a = (two * F.abs(n) + F.abs(d)).cast("decimal(38,0)")
    b = (two * F.abs(d)).cast("decimal(38,0)")
    # (a - a % b) is an exact multiple of b, so this division is exact.
    q = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale))
    out = signed.cast("decimal(38,0)") * unit
    return F.when(d != 0, out.cast(f"decimal({precision},{scale})"))


def round_half_up(value: str | Column, scale: int, precision: int = 38) -> Column:
    """Round an exact decimal half away from zero (Spark's ``round``)."""
    return F.round(col(value), scale).cast(f"decimal({precision},{scale})")


def md5_bucket(salt: str, key: str | Column) -> Column:
    """First eight hex digits of md5(salt + ':' + key) read as an unsigned integer."""
    text = F.concat(F.lit(f"{salt}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def rtrim_blanks(c: str | Column) -> Column:
    """Remove trailing blanks, as fixed-length text comparisons do."""
    return F.rtrim(col(c))


def char_length(c: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col(c))
