"""Text helpers for the DuckDB statements that restate a job's result.

Each statement runs over views named after the legacy tables. DuckDB divides
decimals in floating point, so exact ratios are written with HUGEINT integer
division, the same rule Spark uses in :func:`shoplens.functions.columns.ratio_half_up`.
"""

from __future__ import annotations


def ratio(num: str, den: str, scale: int, num_scale: int = 0, den_scale: int = 0,
          out: str = "DECIMAL(38,2)") -> str:
    """SQL for ``num / den`` rounded half away from zero to ``scale`` places."""
    n = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** (den_scale + scale)})"
    d = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    if scale:
        unit = f"CAST('{10 ** -scale:.{scale}f}' AS DECIMAL({scale},{scale}))"
        value = f"CAST({signed} AS DECIMAL({38 - scale},0)) * {unit}"
    else:
        value = signed
    return f"CAST(CASE WHEN ({d}) = 0 THEN NULL ELSE {value} END AS {out})"


def round2(expr: str, out: str = "DECIMAL(38,2)") -> str:
    """Round an exact decimal half away from zero to 2 places."""
    return f"CAST(round({expr}, 2) AS {out})"


def month(ts: str) -> str:
    return f"CAST(date_trunc('month', {ts}) AS DATE)"


def distinct_orders(where: str = "") -> str:
    """A subquery of distinct orders with a known status and its label."""
    return (f"(SELECT DISTINCT p.*, sp.descricao AS status FROM pedido p "
            f"JOIN status_pedido sp ON sp.id_status = p.status_id {where})")


#: Distinct lines of distinct non-cancelled orders with a known status.
SOLD_LINES = """(SELECT DISTINCT ip.* FROM item_pedido ip
  WHERE ip.pedido_id IN (SELECT p.id_pedido FROM pedido p JOIN status_pedido sp ON sp.id_status = p.status_id
                         WHERE sp.descricao <> 'Cancelled'))"""
