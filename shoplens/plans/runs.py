"""Batch runs that write several results under one run folder.

A run reads one snapshot: the columns it needs are copied to the run folder
first, so inputs may change while its results are computed. Each result is
written to its own table, the run is marked complete only after the last
one, and the returned counts are read back from what was written.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.columns import month_of
from shoplens.plans import audits, reports
from shoplens.sources.tables import Shop, table_path
from shoplens.sources.writers import mark_complete, write_table


class InputsChanged(RuntimeError):
    """Input files were replaced while a run copied them."""


def _file_versions(shop: Shop, tables: Iterable[str]) -> Row | None:
    """One row that changes when a file of the tables is added, removed or replaced; no content is read."""
    if shop.folder is None:
        return None
    files = shop.spark.read.format("binaryFile").load([table_path(shop.folder, t) for t in tables])
    return files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()


def snapshot(shop: Shop, inputs: dict[str, str | None], out: str) -> Shop:
    """A shop over copies of ``inputs`` (table: its columns, None for all) under ``out``.

    Raises :class:`InputsChanged` if files changed during the copy, so that
    all tables are of one moment.
    """
    before = _file_versions(shop, inputs)
    frames = {}
    for table, columns in inputs.items():
        rows = shop[table].select(*columns.split()) if columns else shop[table]
        path = write_table(rows, os.path.join(out, table))
        frames[table] = shop.spark.read.schema(rows.schema).parquet(path)
    if _file_versions(shop, inputs) != before:
        raise InputsChanged(f"inputs changed while they were copied to {out}; run again")
    return Shop(shop.spark, None, frames)


def _written_counts(spark, paths: dict[str, str], label: str) -> DataFrame:
    parts = [spark.read.parquet(p).agg(F.count("*").alias("row_count")).select(F.lit(n).alias(label), "row_count")
             for n, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: The columns that the reports read.
REPORT_INPUTS = {
    "status_pedido": None, "categoria": None, "cupom_desconto": "id_cupom codigo", "tb_cliente": "id_cliente nome email status",
    "produto": "id_produto nome_produto categoria_id", "estoque_produto": "produto_id deposito_id qtd_disponivel qtd_reservada",
    "pedido": "id_pedido cliente_id status_id dt_pedido valor_desconto",
    "item_pedido": "id_item pedido_id produto_id quantidade preco_unitario",
    "pagamento": "forma_id aprovado valor parcelas", "avaliacao_produto": "produto_id nota", "pedido_cupom": None,
}


def report_suite(shop: Shop, out: str) -> DataFrame:
    """Write the ten reports with default parameters under ``out``; rows written per report."""
    shop = snapshot(shop, REPORT_INPUTS, os.path.join(out, "inputs"))
    paths = {}
    for name, report in reports.REPORTS.items():
        paths[name] = write_table(report(shop), os.path.join(out, name), description=report.__doc__.splitlines()[0])
    mark_complete(shop.spark, out, {"reports": list(paths)})
    return _written_counts(shop.spark, paths, "report")


AUDIT_INPUTS = ("tb_cliente", "endereco_cliente", "produto", "estoque_produto", "pedido", "item_pedido",
                "pagamento", "avaliacao_produto", "pedido_cupom", "cupom_desconto")


def audit_suite(shop: Shop, out: str) -> DataFrame:
    """Write the affected rows of each data audit under ``out``; rows written per audit."""
    shop = snapshot(shop, dict.fromkeys(AUDIT_INPUTS), os.path.join(out, "inputs"))
    paths = {}
    for name, audit in audits.AUDITS.items():
        paths[name] = write_table(audit(shop), os.path.join(out, name), description=audit.__doc__.splitlines()[0])
    mark_complete(shop.spark, out, {"audits": list(paths)})
    return _written_counts(shop.spark, paths, "audit")


#: Descriptions stored with the month-partitioned fact tables.
ORDER_COLUMNS = {
    "id_pedido": "order id", "cliente_id": "customer placing the order", "endereco_entrega_id": "delivery address",
    "status_id": "order status", "dt_pedido": "order time, no time zone", "valor_frete": "freight charged",
    "valor_desconto": "discount granted", "obs": "free note", "month": "first day of the order's month",
}
LINE_COLUMNS = {
    "id_item": "order line id", "pedido_id": "order the line belongs to", "produto_id": "product sold",
    "quantidade": "units", "preco_unitario": "unit price frozen at sale", "month": "first day of the order's month",
}


def partitioned_facts(shop: Shop, out: str, files_per_month: int = 1) -> dict[str, str]:
    """Write orders and lines partitioned by order month and clustered by order id.

    Rows are range-partitioned and sorted on (month, order id),
    so each file of a month holds one contiguous range of orders and its
    min/max statistics let readers skip files by date and by order id.
    Lines take their order's month through a join to one row per order;
    lines of missing orders go to the NULL month.
    """
    orders = shop["pedido"].withColumn("month", month_of("dt_pedido"))
    months = (orders.select(F.col("id_pedido").alias("pedido_id"), "month").dropDuplicates(["pedido_id"]))
    lines = shop["item_pedido"].join(months, "pedido_id", "left").select(*shop["item_pedido"].columns, "month")
    paths = {}
    for name, df, key, cols in (("pedido", orders, "id_pedido", ORDER_COLUMNS),
                                ("item_pedido", lines, "pedido_id", LINE_COLUMNS)):
        n = max(1, int(shop.spark.conf.get("spark.sql.shuffle.partitions")) * files_per_month)
        laid = df.repartitionByRange(n, "month", key).sortWithinPartitions("month", key)
        paths[name] = write_table(laid, os.path.join(out, name), partition_by=["month"],
                                  description=f"{name} partitioned by order month, clustered by order id",
                                  columns=cols)
    mark_complete(shop.spark, out, {"tables": list(paths)})
    return paths


def read_partitioned(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read a month-partitioned fact table with its declared schema plus the month."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("month", T.DateType())])).parquet(path)


def partition_counts(spark, paths: dict[str, str]) -> DataFrame:
    from shoplens.model import LEGACY_SCHEMAS

    parts = [read_partitioned(spark, p, LEGACY_SCHEMAS[t]).groupBy("month").agg(F.count("*").alias("row_count"))
             .select(F.lit(t).alias("table_name"), "month", "row_count") for t, p in paths.items()]
    return parts[0].unionByName(parts[1])


# DuckDB statements restating the run summaries from each result's own statement.

DATA_AUDIT_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS audit, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({getattr(audits, name.upper() + '_SQL')})"
    for name in audits.AUDITS)

PARTITIONED_FACT_WRITE_SQL = """
SELECT 'pedido' AS table_name, CAST(date_trunc('month', dt_pedido) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS row_count
FROM pedido GROUP BY 2
UNION ALL
SELECT 'item_pedido', m.month, CAST(COUNT(*) AS BIGINT)
FROM item_pedido l LEFT JOIN (SELECT DISTINCT id_pedido, CAST(date_trunc('month', dt_pedido) AS DATE) AS month FROM pedido) m
  ON m.id_pedido = l.pedido_id GROUP BY 2
"""
