"""Loading and changing table data safely: defaults, idempotent inserts,
cascading deletes and batch upserts into versioned tables.

Nothing is overwritten in place. Changed tables are written as new
snapshots or as new versions of an append-only table, and a version counts
only once its commit marker exists, so a run stopped halfway leaves no
visible trace and can simply be started again.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.model import LEGACY_SCHEMAS, RULES
from shoplens.sources.writers import mark_complete, read_text, write_table, write_text


def apply_defaults(df: DataFrame, table: str, now: datetime) -> DataFrame:
    """All columns of ``table`` in table order, filling omitted ones with their defaults.

    A column present in ``df`` keeps its values, NULLs included; an omitted
    column takes the legacy default (``now`` for time defaults) or NULL.
    """
    schema = LEGACY_SCHEMAS[table]
    defaults = RULES[table].defaults
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            value = defaults.get(f.name)
            value = now if value == "now" else value
            cols.append(F.lit(value).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(new table, inserted rows)``: batch rows whose key the target lacks, once per key.

    Applying the same batch to the result again inserts nothing.
    """
    keys = list(keys)
    fresh = batch.dropDuplicates(keys).join(target.select(*keys).distinct(), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns)), fresh


def cascade_delete(tables: dict[str, DataFrame], order_ids: DataFrame, customer_ids: DataFrame,
                   out: str) -> DataFrame:
    """Delete requested orders and customers with their cascading children.

    An order takes its lines with it and is blocked by any payment or coupon
    use; a customer takes its addresses and is blocked by any remaining
    order or any review. Blocked keys and their children stay. New
    snapshots of the four affected tables are written under ``out``.
    Returns (entity, key_id, outcome, children_removed) per requested key
    that exists.
    """
    spark = order_ids.sparkSession
    ped, items, cust, addr = tables["pedido"], tables["item_pedido"], tables["tb_cliente"], tables["endereco_cliente"]
    asked_orders = (order_ids.select(F.col(order_ids.columns[0]).alias("key_id")).distinct()
                    .join(ped.select(F.col("id_pedido").alias("key_id")), "key_id", "left_semi"))
    order_refs = (tables["pagamento"].select(F.col("pedido_id").alias("key_id"))
                  .unionByName(tables["pedido_cupom"].select(F.col("pedido_id").alias("key_id"))))
    blocked_orders = asked_orders.join(order_refs, "key_id", "left_semi")
    gone_orders = asked_orders.join(order_refs, "key_id", "left_anti")
    line_counts = items.groupBy(F.col("pedido_id").alias("key_id")).agg(F.count("*").alias("children_removed"))

    kept_orders = ped.join(gone_orders.withColumnRenamed("key_id", "id_pedido"), "id_pedido", "left_anti")
    asked_customers = (customer_ids.select(F.col(customer_ids.columns[0]).alias("key_id")).distinct()
                       .join(cust.select(F.col("id_cliente").alias("key_id")), "key_id", "left_semi"))
    customer_refs = (kept_orders.select(F.col("cliente_id").alias("key_id"))
                     .unionByName(tables["avaliacao_produto"].select(F.col("cliente_id").alias("key_id"))))
    blocked_customers = asked_customers.join(customer_refs, "key_id", "left_semi")
    gone_customers = asked_customers.join(customer_refs, "key_id", "left_anti")
    address_counts = addr.groupBy(F.col("cliente_id").alias("key_id")).agg(F.count("*").alias("children_removed"))

    write_table(kept_orders, os.path.join(out, "pedido"), description="Orders after the delete")
    write_table(items.join(gone_orders.withColumnRenamed("key_id", "pedido_id"), "pedido_id", "left_anti"),
                os.path.join(out, "item_pedido"), description="Order lines after the delete")
    write_table(cust.join(gone_customers.withColumnRenamed("key_id", "id_cliente"), "id_cliente", "left_anti"),
                os.path.join(out, "tb_cliente"), description="Customers after the delete")
    write_table(addr.join(gone_customers.withColumnRenamed("key_id", "cliente_id"), "cliente_id", "left_anti"),
                os.path.join(out, "endereco_cliente"), description="Addresses after the delete")

    zero = F.lit(0).cast("bigint")
    outcome = (gone_orders.join(line_counts, "key_id", "left")
               .select(F.lit("order").alias("entity"), "key_id", F.lit("deleted").alias("outcome"),
                       F.coalesce("children_removed", zero).alias("children_removed"))
               .unionByName(blocked_orders.select(F.lit("order").alias("entity"), "key_id",
                                                  F.lit("blocked").alias("outcome"), zero.alias("children_removed")))
               .unionByName(gone_customers.join(address_counts, "key_id", "left")
                            .select(F.lit("customer").alias("entity"), "key_id", F.lit("deleted").alias("outcome"),
                                    F.coalesce("children_removed", zero).alias("children_removed")))
               .unionByName(blocked_customers.select(F.lit("customer").alias("entity"), "key_id",
                                                     F.lit("blocked").alias("outcome"),
                                                     zero.alias("children_removed"))))
    path = write_table(outcome, os.path.join(out, "_outcome"), description="Outcome per requested key")
    mark_complete(spark, out)
    return spark.read.parquet(path)


class VersionedTables:
    """Append-only tables under ``root``, one folder per inserted version.

    ``root/<table>/<version>/`` holds the rows a version added. A batch is
    committed by writing ``root/_commits/<batch id>`` after all its versions
    are written; the commit markers are the table log. Readers see only
    committed versions, and a batch id already committed is never applied
    again, so a run restarted after a stop inserts nothing twice and never
    rewrites a version someone may be reading.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _commit_path(self, batch_id: str) -> str:
        return os.path.join(self.root, "_commits", batch_id)

    def commits(self) -> list[dict]:
        from pyspark.errors import AnalysisException

        try:
            rows = self.spark.read.text(os.path.join(self.root, "_commits", "*")).collect()
        except AnalysisException:
            return []
        return [json.loads(r[0]) for r in rows]

    def read(self, table: str, schema) -> DataFrame:
        paths = [c["versions"][table] for c in self.commits() if table in c["versions"]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(self, batch_id: str, versions: dict[str, str], inserted: dict[str, int]) -> None:
        write_text(self.spark, self._commit_path(batch_id),
                   json.dumps({"batch": batch_id, "versions": versions, "inserted": inserted}))

    def load(self, batch_id: str, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Store ``tables`` as they are (repeated rows included) as one committed version."""
        if read_text(self.spark, self._commit_path(batch_id)) is not None:
            return {t: 0 for t in tables}
        versions = {t: write_table(df, os.path.join(self.root, t, uuid.uuid4().hex)) for t, df in tables.items()}
        counts = {t: self.spark.read.parquet(p).count() for t, p in versions.items()}
        self._commit(batch_id, versions, counts)
        return counts

    def apply(self, batch_id: str, batch: dict[str, DataFrame], keys: dict[str, Sequence[str]]) -> dict[str, int]:
        """Insert batch rows whose key is absent, once per key; rows inserted per table."""
        if read_text(self.spark, self._commit_path(batch_id)) is not None:
            return {t: 0 for t in batch}
        versions, inserted = {}, {}
        for t, rows in batch.items():
            _, fresh = insert_if_absent(self.read(t, rows.schema), rows, keys[t])
            versions[t] = write_table(fresh, os.path.join(self.root, t, uuid.uuid4().hex))
            inserted[t] = self.spark.read.parquet(versions[t]).count()
        self._commit(batch_id, versions, inserted)
        return inserted
