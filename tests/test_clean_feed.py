"""The clean layout fed by streams ends with the figures of one move of all tables."""

from __future__ import annotations

import os
import shutil

from conftest import assert_same, duck_rows, sf, spark_rows
from pyspark.sql import functions as F

from shoplens.model import LEGACY_SCHEMAS
from shoplens.plans.clean_layout import CLEAN_LAYOUT_MIGRATION_COUNTS_SQL
from shoplens.streaming.clean_feed import ORDERS, PARTS, clean_layout_feed


def test_figures_equal_one_move_however_rows_arrive(spark, tmp_path):
    shop, out = tmp_path / "shop", str(tmp_path / "feed")
    shop.mkdir()
    for t in LEGACY_SCHEMAS:
        if t not in (ORDERS, *PARTS):
            shutil.copyfile(os.path.join(sf("odd"), f"{t}.parquet"), shop / f"{t}.parquet")
    # Shares of the rows arrive in two calls, repeats and orders apart from the rows that they belong to.
    share = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(2))
    for call in range(2):
        for t in (ORDERS, *PARTS):
            rows = spark.read.parquet(os.path.join(sf("odd"), f"{t}.parquet"))
            rows.where(share == (call + len(t)) % 2).coalesce(1).write.mode("append").parquet(str(shop / f"{t}.parquet"))
        got = clean_layout_feed(spark, str(shop), out)
    want = [r[:5] for r in duck_rows(sf("odd"), CLEAN_LAYOUT_MIGRATION_COUNTS_SQL, LEGACY_SCHEMAS) if r[0] in (ORDERS, *PARTS)]
    assert_same(spark_rows(got), want)
    kept = spark.read.parquet(os.path.join(out, "settled", "item_pedido")).where("outcome = 'kept'")
    assert kept.count() == kept.select("id").distinct().count() == dict((r[0], r[2]) for r in want)["item_pedido"]
    assert_same(spark_rows(clean_layout_feed(spark, str(shop), out)), want)
