"""Jobs that write tables: what is read back equals what was meant to be written."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, sf, spark_rows
from shoplens import jobs
from shoplens.model import LEGACY_SCHEMAS
from shoplens.plans import runs
from shoplens.sources.tables import load_shop


def test_partitioned_facts_read_back_as_the_input(spark, tmp_path):
    shop = load_shop(spark, sf("odd"))
    paths = runs.partitioned_facts(shop, str(tmp_path / "facts"))
    for table in ("pedido", "item_pedido"):
        back = runs.read_partitioned(spark, paths[table], LEGACY_SCHEMAS[table]).drop("month")
        assert_same(spark_rows(back.select(*shop[table].columns)), spark_rows(shop[table]))
    months = runs.read_partitioned(spark, paths["pedido"], LEGACY_SCHEMAS["pedido"])
    assert months.where(F.col("month") != F.trunc(F.col("dt_pedido").cast("date"), "month")).count() == 0
    described = spark.read.parquet(paths["pedido"]).schema["id_pedido"].metadata
    assert described.get("comment") == "order id" and "table_comment" in described


def test_orders_are_sorted_inside_each_file(spark, tmp_path):
    paths = runs.partitioned_facts(load_shop(spark, sf("sf0.001")), str(tmp_path / "facts"))
    files = [os.path.join(d, f) for d, _, names in os.walk(paths["pedido"]) for f in names if f.endswith(".parquet")]
    assert len(files) > 12
    for file in files:
        ids = pq.ParquetFile(file).read(columns=["id_pedido"])["id_pedido"].to_pylist()
        assert ids == sorted(ids)


def test_a_run_keeps_its_inputs_when_they_change(spark, tmp_path):
    source = tmp_path / "shop"
    source.mkdir()
    for name in ("sf0.01", "sf0.001"):
        shutil.copyfile(sf(f"{name}/pedido.parquet"), tmp_path / f"{name}.parquet")
    shutil.copyfile(tmp_path / "sf0.01.parquet", source / "pedido.parquet")
    shop = runs.snapshot(load_shop(spark, str(source)), {"pedido": "id_pedido dt_pedido"}, str(tmp_path / "inputs"))
    before = shop["pedido"].count()
    shutil.copyfile(tmp_path / "sf0.001.parquet", source / "pedido.parquet")
    assert shop["pedido"].count() == before == pq.read_metadata(tmp_path / "sf0.01.parquet").num_rows


def test_inputs_that_change_during_the_copy_are_refused(spark, tmp_path, monkeypatch):
    source = tmp_path / "shop"
    source.mkdir()
    shutil.copyfile(sf("sf0.001/pedido.parquet"), source / "pedido.parquet")
    write = runs.write_table

    def write_then_replace(*args):
        path = write(*args)
        shutil.copyfile(sf("sf0.01/pedido.parquet"), source / "pedido.parquet")
        return path

    monkeypatch.setattr(runs, "write_table", write_then_replace)
    with pytest.raises(runs.InputsChanged):
        runs.snapshot(load_shop(spark, str(source)), {"pedido": None}, str(tmp_path / "inputs"))


def test_a_stream_called_again_on_its_folder_adds_nothing(spark, tmp_path):
    out = str(tmp_path / "orders")
    first = spark_rows(jobs.streaming_order_dedup_sink(spark, sf("sf0.001"), out))
    assert_same(spark_rows(jobs.streaming_order_dedup_sink(spark, sf("sf0.001"), out)), first)
