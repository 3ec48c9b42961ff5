"""Reading the shop's tables.

A :class:`Shop` binds table names to DataFrames read lazily from one folder
of Parquet extracts (``<folder>/<table>.parquet``). Reads use the declared
legacy schema, so a file whose columns or types differ fails before any row
is read instead of yielding NULLs.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.model import LEGACY_SCHEMAS, TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def check_schema(stored: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise if a declared column is missing from ``stored`` or typed differently."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


#: Per path, the schema and the versions of the files that passed the check in this process.
_CHECKED: dict[str, tuple[T.StructType, dict[str, object]]] = {}
#: Footers read at a time; each is a small Spark task on an executor.
FOOTERS = 16


def _file_versions(spark: SparkSession, path: str, files: list[str]) -> dict[str, object]:
    """Something that changes for each file when it is replaced: of few files their own size and time, of many a digest of all."""
    if len(files) > FOOTERS:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return dict.fromkeys(files, listed.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0])
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsparkSession.sessionState().newHadoopConf()
    places = {f: hadoop.Path(unquote(f)) for f in files}
    found = {f: place.getFileSystem(conf).getFileStatus(place) for f, place in places.items()}
    return {f: (status.getLen(), status.getModificationTime()) for f, status in found.items()}


def typed_scan(spark: SparkSession, path: str, schema: T.StructType, table: str = "table") -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking every file's own schema.

    The check reads only footers, and only of files that are new or were
    replaced since they passed it in this process. Columns the schema does not
    declare are not read.
    """
    rows = spark.read.schema(schema).parquet(path)
    files = _file_versions(spark, path, rows.inputFiles())
    known, passed = _CHECKED.get(path, (None, {}))
    new = sorted(f for f, version in files.items() if known != schema or passed.get(f) != version)

    def check(file: str) -> None:
        check_schema(spark.read.parquet(unquote(file)).schema, schema, f"{table}, {file}")

    if len(new) == 1:
        check(new[0])
    elif new:
        with ThreadPool(min(FOOTERS, len(new))) as pool:
            pool.map(check, new, chunksize=1)
    _CHECKED[path] = schema, files
    return rows


class Shop:
    """The table set of one snapshot, read lazily and cached per name.

    ``status_names`` gives the standard name ("Cancelled", "Paid", ...) of each
    order status that the shop stores under another one.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None, check: bool = True,
                 status_names: Mapping[str, str] | None = None):
        self.spark = spark
        self.folder = folder
        self.check = check
        self._frames: dict[str, DataFrame] = dict(frames or {})
        if status_names:
            self._frames["status_pedido"] = self["status_pedido"].replace(dict(status_names), subset=["descricao"])

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            if self.folder is None:
                raise KeyError(table)
            path = table_path(self.folder, table)
            schema = LEGACY_SCHEMAS.get(table)
            if schema is None:
                self._frames[table] = self.spark.read.parquet(path)
            elif self.check:
                self._frames[table] = typed_scan(self.spark, path, schema, table)
            else:
                self._frames[table] = self.spark.read.schema(schema).parquet(path)
        return self._frames[table]

    def code(self, table: str) -> DataFrame:
        """A code table (order statuses, categories, coupons).

        No broadcast hint is given: Spark broadcasts a join side only when its
        estimated size (file statistics, then the adaptive planner's measured
        size) is under ``spark.sql.autoBroadcastJoinThreshold``, and falls back
        to a shuffle join beyond it. Code tables are a few kilobytes, so they
        are broadcast in practice, and an oversized one cannot break a job.
        """
        return self[table]

    def replace(self, **frames: DataFrame) -> Shop:
        """A new bundle with some tables swapped for other DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Shop(self.spark, self.folder, merged, self.check)

    def tables(self, names: Iterable[str] = TABLES) -> dict[str, DataFrame]:
        return {name: self[name] for name in names}


def load_shop(spark: SparkSession, folder: str, status_names: Mapping[str, str] | None = None) -> Shop:
    """Bind the legacy tables stored under ``folder``; see :class:`Shop` for ``status_names``."""
    return Shop(spark, folder, status_names=status_names)
