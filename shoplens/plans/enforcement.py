"""Write-time rules applied in bulk: typed ingest and constraint enforcement.

A database refuses a bad row when it is written. Here whole tables are
judged at once: each row gets the list of rules it fails, valid and refused
rows are written to separate tables of a new run folder, and the counts are
read back from what was written. Foreign keys are judged against parent
rows that are themselves valid, so refusing a parent refuses its children;
the self-referencing category table is re-judged until nothing changes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import char_length, rtrim_blanks
from shoplens.model import FOREIGN_KEYS, LEGACY_SCHEMAS, RULES, TABLES, numeric_limits, required_columns
from shoplens.plans.integrity import check_failures
from shoplens.session import shared_dir
from shoplens.sources.tables import Shop, table_path
from shoplens.sources.writers import mark_complete, write_table

RULES_COL = "failed_rules"


def _failed(conds: list[tuple[str, Column]]) -> Column:
    if not conds:
        return F.array().cast("array<string>")
    return F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in conds]), lambda r: r.isNotNull())


def _duplicate_flag(df: DataFrame, cols: list[str], flag: str) -> DataFrame:
    """Add ``flag``: true where the non-NULL value of ``cols`` is held by two or more rows.

    The repeated values are found with an aggregate (map-side counts) and
    joined back; a NULL in any column never matches. They are checkpointed,
    since Spark can't split a hot value if one side of the join is an aggregate on it.
    """
    shared_dir(df.sparkSession)
    dups = (df.select(*cols).dropna(subset=cols).groupBy(*cols).agg(F.count("*").alias("_n"))
            .where(F.col("_n") > 1).select(*cols, F.lit(True).alias(flag)).checkpoint(eager=True))
    return df.join(dups, cols, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def local_judgement(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` with the rules they fail on their own (no foreign keys)."""
    rules = RULES[table]
    judged = _duplicate_flag(df, list(rules.key), "_pk")
    conds = [(f"not_null:{c}", F.col(c).isNull()) for c in required_columns(table)]
    conds.append(("primary_key", F.col("_pk")))
    for c in rules.unique:
        judged = _duplicate_flag(judged, [c], f"_u_{c}")
        conds.append((f"unique:{c}", F.col(f"_u_{c}")))
    conds += check_failures(table, legacy_only=True)
    return (judged.withColumn(RULES_COL, _failed(conds))
            .drop("_pk", *[f"_u_{c}" for c in rules.unique]))


def _with_fk(judged: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Append ``foreign_key:<column>`` where a non-NULL reference has no valid parent.

    ``parent_keys`` are keys of valid rows, hence unique.
    """
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias(column)).withColumn("_hit", F.lit(True))
    joined = judged.join(keys, column, "left")
    miss = F.col(column).isNotNull() & F.col("_hit").isNull()
    return (joined.withColumn(RULES_COL, F.when(miss, F.array_append(F.col(RULES_COL), F.lit(f"foreign_key:{column}")))
                              .otherwise(F.col(RULES_COL)))
            .drop("_hit"))


def enforce_constraints(shop: Shop, out: str, tables=TABLES) -> dict[str, tuple[str, str]]:
    """Split every table into valid and quarantined rows under ``out``.

    Tables are judged parents first. Each table's valid rows are written
    before its children are judged, and children check their references
    against those written rows. Returns ``{table: (valid path, quarantine path)}``.
    """
    spark = shop.spark
    written: dict[str, tuple[str, str]] = {}
    valid_keys: dict[tuple[str, str], DataFrame] = {}
    for t in tables:
        cols = shop[t].columns
        judged = local_judgement(shop[t], t)
        for fk in [f for f in FOREIGN_KEYS if f.child == t and f.parent != t]:
            judged = _with_fk(judged, fk.column, valid_keys[(fk.parent, fk.parent_column)])
        self_refs = [f for f in FOREIGN_KEYS if f.child == t and f.parent == t]
        if self_refs:
            judged = _settle_self_reference(spark, judged, self_refs[0].column, self_refs[0].parent_column, out, t)
        valid_path = os.path.join(out, "valid", t)
        quarantine_path = os.path.join(out, "quarantine", t)
        judged = judged.select(*cols, RULES_COL).checkpoint(eager=True)
        write_table(judged.where(F.size(RULES_COL) == 0).select(*cols), valid_path,
                    description=f"Rows of {t} that satisfy every legacy rule")
        write_table(judged.where(F.size(RULES_COL) > 0), quarantine_path,
                    description=f"Rows of {t} refused by a legacy rule, with the rules they fail",
                    columns={RULES_COL: "names of the failed rules"})
        written[t] = (valid_path, quarantine_path)
        valid = spark.read.parquet(valid_path)
        for f in FOREIGN_KEYS:
            if f.parent == t:
                valid_keys[(t, f.parent_column)] = valid.select(f.parent_column)
    mark_complete(spark, out, {"tables": list(written)})
    return written


def _settle_self_reference(spark, judged: DataFrame, column: str, parent_column: str, out: str,
                           table: str) -> DataFrame:
    """Refuse rows whose parent in the same table is refused, until nothing changes.

    Each round checkpoints the judged rows, so the plan does not grow with
    the number of rounds; the number of rounds is at most the depth of the
    longest chain leading to a refused row.
    """
    shared_dir(spark)
    base = judged.checkpoint(eager=True)
    refused = base.where(F.size(RULES_COL) > 0).count()
    while True:
        ok_keys = base.where(F.size(RULES_COL) == 0).select(parent_column)
        keys = ok_keys.distinct().withColumn("_hit", F.lit(True)).withColumnRenamed(parent_column, "_pk_ok")
        joined = base.join(keys, F.col(column) == F.col("_pk_ok"), "left")
        miss = F.col(column).isNotNull() & F.col("_hit").isNull() & (F.size(RULES_COL) == 0)
        nxt = (joined.withColumn(RULES_COL, F.when(miss, F.array(F.lit(f"foreign_key:{column}")))
                                 .otherwise(F.col(RULES_COL)))
               .drop("_hit", "_pk_ok")).checkpoint(eager=True)
        now = nxt.where(F.size(RULES_COL) > 0).count()
        base = nxt
        if now == refused:
            break
        refused = now
    # Rows refused for other reasons also fail the reference if their parent is not valid.
    final_keys = base.where(F.size(RULES_COL) == 0).select(parent_column)
    return _with_fk(base.withColumn(RULES_COL, F.filter(RULES_COL, lambda r: r != f"foreign_key:{column}")),
                    column, final_keys)


def enforcement_counts(spark, written: dict[str, tuple[str, str]]) -> DataFrame:
    """(table_name, rule, row_count): failing rows per rule, plus 'valid' rows per table."""
    parts = []
    for t, (valid_path, quarantine_path) in written.items():
        parts.append(spark.read.parquet(valid_path).agg(F.count("*").alias("row_count"))
                     .select(F.lit(t).alias("table_name"), F.lit("valid").alias("rule"), "row_count"))
        parts.append(spark.read.parquet(quarantine_path).select(F.explode(RULES_COL).alias("rule"))
                     .groupBy("rule").agg(F.count("*").alias("row_count"))
                     .select(F.lit(t).alias("table_name"), "rule", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def type_rejections(df: DataFrame, table: str) -> DataFrame:
    """Rows with fixed-length codes trimmed and the type rules they fail.

    Text longer than its declared length (in characters) fails
    ``length:<col>``; money or percentages beyond their precision fail
    ``range:<col>``. NULL passes.
    """
    rules = RULES[table]
    trimmed = df.select(*[rtrim_blanks(c).alias(c) if c in rules.fixed_codes else F.col(c) for c in df.columns])
    conds = [(f"length:{c}", char_length(c) > n) for c, n in rules.lengths.items()]
    conds += [(f"range:{c}", F.abs(F.col(c)) >= F.lit(limit)) for c, limit in numeric_limits(table).items()]
    return trimmed.withColumn(RULES_COL, _failed(conds))


def ingest_raw_tables(spark, folder: str, out: str, tables=TABLES) -> dict[str, tuple[str, str]]:
    """Read raw extracts with their declared schemas and write typed tables plus rejected rows.

    Every column is present in the files, so no default replaces a NULL.
    Returns ``{table: (loaded path, rejected path)}``.
    """
    written = {}
    for t in tables:
        raw = spark.read.schema(LEGACY_SCHEMAS[t]).parquet(table_path(folder, t))
        judged = type_rejections(raw, t)
        loaded, rejected = os.path.join(out, "loaded", t), os.path.join(out, "rejected", t)
        write_table(judged.where(F.size(RULES_COL) == 0).drop(RULES_COL), loaded,
                    description=f"Typed legacy table {t}")
        write_table(judged.where(F.size(RULES_COL) > 0), rejected,
                    description=f"Rows of {t} that do not fit the legacy types",
                    columns={RULES_COL: "names of the failed type rules"})
        written[t] = (loaded, rejected)
    mark_complete(spark, out, {"tables": list(written)})
    return written


def ingest_counts(spark, written: dict[str, tuple[str, str]]) -> DataFrame:
    """(table_name, outcome, row_count) with both outcomes for every table."""
    parts = []
    for t, (loaded, rejected) in written.items():
        for outcome, path in (("loaded", loaded), ("rejected", rejected)):
            parts.append(spark.read.parquet(path).agg(F.count("*").alias("row_count"))
                         .select(F.lit(t).alias("table_name"), F.lit(outcome).alias("outcome"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statement restating the ingest counts.

def _duck_rejected(table: str) -> str:
    rules = RULES[table]
    conds = [f"length({'rtrim(' + c + ')' if c in rules.fixed_codes else c}) > {n}" for c, n in rules.lengths.items()]
    conds += [f"abs({c}) >= {limit}" for c, limit in numeric_limits(table).items()]
    return " OR ".join(f"COALESCE({c}, false)" for c in conds) or "false"


RAW_TABLE_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, outcome, CAST(SUM(n) AS BIGINT) AS row_count FROM ("
    f"SELECT CASE WHEN {_duck_rejected(t)} THEN 'rejected' ELSE 'loaded' END AS outcome, 1 AS n FROM {t} "
    f"UNION ALL SELECT 'loaded', 0 UNION ALL SELECT 'rejected', 0) GROUP BY outcome"
    for t in TABLES)
