"""Integrity rules of the legacy layout, evaluated over whole tables.

Spark does not enforce keys or checks on Parquet tables, so the rules from
:mod:`shoplens.model` are evaluated as DataFrame jobs. Each table is
scanned once per job: the failing rules of a row are collected into an
array and exploded, then the per-table results are unioned.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import char_length, rtrim_blanks
from shoplens.model import CHECKS, FOREIGN_KEYS, LEGACY_SCHEMAS, RULES, TABLES, numeric_limits, required_columns
from shoplens.sources.tables import Shop


def row_key(table: str) -> Column:
    """The row's key as decimal text, composite keys joined by '|'."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in RULES[table].key])


def first_column_key(table: str) -> Column:
    return F.col(LEGACY_SCHEMAS[table].fields[0].name).cast("string")


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _exploded(df: DataFrame, table: str, rules: list[tuple[str, Column]], key: Column) -> DataFrame:
    """Rows of ``(table_name, rule, row_key)`` for every rule a row fails."""
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull())
    return (df.select(key.alias("row_key"), failed.alias("_failed"))
            .where(F.size("_failed") > 0)
            .select(F.lit(table).alias("table_name"), F.explode("_failed").alias("rule"), "row_key"))


def not_null_violations(shop: Shop, tables: Iterable[str] = TABLES) -> DataFrame:
    """Distinct (table, rule, row key) where a required column is NULL."""
    parts = []
    for t in tables:
        rules = [(f"not_null:{c}", F.col(c).isNull()) for c in required_columns(t)]
        parts.append(_exploded(shop[t], t, rules, row_key(t)))
    return _union(parts).distinct()


def primary_key_violations(shop: Shop, tables: Iterable[str] = TABLES) -> DataFrame:
    """Key values held by more than one row (copies included)."""
    parts = []
    for t in tables:
        key = list(RULES[t].key)
        held = (shop[t].select(*key).dropna(subset=key).groupBy(*key).agg(F.count("*").alias("rows"))
                .where(F.col("rows") > 1))
        parts.append(held.select(F.lit(t).alias("table_name"), row_key(t).alias("row_key"), "rows"))
    return _union(parts)


def unique_violations(shop: Shop, tables: Iterable[str] = TABLES) -> DataFrame:
    """Values of unique columns held by more than one row; NULLs never collide."""
    parts = []
    for t in tables:
        for c in RULES[t].unique:
            held = (shop[t].where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value"))
                    .agg(F.count("*").alias("rows")).where(F.col("rows") > 1))
            parts.append(held.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "rows"))
    return _union(parts)


def foreign_key_orphans(shop: Shop) -> DataFrame:
    """Reference values with no parent row, with the number of child rows holding each.

    Children and parents of all references form one table of values, which is
    grouped once: no join side has to fit in memory, and a value that
    many rows hold is counted before the shuffle.
    """
    parts = []
    for i, fk in enumerate(FOREIGN_KEYS):
        for table, column, child in ((fk.child, fk.column, 1), (fk.parent, fk.parent_column, 0)):
            parts.append(shop[table].select(F.lit(i).alias("fk"), F.col(column).alias("missing_value"), F.lit(child).alias("child")))
    held = (_union(parts).where("missing_value is not null").groupBy("fk", "missing_value")
            .agg(F.sum("child").alias("child_rows"), F.min("child").alias("orphan")).where("orphan = 1"))
    names = F.array(*[F.struct(F.lit(fk.child).alias("child_table"), F.lit(fk.column).alias("child_column")) for fk in FOREIGN_KEYS])
    return held.select(F.get(names, F.col("fk")).alias("of"), "missing_value", "child_rows").select("of.*", "missing_value", "child_rows")


def check_failures(table: str, legacy_only: bool = False) -> list[tuple[str, Column]]:
    """(rule name, failing condition) pairs; a NULL result of a check passes."""
    return [(f"check:{c.name}", F.coalesce(~F.expr(c.sql), F.lit(False)))
            for c in CHECKS if c.table == table and (c.legacy or not legacy_only)]


def check_rule_violations(shop: Shop) -> DataFrame:
    """Distinct (table, rule, row key) failing a value check of either layout."""
    tables = list(dict.fromkeys(c.table for c in CHECKS))
    return _union(_exploded(shop[t], t, check_failures(t), row_key(t)) for t in tables).distinct()


def type_bound_failures(table: str) -> list[tuple[str, Column, Column]]:
    """(column, failing condition, reported length) for the table's type limits."""
    rules = RULES[table]
    out = []
    for c, limit in rules.lengths.items():
        text = rtrim_blanks(c) if c in rules.fixed_codes else F.col(c)
        out.append((c, char_length(text) > limit, char_length(text)))
    for c, limit in numeric_limits(table).items():
        out.append((c, F.abs(F.col(c)) >= F.lit(limit), F.lit(None).cast("int")))
    return out


def type_bound_violations(shop: Shop,
                          tables: Iterable[str] = ("tb_cliente", "endereco_cliente", "categoria", "produto",
                                                   "cupom_desconto")) -> DataFrame:
    """Values that do not fit their declared text length or numeric range."""
    parts = []
    for t in tables:
        failures = type_bound_failures(t)
        hits = F.filter(
            F.array(*[F.when(cond, F.struct(F.lit(c).alias("column_name"), length.alias("length")))
                      for c, cond, length in failures]),
            lambda r: r.isNotNull())
        parts.append(shop[t].select(first_column_key(t).alias("row_key"), hits.alias("_hits"))
                     .where(F.size("_hits") > 0)
                     .select(F.lit(t).alias("table_name"), F.explode("_hits").alias("_h"), "row_key")
                     .select("table_name", F.col("_h.column_name").alias("column_name"), "row_key",
                             F.col("_h.length").alias("length")))
    return _union(parts).distinct()


# DuckDB statements restating the rule jobs, generated from the same rule lists.

def _duck_key(table: str) -> str:
    return " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in RULES[table].key)


NOT_NULL_VIOLATIONS_SQL = " UNION ".join(
    f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, {_duck_key(t)} AS row_key FROM {t} WHERE {c} IS NULL"
    for t in TABLES for c in required_columns(t))

PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_duck_key(t)} AS row_key, CAST(COUNT(*) AS BIGINT) AS rows FROM {t} "
    f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in RULES[t].key)} GROUP BY {', '.join(RULES[t].key)} "
    f"HAVING COUNT(*) > 1"
    for t in TABLES)

UNIQUE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(COUNT(*) AS BIGINT) AS rows FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1"
    for t in TABLES for c in RULES[t].unique)

FOREIGN_KEY_ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{fk.child}' AS child_table, '{fk.column}' AS child_column, {fk.column} AS missing_value, "
    f"CAST(COUNT(*) AS BIGINT) AS child_rows FROM {fk.child} WHERE {fk.column} IS NOT NULL "
    f"AND {fk.column} NOT IN (SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL) "
    f"GROUP BY {fk.column}"
    for fk in FOREIGN_KEYS)

CHECK_RULE_VIOLATIONS_SQL = " UNION ".join(
    f"SELECT '{c.table}' AS table_name, 'check:{c.name}' AS rule, {_duck_key(c.table)} AS row_key "
    f"FROM {c.table} WHERE NOT ({c.sql})"
    for c in CHECKS)


def _duck_bounds(table: str) -> list[str]:
    rules = RULES[table]
    out = []
    for c, limit in rules.lengths.items():
        text = f"rtrim({c})" if c in rules.fixed_codes else c
        out.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                   f"CAST({LEGACY_SCHEMAS[table].fields[0].name} AS VARCHAR) AS row_key, "
                   f"CAST(length({text}) AS INTEGER) AS length FROM {table} WHERE length({text}) > {limit}")
    for c, limit in numeric_limits(table).items():
        out.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                   f"CAST({LEGACY_SCHEMAS[table].fields[0].name} AS VARCHAR) AS row_key, "
                   f"CAST(NULL AS INTEGER) AS length FROM {table} WHERE abs({c}) >= {limit}")
    return out


TYPE_BOUND_VIOLATIONS_SQL = " UNION ".join(
    q for t in ("tb_cliente", "endereco_cliente", "categoria", "produto", "cupom_desconto") for q in _duck_bounds(t))
