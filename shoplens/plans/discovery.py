"""Structure discovery: measure keys, relationships and column facts from rows.

Parquet declares no keys, so the facts a database catalog would hold are
measured from the data. Results are candidates: data can satisfy a rule by
accident. Every job keeps the work distributed: per-table wide aggregates,
and one long table of distinct key values for containment.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.model import FOREIGN_KEYS, LEGACY_SCHEMAS, RULES, TABLES
from shoplens.plans.identifying import column_counts, identifying_sets
from shoplens.sources.tables import Shop


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_row_counts(shop: Shop, tables: Iterable[str] = TABLES) -> DataFrame:
    """One row per table with its row count, repeated rows included."""
    return _union(shop[t].groupBy().agg(F.count("*").alias("row_count"))
                  .select(F.lit(t).alias("table_name"), "row_count") for t in tables)


def column_profile(shop: Shop, tables: Iterable[str] = TABLES, known: dict[tuple[str, str], int] | None = None) -> DataFrame:
    """Type, NULLs, exact distinct count, range and longest text per column.

    One wide aggregate per table computes every column's facts; the single
    result row is then unpivoted into one row per column. Distinct values of
    all columns are counted in one narrow table of their 128-bit hashes,
    but for columns whose number of them is ``known``.
    """
    tables, known = list(tables), known or {}
    hashed = []
    for t in tables:
        values = [F.when(F.col(f.name).isNotNull(), F.struct(F.lit(i).alias("i"), F.xxhash64(f.name).alias("a"), F.xxhash64(F.lit(1), f.name).alias("b")))
                  for i, f in enumerate(shop[t].schema.fields) if (t, f.name) not in known]
        values = values or [F.lit(None).cast("struct<i: int, a: bigint, b: bigint>")]
        hashed.append(shop[t].select(F.explode(F.array(*values)).alias("v")).where("v is not null").select(F.lit(t).alias("table_name"), "v.*"))
    distinct = _union(hashed).distinct().groupBy("table_name", "i").agg(F.count("*").alias("d"))
    parts = []
    for t in tables:
        df = shop[t]
        aggs = [F.count("*").alias("_rows")]
        for f in df.schema.fields:
            c = F.col(f.name)
            aggs += [F.count(c).alias(f"{f.name}__n"),
                     F.min(c).cast("string").alias(f"{f.name}__min"), F.max(c).cast("string").alias(f"{f.name}__max"),
                     (F.max(F.char_length(c)) if isinstance(f.dataType, T.StringType)
                      else F.lit(None).cast("int")).alias(f"{f.name}__len")]
        wide = df.agg(*aggs)
        rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                         F.lit(i).alias("i"), F.lit(known.get((t, f.name))).cast("bigint").alias("known"), F.col(f"{f.name}__n").alias("n"),
                         F.col(f"{f.name}__min").alias("mn"), F.col(f"{f.name}__max").alias("mx"),
                         F.col(f"{f.name}__len").alias("ln"))
                for i, f in enumerate(df.schema.fields)]
        parts.append(wide.select("_rows", F.explode(F.array(*rows)).alias("c")).select(
            F.lit(t).alias("table_name"), F.col("c.column_name").alias("column_name"),
            F.col("c.data_type").alias("data_type"), F.col("_rows").alias("row_count"),
            (F.col("_rows") - F.col("c.n")).alias("null_count"), F.col("c.i").alias("i"), F.col("c.known").alias("known"),
            F.col("c.mn").alias("min_value"), F.col("c.mx").alias("max_value"),
            F.col("c.ln").alias("max_length")))
    return (_union(parts).join(distinct, ["table_name", "i"], "left")
            .select("table_name", "column_name", "data_type", "row_count", "null_count", F.coalesce("known", "d", F.lit(0)).alias("distinct_count"),
                    "min_value", "max_value", "max_length"))


def table_keys(shop: Shop, tables: Iterable[str] = TABLES, max_width: int = 2) -> dict[str, list[tuple[str, ...]]]:
    """Keys of up to ``max_width`` columns per table: no NULL, and no two rows agree. A table with repeated rows has none."""
    tables = list(tables)
    found = identifying_sets(shop, tables, max_width)
    return {t: [s for (of, s), identity in found.items() if of == t and identity.full and not identity.copies] for t in tables}


def candidate_keys(shop: Shop, tables: Iterable[str] = TABLES, max_width: int = 2) -> DataFrame:
    """Minimal one- and two-column sets with no NULL and no two rows agreeing."""
    found = []
    for t, keys in table_keys(shop, tables, max_width).items():
        order = {f.name: i for i, f in enumerate(shop[t].schema.fields)}
        found += [(t, sorted(k, key=order.get)) for k in keys]
    return shop.spark.createDataFrame(found, "table_name string, key_columns array<string>")


def _bigint_columns(shop: Shop, tables: Iterable[str]) -> list[tuple[str, str]]:
    return [(t, f.name) for t in tables for f in shop[t].schema.fields if isinstance(f.dataType, T.LongType)]


def foreign_key_discovery(shop: Shop, tables: Iterable[str] = TABLES) -> DataFrame:
    """Containment of every bigint column's values in every candidate parent key."""
    return containments(shop, tables).drop("row_containment")


def shared_values(shop: Shop, columns: Iterable[tuple[str, str]]) -> dict[tuple[tuple[str, str], tuple[str, str]], tuple[int, int]]:
    """``{(column, other): (values, rows)}``: distinct values of the column that the other holds, too, and its rows with them.

    A column paired with itself has all its values and all its rows without
    NULL. Each value meets the list of the columns that hold it; values with the same
    list are counted together before pairs are formed, so the work is that of
    counting distinct values however many pairs there are.
    """
    columns = list(columns)
    values = _union(shop[t].select(F.lit(i).alias("c"), F.col(c).alias("v")) for i, (t, c) in enumerate(columns)).dropna()
    held = (values.groupBy("v", "c").agg(F.count("*").alias("rows"))
            .groupBy("v").agg(F.sort_array(F.collect_list(F.struct("c", "rows"))).alias("held")))
    alike = (held.select(F.col("held.c").alias("others"), F.explode("held").alias("h"))
             .groupBy("others", "h.c").agg(F.count("*").alias("n"), F.sum("h.rows").alias("rows")))
    pairs = alike.select("c", F.explode("others").alias("o"), "n", "rows").groupBy("c", "o").agg(F.sum("n").alias("n"), F.sum("rows").alias("rows"))
    # One row per pair of columns comes back.
    return {(columns[r.c], columns[r.o]): (r.n, r.rows) for r in pairs.collect()}


def containments(shop: Shop, tables: Iterable[str], keys: set[tuple[str, str]] | None = None, held: dict | None = None) -> DataFrame:
    """Per pair of bigint columns, the share of the child's distinct values and rows found in the parent.

    Parent candidates are each table's first column and the single-column
    ``keys``, by default the columns with as many different values as the table has rows.
    ``held`` are the ``shared_values`` of all bigint columns, if they were counted before.
    """
    tables = list(tables)
    cols = _bigint_columns(shop, tables)
    held = held if held is not None else shared_values(shop, cols)
    if keys is None:
        rows = {r.table_name: r.row_count for r in table_row_counts(shop, tables).collect()}
        keys = {c for c in cols if held.get((c, c), (0,))[0] == rows[c[0]]}
    firsts = {(t, shop[t].schema.fields[0].name) for t in tables}
    out = []
    for (child, parent), (n, rows_held) in held.items():
        if child != parent and parent in keys | firsts:
            own, own_rows = held[child, child]
            out.append((*child, *parent, own, n, n / own, n / held[parent, parent][0], rows_held / own_rows))
    return shop.spark.createDataFrame(out, "child_table string, child_column string, parent_table string, parent_column string, child_distinct bigint, "
                                           "contained bigint, containment double, parent_coverage double, row_containment double")


#: Child columns that belong to a composite primary key make many-to-many edges.
def _kind(child: str, column: str) -> str:
    key = RULES[child].key
    return "many-to-many" if len(key) > 1 and column in key else "one-to-many"


def relationship_cardinality(shop: Shop) -> DataFrame:
    """Per known foreign key: declared kind, fan-out range, childless parents, orphan rows."""
    parts = []
    for fk in FOREIGN_KEYS:
        children = (shop[fk.child].where(F.col(fk.column).isNotNull())
                    .groupBy(F.col(fk.column).alias("v")).agg(F.count("*").alias("n")))
        parents = shop[fk.parent].select(F.col(fk.parent_column).alias("v")).where(F.col("v").isNotNull()) \
            .distinct().withColumn("p", F.lit(True))
        both = parents.join(children, "v", "full_outer")
        n0 = F.coalesce(F.col("n"), F.lit(0))
        parts.append(both.agg(
            F.min(F.when(F.col("p"), n0)).alias("min_children"),
            F.max(F.when(F.col("p"), n0)).alias("max_children"),
            F.count_if(F.col("p") & F.col("n").isNull()).alias("childless_parents"),
            F.coalesce(F.sum(F.when(F.col("p").isNull(), F.col("n"))), F.lit(0)).alias("orphan_rows"))
            .select(F.lit(fk.parent).alias("parent_table"), F.lit(fk.parent_column).alias("parent_column"),
                    F.lit(fk.child).alias("child_table"), F.lit(fk.column).alias("child_column"),
                    F.lit(_kind(fk.child, fk.column)).alias("kind"),
                    F.col("min_children").cast("bigint").alias("min_children"),
                    F.col("max_children").cast("bigint").alias("max_children"),
                    F.col("childless_parents").cast("bigint").alias("childless_parents"),
                    F.col("orphan_rows").cast("bigint").alias("orphan_rows")))
    return _union(parts)


#: Dependencies behind the clean layout: (table, left column, right column).
DEPENDENCIES = (
    ("produto", "sku", "nome_produto"),
    ("produto", "sku", "categoria_id"),
    ("endereco_cliente", "cep", "cidade"),
    ("endereco_cliente", "cep", "uf"),
    ("pedido", "endereco_entrega_id", "cliente_id"),
    ("tb_cliente", "email", "id_cliente"),
)


def functional_dependency_check(shop: Shop, dependencies=DEPENDENCIES) -> DataFrame:
    """Left-hand values mapping to two or more right-hand values (NULL is a value)."""
    parts = []
    for t, lhs, rhs in dependencies:
        pairs = shop[t].where(F.col(lhs).isNotNull()).select(lhs, rhs).distinct()
        parts.append(pairs.groupBy(lhs).agg(F.count("*").alias("rhs_values"))
                     .where(F.col("rhs_values") >= 2)
                     .select(F.lit(f"{t}.{lhs}->{rhs}").alias("dependency"),
                             F.col(lhs).cast("string").alias("lhs_value"), "rhs_values"))
    return _union(parts)


def approx_column_cardinality(shop: Shop, tables: Iterable[str] = TABLES, lg_k: int = 14) -> DataFrame:
    """Exact row count and a sketch estimate of distinct non-NULL values per column.

    Uses mergeable HLL sketches (``hll_sketch_agg``), which count small
    cardinalities exactly and keep about 0.8% relative error at ``lg_k=14``,
    in one pass and constant memory per column.
    """
    parts = []
    for t in tables:
        df = shop[t]
        aggs = [F.count("*").alias("_rows")]
        for f in df.schema.fields:
            c = F.col(f.name)
            if not isinstance(f.dataType, (T.LongType, T.IntegerType, T.StringType, T.BinaryType)):
                c = c.cast("string")
            estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0))
            if isinstance(f.dataType, (T.StringType, T.BinaryType)):
                # The sketch skips empty strings, which are a value, too.
                estimate = estimate + F.coalesce(F.max((F.octet_length(c) == 0).cast("int")), F.lit(0))
            aggs.append(estimate.alias(f"{f.name}__e"))
        wide = df.agg(*aggs)
        rows = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"{f.name}__e").alias("e"))
                for f in df.schema.fields]
        parts.append(wide.select("_rows", F.explode(F.array(*rows)).alias("c"))
                     .select(F.lit(t).alias("table_name"), F.col("c.column_name").alias("column_name"),
                             F.col("_rows").alias("row_count"),
                             F.col("c.e").cast("bigint").alias("distinct_estimate")))
    return _union(parts)


# DuckDB statements restating the discovery jobs.

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}" for t in TABLES)


def _duck_profile(table: str) -> list[str]:
    out = []
    for f in LEGACY_SCHEMAS[table].fields:
        c = f.name
        if isinstance(f.dataType, T.StringType):
            mn, mx = f"MIN({c} COLLATE \"C\")", f"MAX({c} COLLATE \"C\")"
            ln = f"CAST(MAX(length({c})) AS INTEGER)"
        else:
            mn, mx, ln = f"CAST(MIN({c}) AS VARCHAR)", f"CAST(MAX({c}) AS VARCHAR)", "CAST(NULL AS INTEGER)"
        out.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
                   f"CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS null_count, "
                   f"CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_count, {mn} AS min_value, {mx} AS max_value, "
                   f"{ln} AS max_length FROM {table}")
    return out


COLUMN_PROFILE_SQL = " UNION ALL ".join(q for t in TABLES for q in _duck_profile(t))

RELATIONSHIP_CARDINALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{fk.parent}' AS parent_table, '{fk.parent_column}' AS parent_column, '{fk.child}' AS child_table,
       '{fk.column}' AS child_column, '{_kind(fk.child, fk.column)}' AS kind,
       (SELECT CAST(MIN(COALESCE(c.n, 0)) AS BIGINT) FROM (SELECT DISTINCT {fk.parent_column} AS v FROM {fk.parent}
            WHERE {fk.parent_column} IS NOT NULL) p
        LEFT JOIN (SELECT {fk.column} AS v, COUNT(*) AS n FROM {fk.child} GROUP BY 1) c ON c.v = p.v) AS min_children,
       (SELECT CAST(MAX(COALESCE(c.n, 0)) AS BIGINT) FROM (SELECT DISTINCT {fk.parent_column} AS v FROM {fk.parent}
            WHERE {fk.parent_column} IS NOT NULL) p
        LEFT JOIN (SELECT {fk.column} AS v, COUNT(*) AS n FROM {fk.child} GROUP BY 1) c ON c.v = p.v) AS max_children,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT {fk.parent_column} AS v FROM {fk.parent}
            WHERE {fk.parent_column} IS NOT NULL) p
        WHERE p.v NOT IN (SELECT {fk.column} FROM {fk.child} WHERE {fk.column} IS NOT NULL)) AS childless_parents,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM {fk.child} c WHERE c.{fk.column} IS NOT NULL
        AND c.{fk.column} NOT IN (SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL))
        AS orphan_rows"""
    for fk in FOREIGN_KEYS)

FUNCTIONAL_DEPENDENCY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}.{lhs}->{rhs}' AS dependency, CAST({lhs} AS VARCHAR) AS lhs_value, CAST(COUNT(*) AS BIGINT) AS rhs_values "
    f"FROM (SELECT DISTINCT {lhs}, {rhs} FROM {t} WHERE {lhs} IS NOT NULL) GROUP BY {lhs} HAVING COUNT(*) >= 2"
    for t, lhs, rhs in DEPENDENCIES)


def _stem(c) -> F.Column:
    return F.regexp_replace(F.regexp_replace(c, "^id_", ""), "_id$", "")


def structure_recovery(shop: Shop, tables: Iterable[str] = TABLES, min_containment: float = 0.9) -> DataFrame:
    """A catalog document of the table set, one row per table.

    Columns with their type and measured facts; candidate keys; unique sets
    (columns whose non-NULL values never repeat but that hold NULLs, so they
    are not keys); foreign keys; and the relationship kind: many-to-many when
    the referencing column belongs to a two-column key of its own table, rows
    that are repeated counted once.

    Dense integer ids contain one another by accident, and dirty references
    are never fully contained, so containment alone cannot tell a foreign key.
    A bigint column is taken to reference another table's single-column key
    (repeated rows counted once), or, unless it is a key itself, the other
    table's first column if no such key fits, when their names share a stem (the name without a leading ``id_`` or a
    trailing ``_id``, one stem starting with the other, as ``categoria_id``
    and ``cat_id``) and at least ``min_containment`` of its rows hold a value
    found there; the best-contained such parent is kept.
    """
    tables = list(tables)
    spark = shop.spark
    # Without repeated rows, a full identifying set is a key; with them, it is one of the distinct rows.
    counts = column_counts(shop, tables)
    identifying = identifying_sets(shop, tables, counts=counts)
    full = {s: identity.copies for s, identity in identifying.items() if identity.full}
    key_rows = [(t, list(k)) for (t, k), copies in full.items() if not copies]
    key_df = spark.createDataFrame(key_rows, "table_name string, key array<string>")
    from shoplens.session import shared_dir

    shared_dir(spark)
    # Values that were told apart for references or keys aren't counted again.
    held = shared_values(shop, _bigint_columns(shop, tables))
    known = {c: held.get((c, c), (0,))[0] for c in _bigint_columns(shop, tables)}
    known |= {(t, s[0]): counts[t][1][s[0]] for (t, s), identity in identifying.items() if len(s) == 1 and not identity.copies}
    # One row per column, read three times below: computed once.
    profile = column_profile(shop, tables, known).checkpoint(eager=True)
    columns = (profile.groupBy("table_name").agg(F.sort_array(F.collect_list(F.struct(
        "column_name", "data_type", "null_count", "distinct_count", "min_value", "max_value"))).alias("columns")))
    single_key_cols = {(t, k[0]) for t, k in full if len(k) == 1}
    uniques = (profile.where((F.col("null_count") > 0) & (F.col("distinct_count") == F.col("row_count") - F.col("null_count")))
               .groupBy("table_name").agg(F.collect_list("column_name").alias("unique_sets")))
    pair_cols = {(t, c) for t, k in full if len(k) == 2 for c in k}
    pair_df = spark.createDataFrame(sorted(pair_cols) or [("", "")], "t string, c string")
    firsts = {(t, shop[t].schema.fields[0].name) for t in tables}
    parents = spark.createDataFrame([(*c, c in single_key_cols) for c in sorted(single_key_cols | firsts)],
                                    "parent_table string, parent_column string, is_key boolean")
    cs, ps = _stem(F.col("child_column")), _stem(F.col("parent_column"))
    best = Window.partitionBy("child_table", "child_column").orderBy(F.desc("is_key"), F.desc("row_containment"),
                                                                    F.desc("parent_coverage"), "parent_table")
    # The window ranks the few candidate parents of one column.
    fks = (containments(shop, tables, single_key_cols, held)
           .where((F.col("row_containment") >= min_containment) & (cs.startswith(ps) | ps.startswith(cs)))
           .join(F.broadcast(parents), ["parent_table", "parent_column"])
           .where(F.col("is_key") | ~F.concat_ws(".", "child_table", "child_column").isin([".".join(c) for c in single_key_cols]))
           .withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") == 1)
           .join(F.broadcast(pair_df.withColumn("_m", F.lit(True))),
                 (F.col("child_table") == F.col("t")) & (F.col("child_column") == F.col("c")), "left")
           .select(F.col("child_table").alias("table_name"),
                   F.struct(F.col("child_column").alias("column"), "parent_table", "parent_column",
                            "containment", "row_containment", "parent_coverage",
                            F.when(F.col("_m"), "many-to-many").otherwise("one-to-many").alias("kind")).alias("fk"))
           .groupBy("table_name").agg(F.sort_array(F.collect_list("fk")).alias("foreign_keys")))
    key_lists = key_df.groupBy("table_name").agg(F.sort_array(F.collect_list("key")).alias("candidate_keys"))
    empty = F.array().cast
    return (columns.join(key_lists, "table_name", "left").join(uniques, "table_name", "left")
            .join(fks, "table_name", "left")
            .select("table_name", "columns",
                    F.coalesce("candidate_keys", empty("array<array<string>>")).alias("candidate_keys"),
                    F.coalesce("unique_sets", empty("array<string>")).alias("unique_sets"),
                    F.coalesce("foreign_keys", F.array().cast(fks.schema["foreign_keys"].dataType)).alias("foreign_keys")))
