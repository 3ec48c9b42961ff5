"""Recover the catalog of an undocumented table set from its rows and column names.

Column sets are measured by hashes, and references by the values that id
columns share, so no long text is copied or shuffled per column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.model import LEGACY_SCHEMAS
from shoplens.plans.discovery import shared_values
from shoplens.plans.identifying import column_counts, identifying_sets
from shoplens.sources.tables import Shop

CATALOG = ("table_name string, row_count bigint, columns array<struct<name:string,type:string,nullable:boolean>>, keys array<array<string>>, "
           "unique_sets array<array<string>>, foreign_keys array<struct<column:string,parent_table:string,parent_column:string,kind:string>>")


def _stem(column: str) -> str:
    return column.removeprefix("id_").removesuffix("_id")


def references(shop: Shop, tables: list[str], unique: set[tuple[str, str]]) -> dict[tuple[str, str], tuple[str, str]]:
    """``{(table, column): (parent table, its id column)}`` for the columns that refer to a table.

    A table's first column is its id. An integer column may refer to an id if
    one name, without ``id_`` or ``_id``, begins with the other, and if they
    share a value; how many rows are orphans doesn't matter. Of several such ids
    it is the one that shares most values. The first column of a link table is a
    reference, too: of two ids, the one that identifies its rows (``unique``) is
    the parent, or else the one with more values.
    """
    columns = [(t, f.name) for t in tables for f in shop[t].schema.fields if isinstance(f.dataType, T.LongType)]
    ids = [(t, shop[t].columns[0]) for t in tables]
    tried = [(c, p) for c in columns for p in ids if c != p and p in columns and (_stem(c[1]).startswith(_stem(p[1])) or _stem(p[1]).startswith(_stem(c[1])))]
    used = sorted({x for pair in tried for x in pair})
    if not used:
        return {}
    held = shared_values(shop, used)
    found: dict[tuple[str, str], list] = {}
    for c, p in tried:
        shared, own_c, own_p = (held.get(pair, (0, 0))[0] for pair in ((c, p), (c, c), (p, p)))
        if shared and (c not in ids or (p in unique, own_p) > (c in unique, own_c)):
            found.setdefault(c, []).append((shared, own_p, p))
    return {c: max(parents)[2] for c, parents in found.items()}


def catalog_document(shop: Shop, tables: Iterable[str] = tuple(LEGACY_SCHEMAS)) -> DataFrame:
    """One row per table: its columns, keys, unique sets and foreign keys.

    All but ``row_count`` is judged after exact repeats merge. A set of one or
    two columns identifies rows if no two rows without a NULL in it agree on it;
    it is a key if it holds no NULL at all, else a unique set. Sets that contain
    a smaller one are left out. As they are measured, some arise by accident. A
    table that is identified by the pair of its first two references links two
    others: its references are many-to-many.
    """
    tables = list(tables)
    counts = column_counts(shop, tables)
    identifying = identifying_sets(shop, tables, 2, counts)
    parents = references(shop, tables, {(t, s[0]) for t, s in identifying if len(s) == 1})
    out = []
    for table in tables:
        fields, (total, filled) = shop[table].schema.fields, counts[table]
        names = [f.name for f in fields]
        sets = {s: found.full for (t, s), found in identifying.items() if t == table}
        columns = [(f.name, f.dataType.simpleString(), filled[f.name] < total) for f in fields]
        links = (table, names[0]) in parents and (table, names[1]) in parents
        keys = [(c, *parents[table, c], "many-to-many" if links else "one-to-many") for c in names if (table, c) in parents]
        out.append((table, total, columns, [list(s) for s, full in sets.items() if full], [list(s) for s, full in sets.items() if not full], keys))
    return shop.spark.createDataFrame(out, CATALOG)
