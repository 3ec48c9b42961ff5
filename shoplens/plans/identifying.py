"""Which sets of one or two columns identify a table's rows.

Only hashes are shuffled: per row and column set one of the values in the set
and one of the whole row. A set identifies if all rows that agree on it are
copies of each other. Most sets fail on a part of the table already, first on
some of the rows, then on all rows of some of the values; only sets that pass
are measured on the whole table.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.tables import Shop

#: Rows of a table tried first, and the share of values tried next.
TRIAL_ROWS, TRIAL_VALUES = 100_000, 1 / 64
#: Up to so many conflicts may come from different values with one hash, so that they are looked at again with another.
FEW = 100


@dataclass(frozen=True)
class Identity:
    """What holds for an identifying set: ``full`` if it holds no NULL, ``copies`` if some rows are exact copies."""

    full: bool
    copies: bool


def column_counts(shop: Shop, tables: Iterable[str]) -> dict[str, tuple[int, dict[str, int]]]:
    """Per table its rows, and per column those that aren't NULL."""
    parts = [shop[t].agg(F.array(F.count("*"), *[F.count(F.col(c)) for c in shop[t].columns]).alias("n")).select(F.lit(t).alias("t"), "n")
             for t in tables]
    # One row per table comes back.
    return {r.t: (r.n[0], dict(zip(shop[r.t].columns, r.n[1:]))) for r in reduce(DataFrame.union, parts).collect()}


def _sampled(hashed, share: float):
    return F.pmod(hashed, F.lit(1 << 20)) < share * (1 << 20)


def _measured(shop: Shop, sets: list[tuple[str, tuple[str, ...]]], rows: dict[str, float], values: float = 1, seed: int = 0) -> dict:
    """Per set with a row without NULL in it: the values whose rows differ, and whether rows are copies.

    ``rows`` is the share of each table's rows to look at, ``values`` that of the values.
    """
    if not sets:
        return {}
    parts, names = [], {}
    for number, t in enumerate(dict.fromkeys(t for t, _ in sets)):
        table = shop[t]
        # Hashes pass over NULL, so that its place in the row counts, too.
        tried = table.select(F.xxhash64(*table.columns, *[F.col(c).isNull() for c in table.columns]).alias("r"),
                             F.array(*[F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(seed), c)) for c in table.columns]).alias("h"))
        if rows[t] < 1:
            tried = tried.where(_sampled(F.col("r"), rows[t]))
        # A set is known by the places of its first and last column, as one number.
        places = {table.columns.index(c[0]) * len(table.columns) + table.columns.index(c[-1]): c for of, c in sets if of == t}
        names |= {(number, place): (t, columns) for place, columns in places.items()}
        first, last = (F.get("h", at.cast("int")) for at in (F.floor(F.col("s") / len(table.columns)), F.col("s") % len(table.columns)))
        parts.append(tried.select("r", "h", F.explode(F.lit(list(places))).alias("s")).where(first.isNotNull() & last.isNotNull())
                     .select(F.lit(number).alias("t"), "s", F.xxhash64(first, last).alias("a"), "r"))
    found = reduce(DataFrame.union, parts)
    if values < 1:
        found = found.where(_sampled(F.col("a"), values))
    groups = found.groupBy("t", "s", "a").agg(F.count("*").alias("n"), F.min("r").alias("least"), F.max("r").alias("most"))
    counts = groups.groupBy("t", "s").agg(F.count_if(F.col("least") != F.col("most")).alias("conflicts"), F.max("n").alias("n"))
    # One row per column set comes back.
    return {names[r.t, r.s]: (r.conflicts, r.n > 1) for r in counts.collect()}


def identifying_sets(shop: Shop, tables: Iterable[str], width: int = 2,
                     counts: dict[str, tuple[int, dict[str, int]]] | None = None) -> dict[tuple[str, tuple[str, ...]], Identity]:
    """``{(table, columns): Identity}`` for the smallest sets on which no two different rows agree, rows with a NULL in it left out.

    At least one row must have no NULL in the set. Sets are in order of table, size and columns.
    """
    tables = list(tables)
    counts = counts or column_counts(shop, tables)
    share = {t: min(1.0, TRIAL_ROWS / max(counts[t][0], 1)) for t in tables}
    every = dict.fromkeys(tables, 1.0)
    found: dict[tuple[str, tuple[str, ...]], Identity] = {}
    for size in range(1, width + 1):
        sets = [(t, s) for t in tables for s in combinations([c for c in shop[t].columns if counts[t][1][c]], size)
                if not any((t, (c,)) in found for c in s)]
        measured = _measured(shop, sets, share)
        sets = [s for s in sets if not measured.get(s, (0,))[0]]
        large = [s for s in sets if share[s[0]] < 1]
        if large:
            tried = _measured(shop, large, every, TRIAL_VALUES)
            large = [s for s in large if not tried.get(s, (0,))[0]]
            whole = _measured(shop, large, every)
            again = _measured(shop, [s for s, (n, _) in whole.items() if 0 < n <= FEW], every, seed=1)
            measured = {s: m for s, m in measured.items() if share[s[0]] == 1} | whole | again
        for t, s in sets:
            conflicts, copies = measured.get((t, s), (1, False))
            if not conflicts:
                found[t, s] = Identity(all(counts[t][1][c] == counts[t][0] for c in s), copies)
    order = {t: i for i, t in enumerate(tables)}
    return dict(sorted(found.items(), key=lambda f: (order[f[0][0]], len(f[0][1]), [shop[f[0][0]].columns.index(c) for c in f[0][1]])))
