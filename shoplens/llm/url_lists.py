"""Judge web captures by the block list as it stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.urls import host, path
from shoplens.session import staged

#: Entries and captures meet by entry and by spans of this many days, so an entry's history is never searched whole.
SPAN_DAYS = 32


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``(list, entry, since, until)`` from dated changes; ``until`` is exclusive and NULL while an entry stands.

    ``changes`` holds (list, entry, changed_at, listed): from ``changed_at`` on,
    the entry is on the list or not. Of changes at one time, a removal counts.
    Changes that repeat the state before them are merged. Rows with a NULL are ignored.
    """
    entry = Window.partitionBy("list", "entry").orderBy("changed_at")
    states = (changes.dropna(subset=["list", "entry", "changed_at", "listed"]).withColumn("entry", F.lower(F.trim("entry")))
              .groupBy("list", "entry", "changed_at").agg(F.min("listed").alias("listed")))
    turns = states.withColumn("before", F.lag("listed", 1, False).over(entry)).where("listed <> before")
    return (turns.select("list", "entry", F.col("changed_at").alias("since"), F.lead("changed_at").over(entry).alias("until"), "listed")
            .where("listed").drop("listed"))


def candidate_entries(url: Column) -> Column:
    """The entries that would cover an address: its host, every parent domain, and each with leading folders of the path.

    ``example.com`` covers its subdomains, ``example.com/a/`` all that is in that folder of that host.
    """
    labels = F.split(host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.split(F.regexp_replace(path(url), r"[^/]*$", ""), "/")
    inside = F.transform(F.sequence(F.lit(2), F.size(folders)), lambda i: F.concat(
        host(url), F.array_join(F.slice(folders, 1, i), "/")))
    return F.array_distinct(F.concat(domains, F.transform(inside, lambda p: F.lower(F.regexp_replace(p, "/*$", "/")))))


def _span(time: Column) -> Column:
    return F.floor(F.datediff(time, F.lit("1970-01-01").cast("date")) / SPAN_DAYS)


def entries_by_span(intervals: DataFrame, times: DataFrame) -> DataFrame:
    """``intervals`` once for each span that they touch and that one of ``times`` lies in.

    A stray date far off adds one span, not all those before it. There are
    fewer than 120,000 spans between the years 1 and 9999.
    """
    spans = times.select(F.collect_set(_span(F.col(times.columns[0])))).scalar()
    touched = F.filter("spans", lambda s: (s >= _span(F.col("since"))) & (F.col("until").isNull() | (s <= _span(F.col("until")))))
    return intervals.withColumn("spans", spans).withColumn("span", F.explode(touched)).drop("spans")


def judge_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """``(id, url, fetched_at, lists, entries, blocked)``: the lists and entries that covered each capture when it was fetched.

    Every capture gives one row, repeated ones too. Captures without a host
    or time match nothing and are not blocked.
    """
    rows = staged(captures.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                                  F.col(time_col).cast("timestamp").alias("at")), "captures")
    standing = staged(entries_by_span(validity_intervals(changes), rows.select("at")), "list-intervals")
    asked = rows.select("row", "at", _span(F.col("at")).alias("span"), F.explode(candidate_entries(F.col("url"))).alias("entry"))
    hits = (asked.join(standing, ["entry", "span"]).where((F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
            .groupBy("row").agg(F.array_sort(F.collect_set("list")).alias("lists"), F.array_sort(F.collect_set("entry")).alias("entries")))
    none = F.array().cast("array<string>")
    return rows.join(hits, "row", "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("at").alias(time_col), F.coalesce("lists", none).alias("lists"),
        F.coalesce("entries", none).alias("entries"), F.col("lists").isNotNull().alias("blocked"))
