"""Resolve "not modified" records of a web archive to the responses that they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.urls import canonical
from shoplens.session import staged

#: Header fields that describe the stored body. A "not modified" answer may update any field but these.
BODY_FIELDS = ("content-encoding", "content-length", "content-md5", "content-range", "content-type", "transfer-encoding")
#: Captures of one address are ordered within spans of this many hours, then across them, so none is sorted in one task.
SPAN_HOURS = 24


def lower_names(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ only in case, one stays."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.filter(entries, lambda e: e["key"] == n)[0]["value"]))


def validators_agree(old: Column, new: Column) -> Column:
    """Whether a "not modified" answer can be about the stored response, by the validators that both have.

    Entity tags are compared weakly and decide alone; else the dates of last
    modification must be equal. Without a common validator the answer is taken on trust.
    """
    tags = [F.regexp_replace(F.try_element_at(h, F.lit("etag")), "^W/", "") for h in (old, new)]
    dates = [F.try_element_at(h, F.lit("last-modified")) for h in (old, new)]
    return F.coalesce(tags[0] == tags[1], dates[0] == dates[1], F.lit(True))


def merged_headers(old: Column, new: Column) -> Column:
    """The stored headers, updated by the permitted fields of a "not modified" answer."""
    permitted = F.map_filter(new, lambda name, _: ~name.isin(*BODY_FIELDS))
    return F.map_concat(F.map_filter(old, lambda name, _: ~F.array_contains(F.map_keys(permitted), name)), permitted)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``(record_id, url, fetched_at, response_id, outcome, headers)``: one row per "not modified" record.

    ``records`` holds (record_id, url, fetched_at, status, headers), with a
    status of 200 for full responses and 304 for revisits. A revisit belongs
    to the latest full response that is earlier and has the same canonical
    address; of responses at one time, to that with the largest id.
    ``outcome`` is "resolved", "changed" if the validators contradict that
    response, or "unknown" if there is none; ``headers`` are merged if resolved
    and the revisit's own otherwise. Addresses or times that are NULL match nothing.
    """
    nothing = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>"))
    moment = F.col("fetched_at").cast("timestamp")
    rows = staged(records.where("status in (200, 304)").select(
        F.monotonically_increasing_id().alias("row"), "record_id", "url", moment.alias("fetched_at"), "status",
        canonical(F.col("url")).alias("page"), F.unix_micros(moment).alias("at"),
        F.floor(F.unix_timestamp(moment) / (3600 * SPAN_HOURS)).alias("span"),
        lower_names(F.coalesce("headers", nothing)).alias("headers")), "records")
    placed = rows.where("page is not null and at is not null").select(
        "row", "page", "span", "at", "status", F.when(F.col("status") == 200, F.struct("at", "record_id", "row")).alias("full"))
    # Across spans: one row per address and span, carried forward to the spans after it.
    before = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = staged(placed.groupBy("page", "span").agg(F.max("full").alias("last"))
                     .select("page", "span", F.max("last").over(before).alias("carried")), "spans")
    earlier = Window.partitionBy("page", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    matches = (placed.withColumn("near", F.max("full").over(earlier)).where("status = 304")
               .join(carried, ["page", "span"]).select(F.col("row").alias("of"), F.coalesce("near", "carried")["row"].alias("stored_row"))
               .where("stored_row is not null"))
    stored = rows.select(F.col("row").alias("stored_row"), F.col("record_id").alias("response_id"), F.col("headers").alias("stored"))
    answers = rows.where("status = 304").join(matches.join(stored, "stored_row"), F.col("row") == F.col("of"), "left")
    agree = validators_agree(F.col("stored"), F.col("headers"))
    outcome = F.when(F.col("of").isNull(), "unknown").when(agree, "resolved").otherwise("changed")
    return answers.select("record_id", "url", "fetched_at", "response_id", outcome.alias("outcome"),
                          F.when(outcome == "resolved", merged_headers(F.col("stored"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"))
