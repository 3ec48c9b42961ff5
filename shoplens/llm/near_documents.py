"""Near-copies among documents: an n-gram Jaccard join that returns classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.similar import band_rows, candidate_groups, digest, may_match, verified_links
from shoplens.operators.components import components_of_links
from shoplens.session import staged

#: Words per shingle and the least Jaccard similarity of a link.
WORDS, THRESHOLD = 5, 0.8
#: A pair at the threshold shares one of 20 bands of 6 MinHash values with a chance of 99.8 %.
BANDS, ROWS = 20, 6


def text_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                 threshold: float = THRESHOLD) -> DataFrame:
    """``(key, class_id, class_key, n_links, n_copies)`` per different text with a word.

    Two texts are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``threshold``; linked texts form a class,
    directly or through a chain. ``class_id`` is the least id in the class
    (NULL if all are NULL) and ``class_key`` its least text with that id.
    ``n_links`` counts the other texts that the text is linked to, ``n_copies``
    the documents that hold the text.
    """
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
             .select("id", digest("text").alias("key"), "text"))
    pairs = texts.select("key", "text")
    groups = candidate_groups(staged(band_rows(pairs, words, "word", BANDS, ROWS), "signatures"))
    links = verified_links(pairs, groups, words, "word", threshold)
    classes = components_of_links(links, "key", "root").toDF("key", "cls")
    known = staged(texts.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("n_copies"))
                   .join(links.groupBy("key").agg(F.sum("links").alias("n_links")), "key", "left")
                   .join(classes, "key", "left")
                   .select("key", "id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                           F.coalesce("cls", "key").alias("cls")), "texts")
    first = F.min(F.struct(F.col("id").isNull(), "id", "key"))
    heads = staged(known.groupBy("cls").agg(first.alias("f")).select("cls", F.col("f.id").alias("class_id"),
                                                                     F.col("f.key").alias("class_key")), "classes")
    return staged(known.join(heads, "cls").select("key", "class_id", "class_key", "n_links", "n_copies"), "text-classes")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                threshold: float = THRESHOLD) -> DataFrame:
    """``(id, class_id, n_links, n_copies)``: one row per document.

    Documents with the same ``class_id`` are copies or near-copies of each
    other, see ``text_classes``. A document without a word (NULL text
    included) is alone: its class is its own id, with no link and one copy.
    Repeated rows count as copies.
    """
    classes = text_classes(docs, id_col, text_col, words, threshold)
    keyed = docs.select(F.col(id_col).alias("id"), digest(text_col).alias("key"))
    known = F.col("n_copies").isNotNull()
    return keyed.join(classes, "key", "left").select(
        F.col("id").alias(id_col), F.when(known, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                     threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each class: the one with the least id.

    Equal texts without a word are copies here, missing texts too: one of them stays.
    Only documents whose text has copies or near-copies are shuffled.
    """
    gone = text_classes(docs, id_col, text_col, words, threshold).where("key <> class_key").select("key", F.lit(True).alias("gone"))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), F.col(id_col).alias("id"),
                       F.coalesce(digest(text_col), F.lit(b"")).alias("key"))
    first = F.min(F.struct(F.col("id").isNull(), "id"))["id"]
    shared = staged(rows.groupBy("key").agg(first.alias("first"), F.count("*").alias("n")).join(gone, "key", "left")
                    .where("n > 1 or gone").select("key", "first", "gone"), "copied-texts")
    split = rows.withColumn("touched", may_match("key", shared))
    found = split.where("touched").join(shared.withColumn("known", F.lit(True)), "key", "left")
    one_each = found.where("known is null or (gone is null and id <=> first)").dropDuplicates(["key"])
    return split.where("not touched").select("doc.*").union(one_each.select("doc.*"))
