"""Mix documents so that each source contributes a chosen share of the words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.sampling import dense_ids
from shoplens.session import staged

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: A source is repeated at most this often.
MAX_REPEATS = 3
#: Steps in which a source's cut is set: the words that it adds miss the fraction by one step's documents at most.
SLOTS = 1 << 16
#: Weights that sources take in turn, in order of their names.
WEIGHTS = (1, 2, 3)


def draw(id_col: str, text_col: str) -> Column:
    """A fixed pseudo-random number in [0, 1) for a document's id and text, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col), F.lit("mixing")), 11) / F.lit(float(1 << 53))


def word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)``: the words that each source should give to a mix as large as the input.

    Sources in code point order, NULL last, take ``weights`` in turn and share
    all words by weight. A target stops at ``max_repeats`` times its source's
    size; what is over goes to the others by weight, until no target is above.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.col("turn") - 1, F.lit(len(weights))).cast("int")
    sources = staged(dense_ids(sums, [F.col("source").asc_nulls_last()], "turn")
                     .select("source", "source_size", F.get(F.array(*map(F.lit, weights)), turn).alias("weight")), "sources")
    most = F.col("source_size") * max_repeats
    level, last = 0.0, -1.0
    while level > last:
        # One row comes back: what sources below the level leave over, for the weights of the rest.
        full = most < F.lit(level) * F.col("weight")
        left, weight = sources.agg(F.sum("source_size") - F.sum(F.when(full, most).otherwise(0)),
                                   F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        last, level = level, max(level, left / weight) if weight else level
    return sources.select("source", "source_size", F.least(most.cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def _slot() -> Column:
    return F.floor(F.col("draw") * SLOTS)


def with_cuts(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """``targets`` with ``whole`` copies of every document and the ``cut`` below which a draw adds one more.

    A document's draw falls below the cut with the fraction of the rate as its
    chance. Chance alone would let small sources miss their targets widely, so
    the cut is set where the documents below it have the words that are wanted.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = targets.withColumn("whole", F.floor(rate)).withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
    slots = sizes.groupBy(F.col("source").alias("of"), _slot().alias("slot")).agg(F.sum("size").alias("words"))
    below = slots.withColumn("words", F.sum("words").over(Window.partitionBy("of").orderBy("slot")))
    apart = F.abs(F.col("words") - F.col("wanted"))
    cuts = (below.join(rated, F.col("of").eqNullSafe(F.col("source"))).groupBy("source", "source_size", "target", "whole", "wanted")
            .agg(F.min(F.struct(apart.alias("apart"), (F.col("slot") + 1).alias("cut"))).alias("best")))
    return staged(cuts.select("source", "source_size", "target", "whole", F.when(F.col("best.apart") < F.col("wanted"), F.col("best.cut")).otherwise(0).alias("cut")), "cuts")


def copies() -> Column:
    """Copies of a document: the whole part of its source's rate, and one more if its draw lies below the cut."""
    return F.col("whole") + F.when(_slot() < F.col("cut"), 1).otherwise(0)


def mix_plan(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id",
             weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(id, source, size, source_size, target, copies)``: how often the mix takes each document.

    Rows that repeat id and text get the same number of copies.
    """
    sizes = staged(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
                               draw(id_col, text_col).alias("draw")), "sizes")
    targets = with_cuts(source_targets(sizes, weights, max_repeats), sizes).withColumnRenamed("source", "of")
    return sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", copies().alias("copies"))


def mix(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id",
        weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, perhaps never; the columns stay."""
    sizes = staged(docs.select(F.col(source_col).alias("source"), word_count(text_col).alias("size"), draw(id_col, text_col).alias("draw")), "sizes")
    targets = with_cuts(source_targets(sizes, weights, max_repeats), sizes)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.col(source_col).alias("of"),
                       draw(id_col, text_col).alias("draw"))
    taken = rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).select("row", copies().cast("int").alias("n"))
    return taken.where("n > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("n")))).select("row.*")
