"""Quality rules whose cutoffs are certified to reject few good documents.

Every rule rejects documents whose signal lies above a cutoff. The cutoffs of
all signals get stricter together, level by level. Labelled documents decide
the level separately for each stratum (language): it is used only if an exact
binomial test shows that it rejects at most a given share of good documents.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import staged

SPACE = r"[\x20\x09-\x0D]"
#: Words per window of the repetition count.
WINDOW = 8
#: Signals by name, with one cutoff per level, from loose to strict. Fixed beforehand: the tests rely on it.
SIGNALS: dict[str, tuple[str, tuple[float, ...]]] = {
    "symbols per word": ("n_symbols / n_words", (2.0, 1.0, 0.7, 0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05)),
    "share of repeated lines": ("n_dup_lines / n_lines", (0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.45, 0.4, 0.35, 0.3)),
    "share of repeated words": ("n_repeat_words / n_words", (0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2)),
    "characters per word": ("word_chars / n_words", (20.0, 15.0, 12.0, 11.0, 10.0, 9.5, 9.0, 8.5, 8.0, 7.5)),
}
LEVELS = 10
#: Good documents that all cutoffs together may reject in a stratum, and the chance that any stratum exceeds it.
MAX_FALSE_REJECTION, RISK = 0.02, 0.05


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur at least twice in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(rows: Column) -> Column:
            def repeats(row: Column, k: Column) -> Column:
                return F.coalesce(F.get(rows, k - 1)["h"] == row["h"], F.lit(False)) | \
                    F.coalesce(F.get(rows, k + 1)["h"] == row["h"], F.lit(False))

            return F.array_sort(F.transform(F.filter(rows, repeats), lambda row: row["i"]))

        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(_let(ordered, places), start, lambda a, i: F.struct(
            (i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n")), lambda a: a["n"])

    windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
    return F.when(F.size(hashes) <= WINDOW, 0).otherwise(
        _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))))


def text_measures(text: Column) -> Column:
    """A struct of counts over a whole text; a NULL text has no words.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with
    a word), n_dup_lines (those equal to an earlier line), n_repeat_words.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    of_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _let(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).cast("long").alias("n_repeat_words")))
    of_lines = _let(lines, lambda a: F.struct(F.size(a).cast("long").alias("n_lines"),
                                              (F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines")))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return _let(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda m: F.struct(
        m["w"]["n_words"].alias("n_words"), m["w"]["word_chars"].alias("word_chars"), symbols.cast("long").alias("n_symbols"),
        m["l"]["n_lines"].alias("n_lines"), m["l"]["n_dup_lines"].alias("n_dup_lines"),
        m["w"]["n_repeat_words"].alias("n_repeat_words")))


def log_chance_of_at_most(k: Column, n: Column, p: float) -> Column:
    """The natural logarithm of P(Binomial(n, p) <= k), for k below the mean; 0 from there on."""
    odds = p / (1 - p)
    last = F.aggregate(F.sequence(F.lit(0), k), n * F.log(F.lit(1 - p)), lambda a, j: a + F.when(j == 0, 0.0).otherwise(
        F.log((n - j + 1) / F.greatest(j, F.lit(1)) * odds)))
    # Terms relative to the last and largest one, from k downwards.
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] * (k - i + 1) / (n - k + i) / odds
        return F.struct(F.when(i == 0, 1.0).otherwise(term).alias("term"), (a["sum"] + F.when(i == 0, 0.0).otherwise(term)).alias("sum"))

    return F.when(k >= n * p, 0.0).otherwise(last + F.log(F.aggregate(F.sequence(F.lit(0), k), start, add, lambda a: a["sum"])))


def first_rejecting_level() -> Column:
    """The loosest level at which a row of measures is rejected; ``LEVELS`` if none rejects it."""

    def of_signal(of: str, cutoffs: tuple[float, ...]) -> Column:
        value = F.try_divide(*map(F.col, of.split(" / ")))
        return F.lit(LEVELS) - F.size(F.filter(F.array(*map(F.lit, cutoffs)), lambda c: F.coalesce(value > c, F.lit(False))))

    return F.least(*[of_signal(*signal) for signal in SIGNALS.values()])


def certified_levels(measured: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, risk: float = RISK) -> DataFrame:
    """``(stratum, level)``: the strictest certified level; strata without one are absent.

    ``measured`` holds the measures of good labelled documents and their
    ``stratum``. A level applies the cutoffs of all signals at once, so each
    test has the whole ``max_false_rejection``. Levels are tested from loose
    to strict up to the first that fails, which needs no correction; ``risk``
    is divided among the strata (Bonferroni). So with a chance of at least
    1 - ``risk``, no stratum loses more than ``max_false_rejection`` of its
    good documents. With four strata, one needs 217 good labels for any level.
    """
    counts = (measured.groupBy("stratum", first_rejecting_level().alias("first")).count()
              .groupBy("stratum").agg(F.sum("count").alias("n"), F.collect_list(F.struct("first", "count")).alias("by")))
    tested = counts.select("stratum", "n", "by", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
    rejected = F.aggregate(F.filter("by", lambda x: x["first"] <= F.col("level")), F.lit(0).cast("long"), lambda a, x: a + x["count"])
    # One number: how many strata share the risk.
    strata = measured.agg(F.count_distinct(F.struct("stratum")).alias("strata")).scalar()
    chance = F.log(F.lit(risk) / F.greatest(strata, F.lit(1)))
    # Rejections grow with strictness, and the chance with them: what passes is a run from the loose end.
    return (tested.withColumn("k", rejected).where(log_chance_of_at_most(F.col("k"), F.col("n"), max_false_rejection) <= chance)
            .groupBy("stratum").agg(F.max("level").alias("level")))


def judged(measured: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION, risk: float = RISK) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    ``measured`` holds an ``id``, a ``stratum`` and the measures of
    ``text_measures``; ``labels`` the ids of documents known to be good. The
    base rule rejects texts of under 20 words and texts of which over 30 % of
    the words are in repeated windows; the certified levels reject more.
    """
    good = measured.join(labels.toDF("id").where("id is not null").distinct(), "id", "left_semi")
    levels = staged(certified_levels(good, max_false_rejection, risk).withColumnRenamed("stratum", "of"), "levels")
    return with_verdict(measured.join(levels, F.col("stratum").eqNullSafe(F.col("of")), "left").drop("of")).drop("level")


def with_verdict(rows: DataFrame) -> DataFrame:
    """``rows`` of measures and the certified ``level`` (NULL for none) with ``base_failed`` and ``kept``."""
    rejected = F.coalesce(first_rejecting_level() <= F.col("level"), F.lit(False))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.withColumn("base_failed", base).withColumn("kept", ~base & ~rejected)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """``(id, stratum, <measures>)`` per document, written once, since the levels and the verdicts both need it."""
    return staged(docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), text_measures(F.col(text_col)).alias("m"))
                  .select("id", "stratum", "m.*"), "measures")


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """``docs`` without the rows that the base rule or a certified level rejects.

    ``labels`` holds the ids of good documents, see ``judged``. Rows are written
    with their measures, so that no text is measured twice or shuffled.
    """
    rows = staged(docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"),
                              text_measures(F.col(text_col)).alias("m")).select("row", "id", "stratum", "m.*"), "measured-rows")
    good = rows.drop("row").join(labels.toDF("id").where("id is not null").distinct(), "id", "left_semi")
    levels = staged(certified_levels(good).withColumnRenamed("stratum", "of"), "levels")
    judged_rows = with_verdict(rows.join(levels, F.col("stratum").eqNullSafe(F.col("of")), "left"))
    return judged_rows.where("kept").select("row.*")
