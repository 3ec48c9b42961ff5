"""A class-based bigram language model, learned from and applied to whole texts.

The probability of a word is that of its class after the last word's class,
times that of the word in its class. Classes come from exchange clustering:
every item moves to the class that most raises the likelihood of the text.
Items are the most frequent words, and for all other words their endings.
Then every other training word gets the class that best fits the classes of
its own neighbours; only words never seen in training keep the class of their
ending. Classes of frequent words are held in memory, those of others are
joined, so that tables in memory stay bounded while all words are covered.

Words are told apart by 63-bit codes. Texts are split into words twice, to
count them and to write each text as places in the table of held words; all
later steps read those numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.minhash import mix, shingles, text_slices
from shoplens.session import staged

#: Words that are items of their own, and groups of word endings for the rest.
WORDS, ENDINGS = 4096, 1024
#: At most this many frequent words have their counts and classes in every task; those of others are joined.
HELD_WORDS = 1 << 20
#: Words that a task gathers before it sends their counts on.
GATHERED = 1 << 20
CLASSES, PASSES = 64, 14
#: Strength of the backing off from class pairs to single classes.
BACKOFF = 50.0
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_END = 0  # the place, the item and the class of the end of a text


def word_codes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The codes of all words, and each text's offsets into them, for runs of texts.

    ASCII letters count in lower case; ASCII white space separates words. The
    last ten bits of a code come from the last three bytes of the word.
    """
    for _, data, offsets in text_slices(texts):
        data = _LOWER[data]
        hashes, bounds = shingles(data, offsets, 1, "word")
        last = ~_IS_SPACE[data]
        inner = np.zeros(len(data), bool)  # bytes that the same word goes on after
        inner[:-1] = last[:-1] & last[1:]
        ends = offsets[1:][offsets[1:] > 0] - 1
        inner[ends] = False
        at = np.flatnonzero(last & ~inner)
        tail = data[at].astype(np.uint64)
        for back in (1, 2):
            goes_on = at >= back
            for step in range(1, back + 1):
                goes_on = goes_on & inner[np.maximum(at - step, 0)]
            tail = tail * np.uint64(256) + np.where(goes_on, data[np.maximum(at - back, 0)], 0).astype(np.uint64)
        group = mix(tail) % np.uint64(ENDINGS)
        yield ((hashes >> np.uint64(1)) // np.uint64(ENDINGS) * np.uint64(ENDINGS) + group).astype(np.int64), bounds


def code_of(word: str) -> int:
    return int(next(word_codes(pa.array([word.encode()])))[0][0])


@dataclass
class Lexicon:
    """The most frequent words with their counts, and totals of all training tokens.

    A word's place is 1 + its rank; after the held words come places for the
    endings of all others. The first ``WORDS`` are items; ``others`` counts, by
    ending, the tokens of the rest.
    """

    codes: np.ndarray
    counts: np.ndarray
    others: np.ndarray
    ends: int
    tokens: int
    types: int

    def items(self) -> np.ndarray:
        """The item of every place."""
        own = min(WORDS, len(self.codes))
        return np.concatenate([np.arange(1 + own), 1 + WORDS + self.codes[own:] % ENDINGS, 1 + WORDS + np.arange(ENDINGS)])


def word_counts(texts: DataFrame) -> DataFrame:
    """``(code, n)`` over a column of texts; the ends of texts are counted under -1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["code", "n"])

        for batch in batches:
            held.append(np.full(len(batch), -1))
            for codes, _ in word_codes(batch.column(0)):
                held.append(codes)
                if sum(map(len, held)) > GATHERED:
                    yield rows()
        if held:
            yield rows()

    return texts.mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def read_lexicon(counts: DataFrame) -> Lexicon:
    """Collects the most frequent words and one row per ending group.

    Words of like frequency are held together or not at all, so that the table
    needs no sorting; there are at most ``HELD_WORDS``.
    """
    words = counts.where("code >= 0")
    level = F.floor(F.log2("n") * 8)
    least, room = None, HELD_WORDS
    for row in sorted(words.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(), reverse=True):
        room -= row.words
        if room < 0:
            break
        least = row.level
    top = words.where(level >= F.lit(least)).toArrow()
    codes, n = top["code"].to_numpy(), top["n"].to_numpy()
    order = np.lexsort((codes, -n))
    codes, n = codes[order], n[order]
    others, types = np.zeros(ENDINGS), 0
    for group, total, kinds in words.groupBy(F.col("code") % ENDINGS).agg(F.sum("n"), F.count("*")).collect():
        others[group] = total
        types += kinds
    ends = counts.where("code = -1").agg(F.sum("n")).first()[0] or 0
    tokens = int(others.sum()) + ends
    np.subtract.at(others, codes[:WORDS] % ENDINGS, n[:WORDS])
    return Lexicon(codes, n, others, ends, tokens, types + (ends > 0))


def placed_texts(docs: DataFrame, lexicon: Lexicon, id_col: str, text_col: str, learn: Column) -> DataFrame:
    """``(row, id, learn, places, loose)``: each text as the places of its words and its end, and the codes of words not held."""
    order = np.argsort(lexicon.codes)
    table = docs.sparkSession.sparkContext.broadcast((lexicon.codes[order], order.astype(np.int32)))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.col(text_col).cast("binary").alias("text"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks = table.value
        for batch in batches:
            places, loose = [], []
            for codes, bounds in word_codes(batch.column(3)):
                at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
                held = known[at] == codes if len(known) else np.zeros(len(codes), bool)
                found = (1 + len(known) + codes % ENDINGS).astype(np.int32)
                found[held] = 1 + ranks[at[held]]
                for a, b in zip(bounds[:-1], bounds[1:]):
                    places.append(np.append(found[a:b], np.int32(_END)).tobytes())
                    loose.append(codes[a:b][~held[a:b]].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(places, pa.binary()), pa.array(loose, pa.binary())],
                                             ["row", "id", "learn", "places", "loose"])

    kind = rows.schema["id"].dataType.simpleString()
    return staged(rows.mapInArrow(place, f"row bigint, id {kind}, learn boolean, places binary, loose binary"), "placed-texts")


def numbers(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a column of bytes, and each row's offsets into them."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return np.frombuffer(data.tobytes(), kind), (offsets - offsets[0]) // np.dtype(kind).itemsize


def walk(places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places of all texts in a row, with an end before the first, and where each text's steps start.

    Every text stands between two ends, so each two neighbours are a step of a text.
    """
    found, offsets = numbers(places, np.int32)
    return np.concatenate([[_END], found]), offsets


def item_pairs(placed: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(item, after, n)``: how often one item follows another in the texts."""
    size = 1 + WORDS + ENDINGS
    items = placed.sparkSession.sparkContext.broadcast(lexicon.items())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

        for batch in batches:
            path = items.value[walk(batch.column(0))[0]]
            held.append(path[:-1] * size + path[1:])
            if sum(map(len, held)) > GATHERED:
                yield rows()
        if held:
            yield rows()

    pairs = placed.select("places").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    return pairs.select(F.floor(F.col("pair") / size).cast("int").alias("item"), (F.col("pair") % size).cast("int").alias("after"), "n")


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_class(pairs: np.ndarray, old: int, before: np.ndarray, after: np.ndarray, own: float) -> int:
    """Move an item out of ``pairs``, the counts of class pairs, and into the class that suits it best.

    ``before`` and ``after`` count the classes of its neighbours on either
    side, ``own`` its pairs with itself. Updates ``pairs``.
    """
    pairs[:, old] -= before
    pairs[old] -= after
    pairs[old, old] -= own
    rows, columns, middle = pairs.sum(axis=1), pairs.sum(axis=0), np.diag(pairs)
    gain = (_xlogx(pairs + before[:, None]) - _xlogx(pairs)).sum(axis=0) + (_xlogx(pairs + after) - _xlogx(pairs)).sum(axis=1)
    gain += _xlogx(middle + before + after + own) + _xlogx(middle) - _xlogx(middle + before) - _xlogx(middle + after)
    gain -= _xlogx(rows + after.sum() + own) - _xlogx(rows) + _xlogx(columns + before.sum() + own) - _xlogx(columns)
    new = 1 + int(np.argmax(gain[1:]))
    pairs[:, new] += before
    pairs[new] += after
    pairs[new, new] += own
    return new


def exchange_classes(pairs: DataFrame, order: np.ndarray, classes: int = CLASSES, passes: int = PASSES) -> tuple[np.ndarray, np.ndarray]:
    """The class of every item, and the counts of class pairs.

    ``order`` lists items from frequent to rare, which sets the first classes.
    Items with all their neighbours stay in the same task over all passes; each
    task moves its items one by one against its own copy of the class pairs.
    Half of the items may move in a pass, so that neighbours don't swap places
    for ever. An item has at most as many neighbours as there are items.
    """
    spark = pairs.sparkSession
    place = np.zeros(1 + WORDS + ENDINGS, np.int64)
    place[order] = 1 + np.arange(len(order)) % (classes - 1)
    place[_END] = _END
    side = F.collect_list(F.struct("other", "n"))
    sides = pairs.select("item", F.col("after").alias("other"), "n", F.lit(True).alias("later")).union(
        pairs.select("after", "item", "n", F.lit(False)))
    lists = staged(sides.where("item <> 0").groupBy("item").pivot("later", [False, True]).agg(side).toDF("item", "before", "after"), "neighbours")

    def class_pairs() -> np.ndarray:
        known = spark.sparkContext.broadcast(place)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(classes * classes)
            for b in batches:
                at = known.value[b.column(0)] * classes + known.value[b.column(1)]
                total += np.bincount(at, b.column(2), classes * classes)
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found].astype(np.int64))], ["at", "n"])

        out = np.zeros(classes * classes)
        for at, n in pairs.mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n")).collect():
            out[at] = n
        return out.reshape(classes, classes)

    for turn in range(passes):
        state = spark.sparkContext.broadcast((place, class_pairs()))

        def move(batches: Iterator[pa.RecordBatch], state=state, turn=turn) -> Iterator[pa.RecordBatch]:
            known, matrix = state.value[0], state.value[1].copy()
            for batch in batches:
                items, found = batch.column(0).to_pylist(), []
                for i, item in enumerate(items):
                    if item % 2 != turn % 2:
                        found.append(int(known[item]))
                        continue
                    near, own = [], 0.0
                    for side in (batch.column(1)[i].values, batch.column(2)[i].values):
                        other, n = (np.asarray(c, np.int64) for c in side.flatten())
                        own = float(n[other == item].sum())
                        near.append(np.bincount(known[other[other != item]], n[other != item], classes))
                    found.append(best_class(matrix, int(known[item]), near[0], near[1], own))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int32())], ["item", "cls"])

        place = place.copy()
        for item, cls in lists.mapInArrow(move, "item int, cls int").collect():
            place[item] = cls
    return place, class_pairs()


def step_chances(pairs: np.ndarray) -> np.ndarray:
    """Decimal logarithms of the chance of each class after each class."""
    columns = pairs.sum(axis=0)
    single = (columns + 0.5) / (columns.sum() + 0.5 * len(pairs))
    return np.log10((pairs + BACKOFF * single) / (pairs.sum(axis=1, keepdims=True) + BACKOFF))


def further_words(placed: DataFrame, lexicon: Lexicon, place: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """``(word, n, cls)`` for every word of the texts that is no item of its own.

    ``word`` is the code of the word, or minus its place if it is held. The
    class is the one under which the word's occurrences are most likely, given
    the classes of ``place`` before and after each of them.
    """
    context, classes = placed.sparkSession.sparkContext, len(pairs)
    first = 1 + min(WORDS, len(lexicon.codes))
    loose_from = 1 + len(lexicon.codes)
    class_of = context.broadcast(place[lexicon.items()].astype(np.uint8))
    steps = step_chances(pairs)
    # What a neighbour before, or after, says about each class.
    fit_of = context.broadcast((np.concatenate([steps, steps.T]), np.log10(pairs.sum(axis=0) + 1)))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def rows() -> pa.RecordBatch:
            words, near = (np.concatenate(c) for c in zip(*held))
            held.clear()
            order = np.argsort(words, kind="stable")
            words = words[order]
            starts = np.flatnonzero(np.diff(words, prepend=words[:1] - 1))
            ends = pa.py_buffer(np.append(starts, len(words)).astype(np.int32) * 2)
            sides = pa.Array.from_buffers(pa.binary(), len(starts), [None, ends, pa.py_buffer(near[order])])
            return pa.RecordBatch.from_arrays([pa.array(words[starts]), sides], ["word", "near"])

        for batch in batches:
            path, _ = walk(batch.column(0))
            at = np.flatnonzero(path >= first)
            words = -path[at].astype(np.int64)
            words[path[at] >= loose_from] = numbers(batch.column(1), np.int64)[0]
            near = class_of.value[path]
            held.append((words, np.stack([near[at - 1], near[at + 1] + np.uint8(classes)], axis=1)))
            if sum(len(w) for w, _ in held) > GATHERED:
                yield rows()
        if sum(len(w) for w, _ in held):
            yield rows()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by word; one word's neighbours are summed over any number of rows."""
        fits, sizes = fit_of.value

        def rows(words: np.ndarray, sides: np.ndarray) -> pa.RecordBatch:
            times = sides[:, :classes].sum(axis=1)
            best = 1 + np.argmax((sides @ fits - times[:, None] * sizes)[:, 1:], axis=1)
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(times), pa.array(best.astype(np.int32))], ["word", "n", "cls"])

        word, sums = np.empty(0, np.int64), np.zeros((0, 2 * classes), np.int64)
        for batch in (b.slice(at, 5000) for b in batches for at in range(0, len(b), 5000)):
            near, offsets = numbers(batch.column(1), np.uint8)
            words = np.concatenate([word, np.asarray(batch.column(0))])
            new = np.diff(words, prepend=words[:1] - 1) != 0
            group = np.cumsum(new) - 1
            sides = np.bincount(np.repeat(group[len(word):], np.diff(offsets)) * 2 * classes + near, minlength=int(new.sum()) * 2 * classes)
            sides = sides.reshape(-1, 2 * classes)
            sides[:len(sums)] += sums
            word, sums = words[-1:], sides[-1:]
            yield rows(words[new][:-1], sides[:-1])
        yield rows(word, sums)

    sides = placed.select("places", "loose").mapInArrow(gather, "word bigint, near binary").repartition("word").sortWithinPartitions("word")
    return staged(sides.mapInArrow(choose, "word bigint, n bigint, cls int"), "further-words")


#: A step from class a to class b; ``before`` and ``word`` are the words whose classes are yet to be joined.
STEP = "a:int, before:bigint, b:int, word:bigint"


def open_steps(path: np.ndarray, classes: np.ndarray, loose: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Which steps of ``path`` lead from or to a word that is not held, and the columns of ``STEP`` for them."""
    words = np.zeros(len(path), np.int64)
    words[loose] = codes
    at = np.flatnonzero(loose[:-1] | loose[1:])
    ends = [(pa.array(classes[i].astype(np.int32)), pa.array(words[i], mask=~loose[i])) for i in (at, at + 1)]
    return at, [*ends[0], *ends[1]]


def closed_steps(steps: DataFrame, words: DataFrame) -> DataFrame:
    """``steps`` with the joined classes in ``a`` and ``b``, and the count of ``word`` in ``seen``; unknown words keep theirs.

    Only steps with a word to join are shuffled for it.
    """
    of = words.where("word >= 0").select(F.col("word").alias("key"), "cls", F.col("n").alias("seen"))
    steps = steps.withColumn("seen", F.lit(None).cast("bigint"))
    for side, cls in (("before", "a"), ("word", "b")):
        joined = (steps.where(F.col(side).isNotNull()).drop("seen").join(of, F.col(side) == F.col("key"), "left")
                  .withColumn(cls, F.coalesce("cls", cls)).select(steps.columns))
        steps = joined.union(steps.where(F.col(side).isNull()))
        if side == "before":
            steps = steps.withColumn("seen", F.lit(None).cast("bigint"))
    return steps


def class_pairs(placed: DataFrame, place: np.ndarray, words: DataFrame, classes: int = CLASSES) -> np.ndarray:
    """How often a class follows another in the texts; ``place`` holds the class of every place."""
    known = placed.sparkSession.sparkContext.broadcast(place)
    names = ["a", "before", "b", "word", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes, np.int64)
        for batch in batches:
            path, _ = walk(batch.column(0))
            cls, loose = known.value[path], path >= len(known.value) - ENDINGS
            at, columns = open_steps(path, cls, loose, numbers(batch.column(1), np.int64)[0])
            steps = np.bincount(cls[:-1] * classes + cls[1:], minlength=classes * classes)
            total += steps - np.bincount(cls[at] * classes + cls[at + 1], minlength=classes * classes)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.ones(len(at), np.int64))], names)
        found = np.flatnonzero(total)
        none = pa.nulls(len(found), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array((found // classes).astype(np.int32)), none, pa.array((found % classes).astype(np.int32)), none,
                                          pa.array(total[found])], names)

    steps = staged(placed.select("places", "loose").mapInArrow(count, STEP.replace(":", " ") + ", n bigint"), "open-steps")
    out = np.zeros((classes, classes))
    for a, b, n in closed_steps(steps, words).groupBy("a", "b").agg(F.sum("n")).collect():
        out[a, b] = n
    return out


@dataclass
class ClassModel:
    """What a task needs to score texts: the class of every place, and decimal logarithms.

    ``steps`` are the chances of class after class, ``sizes`` the sums of
    count + 1 over the words of a class, ``known`` the count + 1 of every place.
    The unknown words with the same ending count as one word.
    """

    place: np.ndarray
    steps: np.ndarray
    sizes: np.ndarray
    known: np.ndarray


def fit(placed: DataFrame, lexicon: Lexicon) -> tuple[ClassModel, DataFrame]:
    """A model of placed texts, and ``(word, n, cls)`` for their words that are no items of their own."""
    pairs = staged(item_pairs(placed, lexicon), "item-pairs")
    own = lexicon.counts[:WORDS]
    held = np.concatenate([[0.0], own, np.zeros(WORDS - len(own)), lexicon.others])
    order = np.argsort(-held[1:], kind="stable") + 1
    items, first_pairs = exchange_classes(pairs, order)
    words = further_words(placed, lexicon, items, first_pairs)
    place = items[lexicon.items()].astype(np.int64)
    rest = words.where("word < 0").select("word", "cls").toArrow()
    place[-rest["word"].to_numpy()] = rest["cls"].to_numpy()
    sizes = np.bincount(items[1:1 + len(own)], own + 1.0, CLASSES) + np.bincount(items[1 + WORDS:], minlength=CLASSES)
    for cls, n in words.groupBy("cls").agg(F.sum(F.col("n") + 1)).collect():
        sizes[cls] += n
    sizes[_END] = 1  # the end is alone in its class
    known = np.concatenate([[0.0], np.log10(lexicon.counts + 1.0), np.zeros(ENDINGS)])
    return ClassModel(place, step_chances(class_pairs(placed, place, words)), np.log10(np.maximum(sizes, 1)), known), words


def score(placed: DataFrame, lexicon: Lexicon, model: ClassModel, words: DataFrame) -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` of placed texts; ``words`` are those from ``fit``."""
    spark = placed.sparkSession
    shared = spark.sparkContext.broadcast(model)
    end = float(np.log10(lexicon.ends + 1))
    chances = model.steps - model.sizes

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        chance = m.steps - m.sizes
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, len(b), 1000)):
            path, offsets = walk(batch.column(2))
            cls, loose = m.place[path], path >= len(m.place) - ENDINGS
            at, columns = open_steps(path, cls, loose, numbers(batch.column(3), np.int64)[0])
            steps = chance[cls[:-1], cls[1:]]
            steps[at] = 0
            starts = offsets[:-1]
            tokens = np.diff(offsets)
            sums = [np.add.reduceat(x, starts) for x in (loose[1:].astype(np.int64), m.known[path[1:]], steps)]
            bounds = pa.array(np.searchsorted(at, offsets).astype(np.int32))
            opened = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, ["a", "before", "b", "word"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens), pa.array(tokens - 1 - sums[0]),
                                              pa.array(sums[1]), pa.array(sums[2]), opened],
                                             ["row", "id", "n_tokens", "n_held", "held", "model", "open"])

    kind = placed.schema["id"].dataType.simpleString()
    parts = staged(placed.select("row", "id", "places", "loose").mapInArrow(
        apply, f"row bigint, id {kind}, n_tokens bigint, n_held bigint, held double, model double, "
               f"open array<struct<{STEP}>>"), "scored-texts")
    # One row per pair of classes.
    table = spark.createDataFrame([(a, b, float(c)) for (a, b), c in np.ndenumerate(chances)], "a int, b int, chance double")
    joined = (closed_steps(parts.select("row", F.inline("open")), words).join(F.broadcast(table), ["a", "b"])
              .groupBy("row").agg(F.count("seen").alias("n_joined"), F.sum("chance").alias("chance"),
                                  F.sum(F.log10(F.coalesce("seen", F.lit(0)) + 1)).alias("joined")))
    more = F.coalesce("joined", F.lit(0.0))
    return parts.drop("open").join(joined, "row", "left").select(
        "id", "n_tokens",
        (F.col("n_held") + F.coalesce("n_joined", F.lit(0)) + F.lit(int(lexicon.ends > 0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("held") + more + end - F.col("n_tokens") * log10(lexicon.tokens + lexicon.types + 1)).alias("base_score"),
        (F.col("model") + F.col("held") + more + F.coalesce("chance", F.lit(0.0))).alias("score"))


def learn_and_score(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, train_tokens, base_score, score)`` of every whole text, by a model of those where ``learn`` is true.

    Tokens are the words and one end; ``n_known`` were seen in training.
    ``score`` is the decimal logarithm of the text's probability under the
    model, ``base_score`` under single words with add-one smoothing. A NULL
    text is empty: only its end counts. Without any text to learn from, every
    word is unknown; an empty table gives no rows.
    """
    counts = staged(word_counts(docs.where(learn).select(F.col(text_col).cast("binary").alias("text"))), "word-counts")
    lexicon = read_lexicon(counts)
    placed = placed_texts(docs, lexicon, id_col, text_col, learn)
    model, words = fit(placed.where("learn"), lexicon)
    return score(placed, lexicon, model, words).withColumnRenamed("id", id_col)
