"""Repair the order of speakers in conversations at the least cost.

A well-formed conversation is ``(system? (user assistant)+)?``. Its rows may be
kept, given the other role, deleted, or joined by empty turns. Partial repairs
are items of a weighted deduction system: an item says that the first i steps
are repaired and who speaks next, and a rule joins it with the edit of one more
step. Items wait on an agenda and are settled lightest first (Knuth's
generalisation of Dijkstra's algorithm). A weight is (cost, steps, edits): a
rule only adds cost or steps, so no item gets lighter after it is settled, and
the search ends with the first complete repair.

Conversations are sorted over all tasks, so that a very long one is cut into
pieces. A piece is one step of a second, small deduction per conversation, whose
rules join the piece's own lightest repairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import staged

#: What an edit costs. A truncated turn that stays costs extra.
RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Rows of a piece.
PIECE = 512
#: Who may speak next: anyone but the assistant (at the start), a user after the system turn, an assistant, a user after an answer.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ANSWER = range(4)
STATES, COMPLETE = (START, AFTER_SYSTEM, AFTER_USER, AFTER_ANSWER), (START, AFTER_ANSWER)
#: The state after the turn that is due, and its role.
_DUE = {s: (AFTER_ANSWER, "assistant") if s == AFTER_USER else (AFTER_USER, "user") for s in STATES}
_KEPT = {(START, "s"): AFTER_SYSTEM, **{(s, "u"): AFTER_USER for s in STATES if s != AFTER_USER}, (AFTER_USER, "a"): AFTER_ANSWER}
#: Characters that count as white space.
BLANKS = " \t\n\x0b\x0c\r"
_LEGAL = {"su", "ua", "au"}

Edits = dict[int, list[tuple[int, str, int]]]


def _row_edits(initial: str, fault: str | None) -> Edits:
    """Per state, the (cost, edit, next state) of each way to treat a row."""
    out: Edits = {s: [(DELETE, "D", s)] for s in STATES}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        for s in STATES:
            out[s].append((RETYPE + extra, "R", _DUE[s][0]))
            if (s, initial) in _KEPT:
                out[s].append((extra, "K", _KEPT[s, initial]))
    return out


_ROW_EDITS = {(i, f): _row_edits(i, f) for i in ("s", "u", "a", "") for f in (None, "blank", "duplicate", "truncated")}


def lightest(steps: list[Edits], entry: int, goals: tuple[int, ...], inserts: bool, first_only: bool) -> dict[int, tuple[int, str, list[int]]]:
    """Per final state in ``goals`` its lightest (cost, edits, state before each step); ties go to the least edits by code point.

    With ``first_only`` the search ends at the lightest of them all.
    """
    agenda, settled, found = [(0, 0, "", entry, entry)], {}, {}
    while agenda:
        cost, i, edits, state, before = heappop(agenda)
        if (i, state) in settled:
            continue
        settled[i, state] = before
        if i == len(steps):
            if state in goals:
                found[state] = cost, edits
                if first_only or len(found) == len(goals):
                    break
        else:
            for more, edit, after in steps[i][state]:
                heappush(agenda, (cost + more, i + 1, edits + edit, after, state))
        if inserts:
            heappush(agenda, (cost + INSERT, i, edits + "I", _DUE[state][0], state))
    out = {}
    for state, (cost, edits) in found.items():
        entries, s = [], state
        if not inserts:
            for i in range(len(steps), 0, -1):
                s = settled[i, s]
                entries.append(s)
        out[state] = cost, edits, entries[::-1]
    return out


def edited(roles: list[str], texts: list[str], entry: int, edits: str) -> list[dict]:
    """The turns that are left after ``edits``, starting in state ``entry``."""
    out, state, row = [], entry, 0
    for edit in edits:
        due, role = _DUE[state]
        if edit == "I":
            out.append({"role": role, "text": "", "edit": edit})
            state = due
            continue
        if edit == "R":
            out.append({"role": role, "text": texts[row], "edit": edit})
            state = due
        elif edit == "K":
            out.append({"role": roles[row], "text": texts[row], "edit": edit})
            state = _KEPT[state, roles[row][:1]]
        row += 1
    return out


def faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv, turn, role, text) with ``digest`` of the text and ``fault``: blank, duplicate, truncated or NULL.

    A turn is a duplicate if an earlier one of its conversation has its role and text.
    """
    ended = F.rtrim("text", F.lit(BLANKS))
    keyed = turns.withColumn("digest", F.md5(F.col("text").cast("binary")))
    earlier = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    return keyed.withColumn("fault", F.when(ended == "", "blank").when(earlier, "duplicate")
                            .when(~F.right(ended, F.lit(1)).isin(".", "!", "?"), "truncated"))


_TURN = pa.struct([("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
_WAY = pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
_FIELDS = {"place": pa.int64(), "whole": pa.bool_(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64(),
           "initials": pa.string(), "ways": pa.list_(_WAY), "turns": pa.list_(_TURN)}
_SQL = ("place bigint, whole boolean, blank bigint, duplicate bigint, truncated bigint, illegal bigint, initials string, "
        "ways array<struct<entry:int,exit:int,cost:bigint,edits:string>>, turns array<struct<role:string,text:string,edit:string>>")


def _piece(roles: list[str], texts: list[str], found: list[str | None], place: int, whole: bool) -> dict:
    """A piece with its lightest repairs; a whole conversation is repaired at once."""
    initials = [r[:1] for r in roles]
    steps = [_ROW_EDITS[i if i in ("s", "u", "a") else "", f] for i, f in zip(initials, found)]
    ways = [{"entry": entry, "exit": exit_, "cost": cost, "edits": edits} for entry in (STATES if not whole else (START,))
            for exit_, (cost, edits, _) in lightest(steps, entry, COMPLETE if whole else STATES, True, whole).items()]
    turns = edited(roles, texts, START, ways[0]["edits"]) if whole else [{"role": r, "text": t, "edit": None} for r, t in zip(roles, texts)]
    return {"place": place, "whole": whole, **{f: found.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:])),
            # An empty role is a speaker of its own at a piece's border.
            "initials": (initials[0] or "?") + (initials[-1] or "?"), "ways": ways, "turns": turns}


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, dict]]:
    """Cut sorted rows into pieces. The first and the last conversation of a task may go on in another one."""
    place = TaskContext.get().partitionId() << 32
    current, first, cut = None, True, False
    roles, texts, found = [], [], []
    for batch in batches:
        for conv, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if roles and (conv != current or len(roles) == PIECE):
                cut = cut or conv == current
                yield current, _piece(roles, texts, found, place, not (first or cut))
                place += 1
                roles, texts, found = [], [], []
                if conv != current:
                    first = cut = False
            current = conv
            roles.append(role)
            texts.append(text)
            found.append(fault)
    if roles:
        yield current, _piece(roles, texts, found, place, False)


def _stitched(pieces: pd.DataFrame) -> pd.DataFrame:
    """Choose one way through each piece of a conversation."""
    pieces = pieces.sort_values("place")
    steps = [{s: [(w["cost"], w["edits"], w["exit"]) for w in ways if w["entry"] == s] for s in STATES} for ways in pieces.ways]
    (state, (_, _, entries)), = lightest(steps, START, COMPLETE, False, True).items()
    exits = [*entries[1:], state]
    chosen = [next(w for w in ways if (w["entry"], w["exit"]) == pair) for ways, pair in zip(pieces.ways, zip(entries, exits))]
    borders = [a[1] + b[0] not in _LEGAL for a, b in zip(pieces.initials, pieces.initials[1:])]
    return pd.DataFrame({"place": pieces.place, "entry": entries, "cost": [w["cost"] for w in chosen], "edits": [w["edits"] for w in chosen],
                         "border": [*map(int, borders), 0]})


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(report, repaired)``: what is wrong with each conversation, and its turns after the cheapest repair.

    Turns are ordered by number (NULL first), then role and text digest. NULL
    roles and texts count as empty. ``report`` has per conversation the turn
    numbers missing between its least and greatest (``gaps``), its ``blank``,
    ``duplicate`` and ``truncated`` turns, neighbours whose roles may not follow
    each other (``illegal``), the ``cost`` of the repair and its ``edits``: K
    kept, R given the role that is due, D deleted, I an empty turn inserted.
    ``repaired`` has (conv_col, place, role, text, edit), in order of ``place``;
    a conversation of which nothing is left is absent. Other columns are ignored.
    """
    kind = turns.schema[conv_col].dataType
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    order = [F.col("conv").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "digest"]
    ordered = faults(rows).repartitionByRange(*order).sortWithinPartitions(*order).select("conv", "role", "text", "fault")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, ids, schema = [], 0, [], None

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, schema), *(pa.array([p[f] for p in held], t) for f, t in _FIELDS.items())], ["conv", *_FIELDS])

        def noted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal schema
            for b in source:
                schema = b.column(0).type
                yield b

        for conv, piece in _pieces(noted(batches)):
            ids.append(conv)
            held.append(piece)
            size += len(piece["turns"])
            if size >= 4 * PIECE:
                yield batch()
                held, size, ids = [], 0, []
        if held:
            yield batch()

    pieces = staged(ordered.mapInArrow(cut, f"conv {kind.simpleString()}, {_SQL}"), "conversation-pieces")
    parts = pieces.where("not whole")
    ways = staged(parts.select("conv", "place", "initials", "ways").groupBy("conv").applyInPandas(
        _stitched, "place bigint, entry int, cost bigint, edits string, border bigint"), "conversation-ways")

    @F.udf("array<struct<role:string,text:string,edit:string>>", useArrow=True)
    def apply(turns, entry, edits):
        return edited([t["role"] for t in turns], [t["text"] for t in turns], entry, edits)

    counts = ["blank", "duplicate", "truncated", "illegal"]
    done = pieces.where("whole").select("conv", "place", *counts, F.col("ways")[0]["cost"].alias("cost"), F.col("ways")[0]["edits"].alias("edits"), "turns")
    joined = (parts.join(ways, "place").withColumn("illegal", F.col("illegal") + F.col("border"))
              .select("conv", "place", *counts, "cost", "edits", apply("turns", "entry", "edits").alias("turns")))
    every = done.union(joined)
    numbers = rows.groupBy("conv").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    edits = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "edits"))), lambda e: e["edits"]), "")
    sums = every.groupBy("conv").agg(*[F.sum(c).alias(c) for c in [*counts, "cost"]], edits.alias("edits"))
    report = (sums.join(numbers.withColumnRenamed("conv", "same"), F.col("conv").eqNullSafe(F.col("same")))
              .select(F.col("conv").alias(conv_col), F.coalesce("gaps", F.lit(0)).alias("gaps"), *counts, "cost", "edits"))
    repaired = (every.select("conv", "place", F.posexplode("turns").alias("pos", "t"))
                .select(F.col("conv").alias(conv_col), F.struct("place", "pos").alias("place"), "t.role", "t.text", "t.edit"))
    return report, repaired
