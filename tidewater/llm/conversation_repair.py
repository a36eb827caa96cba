"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation has an optional system turn and then pairs of a user and an assistant
turn. Turns may be kept, given another role, deleted, or inserted without text; the cheapest
edits are found by dynamic programming over the turns, and the alphabetically first of equally
cheap ones are taken.

One pass goes back over the turns and keeps the costs only at checkpoints, as many as the
square root of the number of turns. A second pass goes forward, works out the costs of one
block at a time again, and writes its edits. Each turn reaches its task twice in one sorted
stream, first as a short summary for these passes and then with its text, so texts are never
held: a task keeps one byte and one hash for each turn of the conversation at hand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidewater.session import task_parallelism

SPACE = " \t\n\x0b\x0c\r"
REROLE = INSERT = 2
DELETE = 3
TRUNCATED = 1
#: States by what came last: 0 nothing, 1 a system turn, 2 a user turn, 3 an assistant turn.
#: ``FOLLOWS`` is the turn that can be written in each state, and ``AFTER`` the state it leads to.
FOLLOWS = ("user", "user", "assistant", "user")
AFTER = (2, 2, 3, 2)
#: Cost of inserting what is missing when the turns end in each state.
AT_END = (0, 4, 2, 0)
_SUMMARY, _TEXT = 1, 2
#: Result rows that leave a task together.
ROWS = 1000

Costs = tuple[int, int, int, int]


def _kept(turn: str, state: int) -> int | None:
    """The state after keeping a turn, or None where its role does not fit."""
    if turn in "sS":
        return 1 if state == 0 else None
    return AFTER[state] if turn.lower() == FOLLOWS[state][0] else None


def _edits(turn: str, state: int, ahead: Costs) -> dict[str, tuple[int, int]]:
    """Cost to the end and next state of each edit of a turn.

    A turn is the initial of its role, in upper case when its text is truncated, ``-`` or
    ``_`` for roles that never fit, or ``x`` when it must be deleted.
    """
    options = {"D": (DELETE + ahead[state], state)}
    if turn != "x":
        extra = TRUNCATED if turn.isupper() or turn == "_" else 0
        options["R"] = REROLE + extra + ahead[AFTER[state]], AFTER[state]
        kept = _kept(turn, state)
        if kept is not None:
            options["K"] = extra + ahead[kept], kept
    return options


@lru_cache(maxsize=1 << 16)
def costs_before(turn: str, ahead: Costs) -> Costs:
    """Least cost to the end from each state before a turn, given those after it."""
    costs = [min(_edits(turn, state, ahead).values())[0] for state in range(4)]
    for _ in range(3):  # turns may be inserted first; three in a row reach every state
        costs = [min(cost, INSERT + costs[AFTER[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=1 << 16)
def cheapest(turn: str, state: int, ahead: Costs) -> tuple[str, int]:
    """The first in the alphabet of the cheapest edits up to and including a turn, and the next state."""
    here, written = costs_before(turn, ahead), ""
    while True:
        options = _edits(turn, state, ahead) | {"I": (INSERT + here[AFTER[state]], AFTER[state])}
        edit = min(e for e, (cost, _) in options.items() if cost == here[state])
        state = options[edit][1]
        written += edit
        if edit != "I":
            return written, state


def _relative(costs: Costs) -> tuple[int, Costs]:
    least = min(costs)
    return least, tuple(c - least for c in costs)


def plan_edits(turns: str) -> tuple[int, str]:
    """Cost and initials (Delete, Insert, Keep, Rerole) of the cheapest repair of some turns."""
    step = isqrt(len(turns)) + 1
    total, costs, kept = 0, AT_END, {}
    for i in range(len(turns) - 1, -1, -1):
        if (i + 1) % step == 0 or i == len(turns) - 1:
            kept[i // step] = costs  # the costs after the last turn of a block
        least, costs = _relative(costs_before(turns[i], costs))
        total += least
    total += costs[0]
    edits, state = [], 0
    for block in range(len(kept)):
        part, ahead = turns[block * step : (block + 1) * step], [kept[block]]
        for turn in reversed(part[1:]):
            ahead.append(_relative(costs_before(turn, ahead[-1]))[1])
        for turn, after in zip(part, reversed(ahead), strict=True):
            written, state = cheapest(turn, state, after)
            edits.append(written)
    while AT_END[state]:
        edits.append("I")
        state = AFTER[state]
    return total, "".join(edits)


def repaired(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of the repaired conversation."""
    state = 0
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "K":
            state = _kept(role[:1], state)
            yield role, text
        elif edit != "D":
            yield FOLLOWS[state], text
            state = AFTER[state]


def _summary(role: Column, text: Column) -> Column:
    """The letter that stands for a turn, see ``_edits``."""
    trimmed = F.rtrim(text, F.lit(SPACE))
    initial = F.substring(role, 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    cut = F.when(known == "-", "_").otherwise(F.upper(known))
    return F.when(trimmed == "", "x").when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), known).otherwise(cut)


class _Report:
    """Faults of a conversation's turns in order, and their cheapest repair."""

    def __init__(self, rows: Iterator[tuple]):
        self.gaps = self.blank = self.duplicate = self.truncated = self.illegal = 0
        seen, turns, first, last, numbers, before = set(), [], None, None, 0, None
        for _, _, number, initial, letter, content, _, _ in rows:
            if number is not None:
                first = number if first is None else first
                numbers += number != last
                last = number
            self.illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if letter == "x":
                self.blank += 1
            elif content in seen:
                self.duplicate += 1
                letter = "x"
            elif letter.isupper() or letter == "_":
                self.truncated += 1
            seen.add(content)
            turns.append(letter)
        if first is not None:
            self.gaps = last - first + 1 - numbers
        self.cost, self.edits = plan_edits("".join(turns))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, _Report, Iterator[tuple[str, str]]]]:
    """Each conversation with its report and its repaired turns, which must be used up first."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for key, parts in groupby(rows, itemgetter(0)):
        found = groupby(parts, itemgetter(1))
        report, texts = _Report(iter(())), iter(())
        for kind, some in found:
            if kind == _SUMMARY:
                report = _Report(some)
            elif kind == _TEXT:
                texts = ((row[6], row[7]) for row in some)
                break
        yield key, report, repaired(report.edits, texts)


def _stream(turns: DataFrame, expected: DataFrame | None) -> DataFrame:
    """Sorted rows of each conversation: one if it is expected, a summary of each turn, and its text."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    # Turns with the same number are put in order by role and text, of which a part and a hash do.
    order = [F.substring(text, 1, 64).alias("opening"), F.xxhash64(role, text).alias("content")]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), *order)
    summaries = rows.select(
        "conv_id", F.lit(_SUMMARY).alias("kind"), "turn", F.substring("role", 1, 1).alias("initial"), _summary(F.col("role"), F.col("text")).alias("letter"),
        "content", "role", F.lit(None).cast("string").alias("text"), "opening")
    texts = rows.select("conv_id", F.lit(_TEXT).alias("kind"), "turn", F.lit("").alias("initial"), F.lit("").alias("letter"), "content", "role", "text", "opening")
    parts = summaries.union(texts)
    if expected is not None:
        parts = parts.unionByName(expected.select("conv_id").distinct().withColumn("kind", F.lit(0)), allowMissingColumns=True)
    return (parts.repartition(task_parallelism(turns.sparkSession), "conv_id")
            .sortWithinPartitions("conv_id", "kind", "turn", "role", "opening", "content").drop("opening"))


def _mapped(turns: DataFrame, expected: DataFrame | None, convert: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``convert`` makes of the sorted stream: the conversation's id, then ``schema``."""
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(schema).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = convert(batches)
        while some := list(islice(rows, ROWS)):
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), arrow, strict=True)], arrow)

    return _stream(turns, expected).mapInArrow(run, schema)


def audit(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    A null role or text counts as one space. A turn has the first fault that applies: blank,
    duplicate (role and text seen earlier) or truncated (its last character but white space ends
    no sentence). ``gaps`` counts missing turn numbers, ``illegal`` neighbours out of order.
    ``edits`` are the initials of the repair and ``repaired_sha256`` hashes its lines of
    ``role:text``. Conversations of ``expected`` without turns get zeros and an empty repair.
    Turns are taken by number, nulls first, then role and text. Extra columns are ignored.
    """
    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, report, lines in _conversations(batches):
            digest = sha256()
            for i, line in enumerate(lines):
                digest.update(("\n" * (i > 0) + ":".join(line)).encode())
            yield key, report.gaps, report.blank, report.duplicate, report.truncated, report.illegal, report.cost, report.edits, digest.hexdigest()

    return _mapped(turns, expected, reports, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string, repaired_sha256 string")


def repair(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` from 0, ``role`` and ``text``."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, _, repaired_turns in _conversations(batches):
            for turn, line in enumerate(repaired_turns):
                yield key, turn, *line

    return _mapped(turns, None, lines, "turn long, role string, text string")
