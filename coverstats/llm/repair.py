"""Repair the structure of conversations with the cheapest edits.

A conversation is well formed if its roles are an optional system turn and then pairs of a user and
an assistant turn; an empty one is well formed too. Turns without visible text, or equal to an earlier
turn of the same conversation, must go. The other turns can be kept, given another role or deleted, and
empty turns can be inserted. Each edit has a price, and turns that stay although their text breaks off
cost extra. Of all cheapest ways, the one whose edits are first in alphabetical order is taken.

The edits of a conversation are a path through a lattice: a node for each turn and each role that came
before it. Cheapest paths are found by auction: a path grows from its start along the arc that looks
cheapest by its cost and the price of the node behind it. Where the price of the path's last node is
lower than that, it is raised, and the path shrinks by one node. Once a path reaches the end, its
prices are distances, and every arc on a cheapest path is tight: its cost is the difference in price.
The edits are then traced along tight arcs, the first letter first.

Turns reach this search as one byte each, sorted by place, so that a task holds no texts and a very long
conversation stays small: its edits are one string in the result anyway. The lattice is worked through
in stretches of ``_STRETCH`` turns from the back, so that the auctions stay short. The edits go back to
the texts by a join on conversation and place, which spreads long conversations over all tasks.

Turns are ordered by ``turn``, nulls first, and ties by role and text. Null roles and texts count as one
space. Turns without a conversation id make up one conversation. Other columns are left aside, and an
empty table gives empty tables.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverstats.operators.workspace import Workspace
from coverstats.session import ship_package

#: What edits cost. Keeping a turn is free.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
_STRETCH = 8
#: The state after each role: nothing yet, a system turn, a user turn, an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = range(4)
_AFTER = {(_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT}
#: The only role of "user" and "assistant" that may follow in each state.
_NEXT = {_NOTHING: "u", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}
_SPACE = r"\x20\x09-\x0D"
_LETTERS = "suax"
_FAULTS = ("", "blank", "duplicate", "truncated")


class Node(NamedTuple):
    turn: int
    state: int


class Arc(NamedTuple):
    edit: str
    cost: int
    to: Node


class Lattice:
    """A stretch of turns; leaving it in a state costs what ``ends`` says (None: not allowed).

    What is inserted before the next turn belongs to the next stretch, if there is one.
    """

    def __init__(self, codes: bytes, ends: tuple[int | None, ...], last: bool):
        self.codes, self.ends, self.last = codes, ends, last
        self.prices: dict[Node | None, int] = defaultdict(int)
        #: Nodes whose price is their distance, as a path through them has reached the end.
        self._settled: set[Node | None] = {None}
        self._arcs: dict[Node, list[Arc]] = {}

    def arcs(self, node: Node) -> list[Arc]:
        """The edits possible at a node, in alphabetical order; the last arc may leave the stretch."""
        if node in self._arcs:
            return self._arcs[node]
        turn, state = node
        forced = _AFTER[state, _NEXT[state]]
        found = [Arc("I", INSERT, Node(turn, forced))] if turn < len(self.codes) or self.last else []
        if turn < len(self.codes):
            letter, fault = _LETTERS[self.codes[turn] % 4], _FAULTS[self.codes[turn] // 4]
            found.insert(0, Arc("D", DELETE, Node(turn + 1, state)))
            if fault in ("", "truncated"):
                extra = CUT_OFF if fault else 0
                if (state, letter) in _AFTER:
                    found.append(Arc("K", extra, Node(turn + 1, _AFTER[state, letter])))
                found.append(Arc("R", REROLE + extra, Node(turn + 1, forced)))
        elif self.ends[state] is not None:
            found.append(Arc("", self.ends[state], None))
        self._arcs[node] = found
        return found

    def distance(self, start: Node | None) -> int:
        """The cheapest way from a node to the end of the conversation, by auction."""
        path, prices = [start], self.prices
        while path[-1] not in self._settled:
            node = path[-1]
            offers = [arc.cost + prices[arc.to] for arc in self.arcs(node)]
            best = min(offers)
            if prices[node] < best:
                prices[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(self.arcs(node)[offers.index(best)].to)
        self._settled.update(path)
        return prices[start]

    def trace(self, state: int) -> tuple[str, int]:
        """The first cheapest edits in alphabetical order, and the state in which they leave the stretch.

        Edits that make a turn the assistant's are in lower case.
        """
        node, edits = Node(0, state), []
        while True:
            left = self.distance(node)
            arc = next(a for a in self.arcs(node) if a.cost + self.distance(a.to) == left)
            if arc.to is None:
                return "".join(edits), node.state
            edits.append(arc.edit.lower() if arc.edit in "IR" and _NEXT[node.state] == "a" else arc.edit)
            node = arc.to


@lru_cache(4096)
def _stretch(codes: bytes, ends: tuple[int | None, ...], last: bool) -> Lattice:
    return Lattice(codes, ends, last)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and edits of a conversation whose turns are given as one byte each.

    Edits are K, R, D and I; r and i make a turn the assistant's.
    """
    ends: tuple[int | None, ...] = (0, None, None, 0)
    passed, stretches = 0, []
    for start in reversed(range(0, max(1, len(codes)), _STRETCH)):
        stretches.append((codes[start : start + _STRETCH], ends, not stretches))
        costs = [_stretch(*stretches[-1]).distance(Node(0, s)) for s in _STATES]
        # Only differences matter further on; what all ways have in common is set aside.
        passed, ends = passed + min(costs), tuple(c - min(costs) for c in costs)
    state, found = _NOTHING, []
    for stretch in reversed(stretches):
        edits, state = _stretch(*stretch).trace(state)
        found.append(edits)
    return passed + ends[_NOTHING], "".join(found)


def marked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, turn, role, text, fault``: all turns in order, each with its first fault or ''.

    Faults are ``blank``, ``duplicate`` and ``truncated``.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)).cast("long"))
    # Equal texts are next to each other when sorted by a digest, which is shorter than the text.
    rows = rows.withColumn("same", F.row_number().over(Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("place")))
    fault = F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank").when(F.col("same") > 1, "duplicate").when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "truncated")
    return rows.select("conv_id", "place", "turn", "role", "text", F.coalesce(fault, F.lit("")).alias("fault"))


def _code(letter: Column, fault: Column) -> Column:
    """A turn as a number below 16: its role's initial and its fault."""
    first = F.when(letter == "s", 0).when(letter == "u", 1).when(letter == "a", 2).otherwise(3)
    return first + 4 * (F.array_position(F.array(*map(F.lit, _FAULTS)), fault) - 1)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cheapest edits of each conversation, from its turns' numbers sorted by conversation and place."""
    held: list[bytes] = []
    current, started = None, False
    done: list[tuple] = []

    def flush() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.int64()), pa.array([d[2] for d in done], pa.string())], ["conv_id", "cost", "edits"])
        done.clear()
        return rows

    kind = None
    for batch in batches:
        if not batch.num_rows:
            continue
        kind = batch.schema.field("conv_id").type
        runs = batch.column("conv_id").dictionary_encode(null_encoding="encode")
        codes, which = batch.column("code").to_numpy().astype(np.uint8), runs.indices.to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(which)) + 1).tolist(), len(which)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            conversation = runs.dictionary[int(which[a])].as_py()
            if started and conversation != current:
                done.append((current, *cheapest_edits(b"".join(held))))
                held = []
            current, started = conversation, True
            held.append(codes[a:b].tobytes())
        if len(done) >= 1000:
            yield flush()
    if started:
        done.append((current, *cheapest_edits(b"".join(held))))
        yield flush()


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit: its number in the conversation, and the turn it is about (null: inserted)."""
    for batch in batches:
        for i, text in enumerate(batch.column("edits").to_pylist()):
            edits = np.frombuffer(text.encode(), np.uint8)
            inserted = (edits | 32) == ord("i")
            place = np.cumsum(~inserted)
            for start in range(0, len(edits), 1 << 16):
                own = slice(start, start + (1 << 16))
                size = len(edits[own])
                ids = pa.repeat(batch.column("conv_id")[i], size)
                numbers = pa.array(np.arange(start, start + size))
                places = pa.array(place[own], pa.int64(), mask=inserted[own])
                yield pa.RecordBatch.from_arrays([ids, numbers, places, pa.array([chr(e) for e in edits[own]])], ["conv_id", "step", "place", "edit"])


class Repaired(NamedTuple):
    """``report``: one row per conversation with ``gaps, blank, duplicate, truncated, illegal, cost, audit``.

    ``turns``: the repaired turns as ``conv_id, step, edit, role, text``, in order of ``step``.
    """

    report: DataFrame
    turns: DataFrame


def repair(turns: DataFrame) -> Repaired:
    """Find the faults of all conversations and mend them with the cheapest edits.

    ``turns`` has ``conv_id, turn, role, text``. Gaps are turn numbers that no row has; ``illegal``
    counts neighbours whose roles may not follow one another.
    """
    spark = turns.sparkSession
    ship_package(spark)
    work = Workspace(spark, "repair")
    letter = F.substring("role", 1, 1)
    marked = work.save(marked_turns(turns))
    codes = marked.select("conv_id", "place", _code(letter, F.col("fault")).cast("int").alias("code"))
    kind = turns.select("conv_id").schema[0].dataType.simpleString()
    ordered = codes.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "code")
    solved = work.save(ordered.mapInArrow(_solve, f"conv_id {kind}, cost long, edits string"))

    before = F.lag(letter).over(Window.partitionBy("conv_id").orderBy("place"))
    pairs = marked.select("conv_id", "turn", "fault", F.concat(before, letter).alias("pair"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    counts = pairs.groupBy("conv_id").agg(
        gaps.cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in _FAULTS[1:]),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
    )
    report = counts.alias("c").join(solved.alias("s"), F.col("c.conv_id").eqNullSafe(F.col("s.conv_id"))).select("c.*", "cost", F.upper("edits").alias("audit"))

    steps = solved.select("conv_id", "edits").mapInArrow(_steps, f"conv_id {kind}, step long, place long, edit string")
    steps = steps.where("edit != 'D'").alias("e")
    same = F.col("e.conv_id").eqNullSafe(F.col("m.conv_id")) & (F.col("e.place") == F.col("m.place"))
    found = steps.join(marked.alias("m"), same, "left")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit") == F.upper("edit"), "user").otherwise("assistant")
    return Repaired(report, found.select("e.conv_id", "step", F.upper("edit").alias("edit"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text")))
