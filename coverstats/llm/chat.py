r"""Chat records of many layouts, turned into turns, one template, and a mask of what to learn from.

Records are JSON texts as different sources write them. A record's layout is the set of its nested
field paths, such as ``messages[].role``. The hash of those paths that any known layout uses is its
fingerprint, which selects a mapping: declared in ``LAYOUTS``, it says where roles and texts stand.
Fields that no layout uses do not matter.

The template writes each turn as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
break. Where a text or role itself holds ``<|``, a backslash goes between the two characters, and one
more where there are some already; so no text can pass for a mark, and reading takes it out again.

A conversation is one row of output. Very long ones go on in further rows (``segment``), cut between
turns, so that no task needs to hold one as a whole. Its records are ordered by ``turn``, nulls first, and
ties by role and text. Null roles and texts count as empty. Records without a conversation id make
up one conversation. A null record, one that is not JSON and one of unknown layout give no turns, and
a null ``layout`` tells them apart. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, combinations
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverstats.llm.arrays import add_columns

#: Characters after which a conversation goes on in another row.
SEGMENT_CHARS = 4 << 20
START, END = "<|im_start|>", "<|im_end|>\n"


@dataclass(frozen=True)
class Turn:
    """Where one turn stands. ``role`` is a path, or a role after ``=``; texts are joined by a blank line."""

    role: str
    texts: tuple[str, ...]
    optional: tuple[str, ...] = ()


@dataclass(frozen=True)
class Layout:
    """Turns of a record, or of each item of the list ``each``; ``names`` gives roles their usual name."""

    name: str
    turns: tuple[Turn, ...]
    each: str = ""
    names: dict[str, str] = field(default_factory=dict)

    @cached_property
    def required(self) -> frozenset[str]:
        return frozenset(self._full(p) for t in self.turns for p in (t.role, *t.texts) if p[:1] != "=" and p not in t.optional)

    @cached_property
    def optional(self) -> frozenset[str]:
        return frozenset(self._full(p) for t in self.turns for p in t.optional)

    def _full(self, path: str) -> str:
        return f"{self.each}[].{path}" if self.each else path


_SHARED_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
_SYSTEM = Turn("=system", ("system",), ("system",))
LAYOUTS = (
    Layout("turn", (Turn("role", ("text",)),)),
    Layout("turn with content", (Turn("role", ("content",)),)),
    Layout("turn with sender", (Turn("from", ("value",)),), names=_SHARED_NAMES),
    Layout("messages", (Turn("role", ("content",)),), "messages"),
    Layout("messages in parts", (Turn("role", ("content[].text",)),), "messages"),
    Layout("conversations", (Turn("from", ("value",)),), "conversations", _SHARED_NAMES),
    Layout("prompt and response", (_SYSTEM, Turn("=user", ("prompt",)), Turn("=assistant", ("response",)))),
    Layout("prompt and completion", (_SYSTEM, Turn("=user", ("prompt",)), Turn("=assistant", ("completion",)))),
    Layout("question and answer", (_SYSTEM, Turn("=user", ("question",)), Turn("=assistant", ("answer",)))),
    Layout("instruction", (_SYSTEM, Turn("=user", ("instruction", "input"), ("input",)), Turn("=assistant", ("output",)))),
)


def field_paths(value: Any, path: str = "") -> set[str]:
    """Paths of all values that are neither objects nor lists; ``[]`` stands for the items of a list."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, path + "[]") for v in value))
    return {path}


def fingerprint(paths: set[str] | frozenset[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


class Layouts:
    """Finds the layout of a record by the fingerprint of its field paths."""

    def __init__(self, layouts: tuple[Layout, ...] = LAYOUTS):
        self.known = frozenset().union(*(x.required | x.optional for x in layouts))
        self.by_fingerprint = {}
        for layout in layouts:
            some = list(layout.optional)
            for extra in chain.from_iterable(combinations(some, n) for n in range(len(some) + 1)):
                self.by_fingerprint.setdefault(fingerprint(layout.required | set(extra)), layout)

    def turns(self, record: str | None) -> tuple[str | None, list[dict[str, str]]]:
        """The name of the record's layout, and its turns."""
        try:
            value = json.loads(record) if record else None
        except ValueError:
            value = None
        layout = self.by_fingerprint.get(fingerprint(field_paths(value) & self.known)) if isinstance(value, dict) else None
        if layout is None:
            return None, []
        found = []
        for item in value[layout.each] if layout.each else [value]:
            for turn in layout.turns:
                texts = [_read(item, path) for path in turn.texts if path not in turn.optional or _read(item, path)]
                if texts:
                    role = turn.role[1:] if turn.role[:1] == "=" else _read(item, turn.role)
                    found.append({"role": layout.names.get(role, role), "text": "\n\n".join(texts)})
        return layout.name, found


def _read(value: Any, path: str) -> str:
    """The text at a path; texts of several items of a list follow one another."""
    name, _, rest = path.partition("[].")
    inner = value.get(name) if isinstance(value, dict) else None
    if rest:
        return "".join(_read(item, rest) for item in inner or [])
    text = inner if isinstance(inner, str) else "" if inner is None else json.dumps(inner, ensure_ascii=False)
    return text.encode("utf-8", "replace").decode()


def read_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` (a list of ``role`` and ``text``) to JSON records."""

    def kernel(column: pa.Array) -> dict[str, pa.Array]:
        known = Layouts(layouts)
        names, turns = zip(*map(known.turns, column.to_pylist()), strict=True)
        return {"layout": pa.array(names, pa.string()), "turns": pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))}

    return add_columns(records, kernel, "layout string, turns array<struct<role: string, text: string>>", record)


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(records: DataFrame, record: str = "record", learned: str = "assistant") -> DataFrame:
    """Formatted conversations from JSON records with ``conv_id`` and ``turn``.

    Returns ``conv_id``, ``segment`` (from 0), ``formatted``, and ``loss``: the spans (``start``, ``end``, in
    characters) of the texts that a model is to learn, those of the role ``learned``.
    """
    rows = read_turns(records.select("conv_id", "turn", F.col(record).alias("record")))
    rows = rows.select("conv_id", "turn", F.posexplode("turns").alias("part", "said")).select("conv_id", "turn", "part", "said.role", "said.text")
    head = F.concat(F.lit(START), _escape(F.replace(F.replace("role", F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))), F.lit("\n"))
    rows = rows.withColumns({"head": head, "body": _escape(F.col("text"))})
    rows = rows.withColumn("size", F.length("head") + F.length("body") + len(END))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "part", "role", "text")
    rows = rows.withColumns({"place": F.row_number().over(order), "end": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))})
    rows = rows.withColumn("segment", F.floor((F.col("end") - F.col("size")) / SEGMENT_CHARS))
    turn = F.struct("place", "role", (F.col("end") - F.col("size")).alias("start"), "end", F.length("head").alias("skip"), F.concat("head", "body", F.lit(END)).alias("piece"))
    whole = rows.groupBy("conv_id", "segment").agg(F.array_sort(F.collect_list(turn)).alias("pieces"))
    first = F.element_at("pieces", 1)["start"]
    loss = F.transform(F.filter("pieces", lambda p: p["role"] == learned), lambda p: F.struct((p["start"] + p["skip"] - first).alias("start"), (p["end"] - len(END) - first).alias("end")))
    return whole.select("conv_id", "segment", F.array_join("pieces.piece", "").alias("formatted"), loss.alias("loss"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back: adds ``turns`` (``role``, ``text``) and ``learned``, the texts under the mask."""
    turns = F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda t: t != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        name = F.replace(F.replace(_unescape(F.substring(role, len(START) + 1, 1 << 30)), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(name.alias("role"), _unescape(F.substring(piece, F.length(role) + 2, F.length(piece))).alias("text"))

    learned = F.transform("loss", lambda s: _unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return chats.withColumns({"turns": F.transform(turns, turn), "learned": learned})
