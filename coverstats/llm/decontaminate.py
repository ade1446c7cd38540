"""Find benchmark passages in documents with a Wu-Manber search over words.

A passage is any run of ten words of a benchmark item, or all words of a shorter item. The
search looks at the last two words of a possible passage: a shift table tells how far the
passage's end must lie ahead at least, so that most positions are never looked at. Where the
shift is zero, the passages with that ending are taken from their bucket and compared word by
word. All documents of a piece of the table are searched side by side.

Words are runs of digits, letters and non-ASCII characters, with A-Z read as a-z, and are
compared by 64-bit fingerprints. Null and empty texts have no words and no hits. Repeated
items count once by their id; items without an id mark words but are not listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverstats.llm.arrays import group_sums, map_slices, mix, owners, words
from coverstats.operators.workspace import Workspace

WINDOW = 10
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 16_000_000
_TABLE_BITS = 18
_LANE = 64


class Passages:
    """Passages of one length, ready to be searched for."""

    def __init__(self, passages: np.ndarray, items: np.ndarray):
        """``passages``: a row of word fingerprints each; ``items``: the item of each row."""
        self.length = passages.shape[1]
        self.block = min(2, self.length)
        order = np.lexsort(passages.T[::-1])
        passages, items = passages[order], items[order]
        new = np.concatenate([[True], (passages[1:] != passages[:-1]).any(axis=1)])
        ending = self._blocks(passages[new].reshape(-1), np.arange(new.sum()) * self.length + self.length - 1)
        by_ending = np.argsort(ending, kind="stable")
        number = np.empty(len(by_ending), np.int64)
        number[by_ending] = np.arange(len(by_ending))
        self.endings, self.rows = ending[by_ending], passages[new][by_ending]
        owner = number[np.cumsum(new) - 1]
        by_owner = np.argsort(owner, kind="stable")
        self.items = items[by_owner]
        self.item_offsets = np.searchsorted(owner[by_owner], np.arange(len(by_ending) + 1))
        self.shifts = np.full(1 << _TABLE_BITS, self.length - self.block + 1, np.int64)
        flat, starts = self.rows.reshape(-1), np.arange(len(self.rows)) * self.length
        for end in range(self.block - 1, self.length):
            at = self._blocks(flat, starts + end) >> np.uint64(64 - _TABLE_BITS)
            self.shifts[at] = np.minimum(self.shifts[at], self.length - 1 - end)

    def _blocks(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        last = hashes[ends]
        return last if self.block == 1 else mix(hashes[ends - 1] + (last << np.uint64(1)))

    def search(self, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and passage number of every occurrence; ``offsets`` part the texts."""
        first, size = offsets[:-1] + self.length - 1, np.maximum(np.diff(offsets) - self.length + 1, 0)
        lanes = -(-size // _LANE)
        text = np.repeat(np.arange(len(size)), lanes)
        at = first[text] + _LANE * (np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        stop = np.minimum(at + _LANE, offsets[1:][text])
        ends, endings = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        while len(at):
            block = self._blocks(hashes, at)
            shift = self.shifts[block >> np.uint64(64 - _TABLE_BITS)]
            ends.append(at[shift == 0])
            endings.append(block[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        end, ending = np.concatenate(ends), np.concatenate(endings)
        low, high = (np.searchsorted(self.endings, ending, side=side) for side in ("left", "right"))
        count = high - low
        start = np.repeat(end - self.length + 1, count)
        number = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        for k in range(self.length):
            same = hashes[start + k] == self.rows[number, k]
            start, number = start[same], number[same]
        return start, number


class Benchmark:
    """The passages of some benchmark items."""

    def __init__(self, items: pa.Table, window: int = WINDOW):
        ids = items.column("item").combine_chunks()
        found = words(items.column("text").combine_chunks())
        self.ids = np.array(ids.to_pylist(), object)
        size = np.diff(found.offsets)
        self.groups = []
        for length in np.unique(np.minimum(size, window)[size > 0]).tolist():
            rows = np.flatnonzero(np.minimum(size, window) == length)
            count = size[rows] - length + 1
            starts = np.arange(count.sum()) + np.repeat(found.offsets[rows] - (np.cumsum(count) - count), count)
            self.groups.append(Passages(found.hashes[starts[:, None] + np.arange(length)], np.repeat(rows, count)))

    def mark(self, column: pa.Array, spans: list[list[int]], items: list[list[str]]) -> tuple[np.ndarray, list[list[int]], list[list[str]]]:
        """Word count, spans of hit words and items found for each text, added to earlier ones."""
        found = words(column)
        edges = np.zeros(len(found.hashes) + 1, np.int64)
        for row, known in enumerate(spans):
            for start, end in zip(known[::2], known[1::2], strict=True):
                edges[found.offsets[row] + start] += 1
                edges[found.offsets[row] + end] -= 1
        owner = owners(found.offsets)
        listed = [set(i) for i in items]
        for group in self.groups:
            start, number = group.search(found.hashes, found.offsets)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + group.length, -1)
            pairs = np.unique(np.stack([owner[start], number]), axis=1) if len(start) else np.zeros((2, 0), np.int64)
            for row, n in pairs.T.tolist():
                own = self.ids[group.items[group.item_offsets[n] : group.item_offsets[n + 1]]]
                listed[row].update(i for i in own if i is not None)
        hit = np.cumsum(edges)[:-1] > 0
        out: list[list[int]] = [[] for _ in range(len(column))]
        for row in np.flatnonzero(group_sums(hit.astype(np.int64), found.offsets)).tolist():
            own = np.concatenate([[False], hit[found.offsets[row] : found.offsets[row + 1]], [False]])
            out[row] = np.flatnonzero(own[1:] != own[:-1]).tolist()
        return np.diff(found.offsets), out, [sorted(i) for i in listed]


def _blocks(benchmark: DataFrame, item: str, text: str, block_chars: int) -> Iterator[pa.Table]:
    """The benchmark in parts of bounded size, each small enough for every task to hold."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = max(1, math.ceil(total / block_chars))
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Add what each document shares with the benchmark.

    New columns: ``n_words``; ``hit_spans``, first and end word of each run of hit words, one
    after the other; ``n_hit``, the words in them; and ``items``, the ids of the items found, in
    order. A benchmark of more than ``block_chars`` characters is searched in several passes.
    """
    added = ["n_words", "hit_spans", "items", "n_hit"]
    kept = [c for c in docs.columns if c.lower() not in added]
    out = docs.select(kept)
    out = out.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hit_spans"), F.array().cast("array<string>").alias("items"))
    schema, work = out.schema, Workspace(docs.sparkSession, "benchmark-passes")
    for n, part in enumerate(_blocks(benchmark, item, item_text, block_chars)):
        # One pass ends before the next one starts, so that no task holds two parts of the benchmark.
        out = work.save(out) if n else out
        passages = docs.sparkSession.sparkContext.broadcast(Benchmark(part))

        def kernel(piece: pa.RecordBatch, passages=passages) -> Iterator[pa.RecordBatch]:
            known = (piece.column(c).to_pylist() for c in ("hit_spans", "items"))
            n, spans, items = passages.value.mark(piece.column(text), *known)
            made = [pa.array(n, pa.int64()), pa.array(spans, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([piece.column(c) for c in kept] + made, [*kept, "n_words", "hit_spans", "items"])

        out = map_slices(out, kernel, schema, text)
    ends = F.aggregate("hit_spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("sign")), lambda s, x: F.struct((s["n"] + s["sign"] * x).alias("n"), (-s["sign"]).alias("sign")))
    return out.withColumn("n_hit", ends["n"])
