"""Remove long byte strings that occurred before, with the results of a suffix array.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a document
with a smaller id, or further ahead in the same one. Overlapping occurrences count, strings
never reach across documents, and all are judged on the texts as they were.

Fingerprints take the place of a suffix array's ranks. The first rank of a position is a fingerprint
of its next 32 bytes. In every string of ``length`` bytes, the position with the smallest rank
is its anchor; equal strings have equal anchors, so only anchors need sorting, about one in 35
positions. Spark sorts them by rank and by the rank of all strings that share the anchor:

- where both ranks are unique, nothing repeats, and the anchor is done;
- where both are equal, all strings of the later anchor are repeats;
- where only the first is equal, a repeat begins or ends nearby. The single strings there are
  ranked at the full length.

The strings near the anchors of one rank are compared in one task, unless that rank is crowded
(a passage in very many documents, each with other text next to it). Strings of crowded ranks
are spread over all tasks by their own full rank.

Null and empty texts keep nothing and lose nothing. Rows without an id are left out. Rows that
repeat an id and its text count as one text and get the same result each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverstats.llm.arrays import BYTE_VALUES, map_slices, mix, owners, range_hashes, utf8
from coverstats.operators.workspace import Workspace
from coverstats.session import ship_package

LENGTH, FIRST = 100, 32
#: Anchors of one rank whose surroundings are compared in one task.
CROWD = 500
_WHOLE, _EDGE, _EARLIEST = 0, 1, 2
_SPAN_ROWS = "doc long, low int, high int, kind tinyint, rank long"


def _anchors(piece: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """A row for each anchor: its ranks, and the starts (low to high) of the strings it is for."""
    data, offsets = utf8(piece.column("text"))
    names = ["doc", "rank", "around", "low", "high"]
    if len(data) < length:
        return
    values, at = BYTE_VALUES[data], np.arange(len(data) - FIRST + 1)
    rank = range_hashes(values, at, at + FIRST)
    least = (rank >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    width, span = length - FIRST + 1, 1
    while span < width:
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    fits = np.zeros(len(anchor) + 1, np.int64)
    whole = np.flatnonzero(np.diff(offsets) >= length)
    fits[offsets[whole]] += 1
    fits[offsets[whole + 1] - length + 1] -= 1
    anchor[np.cumsum(fits)[:-1] == 0] = -1
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    end = np.append(start[1:], len(anchor)) - 1
    start, end = start[anchor[start] >= 0], end[anchor[start] >= 0]
    own = anchor[start]
    ends = range_hashes(values, np.concatenate([start, end]), np.concatenate([start, end]) + length)
    around = mix(mix(ends[: len(start)]) + ends[len(start) :] + ((end - start) << 8 | (own - start)).astype(np.uint64))
    row = np.searchsorted(offsets, start, side="right") - 1
    columns = [piece.column("doc").take(pa.array(row)), pa.array(rank[own].view(np.int64)), pa.array(around.view(np.int64))]
    yield pa.RecordBatch.from_arrays(columns + [pa.array((x - offsets[row]).astype(np.int32)) for x in (start, end)], names)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell repeats from edges among sorted anchors; one row is kept between batches.

    The ranks at either end of a partition may go on in the next one and count as edges.
    """
    outer, last, held = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        doc, rank, around, low, high = (c.to_numpy() for c in batch.columns)
        rows = np.stack([rank, around, doc, low], axis=1)
        before = np.concatenate([rows[:1] ^ 1 if last is None else last[None], rows[:-1]])
        outer = rank[0] if outer is None else outer
        last = rows[-1]
        new = (rows[:, :2] != before[:, :2]).any(axis=1)
        again = ~new & (rows[:, 2:] != before[:, 2:]).any(axis=1)
        spans = [np.stack([doc, low, high, np.full(len(doc), _WHOLE), rank], axis=1)[again]]
        firsts = np.stack([doc, low, high, np.full(len(doc), _EDGE), rank], axis=1)[new]
        if len(firsts):
            firsts = firsts if held is None else np.concatenate([held[0][None], firsts])
            same = firsts[1:, 4] == firsts[:-1, 4]
            edge = (firsts[:, 4] == outer) | np.append(same, False)
            edge[1:] |= same
            edge[0] |= held is not None and held[1]
            held = firsts[-1], edge[-1]
            spans.append(firsts[:-1][edge[:-1]])
        yield _span_rows(np.concatenate(spans))
    if held is not None:
        yield _span_rows(held[0][None])


def _span_rows(found: np.ndarray) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int8(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found.T, kinds, strict=True)], ["doc", "low", "high", "kind", "rank"])


def _flat_spans(column: pa.Array) -> list[np.ndarray]:
    """The row of each span in a column of span lists, then the fields of the spans."""
    size = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return [np.repeat(np.arange(len(column)), size), *(c.to_numpy(zero_copy_only=False).astype(np.int64) for c in column.flatten().flatten())]


def _surroundings(piece: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of all strings around each edge, in one piece."""
    data, offsets = utf8(piece.column("text"))
    row, low, high, rank, crowded = _flat_spans(piece.column("spans"))
    fits = offsets[row] + high + length <= offsets[row + 1]
    row, low, high, rank, crowded = (x[fits] for x in (row, low, high, rank, crowded))
    start, size = offsets[row] + low, high - low + length
    ends = np.concatenate([[0], np.cumsum(size)])
    flat = data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]
    around = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(flat)])
    columns = [piece.column("doc").take(pa.array(row)), pa.array(low.astype(np.int32)), pa.array(rank), pa.array(crowded.astype(bool)), around.cast(pa.binary())]
    yield pa.RecordBatch.from_arrays(columns, ["doc", "low", "rank", "crowded", "around"])


def _strings(rows: pa.RecordBatch | pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """For each string around the edges: its edge, start in the document, and two ranks."""
    around = rows.column("around")
    around = (around.combine_chunks() if isinstance(around, pa.ChunkedArray) else around).cast(pa.large_binary())
    _, where, data = around.buffers()
    offsets = np.frombuffer(where, np.int64, len(around) + 1, 8 * around.offset)
    values = BYTE_VALUES[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]]
    count = np.diff(offsets) - length + 1
    edge = np.repeat(np.arange(len(around)), count)
    at = np.arange(len(edge)) - np.repeat(np.cumsum(count) - count, count)
    start = offsets[edge] - offsets[0] + at
    ranks = [range_hashes(values, s, s + 2 * FIRST) for s in (start, start + length - 2 * FIRST)]
    return edge, rows.column("low").to_numpy()[edge] + at, *ranks


def _compare_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Find the repeats among strings around edges of equal rank; edges come sorted by rank."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        edge, at, first, last = _strings(rows, length)
        doc = rows.column("doc").to_numpy()[edge]
        order = np.lexsort((at, doc, last, first))
        whole = np.stack([first.view(np.int64), last.view(np.int64)], axis=1)[order]
        place = np.stack([doc, at], axis=1)[order]
        equal = (whole[1:] == whole[:-1]).all(axis=1)
        # A string may be listed twice if its row is; its first place is no repeat of itself.
        begin = np.maximum.accumulate(np.where(np.append(False, equal), 0, np.arange(len(order))))
        repeated = np.zeros(len(order), bool)
        repeated[order] = (place != place[begin]).any(axis=1)
        turns = np.append(True, edge[1:] != edge[:-1])
        low = np.flatnonzero(repeated & (turns | ~np.append(False, repeated[:-1])))
        high = np.flatnonzero(repeated & np.append(turns[1:] | ~repeated[1:], True))
        return _span_rows(np.stack([doc[low], at[low], at[high], np.full(len(low), _WHOLE), np.zeros(len(low), np.int64)], axis=1))

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        rank = rows.column("rank").to_numpy()
        cut = int(np.argmax(rank == rank[-1]))
        if cut:
            yield compare(rows.slice(0, cut))
        held = rows.slice(cut)
    if held is not None:
        yield compare(held)


def _crowded_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            rows = batch.slice(start, 1000)
            edge, at, first, last = _strings(rows, length)
            columns = [rows.column("doc").take(pa.array(edge)), pa.array(at.astype(np.int32)), *(pa.array(r.view(np.int64)) for r in (first, last))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "low", "first", "last"])


def _cut(piece: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    data, offsets = utf8(piece.column("text"))
    row, low, high, kind = _flat_spans(piece.column("spans"))
    low, high = offsets[row] + low, offsets[row] + high
    fits = high + length <= offsets[row + 1]
    kind, low, high = kind[fits], low[fits], high[fits]
    changes = np.zeros(len(data) + 1, np.int64)
    np.add.at(changes, low[kind != _EARLIEST], 1)
    np.add.at(changes, high[kind != _EARLIEST] + 1, -1)
    repeated = np.cumsum(changes)[:-1] > 0
    repeated[low[kind == _EARLIEST]] = False
    starts = np.flatnonzero(repeated)
    changes = np.zeros(len(data) + 1, np.int64)
    changes[starts] += 1
    changes[starts + length] -= 1
    gone = np.cumsum(changes)[:-1] > 0
    begins = gone & ~np.concatenate([[False], gone[:-1]])
    begins[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
    owner = owners(offsets)
    counts = [np.bincount(owner[x], minlength=len(offsets) - 1) for x in (gone, begins)]
    ends = np.concatenate([[0], np.cumsum(np.diff(offsets) - counts[0])])
    kept = pa.Array.from_buffers(pa.large_binary(), piece.num_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[~gone])])
    yield pa.RecordBatch.from_arrays([piece.column("doc"), pa.array(np.diff(offsets)), *map(pa.array, counts), kept.cast(pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept``, the remaining bytes, for each document. ``length`` is 64 or more.
    """
    if length < 2 * FIRST:
        raise ValueError(f"length must be at least {2 * FIRST}")
    ship_package(docs.sparkSession)
    work = Workspace(docs.sparkSession, "repeats")
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("doc"), F.col(text).alias("text"))
    anchors = map_slices(texts, lambda p: _anchors(p, length), "doc long, rank long, around long, low int, high int")
    order = ["rank", "around", "doc", "low"]
    spans = work.save(anchors.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare_neighbours, _SPAN_ROWS))

    def with_spans(rows: DataFrame, fields: list[str], how: str) -> DataFrame:
        listed = rows.groupBy("doc").agg(F.collect_list(F.struct(*fields)).alias("spans"))
        return texts.join(listed, "doc", how)

    edges = spans.where(F.col("kind") == _EDGE)
    crowds = edges.groupBy("rank").agg((F.count("*") > CROWD).alias("crowded")).where("crowded")
    edges = edges.join(crowds, "rank", "left").withColumn("crowded", F.col("crowded").isNotNull())
    fields = "doc long, low int, rank long, crowded boolean, around binary"
    around = work.save(map_slices(with_spans(edges, ["low", "high", "rank", "crowded"], "inner"), lambda p: _surroundings(p, length), fields))
    near = around.where("not crowded").repartition("rank").sortWithinPartitions("rank").mapInArrow(lambda b: _compare_strings(b, length), _SPAN_ROWS)
    strings = around.where("crowded").mapInArrow(lambda b: _crowded_strings(b, length), "doc long, low int, first long, last long")
    earliest = strings.groupBy("first", "last").agg(F.min(F.struct("doc", "low")).alias("at"))
    earliest = earliest.select("at.doc", "at.low", F.col("at.low").alias("high"), F.lit(_EARLIEST).cast("tinyint").alias("kind"))
    fields = ["doc", "low", "high", "kind"]
    found = spans.where(F.col("kind") == _WHOLE).select(fields).unionAll(near.select(fields)).unionAll(edges.where("crowded").select(fields)).unionAll(earliest)
    return map_slices(
        with_spans(found, ["low", "high", "kind"], "left"), lambda p: _cut(p, length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
