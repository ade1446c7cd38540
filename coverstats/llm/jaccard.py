"""Near-duplicate join: all texts that share most of their word n-grams.

Two texts are linked if the Jaccard similarity of their sets of five-word runs is 0.8 or more.
MinHash signatures are cut into bands, whose number and width follow from the wanted recall.
Texts that agree in a band meet at the smallest document id of that band's bucket, which is
mostly the same for all bands of near copies; there, every pair is compared on its full n-gram
sets, once. Large meetings are split into cells, and each pair of cells is compared in a task of
its own, so that neither a pair table nor an unbounded group arises. Equal texts are compared
once, by one of them.

The result has a row for each document: ``class_id``, the smallest id among all documents
connected by links, and ``n_links``, the number of other documents it is linked to.

Words are runs of digits, letters and non-ASCII characters, with A-Z read as a-z. A text of one
to four words has one n-gram, all its words. Null texts and texts without words are linked to
nothing. Rows without an id are left out; rows that repeat an id give one result row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverstats.llm.arrays import group_sums, map_slices, mix, owners, range_hashes, words
from coverstats.llm.components import connected_components
from coverstats.operators.workspace import Workspace

WIDTH, SIMILARITY, RECALL = 5, 0.8, 0.999
#: Hash functions a signature may have, and documents of one meeting compared in one task.
MOST_HASHES, CELL = 64, 100


def choose_bands(similarity: float, recall: float, most: int = MOST_HASHES) -> tuple[int, int]:
    """Number and width of bands: the widest that find ``recall`` of pairs at ``similarity``."""
    best = None
    for rows in range(1, most + 1):
        chance = similarity**rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows > most:
            break
        best = bands, rows
    if best is None:
        raise ValueError("no band layout reaches this recall")
    return best


def shingles(column: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of the word runs of each text, where each text's start, and of its words."""
    found = words(column)
    size = np.diff(found.offsets)
    count = np.where(size > 0, np.maximum(size - width + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(count)])
    start = np.arange(offsets[-1]) + np.repeat(found.offsets[:-1] - offsets[:-1], count)
    end = start + np.repeat(np.minimum(size, width), count)
    return range_hashes(found.hashes, start, end), offsets, range_hashes(found.hashes, found.offsets[:-1], found.offsets[1:])


def _signatures(piece: pa.RecordBatch, width: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    grams, offsets, whole = shingles(piece.column("text"), width)
    full = np.flatnonzero(np.diff(offsets))
    found = np.zeros((bands, len(full)), np.uint64)
    if len(full):
        seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
        for k in range(bands * rows):
            least = np.minimum.reduceat((grams ^ seeds[2 * k]) * seeds[2 * k + 1], offsets[full])
            found[k // rows] = mix(found[k // rows] + least + np.uint64(k // rows))
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * bands, pa.int32()), pa.array(found.T.reshape(-1).view(np.int64)))
    yield pa.RecordBatch.from_arrays([piece.column("doc").take(pa.array(full)), pa.array(whole[full].view(np.int64)), lists], ["doc", "whole", "bands"])


def _gram_sets(piece: pa.RecordBatch, width: int, kept: list[str]) -> Iterator[pa.RecordBatch]:
    grams, offsets, _ = shingles(piece.column("text"), width)
    owner = owners(offsets)
    order = np.lexsort((grams, owner))
    grams = grams[order]
    new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])]) if len(grams) else np.zeros(0, bool)
    cuts = np.concatenate([[0], np.cumsum(group_sums(new.astype(np.int64), offsets))])
    lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(grams[new].view(np.int64)))
    yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in kept), lists], [*kept, "grams"])


def _compare(key: tuple, rows: pa.Table, similarity: float) -> pa.Table:
    """Compare the documents of two cells; give their links and the root of what they connect."""
    place, low, high = (k.as_py() for k in key)
    doc, first = np.unique(rows.column("doc").to_numpy(), return_index=True)
    rows = rows.take(pa.array(first))
    cell, copies = rows.column("cell").to_numpy(), rows.column("copies").to_numpy()
    grams, places = rows.column("grams").combine_chunks(), rows.column("places").combine_chunks()
    size = grams.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(size)])
    values, flat = np.unique(grams.flatten().to_numpy(), return_inverse=True)
    # A pair that also meets at a smaller place is compared there.
    other = places.flatten().to_numpy()
    owner = np.repeat(np.arange(len(doc)), places.value_lengths().to_numpy())[other < place]
    names, other = np.unique(other[other < place], return_inverse=True)
    meets = np.zeros((len(doc), len(names)), np.float32)
    meets[owner, other] = 1

    right = np.flatnonzero(cell == high)
    start = np.cumsum(size[right]) - size[right]
    flat_right = flat[np.arange(size[right].sum()) + np.repeat(offsets[right] - start, size[right])]
    held, pairs = np.zeros(len(values), bool), [np.zeros((2, 0), np.int64)]
    for x in np.flatnonzero(cell == low).tolist() if len(right) else []:
        own = flat[offsets[x] : offsets[x + 1]]
        held[own] = True
        common = np.add.reduceat(held[flat_right], start, dtype=np.int64)
        held[own] = False
        linked = common >= similarity * (size[x] + size[right] - common) - 1e-9
        linked &= (meets[right] @ meets[x] == 0) & ((right > x) if low == high else (right != x))
        y = right[linked]
        pairs.append(np.stack([np.full(len(y), x), y]))
    x, y = np.concatenate(pairs, axis=1)
    links = np.bincount(x, copies[y], len(doc)) + np.bincount(y, copies[x], len(doc))
    root, before = np.arange(len(doc)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, x, before[y])
        np.minimum.at(root, y, before[x])
    used = np.flatnonzero(links)
    return pa.table({"doc": doc[used], "links": links[used].astype(np.int64), "root": doc[root[used]]})


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", width: int = WIDTH, similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each document."""
    bands, rows = choose_bands(similarity, recall)
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("doc"), F.col(text).alias("text"))
    signed = work.save(map_slices(texts, lambda p: _signatures(p, width, bands, rows), "doc long, whole long, bands array<long>"))

    # Texts with the same words, and one document that stands for them.
    same = ["whole", "first_band"]
    signed = signed.withColumn("first_band", F.col("bands")[0])
    kinds = work.save(signed.groupBy(same).agg(F.min(F.struct("doc", "bands")).alias("first"), F.count_distinct("doc").alias("copies")))
    members = signed.select("doc", *same).join(kinds.select(*same, F.col("first.doc").alias("kind"), "copies"), same).select("doc", "kind", "copies")

    in_band = kinds.select(F.col("first.doc").alias("doc"), F.posexplode("first.bands").alias("band", "value"))
    buckets = in_band.groupBy("band", "value").agg(F.min("doc").alias("place"), F.count("*").alias("n")).where("n > 1")
    places = work.save(in_band.join(buckets, ["band", "value"]).select("doc", "place").distinct())
    cells = places.groupBy("place").agg(F.ceil(F.count("*") / CELL).cast("int").alias("cells"))
    meeting = places.join(cells, "place").withColumn("cell", F.pmod(F.xxhash64("doc"), F.col("cells")).cast("int"))
    meeting = meeting.groupBy("doc").agg(F.collect_list(F.struct("place", "cell", "cells")).alias("meetings"))
    meeting = meeting.join(kinds.select(F.col("first.doc").alias("doc"), "copies"), "doc")

    kept = ["doc", "copies", "meetings"]
    sets = map_slices(
        texts.join(meeting, "doc"), lambda p: _gram_sets(p, width, kept), "doc long, copies long, meetings array<struct<place:bigint,cell:int,cells:int>>, grams array<long>"
    )
    sets = sets.select("doc", "copies", "grams", F.col("meetings.place").alias("places"), F.explode("meetings").alias("m"))
    sets = sets.select("doc", "copies", "grams", "places", "m.*").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    sets = sets.select("doc", "copies", "grams", "places", "place", "cell", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"))
    found = sets.groupBy("place", "low", "high").applyInArrow(lambda key, group: _compare(key, group, similarity), "doc long, links long, root long")
    found = work.save(found)

    roots = connected_components(found.select("doc", "root"), work)
    linked = found.groupBy("doc").agg(F.sum("links").alias("links")).join(roots.withColumnRenamed("node", "doc"), "doc", "left")
    linked = linked.select(F.col("doc").alias("kind"), "links", "root")
    out = members.join(linked, "kind", "left").select(
        "doc", F.coalesce("root", "kind").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    out = texts.select("doc").join(out, "doc", "left").groupBy("doc").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return out.select(F.col("doc").alias("doc_id"), F.coalesce("class_id", "doc").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
