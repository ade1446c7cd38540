"""Ranked lexical search: the documents that match each query text best, by the Best Position Algorithm.

A document's score is a sum over the query's terms of term weight times a frequency part that levels
off and is lower in long documents. All of it is counted in whole numbers, so scores are exact, and
ties go to the smaller id.

Each task turns its documents, some megabytes at a time, into one list per term, ordered by impact:
what the term adds to a document's score. A query reads its lists from the top. Each document met is
looked up in the query's other lists at once, which settles its score and marks its places there as
seen. In every list, the best position is the end of the seen part at the top. No document that is
still unseen can score more than the impacts at the best positions together, so the search stops
when this sum is below the k-th best score found by the task so far.

The query texts may be many: they are taken in parts of bounded size, and each part reads the
documents anew. Term weights need counts over all documents, which a first pass adds up.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z read as a-z.
Null and empty texts have no terms and are never found, nor are documents without an id. Texts of
queries with the same id, null included, count as one query. Repeated documents are ranked one by
one. An empty table gives no rows. Other columns are left aside.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverstats.llm.arrays import group_sums, map_slices, owners, slices, words
from coverstats.operators.workspace import Workspace

#: Text of queries that one pass over the documents answers.
QUERY_BYTES = 8 << 20
#: Text of documents whose lists are in memory together.
LIST_BYTES = 16 << 20
#: Entries that a query reads from each of its lists at first; later turns read twice as many.
_FIRST_READ = 64
#: Tasks whose results are merged together before the last merge.
_MERGED = 64
_FLAT = 1_000_000_000


@dataclass(frozen=True)
class Queries:
    """Query ids, and the terms of each one as places in the sorted fingerprints ``terms``."""

    ids: pa.Array
    terms: np.ndarray
    lists: list[np.ndarray]

    @classmethod
    def read(cls, table: pa.Table) -> Queries:
        found = words(table.column("text").combine_chunks())
        terms, which = np.unique(found.hashes, return_inverse=True)
        ids = table.column("id").combine_chunks().dictionary_encode(null_encoding="encode")
        owner = ids.indices.to_numpy()[owners(found.offsets)]
        own = [np.unique(part) for part in np.split(which[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner, minlength=len(ids.dictionary)))[:-1])]
        return cls(ids.dictionary, terms, own)


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, all their terms, and the documents that hold each query term."""

    documents: int
    length: int
    frequency: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) for df in self.frequency.tolist()], np.int64)


def _postings(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query terms in the texts as term, text and count, by term and then text; and the texts' lengths."""
    found = words(column)
    place = np.minimum(np.searchsorted(terms, found.hashes), max(0, len(terms) - 1))
    known = terms[place] == found.hashes if len(terms) else np.zeros(len(place), bool)
    keys, counts = np.unique(place[known] * len(column) + owners(found.offsets)[known], return_counts=True)
    return keys // max(1, len(column)), keys % max(1, len(column)), counts, np.diff(found.offsets)


def statistics(docs: DataFrame, terms: np.ndarray) -> Statistics:
    """Count documents, terms and the documents of each query term, over all of ``docs``."""
    asked = docs.sparkSession.sparkContext.broadcast(terms)

    def count(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        term, _, _, length = _postings(piece.column("text"), asked.value)
        held, df = np.unique(term, return_counts=True)
        kinds = np.concatenate([[-2, -1], held]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(np.concatenate([[(length > 0).sum(), length.sum()], df]).astype(np.int64))], ["term", "n"])

    # One row for each query term at most, whose number the size of a part of the queries bounds.
    found = map_slices(docs, count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    place, n = found.column("term").to_numpy(), found.column("n").to_numpy()
    total = np.zeros(len(terms) + 2, np.int64)
    total[place + 2] = n
    return Statistics(int(total[0]), int(total[1]), total[2:])


class ImpactLists:
    """For each term, the texts that hold it, ordered by impact and reachable by text."""

    def __init__(self, column: pa.Array, terms: np.ndarray, weights: np.ndarray, stats: Statistics):
        term, text, count, length = _postings(column, terms)
        size = 50 + (50 * length * stats.documents) // max(1, stats.length)
        impact = weights[term] * ((_FLAT * count) // (1000 * count + 20 * size[text]))
        self.bounds = np.searchsorted(term, np.arange(len(terms) + 1))
        self.by_text, self.impact_by_text = text, impact
        order = np.lexsort((text, -impact, term))
        self.text, self.impact = text[order], impact[order]
        #: Where the entry that is n-th by text stands in the order by impact.
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))

    def best(self, terms: np.ndarray, k: int, kth: int) -> tuple[np.ndarray, np.ndarray]:
        """Texts and scores among which are the ``k`` best for a query, leaving out scores below ``kth``."""
        starts, ends = self.bounds[terms], self.bounds[terms + 1]
        starts, ends = starts[ends > starts], ends[ends > starts]
        seen = [np.zeros(n, bool) for n in ends - starts]
        best = np.zeros(len(starts), np.int64)
        texts, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, _FIRST_READ
        while len(starts):
            met = [self.text[a + depth : min(a + depth + step, b)] for a, b in zip(starts, ends, strict=True)]
            new = np.setdiff1d(np.concatenate(met), texts)
            score = np.zeros(len(new), np.int64)
            for i, (a, b) in enumerate(zip(starts, ends, strict=True)):
                at = a + np.searchsorted(self.by_text[a:b], new)
                held = at < b
                held[held] = self.by_text[at[held]] == new[held]
                score[held] += self.impact_by_text[at[held]]
                seen[i][self.place[at[held]] - a] = True
                rest = seen[i][best[i] :]
                best[i] += len(rest) if rest.all() else int(np.argmin(rest))
            texts, scores = np.concatenate([texts, new]), np.concatenate([scores, score])
            if len(scores) >= k:
                kth = max(kth, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
            # A list that is read to its end adds nothing to an unseen text.
            limit = sum(int(self.impact[a + n - 1]) for a, b, n in zip(starts, ends, best, strict=True) if a + n < b)
            depth, step = depth + step, 2 * step
            if limit < kth or limit == 0:
                break
        kept = (scores >= kth) & (scores > 0)
        return texts[kept], scores[kept]


def _search(docs: DataFrame, queries: Queries, stats: Statistics, k: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((queries.terms, queries.lists, stats))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, lists, counted = shared.value
        weights = counted.weights()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(lists)
        for piece in _gathered(batches):
            index, ids = ImpactLists(piece.column("text"), terms, weights, counted), piece.column("id").to_numpy()
            for q, own in enumerate(lists):
                old_ids, old = best[q]
                text, score = index.best(own, k, int(old[-1]) if len(old) == k else 1)
                if len(text):
                    found, score = np.concatenate([old_ids, ids[text]]), np.concatenate([old, score])
                    order = np.lexsort((found, -score))[:k]
                    best[q] = found[order], score[order]
        sizes = [len(s) for _, s in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(lists)), sizes)), *(pa.array(np.concatenate([np.zeros(0, np.int64), *(b[i] for b in best)])) for i in (0, 1))],
            ["query", "doc_id", "score"],
        )

    return docs.mapInArrow(run, "query long, doc_id long, score long")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join batches of documents until they hold ``LIST_BYTES`` of text, or one longer document."""
    held, size = [], 0
    for batch in batches:
        for piece in slices(batch, "text", LIST_BYTES):
            if held and size + piece.nbytes > LIST_BYTES:
                yield pa.concat_batches(held)
                held, size = [], 0
            held.append(piece)
            size += piece.nbytes
    if held:
        yield pa.concat_batches(held)


def search(docs: DataFrame, queries: DataFrame, k: int, id_column: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query, fewer if not so many match.

    Returns the query's id under its own name, ``rank`` (from 1), ``doc_id`` and ``score``.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).where(F.length("text") > 0)
    parts = max(1, math.ceil((asked.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0) / QUERY_BYTES))
    kind = queries.select(query_id).schema[0].dataType.simpleString()
    work, found = Workspace(spark, "ranked-search"), None
    for part in range(parts):
        own = Queries.read(asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow())
        rows = _search(docs, own, statistics(docs, own.terms), k)
        # Tasks are merged in groups first, so that no query's results of all tasks meet at once.
        for groups in (F.pmod(F.spark_partition_id(), F.lit(_MERGED)), F.lit(0)):
            order = Window.partitionBy("query", "group").orderBy(F.desc("score"), "doc_id")
            rows = rows.withColumn("group", groups).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "doc_id", "score")
        names = spark.createDataFrame(list(enumerate(own.ids.to_pylist())), f"query long, id {kind}")
        rows = work.save(rows.join(F.broadcast(names), "query").select(F.col("id").alias(query_id), "rank", "doc_id", "score"))
        found = rows if found is None else found.unionAll(rows)
    return found
