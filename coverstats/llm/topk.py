"""Exact nearest vectors by inner product, skipping blocks that cannot matter.

Candidates are cut into blocks of neighbouring rows. For each query, the largest and smallest
value of every component in a block bound the score of all its rows. A query visits blocks
from the highest bound down and stops when the next bound is below its k-th best score so far.
Each task keeps the k best of its rows for every query; one small shuffle merges them.

Components are turned into whole numbers (``floor(scale * x)``), so scores are exact and ties
are settled by the smaller id. Vectors that are null or hold null or non-finite components
take no part. Vectors of another length than the query's are not compared with it. Rows with a
null id take no part. Of several query rows with one id, the smallest vector counts; repeated
candidates are found one by one. An empty table or query set gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverstats.session import ship_package

BLOCK_ROWS = 256
#: Queries that one pass over the candidates answers.
QUERY_BATCH = 20_000
_EXACT = 2.0**53


def _matrices(table: pa.Table | pa.RecordBatch, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and whole-number vectors, by vector length."""
    vectors = table.column("vector")
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    starts = np.cumsum(sizes) - sizes
    ids = table.column("id").to_numpy()
    out = {}
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        out[size] = ids[rows], values[starts[rows][:, None] + np.arange(size)]
    return out


class _Best:
    """The k best (score, id) of each query so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.query, self.score, self.found = (np.zeros(0, np.int64) for _ in range(3))
        self.kth = np.full(len(ids), -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        query, score, found = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.found, found)))
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < self.k
        self.query, self.score, self.found = query[keep], score[keep], found[keep]
        full = place == self.k - 1
        self.kth[query[full]] = score[full]

    def visit(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        cuts = np.arange(0, len(ids), BLOCK_ROWS)
        top, low = np.maximum.reduceat(vectors, cuts), np.minimum.reduceat(vectors, cuts)
        bounds = np.maximum(self.vectors, 0) @ top.T + np.minimum(self.vectors, 0) @ low.T
        exact = np.abs(self.vectors).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1] < _EXACT
        order = np.argsort(-bounds, axis=1)
        for turn in range(len(cuts)):
            block = order[:, turn]
            active = np.flatnonzero(bounds[np.arange(len(block)), block] >= self.kth)
            if not len(active):
                break
            active = active[np.argsort(block[active], kind="stable")]
            edges = np.flatnonzero(np.concatenate([[True], np.diff(block[active]) > 0, [True]]))
            new = []
            for a, b in zip(edges, edges[1:], strict=False):
                own, start = active[a:b], cuts[block[active[a]]]
                rows = vectors[start : start + BLOCK_ROWS]
                scores = self.vectors[own] @ rows.T if exact else (self.vectors[own].astype(np.int64) @ rows.T.astype(np.int64))
                rivals = (scores >= self.kth[own][:, None]) & (ids[start : start + BLOCK_ROWS] != self.ids[own][:, None])
                q, r = np.nonzero(rivals)
                new.append((own[q], scores[q, r].astype(np.int64), ids[start + r]))
            self.add(*(np.concatenate(x) for x in zip(*new, strict=True)))


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with the other rows of the table.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(vector).isNotNull() & finite)
    queries = rows.where(is_query).groupBy(F.col(id_column).cast("long").alias("id")).agg(F.min(vector).alias("vector"))
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"))
    parts = max(1, math.ceil(queries.count() / QUERY_BATCH))
    found = None
    for part in range(parts):
        asked = spark.sparkContext.broadcast(_matrices(queries.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow(), scale))

        def search(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            best = {size: _Best(*own, k) for size, own in asked.value.items()}
            for batch in batches:
                for size, own in _matrices(batch, scale).items():
                    if size in best and size:
                        best[size].visit(*own)
            for b in best.values():
                yield pa.RecordBatch.from_arrays([pa.array(b.ids[b.query]), pa.array(b.found), pa.array(b.score)], ["query_id", "vec_id", "score"])

        own = rows.mapInArrow(search, "query_id long, vec_id long, score long")
        found = own if found is None else found.unionAll(own)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
