import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverstats.llm import topk

SCHEMA = "vec_id long, embedding array<float>, rank string"


@pytest.mark.parametrize("batch", [20_000, 7])
def test_scores_equal_all_pairs(spark, monkeypatch, batch):
    monkeypatch.setattr(topk, "QUERY_BATCH", batch)
    pick = np.random.RandomState(1)
    rows = [(n, np.round(pick.normal(size=6), 1).tolist(), "x") for n in range(1500)]
    rows += [(2000, None, ""), (2050, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (2100, [float("nan")] * 6, ""), (2150, [float("inf")] * 6, ""), (2200, [1.0, 2.0], ""), (2250, [], "")]
    whole = {n: [math.floor(256 * float(np.float32(x))) for x in v] for n, v, _ in rows[:1500]}
    expected = []
    for q in range(0, 1500, 50):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), n) for n, v in whole.items() if n != q)
        expected += [(q, k + 1, n, -s) for k, (s, n) in enumerate(scored[:5])]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = topk.top_k(table, F.col("vec_id") % 50 == 0, 5)
    assert [tuple(r) for r in found.orderBy("query_id", "rank").collect()] == expected


def test_few_rows_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0], ""), (1, [2.0], ""), (2, [2.0], "")], SCHEMA)
    found = topk.top_k(table, F.col("vec_id") == 0, 5, scale=1)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 2, 2, 2)]
    assert topk.top_k(table.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_repeated_queries_are_answered_once(spark):
    table = spark.createDataFrame([(0, [1.0], ""), (0, [1.0], ""), (1, [2.0], ""), (2, [3.0], "")], SCHEMA)
    found = topk.top_k(table, F.col("vec_id") == 0, 5, scale=1)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 2, 3), (0, 2, 1, 2)]
