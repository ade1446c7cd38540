"""The k-th largest value and the farthest points, for k above what one task sorts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverstats.operators import geometry


@pytest.fixture()
def values(spark):
    # Made-up values: many ties, one very large value and a few tiny ones.
    pick = np.random.RandomState(5)
    made = np.concatenate([np.round(pick.exponential(1.0, 2000), 2), np.full(700, 0.5), [1e12, 1e-300, 0.0]])
    return made, spark.createDataFrame([(i, float(v)) for i, v in enumerate(made)], "id long, v double").repartition(4)


def test_selection_equals_sorting(monkeypatch, values):
    monkeypatch.setattr(geometry, "_SORTED_AT_MOST", 20)
    made, table = values
    falling = np.sort(made)[::-1]
    for k in (1, 20, 21, 500, 1300, len(made) - 1, len(made), len(made) + 5):
        assert geometry.kth_largest(table, "v", k) == falling[min(k, len(made)) - 1]
    assert geometry.kth_largest(table.where("v = 0.5"), "v", 300) == 0.5
    assert geometry.kth_largest(table.limit(0), "v", 300) is None
    assert geometry.kth_largest(table.selectExpr("-id as id"), "id", 1000) == -999
    with pytest.raises(ValueError):
        geometry.kth_largest(table.withColumn("v", F.when(F.col("id") == 1, float("inf")).otherwise(F.col("v"))), "v", 300)


def test_many_outliers_on_ties(monkeypatch, spark):
    monkeypatch.setattr(geometry, "_SORTED_AT_MOST", 20)
    # Made-up points on a line: ten at each whole distance from the center.
    points = spark.createDataFrame([(i, float(i // 10)) for i in range(1000)], "id long, x0 double").withColumn("weight", F.lit(1))
    points = points.withColumn("vec", F.array("x0"))
    center = [geometry.Center(0, 0, (0.0,))]
    for z in (0, 1, 255, 1000, 1200):
        found = geometry.clusters(points, center, 1, z).where("is_outlier").select("point_id").collect()
        assert {r[0] for r in found} == set(sorted(range(1000), key=lambda i: (-(i // 10), i))[:z])
