import time

import numpy as np
from pyspark.sql import functions as F

from coverstats.operators import blocks as bl
from coverstats.operators.kernels import distance_block, greedy_search, weights_within
from coverstats.operators.workspace import Workspace


def _points(spark, x):
    rows = [(i, 1, *map(float, p)) for i, p in enumerate(x)]
    return spark.createDataFrame(rows, "id bigint, weight bigint, " + ", ".join(f"x{i} double" for i in range(x.shape[1])))


def test_stray_points_do_not_stretch_the_boxes_of_others(spark):
    x = np.random.default_rng(1).normal(size=(3000, 2))
    x[::1000] = [[500.0, 1.0], [-400.0, 700.0], [3.0, -900.0]]
    with Workspace(spark, "test-blocks") as ws:
        blocks = bl.pack(_points(spark, x), 2, ws)
        rows = blocks.table.select("g", "ids", "lo", "hi").collect()
    assert sorted(i for r in rows for i in r["ids"]) == list(range(3000))
    wide = [r for r in rows if max(r["hi"]) - min(r["lo"]) > 100]
    assert 0 < sum(len(r["ids"]) for r in wide) < 100
    assert not {r["g"] for r in wide} & {r["g"] for r in rows if r not in wide}


def test_a_block_is_moved_once_for_each_group_near_it(spark):
    x = np.random.default_rng(2).normal(size=(20_000, 2))
    with Workspace(spark, "test-blocks") as ws:
        blocks, covers = bl.pack(_points(spark, x), 2, ws), {0: bl.Cover(1.0, rest=True)}
        parts = bl.weigh(blocks, bl.chosen_boxes(blocks, covers), covers).where(F.size("part") > 1)
        copies = parts.groupBy("q").count().agg(F.max("count")).first()[0]
    assert copies <= bl._SHARES


def test_weights_within_decides_pairs_at_the_edge_exactly():
    rng = np.random.default_rng(3)
    for scale in (1e-15, 1.0, 1e17):
        a, b = (rng.integers(0, 20, size=(n, 3)) * scale for n in (100, 1500))
        weights = rng.integers(0, 9, size=1500)
        for r in (0.0, 5.0 * scale, 13.0 * scale):
            assert weights_within(a, b, r, weights).tolist() == ((distance_block(a, b) <= r) @ weights).tolist()


def test_no_points_are_shuffled_to_weigh_balls(spark, capsys):
    x = np.random.default_rng(4).normal(size=(5000, 3))
    with Workspace(spark, "test-blocks") as ws:
        blocks, covers = bl.pack(_points(spark, x), 3, ws), {0: bl.Cover(1.0, rest=True)}
        bl.weigh(blocks, bl.chosen_boxes(blocks, covers), covers).explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan
    assert "Exchange" not in plan


def test_far_points_found_apart(spark):
    x = np.random.default_rng(5).normal(size=(4000, 2))
    x[::400] = [[100.0 * i, -300.0 * i] for i in range(1, 11)]
    with Workspace(spark, "test-blocks") as ws:
        blocks = bl.pack(_points(spark, x), 2, ws)
        assert 310.0 < bl.apart(blocks, 10) <= np.hypot(100.0, 300.0)
        assert bl.apart(blocks, 12) < 10.0
        assert bl.apart(blocks, 4001) == 0.0


def test_saved_tables_leave_no_shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    with Workspace(spark, "test-shuffles") as ws:
        before = {f.getName() for f in _java_list(spark, files.getAllFiles())}
        saved = ws.save(spark.range(10_000).repartition(7, "id"))
        for _ in range(50):
            new = {f.getName() for f in _java_list(spark, files.getAllFiles())} - before
            if not any(name.startswith("shuffle_") for name in new):
                break
            time.sleep(0.1)
        assert not [name for name in new if name.startswith("shuffle_")]
        assert saved.count() == 10_000


def _java_list(spark, found):
    return spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(found)


def _clusters_and_scattered(size):
    rng = np.random.default_rng(6)
    return np.concatenate([rng.normal(size=(size, 3)), 60.0 + rng.normal(size=(size, 3)), rng.uniform(-1000.0, 1000.0, size=(size // 10, 3))])


def test_balls_of_scattered_points_are_weighed_exactly(spark):
    x = _clusters_and_scattered(15_000)
    for radius in (2.0, 104.0, 700.0):
        found = bl.ball_weights(_points(spark, x), radius, 3).where("id % 97 = 0").orderBy("id").collect()
        assert [r["ball_weight"] for r in found] == (distance_block(x[::97], x) <= radius).sum(axis=1).tolist()


def test_radii_that_cannot_cover_scattered_points_are_told(spark):
    with Workspace(spark, "test-blocks") as ws:
        blocks = bl.pack(_points(spark, _clusters_and_scattered(15_000)), 3, ws)
        assert bl.uncoverable(blocks, 2, 50, [10.0, 100.0, 2000.0, 4000.0]) == 2
        assert bl.uncoverable(blocks, 2, 50, [4000.0]) == 0
