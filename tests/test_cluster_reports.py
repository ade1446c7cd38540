"""Cluster and per-day reports on the stored tables, against plain NumPy versions."""

import numpy as np

from coverstats.operators import kernels
from coverstats.plans import geometry_jobs
from tests.test_two_round_brute_force import py_search


def test_every_pickup_has_a_cluster_and_z_are_outliers(spark, sf0001):
    rows = geometry_jobs.pickup_clusters(spark, sf0001, k=5, z=30, partitions=4).collect()
    assert len(rows) == len({r["point_id"] for r in rows}) == geometry_jobs.pickups(spark, sf0001).count()
    farthest = sorted(rows, key=lambda r: (-r["distance"], r["point_id"]))
    assert [r["is_outlier"] for r in farthest] == [True] * 30 + [False] * (len(rows) - 30)
    summary = geometry_jobs.coreset_kcenter_summary(spark, sf0001, k=5, z=30, partitions=4).first()
    assert farthest[30]["distance"] == summary["objective"]


def test_daily_objective(spark, sf0001):
    points, centers = {}, {}
    for r in geometry_jobs._daily_pickups(spark, sf0001).collect():
        points.setdefault(r["day"], {})[r["id"]] = (r["x0"], r["x1"])
    for r in geometry_jobs.daily_pickup_centers(spark, sf0001, k=2, z=1, partitions=2).collect():
        centers.setdefault(r["day"], []).append(points[r["day"]][r["point_id"]])
    got = {r["day"]: tuple(r)[1:] for r in geometry_jobs.kcenter_objective_by_day(spark, sf0001, k=2, z=1, partitions=2).collect()}
    want = {}
    for day, members in points.items():
        d = np.sort(kernels.distance_block(np.array(list(members.values())), np.array(centers[day])).min(axis=1))[::-1]
        want[day] = (len(d), len(centers[day]), d[min(1, len(d) - 1)])
    assert got == want


def test_direct_search_summary_and_outliers(spark, sf0001):
    rows = geometry_jobs.feature_points(spark, sf0001).orderBy("id").collect()
    points = [(r["id"], tuple(r[f"x{i}"] for i in range(8)), 1) for r in rows]
    ids, first, last, guesses = py_search(points, 3, 10, 0.0)
    x = np.array([p[1] for p in points])
    nearest = kernels.distance_block(x, np.array([p[1] for i in ids for p in points if p[0] == i])).min(axis=1)
    s = geometry_jobs.kcenter_summary(spark, sf0001, k=3, z=10).first()
    assert (s["n"], s["initial_guess"], s["final_guess"], s["n_guesses"]) == (len(points), first, last, guesses)
    assert s["objective"] == np.sort(nearest)[::-1][10]
    assert s["input_diameter"] == kernels.distance_block(x, x).max()
    outliers = geometry_jobs.kcenter_outlier_points(spark, sf0001, k=3, z=10).collect()
    assert {r["point_id"] for r in outliers} == {p[0] for p, d in zip(points, nearest) if d > 3.0 * last}


def test_the_search_behind_a_summary_runs_without_a_cached_copy_of_the_points(spark, workdir, monkeypatch):
    points = spark.range(40).selectExpr("id AS point_id", "1L AS weight", "transform(sequence(1, 8), i -> sin(id * i)) AS vec")
    points.write.parquet(f"{workdir}/feature_points.parquet")
    search, cached = geometry_jobs.kc.kcenter_search, []

    def watched(points, *args):
        cached.append(points.is_cached)
        return search(points, *args)

    monkeypatch.setattr(geometry_jobs.kc, "kcenter_search", watched)
    row = geometry_jobs.kcenter_summary(spark, workdir, k=3, z=2).first()
    assert cached == [False]
    assert row["n"] == 40 and row["center_diameter"] <= row["input_diameter"] and row["input_diameter"] > 0
