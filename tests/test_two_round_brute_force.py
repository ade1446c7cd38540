"""Two-round, per-group and collapsed-position k-center jobs against plain-Python versions.

The point sets are small and generated for the tests; the plain-Python versions follow the
definitions step by step with no shared code.
"""

import math

import numpy as np
import pytest
from coverstats.operators import geometry as geo
from coverstats.plans import reports


def dist(a, b):
    s = 0.0
    for x, y in zip(a, b):
        s = s + (x - y) * (x - y)
    return math.sqrt(s)


def py_traversal(points, m):
    """points: list of (id, coords, weight) in id order -> [(id, coords, weight_of_cell)]."""
    picks = [0]
    dmin = [dist(p[1], points[0][1]) for p in points]
    assign = [0] * len(points)
    while len(picks) < m:
        j = max(range(len(points)), key=lambda i: (dmin[i], -i))
        if not dmin[j] > 0:
            break
        picks.append(j)
        for i, p in enumerate(points):
            d = dist(p[1], points[j][1])
            if d < dmin[i]:
                dmin[i], assign[i] = d, len(picks) - 1
    weights = [0] * len(picks)
    for i, p in enumerate(points):
        weights[assign[i]] += p[2]
    return [(points[j][0], points[j][1], weights[r]) for r, j in enumerate(picks)]


def py_search(points, k, z, alpha):
    """points: list of (id, coords, weight) in order -> (center ids, r0, r, guesses)."""
    n = len(points)
    m = min(n, k + z + 1)
    r0 = min((dist(points[i][1], points[j][1]) for i in range(m) for j in range(i + 1, m)), default=0.0) / 2
    r, guesses = r0, 1
    while True:
        unc = [True] * n
        left = sum(p[2] for p in points)
        centers = []
        while len(centers) < k and left > 0:
            best, best_w = None, -1
            for i in range(n):
                bw = sum(points[j][2] for j in range(n) if unc[j] and dist(points[i][1], points[j][1]) <= (1 + 2 * alpha) * r)
                if bw > best_w:
                    best, best_w = i, bw
            centers.append(best)
            for j in range(n):
                if unc[j] and dist(points[best][1], points[j][1]) <= (3 + 4 * alpha) * r:
                    unc[j] = False
                    left -= points[j][2]
        if left <= z:
            return [points[c][0] for c in centers], r0, r, guesses
        guesses += 1
        if r == 0:
            r = min(dist(a[1], b[1]) for a in points for b in points if dist(a[1], b[1]) > 0) / 2
        else:
            r *= 2


def py_two_round(points, k, z, buckets, alpha=2.0):
    core = []
    for b in range(buckets):
        members = [p for p in points if p[0] % buckets == b]
        if members:
            core += py_traversal(members, k + z + 1)
    return py_search(core, k, z, alpha)


def make_points(seed, n=160):
    rng = np.random.default_rng(seed)
    centers = rng.uniform(-5, 5, size=(4, 2))
    pts = centers[rng.integers(0, 4, size=n)] + rng.normal(scale=0.3, size=(n, 2))
    pts[:3] = rng.uniform(-40, 40, size=(3, 2))
    ids = rng.permutation(1000)[:n]
    return sorted((int(i), tuple(float(v) for v in p.round(3)), 1) for i, p in zip(ids, pts))


def frame(spark, points):
    rows = [(i, w, *c) for i, c, w in points]
    return spark.createDataFrame(rows, "id bigint, weight bigint, x0 double, x1 double")


def test_parameter_sweep_matches_single_runs(spark):
    points = make_points(4)
    df = frame(spark, points)
    rows = reports.parameter_sweep(df, 2, (2, 3), (1, 5), 3).collect()
    for r in rows:
        ids, r0, rr, guesses = py_two_round(points, r["k"], r["z"], 3)
        assert (r["initial_guess"], r["final_guess"], r["n_guesses"]) == (r0, rr, guesses)
        centers = [geo.Center(i, pid, c) for i, (pid, c, _) in enumerate([p for q in ids for p in points if p[0] == q])]
        assert r["objective"] == geo.objective_value(df, centers, 2, r["z"])
