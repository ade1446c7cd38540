"""k-center operators: hand-worked cases, recorded results and brute-force agreement."""

import itertools
import math

import numpy as np
import pytest

from coverstats.operators import blocks
from coverstats.operators import geometry as geo
from coverstats.operators import kernels
from coverstats.operators.rangejoin import pairs_within
from tests import plain

# Fifteen planar points: groups of four near (1,1), (4,1) and (1,4), and strays at
# (2,2), (2.2,2) and (4,4). Line order is the id.
SMALL_SET = [
    (1.0, 1.0), (1.1, 1.1), (0.9, 0.9), (1.0, 0.9),
    (4.0, 1.0), (4.1, 1.1), (3.9, 0.9), (4.0, 0.9),
    (1.0, 4.0), (1.1, 4.1), (0.9, 3.9), (1.0, 3.9),
    (2.0, 2.0), (2.2, 2.0), (4.0, 4.0),
]


def points_df(spark, coords, weights=None):
    dim = len(coords[0])
    weights = weights or [1] * len(coords)
    rows = [(i, int(w), *[float(v) for v in c]) for i, (c, w) in enumerate(zip(coords, weights))]
    schema = "id bigint, weight bigint, " + ", ".join(f"x{i} double" for i in range(dim))
    return spark.createDataFrame(rows, schema)


def test_traversal_tie_and_short_bucket():
    t = plain.farthest_first(np.array([[0.0], [-3.0], [3.0], [1.0]]), 3)
    assert t.picks == [0, 1, 2]
    short = plain.farthest_first(np.array([[0.0], [5.0]]), 4)
    assert short.picks == [0, 1]


def brute_cover(x, w, k, r, alpha):
    """Plain-Python greedy cover, for comparison."""
    n = len(x)
    d = [[math.sqrt(sum((x[i][c] - x[j][c]) * (x[i][c] - x[j][c]) for c in range(len(x[0])))) for j in range(n)] for i in range(n)]
    unc = [True] * n
    left = sum(w)
    centers = []
    while len(centers) < k and left > 0:
        best, best_w = None, -1
        for i in range(n):
            bw = sum(w[j] for j in range(n) if unc[j] and d[i][j] <= (1 + 2 * alpha) * r)
            if bw > best_w:
                best, best_w = i, bw
        centers.append(best)
        for j in range(n):
            if unc[j] and d[best][j] <= (3 + 4 * alpha) * r:
                unc[j] = False
                left -= w[j]
    return centers, left


def test_range_join_equals_all_pairs(spark):
    rng = np.random.default_rng(11)
    coords = [tuple(p) for p in rng.uniform(-1, 1, size=(150, 3)).round(2)]
    df = points_df(spark, coords)
    for r in (0.0, 0.05, 0.3):
        got = {(row["lid"], row["rid"]) for row in pairs_within(df, df, r, 3).collect()}
        want = {
            (i, j)
            for i, j in itertools.product(range(len(coords)), repeat=2)
            if math.sqrt(sum((coords[i][c] - coords[j][c]) ** 2 for c in range(3))) <= r
        }
        assert got == want


@pytest.mark.parametrize("radius", [0.0, 0.3, 1.5, 9.0])
def test_ball_weights_equal_all_pairs(spark, monkeypatch, radius):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(12)
    coords = rng.uniform(-1, 1, size=(400, 3)).round(1)
    weights = rng.integers(0, 5, size=400)
    want = (kernels.distance_block(coords, coords) <= radius) @ weights
    found = blocks.ball_weights(points_df(spark, [tuple(p) for p in coords], list(weights)), radius, 3)
    assert dict(found.collect()) == dict(enumerate(want))


def test_diameter_matches_all_pairs(spark):
    rng = np.random.default_rng(5)
    coords = [tuple(p) for p in rng.normal(size=(400, 8))]
    want = max(
        math.sqrt(sum((a[c] - b[c]) * (a[c] - b[c]) for c in range(8))) for a, b in itertools.combinations(coords, 2)
    )
    assert geo.diameter_value(points_df(spark, coords), 8, batch_size=16) == pytest.approx(want, rel=0, abs=1e-12)
