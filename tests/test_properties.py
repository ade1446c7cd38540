"""Properties that must hold for any input, checked on generated inputs."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from coverstats.operators import kernels, retail, words
from tests import plain

small_points = st.lists(
    st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1, max_size=40
).map(lambda ps: np.array(ps, dtype=np.float64) / 4.0)


@settings(max_examples=60, deadline=None)
@given(small_points, st.integers(1, 4), st.integers(0, 6), st.sampled_from([0.0, 2.0]))
def test_search_properties(x, k, z, alpha):
    w = np.ones(len(x), dtype=np.int64)
    s = kernels.greedy_search(x, w, k, z, alpha)
    assert 1 <= len(s.centers) <= k
    assert len(set(s.centers)) == len(s.centers)
    if s.initial_guess > 0:
        ratio = s.final_guess / s.initial_guess
        assert ratio == 2.0 ** (s.n_guesses - 1)
    # Every point left uncovered is farther than (3+4a)r from every center, and at most z remain.
    d = kernels.distance_block(x, x[s.centers])
    uncovered = (d > (3 + 4 * alpha) * s.final_guess).all(axis=1)
    assert uncovered.sum() <= z
    objective = np.sort(d.min(axis=1))[::-1][min(z, len(x) - 1)]
    assert objective <= (3 + 4 * alpha) * s.final_guess or math.isclose(objective, (3 + 4 * alpha) * s.final_guess)


@settings(max_examples=60, deadline=None)
@given(small_points, st.integers(1, 12))
def test_traversal_weights_sum_to_n(x, m):
    t = plain.farthest_first(x, m, (m,))
    weights = t.weights_by_m[m]
    assert weights.sum() == len(x)
    assert len(t.picks) <= m and len(set(t.picks)) == len(t.picks)
    assert t.picks[0] == 0
    assert all(d > 0 for d in t.distances[1:])


words_lists = st.lists(st.text(alphabet=" ab\t", max_size=8), min_size=0, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(words_lists, st.integers(1, 5), st.integers(1, 4))
def test_word_count_strategies_agree(spark, lines, k, parts):
    df = spark.createDataFrame([(t,) for t in lines], "text string").repartition(parts)
    direct = sorted(tuple(r) for r in words.word_counts(df).collect())
    for strategy in ("salted", "partition"):
        assert sorted(tuple(r) for r in words.word_counts(df, strategy, k).collect()) == direct


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["9", "9A", "10"]), st.integers(-2, 3), st.sampled_from(["7", "007", "8", "", "x"])), max_size=25),
    st.integers(1, 5),
    st.integers(1, 4),
)
def test_popularity_strategies_agree(spark, rows, k, parts):
    schema = "product_id string, quantity int, customer_id string, country string"
    df = spark.createDataFrame([(p, q, c, "X") for p, q, c in rows], schema).repartition(parts)
    direct = sorted(tuple(r) for r in retail.product_popularity(df).collect())
    for strategy in ("salted", "partition"):
        assert sorted(tuple(r) for r in retail.product_popularity(df, "all", strategy, k).collect()) == direct
