"""Approximate jobs stay within their stated error bounds on the sf0.01 tables."""

import math

from coverstats.plans import geometry_jobs, retail_jobs, text_jobs


def test_approx_vocabulary_size(spark, sf001):
    exact = text_jobs.vocabulary_size(spark, sf001).collect()[0][0]
    est = text_jobs.approx_vocabulary_size(spark, sf001).collect()[0][0]
    assert abs(est - exact) <= 0.03 * exact


def test_approx_product_popularity(spark, sf001):
    exact = {r["product_id"]: r["popularity"] for r in retail_jobs.product_popularity(spark, sf001).collect()}
    est = {r["product_id"]: r["popularity"] for r in retail_jobs.approx_product_popularity(spark, sf001).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[p] - n) / n for p, n in exact.items()]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert min(est.values()) >= 1


def test_approx_top_words(spark, sf001):
    counts = {r["word"]: r["n"] for r in text_jobs.word_counts(spark, sf001).collect()}
    total = sum(counts.values())
    phi = 0.001
    got = {r["word"]: r["n_est"] for r in text_jobs.approx_top_words(spark, sf001, phi).collect()}
    assert all(w in got for w, n in counts.items() if n >= phi * total)
    assert all(counts[w] >= phi * total / 2 for w in got)
    assert all(abs(got[w] - counts[w]) <= phi * total / 2 for w in got)


def test_approx_diameter(spark, sf001):
    exact = geometry_jobs.diameter(spark, sf001).collect()[0]["diameter"]
    est = geometry_jobs.approx_diameter(spark, sf001).collect()[0]["diameter_est"]
    assert exact / 2 <= est <= exact


def test_approx_kcenter_objective(spark, sf001):
    z = 100
    rows = geometry_jobs.nearest_center(spark, sf001).collect()
    values = sorted((r["distance"] for r in rows), reverse=True)
    n = len(values)
    est = geometry_jobs.approx_kcenter_objective(spark, sf001, z=z).collect()[0]["objective_est"]
    slack = max(1, math.floor(0.001 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == est]
    assert ranks and any(abs(r - (z + 1)) <= slack for r in ranks)
