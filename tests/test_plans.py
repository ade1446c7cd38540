"""Physical plans: filters reach the scan, columns are pruned, and nothing runs row by row."""

import pytest

from coverstats.plans import geometry_jobs, retail_jobs, text_jobs
from coverstats.operators.rangejoin import pairs_within

FORBIDDEN = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        retail_jobs.purchases_by_country,
        retail_jobs.product_popularity,
        retail_jobs.product_popularity_salted,
        retail_jobs.top_products,
        retail_jobs.transaction_summary,
        retail_jobs.top_products_by_country,
        text_jobs.word_counts,
        text_jobs.word_counts_salted,
        text_jobs.document_word_totals,
        geometry_jobs.nearest_center,
        geometry_jobs.uncovered_points,
        geometry_jobs.distinct_weighted_points,
    ],
    ids=lambda j: j.__name__,
)
def test_no_row_at_a_time_python_or_cross_join(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_country_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_of(retail_jobs.product_popularity(spark, sf001, country="Germany"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    pushed = scan[scan.index("PushedFilters: [") :].split("]")[0]
    for f in ("GreaterThan(quantity,0)", "EqualTo(country,Germany)"):
        assert f in pushed
    assert "ReadSchema: struct<product_id:string,quantity:int,customer_id:string,country:string>" in scan


def test_top_products_is_a_bounded_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(retail_jobs.top_products(spark, sf001))


def test_range_join_is_an_equi_join(spark, sf001):
    pts = geometry_jobs.feature_points(spark, sf001)
    plan = plan_of(pairs_within(pts, pts, 20.0, 8))
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
    for op in FORBIDDEN:
        assert op not in plan
