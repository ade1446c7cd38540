"""Point, loader, report and upsert jobs agree with their DuckDB statements."""

import pytest

from coverstats.plans import geometry_jobs, geometry_sql, load_jobs, retail_sql, text_sql
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (geometry_jobs.nearest_center, geometry_sql.NEAREST_OF_FIRST_FIVE_SQL),
    (geometry_jobs.center_weights, geometry_sql.WEIGHTS_OF_FIRST_FIVE_SQL),
    (geometry_jobs.kcenter_objective, geometry_sql.OBJECTIVE_OF_FIRST_FIVE_SQL),
    (geometry_jobs.uncovered_points, geometry_sql.UNCOVERED_BY_FIRST_FIVE_SQL),
    (geometry_jobs.distinct_weighted_points, geometry_sql.DISTINCT_POSITIONS_SQL),
    (geometry_jobs.point_validation, geometry_sql.REJECTED_PICKUPS_SQL),
    (geometry_jobs.diameter, geometry_sql.FEATURE_DIAMETER_SQL),
    (geometry_jobs.initial_radius, geometry_sql.FEATURE_INITIAL_RADIUS_SQL),
    (geometry_jobs.ball_weights, geometry_sql.FEATURE_BALL_WEIGHTS_SQL),
    (load_jobs.point_file_load, geometry_sql.POINTS_FROM_FILES_SQL),
    (load_jobs.invoice_file_load, geometry_sql.INVOICE_ROWS_LOADED_SQL),
    (load_jobs.invoice_load_quarantine, geometry_sql.INVOICE_LINES_REJECTED_SQL),
    (load_jobs.product_popularity_report, retail_sql.PRODUCTS_RANKED_BY_ID_SQL),
    (load_jobs.top_products_report, retail_sql.TOP_FIVE_PRODUCTS_SQL),
    (load_jobs.word_stats_report, text_sql.DOCUMENTS_VOCABULARY_AND_MEAN_LENGTH_SQL),
    (load_jobs.word_counts_upsert, text_sql.WORD_COUNTS_SQL),
    (load_jobs.popularity_table_upsert, retail_sql.DISTINCT_CUSTOMERS_PER_PRODUCT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql))


def test_loading_twice_adds_nothing(spark, sf0001, workdir):
    first = load_jobs.invoice_file_load(spark, sf0001, target=workdir).count()
    again = load_jobs.invoice_file_load(spark, sf0001, target=workdir).count()
    assert first == again > 0


def test_upsert_applied_twice_changes_nothing(spark, sf0001, workdir):
    a = sorted(load_jobs.popularity_table_upsert(spark, sf0001, target=workdir).collect())
    b = sorted(load_jobs.popularity_table_upsert(spark, sf0001, target=workdir).collect())
    assert a == b


def test_point_load_twice_adds_nothing(spark, sf0001, workdir):
    first = sorted(tuple(r) for r in load_jobs.point_file_load(spark, sf0001, target=workdir).collect())
    again = sorted(tuple(r) for r in load_jobs.point_file_load(spark, sf0001, target=workdir).collect())
    assert first == again and len(first) > 0
