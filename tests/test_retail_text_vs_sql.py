"""Retail and text jobs agree with their DuckDB statements on the sf0.01 and odd tables."""

import pytest

from coverstats.plans import retail_jobs, retail_sql, text_jobs, text_sql
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (retail_jobs.purchases_by_country, retail_sql.PURCHASES_OF_GERMANY_SQL),
    (retail_jobs.product_customer_pairs, retail_sql.DISTINCT_PRODUCT_CUSTOMER_PAIRS_SQL),
    (retail_jobs.product_popularity, retail_sql.DISTINCT_CUSTOMERS_PER_PRODUCT_SQL),
    (retail_jobs.product_popularity_salted, retail_sql.DISTINCT_CUSTOMERS_PER_PRODUCT_SQL),
    (retail_jobs.products_sorted, retail_sql.PRODUCTS_RANKED_BY_ID_SQL),
    (retail_jobs.top_products, retail_sql.TOP_FIVE_PRODUCTS_SQL),
    (retail_jobs.transaction_summary, retail_sql.ROWS_AND_PAIRS_SQL),
    (retail_jobs.transaction_summary_by_country, retail_sql.ROWS_PURCHASES_PAIRS_PER_COUNTRY_SQL),
    (retail_jobs.popularity_by_country, retail_sql.POPULARITY_PER_COUNTRY_SQL),
    (retail_jobs.top_products_by_country, retail_sql.TOP_FIVE_PRODUCTS_PER_COUNTRY_SQL),
    (retail_jobs.monthly_product_popularity, retail_sql.POPULARITY_PER_MONTH_SQL),
    (retail_jobs.customer_id_check, retail_sql.UNREADABLE_CUSTOMER_IDS_SQL),
    (retail_jobs.customers_in_several_countries, retail_sql.CUSTOMERS_WITH_SEVERAL_COUNTRIES_SQL),
    (text_jobs.word_tokens, text_sql.WORD_OCCURRENCES_SQL),
    (text_jobs.document_term_counts, text_sql.TERM_COUNTS_PER_DOCUMENT_SQL),
    (text_jobs.word_counts, text_sql.WORD_COUNTS_SQL),
    (text_jobs.word_counts_salted, text_sql.WORD_COUNTS_SQL),
    (text_jobs.word_counts_by_partition, text_sql.WORD_COUNTS_SQL),
    (text_jobs.vocabulary_size, text_sql.VOCABULARY_SIZE_SQL),
    (text_jobs.word_lengths, text_sql.WORD_LENGTHS_SQL),
    (text_jobs.mean_distinct_word_length, text_sql.MEAN_DISTINCT_WORD_LENGTH_SQL),
    (text_jobs.top_words, text_sql.TOP_TWENTY_WORDS_SQL),
    (text_jobs.word_counts_by_source, text_sql.WORD_COUNTS_PER_SOURCE_SQL),
    (text_jobs.document_word_totals, text_sql.WORD_TOTALS_PER_DOCUMENT_SQL),
    (text_jobs.document_keywords, text_sql.TEN_KEYWORDS_PER_DOCUMENT_SQL),
    (retail_jobs.products_bought_together, retail_sql.PRODUCTS_IN_TEN_SHARED_BASKETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ + ("_" + c[0].__module__.split("_")[0][-6:]) for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql))
