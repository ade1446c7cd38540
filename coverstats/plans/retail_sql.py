"""DuckDB statements that state what the retail jobs return, for checking them.

Each constant is one query over a view ``invoice_lines`` with the job's default parameters.
"""

# Customer number as a 64-bit integer, NULL when unreadable (trim U+0020 only).
_CUSTOMER = (
    "CASE WHEN regexp_full_match(trim(customer_id, ' '), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(customer_id, ' ') AS BIGINT) END"
)

_KEPT_PAIRS_ALL = f"""
SELECT DISTINCT product_id, {_CUSTOMER} AS customer_id
FROM invoice_lines
WHERE quantity > 0 AND {_CUSTOMER} IS NOT NULL
"""

PURCHASES_OF_GERMANY_SQL = """
SELECT * FROM invoice_lines WHERE quantity > 0 AND country = 'Germany'
"""

DISTINCT_PRODUCT_CUSTOMER_PAIRS_SQL = _KEPT_PAIRS_ALL

DISTINCT_CUSTOMERS_PER_PRODUCT_SQL = f"""
SELECT product_id, CAST(count(*) AS BIGINT) AS popularity
FROM ({_KEPT_PAIRS_ALL}) GROUP BY product_id
"""

PRODUCTS_RANKED_BY_ID_SQL = f"""
SELECT product_id, popularity, CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS rank
FROM ({DISTINCT_CUSTOMERS_PER_PRODUCT_SQL})
"""

TOP_FIVE_PRODUCTS_SQL = f"""
SELECT * FROM (
  SELECT product_id, popularity,
         CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS rank
  FROM ({DISTINCT_CUSTOMERS_PER_PRODUCT_SQL})
) WHERE rank <= 5
"""

ROWS_AND_PAIRS_SQL = f"""
SELECT 'all' AS country,
       (SELECT CAST(count(*) AS BIGINT) FROM invoice_lines) AS n_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM ({_KEPT_PAIRS_ALL})) AS n_pairs
"""

ROWS_PURCHASES_PAIRS_PER_COUNTRY_SQL = f"""
WITH c AS (SELECT country, quantity, product_id, {_CUSTOMER} AS cust FROM invoice_lines)
SELECT country,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE quantity > 0) AS BIGINT) AS n_purchases,
       CAST(count(DISTINCT (product_id, cust)) FILTER (WHERE quantity > 0 AND cust IS NOT NULL) AS BIGINT) AS n_pairs
FROM c GROUP BY country
"""

POPULARITY_PER_COUNTRY_SQL = f"""
SELECT country, product_id, CAST(count(DISTINCT cust) AS BIGINT) AS popularity
FROM (SELECT country, product_id, {_CUSTOMER} AS cust FROM invoice_lines WHERE quantity > 0)
WHERE cust IS NOT NULL GROUP BY country, product_id
"""

TOP_FIVE_PRODUCTS_PER_COUNTRY_SQL = f"""
SELECT country, rank, product_id, popularity FROM (
  SELECT country, product_id, popularity,
         CAST(row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id) AS INTEGER) AS rank
  FROM ({POPULARITY_PER_COUNTRY_SQL})
) WHERE rank <= 5
"""

POPULARITY_PER_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, product_id,
       CAST(count(DISTINCT cust) AS BIGINT) AS popularity
FROM (SELECT invoice_date, product_id, {_CUSTOMER} AS cust FROM invoice_lines WHERE quantity > 0)
WHERE cust IS NOT NULL GROUP BY 1, 2
"""

UNREADABLE_CUSTOMER_IDS_SQL = f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS n_rows
FROM invoice_lines WHERE quantity > 0 AND ({_CUSTOMER}) IS NULL GROUP BY customer_id
"""

CUSTOMERS_WITH_SEVERAL_COUNTRIES_SQL = f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS n_countries, list(country ORDER BY country) AS countries
FROM (SELECT DISTINCT {_CUSTOMER} AS customer_id, country FROM invoice_lines)
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
"""

PRODUCTS_IN_TEN_SHARED_BASKETS_SQL = """
WITH items AS (SELECT DISTINCT transaction_id, product_id FROM invoice_lines WHERE quantity > 0),
     sold AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
     pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both
               FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
               GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT product_a, product_b, n_both, a.n AS n_a, b.n AS n_b,
       CAST(n_both AS DOUBLE) * (SELECT count(DISTINCT transaction_id) FROM items) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
"""
