"""DuckDB statements that state what the point and loader jobs return, for checking them.

Each constant is one query over the stored tables with the job's default parameters.
Distances add squared differences left to right and take the square root last, as the jobs
do, so the doubles agree exactly.
"""

_FINITE2 = "vec IS NOT NULL AND len(vec) = 2 AND isfinite(vec[1]) AND isfinite(vec[2])"

_PICKUPS = f"SELECT DISTINCT point_id AS id, vec FROM pickups WHERE {_FINITE2}"

_CENTERS = f"SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS rank, id, vec FROM ({_PICKUPS}) ORDER BY id LIMIT 5"

_D2 = "sqrt((p.vec[1] - c.vec[1]) * (p.vec[1] - c.vec[1]) + (p.vec[2] - c.vec[2]) * (p.vec[2] - c.vec[2]))"

_ALL_DISTANCES = f"""
SELECT p.id AS point_id, c.rank, {_D2} AS d FROM ({_PICKUPS}) p, ({_CENTERS}) c
"""

NEAREST_OF_FIRST_FIVE_SQL = f"""
SELECT point_id, rank AS center_rank, d AS distance FROM (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY d, rank) AS rn FROM ({_ALL_DISTANCES})
) WHERE rn = 1
"""

WEIGHTS_OF_FIRST_FIVE_SQL = f"""
SELECT c.rank, c.id AS point_id, CAST(coalesce(w.n, 0) AS BIGINT) AS weight
FROM ({_CENTERS}) c LEFT JOIN (
  SELECT center_rank, count(*) AS n FROM ({NEAREST_OF_FIRST_FIVE_SQL}) GROUP BY center_rank
) w ON w.center_rank = c.rank
"""

OBJECTIVE_OF_FIRST_FIVE_SQL = f"""
WITH v AS (SELECT distance AS d FROM ({NEAREST_OF_FIRST_FIVE_SQL}))
SELECT CAST((SELECT count(*) FROM v) AS BIGINT) AS n, CAST(100 AS BIGINT) AS z,
       CASE WHEN (SELECT count(*) FROM v) = 0 THEN 0.0
            WHEN (SELECT count(*) FROM v) <= 100 THEN (SELECT min(d) FROM v)
            ELSE (SELECT d FROM v ORDER BY d DESC LIMIT 1 OFFSET 100) END AS objective
"""

UNCOVERED_BY_FIRST_FIVE_SQL = f"""
SELECT point_id FROM ({_ALL_DISTANCES}) GROUP BY point_id HAVING min(d) > 0.01
"""

DISTINCT_POSITIONS_SQL = f"""
SELECT min(id) AS point_id, CAST(count(*) AS BIGINT) AS weight, arg_min(vec, id) AS vec
FROM ({_PICKUPS}) GROUP BY vec[1], vec[2]
"""

REJECTED_PICKUPS_SQL = """
SELECT point_id, min(reason) AS reason FROM (
  SELECT point_id,
         CASE WHEN vec IS NULL THEN 'null'
              WHEN len(vec) <> 2 THEN 'dimension'
              WHEN list_bool_or(list_transform(vec, lambda x: x IS NULL OR NOT isfinite(x))) THEN 'not_finite' END AS reason
  FROM pickups
) WHERE reason IS NOT NULL GROUP BY point_id
"""

_FINITE8 = "vec IS NOT NULL AND len(vec) = 8 AND NOT list_bool_or(list_transform(vec, lambda x: x IS NULL OR NOT isfinite(x)))"

_FEATURES = f"SELECT point_id AS id, weight, vec FROM feature_points WHERE {_FINITE8} AND weight IS NOT NULL AND weight >= 0"

_D8 = " + ".join(f"(a.vec[{i}] - b.vec[{i}]) * (a.vec[{i}] - b.vec[{i}])" for i in range(1, 9))

FEATURE_DIAMETER_SQL = f"""
WITH f AS ({_FEATURES})
SELECT CAST((SELECT count(*) FROM f) AS BIGINT) AS n,
       coalesce((SELECT max(sqrt({_D8})) FROM f a JOIN f b ON a.id < b.id), 0.0) AS diameter
"""

FEATURE_INITIAL_RADIUS_SQL = f"""
WITH f AS (SELECT * FROM ({_FEATURES}) ORDER BY id LIMIT 310)
SELECT CAST((SELECT count(*) FROM f) AS BIGINT) AS m,
       coalesce((SELECT min(sqrt({_D8})) / 2 FROM f a JOIN f b ON a.id < b.id), 0.0) AS initial_radius
"""

FEATURE_BALL_WEIGHTS_SQL = f"""
WITH f AS ({_FEATURES})
SELECT a.id AS point_id, CAST(sum(b.weight) AS BIGINT) AS ball_weight
FROM f a JOIN f b ON sqrt({_D8}) <= 20.0 GROUP BY a.id
"""

_POINT_FIELDS = """
list_transform(string_split(regexp_replace(trim(line, ' '), ',+$', ''), ','), lambda f: trim(f, ' '))
"""

POINTS_FROM_FILES_SQL = f"""
WITH n AS (
  SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS id, {_POINT_FIELDS} AS fs FROM point_files
)
SELECT CAST(id AS BIGINT) AS id, list_transform(fs, lambda f: CAST(f AS DOUBLE)) AS vec FROM n
WHERE len(fs) = 2
  AND list_bool_and(list_transform(fs, lambda f: regexp_full_match(f, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')))
  AND list_bool_and(list_transform(fs, lambda f: isfinite(TRY_CAST(f AS DOUBLE))))
"""

_INVOICE_PARTS = """
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM invoice_files),
b AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS body FROM l),
p AS (SELECT *, string_split(body, ',') AS f FROM b WHERE body <> '' AND string_split(body, ',')[1] <> 'invoice_no'),
c AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(f[4], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS INTEGER) END AS qty,
    CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(f[5], '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
         THEN TRY_CAST(trim(f[6], ' ') AS DOUBLE) END AS price
  FROM p
),
r AS (
  SELECT *, CASE WHEN len(f) <> 8 THEN 'field_count' WHEN qty IS NULL THEN 'quantity'
                 WHEN ts IS NULL THEN 'invoice_date' WHEN price IS NULL THEN 'unit_price' END AS reason
  FROM c
)
"""

INVOICE_ROWS_LOADED_SQL = f"""
{_INVOICE_PARTS}
SELECT file_name, line_no, f[1] AS transaction_id, f[2] AS product_id, f[3] AS description, qty AS quantity,
       ts AS invoice_date, price AS unit_price, f[7] AS customer_id, f[8] AS country
FROM r WHERE reason IS NULL
"""

INVOICE_LINES_REJECTED_SQL = f"""
{_INVOICE_PARTS}
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""
