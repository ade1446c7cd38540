"""DuckDB statements that state what the text jobs return, for checking them.

Each constant is one query over a view ``text_lines`` with the job's default parameters.
Lines are split on U+0020 with trailing empty words dropped, as the tokeniser does.
"""

_SPLIT = (
    "CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] "
    "WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END"
)

_TOKENS = f"""
SELECT doc_id, line_no, source, CAST(g.i - 1 AS INTEGER) AS pos, g.w AS word
FROM (SELECT doc_id, line_no, source, {_SPLIT} AS ws FROM text_lines) t,
     LATERAL (SELECT unnest(ws) AS w, generate_subscripts(ws, 1) AS i) g
"""

# UTF-16 code units: one per character, plus one more for each character outside the BMP.
_UTF16 = "(length(word) + length(regexp_replace(word, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"

WORD_OCCURRENCES_SQL = f"SELECT doc_id, line_no, pos, word FROM ({_TOKENS})"

TERM_COUNTS_PER_DOCUMENT_SQL = f"""
SELECT doc_id, word, CAST(count(*) AS BIGINT) AS n FROM ({_TOKENS}) GROUP BY doc_id, word
"""

WORD_COUNTS_SQL = f"SELECT word, CAST(count(*) AS BIGINT) AS n FROM ({_TOKENS}) GROUP BY word"

VOCABULARY_SIZE_SQL = f"SELECT CAST(count(DISTINCT word) AS BIGINT) AS n_distinct_words FROM ({_TOKENS})"

WORD_LENGTHS_SQL = f"""
SELECT word, CAST({_UTF16} AS INTEGER) AS length FROM (SELECT DISTINCT word FROM ({_TOKENS}))
"""

MEAN_DISTINCT_WORD_LENGTH_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_distinct_words,
       CAST(coalesce(sum({_UTF16}), 0) AS BIGINT) AS total_length,
       CAST(CASE WHEN count(*) > 0 THEN sum({_UTF16}) // count(*) END AS BIGINT) AS avg_word_length
FROM (SELECT DISTINCT word FROM ({_TOKENS}))
"""

TOP_TWENTY_WORDS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
  FROM ({WORD_COUNTS_SQL})
) WHERE rank <= 20
"""

WORD_COUNTS_PER_SOURCE_SQL = f"""
SELECT source, word, CAST(count(*) AS BIGINT) AS n FROM ({_TOKENS}) GROUP BY source, word
"""

WORD_TOTALS_PER_DOCUMENT_SQL = f"""
WITH l AS (SELECT doc_id, CAST(count(*) AS BIGINT) AS n_lines,
                  CAST(coalesce(sum(coalesce(len({_SPLIT}), 0)), 0) AS BIGINT) AS n_words
           FROM text_lines GROUP BY doc_id),
     d AS (SELECT doc_id, CAST(count(DISTINCT word) AS BIGINT) AS n_distinct_words FROM ({_TOKENS}) GROUP BY doc_id)
SELECT l.doc_id, n_lines, n_words, CAST(coalesce(n_distinct_words, 0) AS BIGINT) AS n_distinct_words
FROM l LEFT JOIN d USING (doc_id)
"""

DOCUMENTS_VOCABULARY_AND_MEAN_LENGTH_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM text_lines) AS n_documents,
       n_distinct_words, avg_word_length
FROM ({MEAN_DISTINCT_WORD_LENGTH_SQL})
"""

TEN_KEYWORDS_PER_DOCUMENT_SQL = f"""
WITH counts AS ({TERM_COUNTS_PER_DOCUMENT_SQL}),
     spread AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
     scored AS (SELECT doc_id, word, round(n * ln((SELECT count(DISTINCT doc_id) FROM text_lines) / df), 6) AS score
                FROM counts JOIN spread USING (word))
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, score
FROM scored QUALIFY rank <= 10
"""
