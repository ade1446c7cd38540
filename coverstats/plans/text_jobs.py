"""Text jobs: each reads ``text_lines`` from a folder of tables and returns a DataFrame.

Every row of ``text_lines`` is a document for the corpus-wide statistics; the per-document
jobs group rows by ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverstats.operators import sketches, words
from coverstats.session import read_table

LINES = "text_lines"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word occurrence with ``doc_id``, ``line_no`` and position."""
    return words.word_tokens(_lines(spark, tables_dir)).select("doc_id", "line_no", "pos", "word")


def document_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word within each document."""
    return words.document_term_counts(_lines(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct word."""
    return words.word_counts(_lines(spark, tables_dir))


def word_counts_salted(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """Word counts through ``partitions`` hashed buckets."""
    return words.word_counts(_lines(spark, tables_dir), "salted", partitions)


def word_counts_by_partition(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """Word counts per input partition group, then summed."""
    return words.word_counts(_lines(spark, tables_dir), "partition", partitions)


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct words."""
    return words.vocabulary_size(_lines(spark, tables_dir))


def mean_distinct_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean UTF-16 length of a distinct word, with its parts."""
    return words.mean_distinct_word_length(_lines(spark, tables_dir))


def word_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct word with its UTF-16 length."""
    return words.word_lengths(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words."""
    return words.top_words(_lines(spark, tables_dir), n)


def word_counts_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word within each corpus."""
    return words.word_counts_by(_lines(spark, tables_dir), "source").select("source", "word", "n")


def document_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, word occurrences and distinct words per document."""
    return words.document_word_totals(_lines(spark, tables_dir))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words."""
    return words.approx_vocabulary_size(_lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, phi: float = 0.001) -> DataFrame:
    """Words with a share of at least ``phi`` of all occurrences, with estimated counts."""
    return sketches.frequent_items(words.words(_lines(spark, tables_dir)), "word", phi)


def document_keywords(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words that set each document apart from the rest."""
    return words.document_keywords(_lines(spark, tables_dir), n)
