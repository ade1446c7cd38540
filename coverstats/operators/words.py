"""Word statistics over lines of text: tokens, counts, vocabulary and mean word length.

Every line is a document. Words come from :func:`coverstats.functions.split_words`. Word
frequencies are heavily skewed, which the default plan absorbs with partial aggregation: each
task collapses its occurrences of a hot word into one row before the shuffle. The salted and
per-partition strategies give the same table with an explicit intermediate grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverstats.functions.text import split_words, utf16_length
from coverstats.operators.ranking import top_n, top_n_per_group
from coverstats.operators.retail import salt

STRATEGIES = ("direct", "salted", "partition")


def word_tokens(lines: DataFrame, keep: tuple[str, ...] = ("doc_id", "line_no"), text_col: str = "text") -> DataFrame:
    """One row per word occurrence: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    exploded = lines.select(*keep, F.posexplode(split_words(text_col)).alias("pos", "word"))
    return exploded.withColumn("pos", F.col("pos").cast("int"))


def words(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Just the ``word`` column of every occurrence."""
    return lines.select(F.explode(split_words(text_col)).alias("word"))


def word_counts(lines: DataFrame, strategy: str = "direct", partitions: int = 8, text_col: str = "text") -> DataFrame:
    """``word, n`` over all lines.

    - ``direct``: one grouped count.
    - ``salted``: count per (bucket, word) in ``partitions`` buckets hashed from the line and
      position, then sum. The bucket depends only on row content, so a retried task lands
      every occurrence in the same bucket again.
    - ``partition``: count per (input partition mod ``partitions``, word), then sum.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    if partitions < 1:
        raise ValueError("partitions must be >= 1")
    if strategy == "direct":
        return words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    if strategy == "salted":
        # Hash each line once, then combine with the position: cheap even for long lines.
        toks = lines.select(
            F.xxhash64(text_col).alias("_h"),
            F.posexplode(split_words(text_col)).alias("_pos", "word"),
        )
        bucket = salt(F.struct(F.col("_h"), F.col("_pos")), partitions)
    else:
        toks = words(lines, text_col)
        bucket = F.pmod(F.spark_partition_id(), F.lit(partitions))
    partial = toks.groupBy(bucket.alias("_bucket"), "word").agg(F.count(F.lit(1)).alias("_n"))
    return partial.groupBy("word").agg(F.sum("_n").cast("bigint").alias("n"))


def document_term_counts(lines: DataFrame, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, word, n``: occurrences of each word within each document (all its lines)."""
    toks = lines.select(doc_col, F.explode(split_words(text_col)).alias("word"))
    return toks.groupBy(doc_col, "word").agg(F.count(F.lit(1)).alias("n"))


def document_word_totals(lines: DataFrame, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_lines`` (every row), ``n_words`` (occurrences), ``n_distinct_words``.

    Both sides are aggregated by document, so they arrive hash-partitioned on ``doc_id`` and
    the join needs no further shuffle.
    """
    per_line = lines.select(doc_col, F.when(F.col(text_col).isNull(), 0).otherwise(F.size(split_words(text_col))).alias("_nw"))
    totals = per_line.groupBy(doc_col).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("_nw").cast("bigint").alias("n_words")
    )
    distinct = (
        lines.select(doc_col, F.explode(split_words(text_col)).alias("word"))
        .distinct()
        .groupBy(doc_col)
        .agg(F.count(F.lit(1)).alias("n_distinct_words"))
    )
    return totals.join(distinct, doc_col, "left").select(
        doc_col, "n_lines", "n_words", F.coalesce("n_distinct_words", F.lit(0)).cast("bigint").alias("n_distinct_words")
    )


def word_lengths(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, length``: every distinct word and its UTF-16 length."""
    return words(lines, text_col).distinct().select("word", utf16_length("word").alias("length"))


def vocabulary_size(lines: DataFrame, strategy: str = "direct", partitions: int = 8, text_col: str = "text") -> DataFrame:
    """One row: ``n_distinct_words``, the empty word included; 0 for no words."""
    counts = word_counts(lines, strategy, partitions, text_col)
    return counts.agg(F.count(F.lit(1)).alias("n_distinct_words"))


def mean_distinct_word_length(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """One row: ``n_distinct_words``, ``total_length`` and ``avg_word_length`` (floor; NULL if none)."""
    distinct = words(lines, text_col).distinct()
    agg = distinct.agg(
        F.count(F.lit(1)).alias("n_distinct_words"),
        F.coalesce(F.sum(utf16_length("word").cast("bigint")), F.lit(0)).cast("bigint").alias("total_length"),
    )
    avg = F.when(F.col("n_distinct_words") > 0, F.floor(F.col("total_length") / F.col("n_distinct_words")))
    return agg.withColumn("avg_word_length", avg.cast("bigint"))


def word_stats(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """One row: ``n_documents`` (rows), ``n_distinct_words`` and ``avg_word_length``.

    Computed in one scan: lines are exploded keeping lines without words (as a NULL word),
    grouped by word while counting line starts, then summed.
    """
    toks = lines.select(F.posexplode_outer(split_words(text_col)).alias("_pos", "word"))
    first = F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), F.lit(1)).otherwise(F.lit(0))
    by_word = toks.groupBy("word").agg(F.sum(first).alias("_starts"))
    agg = by_word.agg(
        F.coalesce(F.sum("_starts"), F.lit(0)).cast("bigint").alias("n_documents"),
        F.count("word").alias("n_distinct_words"),
        F.coalesce(F.sum(utf16_length("word").cast("bigint")), F.lit(0)).alias("_total"),
    )
    avg = F.when(F.col("n_distinct_words") > 0, F.floor(F.col("_total") / F.col("n_distinct_words")))
    return agg.select("n_documents", "n_distinct_words", avg.cast("bigint").alias("avg_word_length"))


def top_words(lines: DataFrame, n: int = 20, text_col: str = "text") -> DataFrame:
    """``rank, word, n``: the ``n`` most frequent words, ties to the smaller word in byte order."""
    if n < 1:
        raise ValueError("N must be >= 1")
    counts = word_counts(lines, text_col=text_col)
    return top_n(counts, n, [F.col("n").desc(), F.col("word").asc()]).select("rank", "word", "n")


def word_counts_by(lines: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``key, word, n``: occurrences of each word within each value of ``key``."""
    toks = lines.select(key, F.explode(split_words(text_col)).alias("word"))
    return toks.groupBy(key, "word").agg(F.count(F.lit(1)).alias("n"))


def approx_vocabulary_size(lines: DataFrame, lg_config_k: int = 16, text_col: str = "text") -> DataFrame:
    """One row: ``n_distinct_words_est`` from a fixed-size HyperLogLog sketch (DataSketches).

    Sketches from separate inputs can be merged with ``hll_union_agg``, so the estimate can be
    kept up to date without rescanning.
    """
    est = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k)), F.lit(0)).cast("bigint")
    return words(lines, text_col).agg(est.alias("n_distinct_words_est"))


def document_keywords(lines: DataFrame, n: int = 10, doc_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, rank, word, score``: the ``n`` words that set each document apart.

    The score is a word's occurrences in the document times the logarithm of how rare it is:
    ln(documents / documents with the word), to 6 decimals. Ties go to the smaller word.
    """
    if n < 1:
        raise ValueError("N must be >= 1")
    counts = document_term_counts(lines, doc_col, text_col)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    # The number of documents is a single row.
    documents = F.broadcast(lines.agg(F.count_distinct(doc_col).alias("_docs")))
    score = F.round(F.col("n") * F.log(F.col("_docs") / F.col("_df")), 6)
    scored = counts.join(spread, "word").join(documents).select(doc_col, "word", score.alias("score"))
    return top_n_per_group(scored, [doc_col], n, [F.col("score").desc(), F.col("word")]).select(doc_col, "rank", "word", "score")
