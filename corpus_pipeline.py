"""Prepare a training corpus: five stages from raw documents to token ids.

Each stage takes the documents that the stage before kept, and is written as Parquet and read
again before the next one. Run it with ``run(spark, tables_dir)``, where ``tables_dir`` holds the
tables ``documents`` and ``benchmark``.

All stages but the last keep every column of the documents, whatever its name; the last one returns
the ids and texts with their tokens. Null and empty texts have no
language and leave in the first stage; an empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstats.llm import bpe, decontaminate, jaccard, jobs, language, secrets
from coverstats.operators.workspace import Workspace
from coverstats.session import read_table

#: The probability that a document's language must exceed.
LEAST_SCORE = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """The text, and all other columns as one, so that no name can clash with a new column."""
    return docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("other"))


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(F.col("text") if c == "text" else F.col("other")[c].alias(c) for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and those in which no language is recognised.

    A language is recognised if it is more probable than all others together. With no labelled
    text to learn languages from, all documents with letters stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_packed(docs), model)
    return _unpacked(found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") > LEAST_SCORE)), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document that comes first in the table.

    Rows get keys of their own, so that neither missing nor repeated ids matter.
    """
    keyed = Workspace(spark, "keyed").save(_packed(docs).withColumn("key", F.monotonically_increasing_id()))
    copies = jaccard.near_duplicates(keyed, "key").where("doc_id != class_id").select(F.col("doc_id").alias("key"))
    return _unpacked(keyed.join(copies, "key", "left_anti"), docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontaminate.find_benchmark(_packed(docs), read_table(spark, tables_dir, "benchmark"))
    return _unpacked(found.where("n_hit = 0"), docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; ``n_chars`` follows the new text."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives the text back."""
    coded = bpe.encode_decode(_packed(docs), jobs.vocabulary_path())
    return coded.select(F.col("other.doc_id").alias("doc_id"), "text", "ids", F.size("ids").alias("n_tokens"), F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, tables_dir))
    return docs
