"""Jobs over a folder of tables: each reads whole tables and returns one row per result.

They apply the operators of this package with settings for production use. Tokenizer files are
looked for in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstats.llm import bpe, decontaminate, jaccard, language, lm_score, ranked, repeats, secrets, topk, toxicity
from coverstats.session import read_table

CONTEXT_TOKENS = 1024


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text", *more)


def _joined(items: Column) -> Column:
    return F.array_join(items, ",")


def document_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more each document resembles the texts labelled good than all others."""
    return lm_score.score(_documents(spark, tables_dir), read_table(spark, tables_dir, "labels").where("quality = 1"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    counted = bpe.token_counts(_documents(spark, tables_dir), vocabulary_path())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document and the number of its near copies."""
    return jaccard.near_duplicates(_documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a third of them, by a hash of the id, is not learned from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs = _documents(spark, tables_dir, "lang").withColumn("held_out", held_out)
    model = language.fit(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), model).drop("text")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind, and all places."""
    found = secrets.scan_secrets(_documents(spark, tables_dir))

    def places(spans: Column) -> Column:
        return _joined(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans")
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document shares with passages of the benchmark, and the items found."""
    found = decontaminate.find_benchmark(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(_joined(F.col("items")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    coded = bpe.encode_decode(_documents(spark, tables_dir), vocabulary_path())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(_joined(F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors of every vector whose id ``every`` divides."""
    return topk.top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % every == 0, k)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occurred before."""
    return repeats.remove_repeats(_documents(spark, tables_dir)).withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in each document, learned from the labels."""
    docs = _documents(spark, tables_dir)
    scored = toxicity.severity(docs, toxicity.fit(docs, read_table(spark, tables_dir, "labels"), "toxic"))
    return scored.select("doc_id", "severity", "grade", (F.col("grade") > 0).alias("toxic"))


def ranked_documents(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` documents that match each benchmark item best."""
    return ranked.search(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), k)
