import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, sf0001):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).withColumn("items", F.lit("own"))
    passage = spark.read.parquet(os.path.join(sf0001, "benchmark.parquet")).first().text
    clean = "Zorbel quint ampers lodrick fenwose tralibund okmer sipplethorn waddlecombe druxen yaplith"
    # Made-up rows: a null text, one without letters, a clean text and its copy, a benchmark passage, a credential.
    rows = [(10001, None), (10002, "123"), (10003, clean), (10004, clean + "!"), (10005, passage), (10006, "the password = madeup12345 of the and")]
    added = spark.createDataFrame(rows, "doc_id long, text string")
    state = docs.unionByName(added, allowMissingColumns=True)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = state.columns
        state = stage(spark, state, sf0001).cache()
        kept[name] = {r[0] for r in state.select("doc_id").collect() if r[0] > 10000}
        if name != "tokens":
            assert state.columns == columns
            assert state.where("doc_id <= 10000 and items != 'own'").count() == 0
    assert kept["language"] == {10003, 10004, 10005, 10006}
    assert kept["near duplicates"] == {10003, 10005, 10006} or kept["near duplicates"] == {10003, 10006}
    assert kept["benchmark"] == kept["tokens"] == {10003, 10006}
    assert state.where("doc_id = 10006").first().text == "the [secret] of the and"
    assert state.where("not lossless").count() == 0


def test_language_stage_drops_improbable_languages_only(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "..", "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    # Made-up rows in languages that the labelled documents do not have.
    foreign = [(-1, "今天天气很好我们去公园散步", None), (-2, "今日は天気がいいので公園を散歩します", None)]
    state = docs.unionByName(spark.createDataFrame(foreign, docs.schema))
    kept = corpus_pipeline.keep_known_languages(spark, state, sf0001)
    with_letters = docs.where(F.col("text").rlike(r"\p{L}")).count()
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() >= 0.998 * with_letters


def test_language_stage_keeps_texts_without_any_label(spark, sf0001):
    rows = [(1, "some words", None), (2, "123", None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, sf0001).collect()] == [1]


def test_repeated_ids_null_ids_and_odd_names_lose_no_clean_document(spark, sf0001):
    """Made-up documents: three copies of one text, and clean ones that share an id with a copy or have none."""
    clean = ["Zorbel quint ampers lodrick fenwose tralibund okmer", "Mivvle snorpet handrix quellow bistrane dorfick uplem", "Cranvil ostrey pemmock twilb fardoon yesquip lemmark"]
    rows = [(1, clean[0]), (2, clean[0]), (None, clean[0]), (2, clean[1]), (None, clean[2])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, `crawl date` string")
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_benchmark_passages, corpus_pipeline.hide_secrets):
        docs = stage(spark, docs, sf0001)
        assert docs.columns == ["doc_id", "text", "crawl date"]
        assert sorted(r.text for r in docs.collect()) == sorted(clean)


def test_empty_table_passes_all_stages(spark, sf0001):
    state = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        state = stage(spark, state, sf0001)
    assert state.count() == 0
