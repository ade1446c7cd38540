import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coverstats.llm import language, lm_score, toxicity
from tests.conftest import data_root
from tests.llm.texts import frame


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))


def test_language_of_held_out_texts(docs):
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    found = language.identify(docs.where(held), language.fit(docs.where(~held)))
    right, score = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score")).first()
    assert right > 0.95 and abs(right - score) < 0.05


def test_language_of_odd_texts(spark, docs):
    odd = frame(spark, [None, "", "12 !?", "the"]).withColumn("score", F.lit("old"))
    found = language.identify(odd, language.fit(docs)).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score) for r in found[:3]] == [("und", 0.0)] * 3 and 0 < found[3].score <= 1
    nothing = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.identify(odd, nothing).collect()} == {"und"}


def test_severity_follows_the_grade(spark):
    # Made-up insults: the more of them, the higher the grade.
    pick = np.random.RandomState(1)
    rows = []
    for n in range(1500):
        grade = n % 4
        words = ["".join(pick.choice(list("aeiostnr"), 6)) for _ in range(40)] + ["grumblehead"] * (grade > 0) + ["nastyboots"] * (grade > 1) + ["vilefiend"] * (grade > 2)
        rows.append((n, " ".join(pick.permutation(words)), grade))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(table, table.where("doc_id < 1000"), "label")
    assert (np.diff(model.thresholds) >= 0).all()
    found = toxicity.severity(table.where("doc_id >= 1000"), model)
    means = [r[1] for r in found.groupBy("label").agg(F.avg("severity")).orderBy("label").collect()]
    assert means == sorted(means) and means[3] - means[0] > 2
    assert found.where("abs(grade - label) > 1").count() == 0
    assert [r.grade for r in toxicity.severity(frame(spark, [None, ""]), model).collect()] == [0, 0]
    assert toxicity.severity(frame(spark, ["x"]), toxicity.fit(table, table.limit(0), "label")).first().severity == 0


def test_severity_does_not_depend_on_the_number_of_labels(spark, monkeypatch):
    # Made-up texts; the same sample stands for 1,000 labels, then for a million.
    table = frame(spark, ["quiet words here", "loud vilefiend here", "words", "vilefiend"] * 50).withColumn("label", (F.col("doc_id") % 2).cast("int"))
    picked, models = table.select(F.col("doc_id").alias("id"), "label"), []
    for times in (1, 1000):
        monkeypatch.setattr(toxicity, "bounded_sample", lambda *_, n=times: (picked, {0: 900 * n, 1: 100 * n}))
        models.append(toxicity.fit(table.coalesce(1).sortWithinPartitions("doc_id"), table, "label", per_grade=100))
    assert models[0].thresholds == pytest.approx(models[1].thresholds)
    assert models[0].weights == pytest.approx(models[1].weights)


def test_severity_counts_repeated_passages_once():
    weights = np.random.RandomState(2).normal(size=1 << toxicity.BITS).astype(np.float32)
    model = toxicity.SeverityModel(np.arange(2.0), weights, np.zeros(1))
    once, often = model.grade_probabilities(pa.array(["some words " * 2, "some words " * 50]))
    assert once == pytest.approx(often)


def test_losses_equal_counts_by_hand(spark):
    texts = ["a b a, b", "a b b a", "b b b", "c a b", "我们 a我", None, " "]
    split = [["a", "b", "a", ",", "b"], ["a", "b", "b", "a"], ["b", "b", "b"], ["c", "a", "b"], ["我", "们", "a", "我"]]
    docs = frame(spark, texts)
    rows = lm_score.score(docs, docs.where("doc_id < 2")).orderBy("doc_id").collect()
    split = [[*words, "END"] for words in split]
    vocabulary = len({w for words in split for w in words})

    def loss(own, wanted):
        others = [k for k in range(5) if k != own]
        every = [w for k in others for w in split[k]]
        known = [split[k] for k in others if (k < 2) == wanted]
        singles = [w for words in known for w in words]
        pairs = [p for words in known for p in zip(["END", *words], words, strict=False)]
        out = 0.0
        for a, b in zip(["END", *split[own]], split[own], strict=False):
            chance = (every.count(b) + 1) / (len(every) + vocabulary + 1)
            chance = (singles.count(b) / len(singles) + chance) / 2
            if a in singles:
                chance = (pairs.count((a, b)) / singles.count(a) + chance) / 2
            out -= math.log2(chance)
        return out / len(split[own])

    for k, row in enumerate(rows[:5]):
        assert row.n_scored == len(split[k])
        assert row.wanted_loss == pytest.approx(loss(k, True))
        assert row.background_loss == pytest.approx(loss(k, False))
    assert [(r.n_scored, r.loss_difference) for r in rows[5:]] == [(0, None)] * 2
    assert lm_score.score(docs.limit(0), docs).count() == 0
    nothing_wanted = lm_score.score(docs, docs.limit(0)).where("n_scored > 0")
    assert nothing_wanted.where("wanted_loss is null").count() == 0


def test_losses_tell_texts_with_many_characters_apart(spark):
    # Made-up texts over 3,000 Chinese characters: wanted and other texts use different halves.
    pick = np.random.RandomState(4)
    texts = ["".join(chr(0x4E00 + 1500 * (n % 2) + c) for c in pick.randint(0, 1500, 300)) for n in range(200)]
    docs = frame(spark, texts)
    found = lm_score.score(docs, docs.where("doc_id % 2 = 0 and doc_id < 150"))
    apart = found.where("doc_id >= 150").groupBy(F.col("doc_id") % 2).agg(F.min("loss_difference"), F.max("loss_difference")).orderBy(F.col("doc_id") % 2).collect()
    assert apart[0][2] < apart[1][1] - 0.5


def test_losses_of_odd_rows(spark):
    # Made-up rows: one text repeated under one id, rows without an id, a very long text, and column names that clash.
    long = "far away words " * 300_000
    texts = [(1, "a b c"), (1, "a b c"), (2, long), (None, "a b"), (None, None), (3, "")]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(texts)], "doc_id long, text string, block int")
    docs = docs.selectExpr("*", "'old' as N_Scored", "timestamp'2024-01-02 03:04:05' as `crawl date`", "array(block) as ids")
    found = lm_score.score(docs.repartition(3), docs.where("doc_id = 1"))
    assert found.columns == ["doc_id", "block", "crawl date", "ids", "n_scored", "wanted_loss", "background_loss", "loss_difference"]
    rows = found.orderBy("block").collect()
    assert [r.n_scored for r in rows] == [4, 4, 900_001, 3, 0, 0]
    assert rows[0][4:] == rows[1][4:]
    assert rows[0].loss_difference < 0 < rows[2].loss_difference
    assert {(r["crawl date"].isoformat(), tuple(r.ids) == (r.block,)) for r in rows} == {("2024-01-02T03:04:05", True)}
