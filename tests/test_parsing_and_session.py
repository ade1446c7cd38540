"""Inputs at the edge of what can be read, and settings that must not change results.

All lines are made up for the tests.
"""

import os

from pyspark.sql import functions as F

from coverstats.functions.ids import customer_key
from coverstats.operators import words
from coverstats.plans import load_jobs
from coverstats.session import shared_dir
from coverstats.sources.invoices import classify_invoice_lines
from coverstats.sources.points import parse_point_line


def test_a_final_line_break_is_part_of_the_text(spark):
    ids = spark.createDataFrame([("123\n",), (" 123 ",)], "c string").select(customer_key("c")).collect()
    assert [r[0] for r in ids] == [None, 123]
    lines = ["45.5,9.1, ,", "45.5,9.1\r", "45.5,9.1,,", " 45.5 , 9.1 "]
    found = spark.createDataFrame([(x,) for x in lines], "line string").select(parse_point_line(F.col("line"), 2)).collect()
    assert [r[0] for r in found] == [None, None, [45.5, 9.1], [45.5, 9.1]]


def test_invoice_lines_that_are_almost_right(spark):
    good = "1,A,x,1,2024-01-02 16:20:59,1.5,7,Italy"
    lines = [good, good + "\r", good + "\r\r", good.replace("59", "60"), good.replace("1.5", " 1.5")]
    files = spark.createDataFrame([("f", n, x) for n, x in enumerate(lines)], "file_name string, line_no bigint, line string")
    rows = classify_invoice_lines(files).orderBy("line_no").collect()
    assert [r.reason for r in rows] == [None, None, None, "invoice_date", "unit_price"]
    assert [r.country for r in rows[:3]] == ["Italy", "Italy", "Italy\r"]


def test_null_lines_have_no_words_with_or_without_ansi_mode(spark):
    lines = spark.createDataFrame([(1, "a b"), (1, None)], "doc_id bigint, text string")
    for ansi in ("false", "true"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        assert tuple(words.document_word_totals(lines).first()) == (1, 2, 2, 2)
    spark.conf.unset("spark.sql.ansi.enabled")


def test_the_shared_folder_stays_where_it_is(spark):
    assert len({shared_dir(spark) for _ in range(3)}) == 1
    before = spark.sparkContext.getCheckpointDir()
    shared_dir(spark)
    assert spark.sparkContext.getCheckpointDir() == before


def test_reports_write_their_figures(spark, sf0001, workdir):
    load_jobs.top_products_report(spark, sf0001, target=os.path.join(workdir, "top"))
    figures = {r.name: r.value for r in spark.read.parquet(os.path.join(workdir, "top", "figures")).collect()}
    assert figures["n_rows"] >= figures["n_pairs"] > 0
    assert spark.read.parquet(os.path.join(workdir, "top", "popularity")).count() == 5
    load_jobs.word_stats_report(spark, sf0001, target=os.path.join(workdir, "words"))
    figures = spark.read.parquet(os.path.join(workdir, "words", "figures")).collect()
    assert len(figures) == 3 and len({r.value for r in figures}) == 1
