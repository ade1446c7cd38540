"""The command line runs a job by name and writes its result."""

import os

from coverstats.__main__ import jobs, main, parse_value


def test_parse_value():
    assert parse_value("5") == 5 and parse_value("0.5") == 0.5 and parse_value("Italy") == "Italy"
    assert parse_value("5,10,20") == [5, 10, 20]


def test_every_job_is_listed():
    names = jobs()
    assert {"top_products", "word_counts", "coreset_kcenter_summary", "invoice_file_load"} <= set(names)


def test_run_and_write(spark, sf0001, workdir):
    out = os.path.join(workdir, "top")
    assert main(["top_products", "--tables", sf0001, "--param", "h=3", "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]
