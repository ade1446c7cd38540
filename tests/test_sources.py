"""Plain-text readers: lines in file order, transaction parsing and point files.

The files are small and made up for the tests.
"""

import os
import re

import pytest
from pyspark.errors import PySparkException

from coverstats.plans import load_jobs
from coverstats.sources import files


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_read_lines_keeps_blank_lines_and_file_order(spark, workdir):
    write(workdir, "a.txt", "first\n\nthird\n")
    write(workdir, "b.txt", "fourth\nfifth")
    rows = files.read_lines(spark, workdir, numbered=True).orderBy("id").collect()
    assert [(r["id"], r["text"]) for r in rows] == [(0, "first"), (1, ""), (2, "third"), (3, "fourth"), (4, "fifth")]


def test_parse_transactions(spark, workdir):
    path = write(
        workdir,
        "t.csv",
        "9000000001,71X,BLUE KETTLE,4,2024-05-06 11:30:00,7.25,40123,Norway\n"
        "9000000002,508,PAPER BOAT,-3,2024-05-06 12:05:00,0.4,,Italy\n",
    )
    rows = files.read_transactions(spark, path).collect()
    assert rows[0]["quantity"] == 4 and rows[0]["customer_id"] == 40123 and rows[0]["unit_price"] == 7.25
    assert rows[1]["customer_id"] is None and rows[1]["country"] == "Italy"
    # A return with a blank customer is never used by the counts, so strict parsing accepts it.
    assert files.read_transactions(spark, path, strict=True).count() == 2


def test_strict_parsing_stops_on_an_unreadable_kept_customer(spark, workdir):
    path = write(workdir, "bad.csv", "1,P,D,3,2010-12-01 08:26:00,1.0,,Italy\n")
    with pytest.raises(PySparkException):
        files.read_transactions(spark, path, strict=True).collect()


def test_read_points(spark, workdir):
    write(workdir, "p.txt", "lat,lon\n1.0,2.0\n 3.5 , 4\n\n5,6,\nNaN,1\n")
    points, rejects = files.read_points(spark, workdir, 2)
    got = {r["id"]: r["vec"] for r in points.collect()}
    assert got == {1: [1.0, 2.0], 2: [3.5, 4.0], 4: [5.0, 6.0]}
    assert sorted(r["id"] for r in rejects.collect()) == [0, 3, 5]


@pytest.mark.parametrize("split_bytes", ["128m", "64"])
def test_lines_of_several_files_are_numbered_in_order(spark, workdir, split_bytes):
    """Made-up files with blank lines, all three line ends, and no end after the last line."""
    texts = ["a\n\n b \t\r\nc\rd\r\r\n" + "long line " * 30 + "\n\n", "", "x\u2028y\x85z", "\n" * 100]
    for n, text in enumerate(texts):
        with open(os.path.join(workdir, f"part-{n}.txt"), "w", newline="") as f:
            f.write(text)
    expected = [line for t in texts for line in re.split("\r\n|\r|\n", t if t.endswith(("\r", "\n")) or not t else t + "\n")[:-1]]
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = load_jobs.text_file_load(spark, workdir, os.path.join(workdir, "_table")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(tuple(r) for r in rows) == list(enumerate(expected))
