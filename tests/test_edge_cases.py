"""Edge cases of the tokeniser, word length, id parsing, loaders and retail semantics.

All inputs here are small rows made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from coverstats.functions.ids import customer_key
from coverstats.functions.text import split_words, utf16_length
from coverstats.operators import retail, sketches, words
from coverstats.sources.invoices import classify_invoice_lines
from coverstats.sources.points import parse_point_line, point_validation


@pytest.mark.parametrize(
    "text,tokens",
    [
        ("", [""]),
        ("   ", []),
        (" a", ["", "a"]),
        ("a  b ", ["a", "", "b"]),
        ("a\tb", ["a\tb"]),
        ("a\t ", ["a\t"]),
        ("x", ["x"]),
        (" a b", [" a", "b"]),
    ],
)
def test_split_words(spark, text, tokens):
    got = spark.createDataFrame([(text,)], "t string").select(split_words("t").alias("w")).collect()[0]["w"]
    assert got == tokens


def test_null_text_gives_no_words(spark):
    df = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert sorted(r["word"] for r in words.words(df).collect()) == ["a", "b"]


def test_utf16_length(spark):
    df = spark.createDataFrame([("\U0001F600é",), ("",), ("é",)], "w string")
    assert [r["n"] for r in df.select(utf16_length("w").alias("n")).collect()] == [3, 0, 2]


@pytest.mark.parametrize(
    "raw,value",
    [("007", 7), ("7", 7), (" 12 ", 12), ("+5", 5), ("-3", -3), ("9223372036854775808", None),
     ("12O45", None), ("N/A", None), ("", None), (None, None), ("\t5", None), ("1 2", None)],
)
def test_customer_key(spark, raw, value):
    got = spark.createDataFrame([(raw,)], "c string").select(customer_key("c").alias("v")).collect()[0]["v"]
    assert got == value


def invoices(spark, rows):
    schema = (
        "transaction_id string, product_id string, description string, quantity int, invoice_date timestamp_ntz, "
        "unit_price double, customer_id string, country string, loaded_at timestamp_ntz"
    )
    full = [(f"t{i}", p, "d", q, None, 1.0, c, country, None) for i, (p, q, c, country) in enumerate(rows)]
    return spark.createDataFrame(full, schema)


def test_popularity_semantics(spark):
    # Made-up invoice lines: a repeated pair, quantities 0 and -1, a purchase and its return,
    # one customer in two countries, customers 007 and 7, products 10, 9 and 9A.
    df = invoices(
        spark,
        [
            ("9", 1, "007", "Italy"),
            ("9", 2, "7", "Italy"),
            ("9", 1, "7", "Italy"),
            ("9A", 0, "8", "Italy"),
            ("9A", -1, "8", "Italy"),
            ("10", 3, "8", "Italy"),
            ("10", -3, "8", "Italy"),
            ("10", 1, "9", "Germany"),
            ("10", 1, " ", "Germany"),
        ],
    )
    all_pop = {r["product_id"]: r["popularity"] for r in retail.product_popularity(df).collect()}
    assert all_pop == {"9": 1, "10": 2}
    italy = {r["product_id"]: r["popularity"] for r in retail.product_popularity(df, "Italy").collect()}
    assert italy == {"9": 1, "10": 1}
    for strategy in ("salted", "partition"):
        assert {r["product_id"]: r["popularity"] for r in retail.product_popularity(df, "all", strategy, 3).collect()} == all_pop
    ranked = retail.products_sorted(retail.product_popularity(df)).orderBy("rank").collect()
    assert [r["product_id"] for r in ranked] == ["10", "9"]
    summary = retail.transaction_summary(df, "Germany").collect()[0]
    assert (summary["n_rows"], summary["n_pairs"]) == (9, 1)
    unread = {r["customer_id"]: r["n_rows"] for r in retail.unreadable_customers(df).collect()}
    assert unread == {" ": 1}


def test_top_products_ties_and_negative_h(spark):
    df = invoices(spark, [("B", 1, "1", "X"), ("A", 1, "2", "X"), ("C", 1, "1", "X"), ("C", 1, "2", "X")])
    top = retail.top_products(retail.product_popularity(df), 2).orderBy("rank").collect()
    assert [(r["product_id"], r["popularity"], r["rank"]) for r in top] == [("C", 2, 1), ("A", 1, 2)]
    with pytest.raises(ValueError):
        retail.top_products(retail.product_popularity(df), -1)


def test_invoice_line_reasons(spark):
    # Made-up raw lines covering every rejection reason and the lines that give nothing.
    lines = [
        ("f", 1, "invoice_no,stock_code,description,qty,invoiced_at,unit_price,customer_no,country"),
        ("f", 2, "1,P,desc,6,2024-01-02 16:20:00,1.5,77,UK\r"),
        ("f", 3, ""),
        ("f", 4, "1,P,a, b,6,2024-01-02 16:20:00,1.5,77,UK"),
        ("f", 5, "1,P,desc,six,2024-01-02 16:20:00,1.5,77,UK"),
        ("f", 6, "1,P,desc, 6,2024-13-02 16:20:00,1.5,77,UK"),
        ("f", 7, "1,P,desc,+3,2024-01-02 16:20:00,abc,77,UK"),
        ("f", 8, "1,P,desc,2.0,2024-01-02 16:20:00,1.5,,UK"),
        ("f", 2, "1,P,desc,6,2024-01-02 16:20:00,1.5,77,UK\r"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r["reason"] for r in classify_invoice_lines(df).collect()}
    assert got == {2: None, 4: "field_count", 5: "quantity", 6: "invoice_date", 7: "unit_price", 8: "quantity"}


@pytest.mark.parametrize(
    "line,vec",
    [
        ("45.5,9.1", [45.5, 9.1]),
        (" 45.5 ,9.1 ", [45.5, 9.1]),
        ("45.5, 9.1", [45.5, 9.1]),
        ("45.5,9.1,", [45.5, 9.1]),
        ("4.55e1,9.1", [45.5, 9.1]),
        ("45.5;9.1", None),
        ("NaN,9.1", None),
        ("lat,lon", None),
        ("", None),
        ("1,2,3", None),
    ],
)
def test_point_lines(spark, line, vec):
    got = spark.createDataFrame([(line,)], "l string").select(parse_point_line(F.col("l"), 2).alias("v")).collect()[0]["v"]
    assert got == vec


def test_point_validation_reasons(spark):
    rows = [(1, None, 1), (2, [1.0], 1), (3, [1.0, float("nan")], 1), (4, [1.0, 2.0], -1), (5, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows, "point_id bigint, vec array<double>, weight bigint")
    got = {r["point_id"]: r["reason"] for r in point_validation(df, 2, weight_col="weight").collect()}
    assert got == {1: "null", 2: "dimension", 3: "not_finite", 4: "weight"}


def test_frequent_items_guarantees(spark):
    # Made-up skewed word stream: a few heavy words and many rare ones.
    items = [("w0",)] * 400 + [("w1",)] * 150 + [("w2",)] * 30 + [(f"r{i}",) for i in range(2000)]
    df = spark.createDataFrame(items, "word string").repartition(4)
    phi = 0.02
    total = len(items)
    got = {r["word"]: r["n_est"] for r in sketches.frequent_items(df, "word", phi).collect()}
    assert "w0" in got and "w1" in got
    assert all(abs(got[w] - n) <= phi * total / 2 for w, n in (("w0", 400), ("w1", 150)))
    assert not any(w.startswith("r") for w in got)
