"""Upserts: several passes, resuming after part of the history, and as-of tables."""

import os

from pyspark.sql import functions as F

from coverstats.operators import retail
from coverstats.operators.words import word_counts
from coverstats.plans import incremental
from coverstats.session import read_table


def invoices(spark, tables):
    return read_table(spark, tables, "invoice_lines").withColumn("batch", F.to_date("loaded_at"))


def test_days_in_any_order_and_in_two_halves(spark, sf0001, workdir):
    inv = invoices(spark, sf0001)
    days = sorted(r[0] for r in inv.select("batch").distinct().collect())
    late, filling = F.col("batch") >= F.lit(days[len(days) // 2]), F.pmod(F.hash("transaction_id", "product_id"), F.lit(2)) == 0
    root = os.path.join(workdir, "unordered")
    incremental.upsert_popularity(inv.where(late & filling), root)
    incremental.upsert_popularity(inv.where(~late), root)
    assert rows(incremental.upsert_popularity(inv, root)) == rows(retail.product_popularity(inv))


def test_sources_in_any_order_and_in_two_halves(spark, sf0001, workdir):
    lines = read_table(spark, sf0001, "text_lines")
    first, *_, last = sorted(r[0] for r in lines.select("source").distinct().collect())
    root = os.path.join(workdir, "unordered")
    incremental.upsert_word_counts(lines.where((F.col("source") == last) & (F.col("line_no") < 5)), root)
    incremental.upsert_word_counts(lines.where(F.col("source") == first), root)
    assert rows(incremental.upsert_word_counts(lines, root)) == rows(word_counts(lines))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_resume_and_passes_give_the_full_table(spark, sf0001, workdir):
    inv = invoices(spark, sf0001)
    want = rows(retail.product_popularity(inv))
    days = sorted(r[0] for r in inv.select("batch").distinct().collect())
    cut = days[len(days) // 2]
    root = os.path.join(workdir, "resumed")
    incremental.upsert_popularity(inv.where(F.col("batch") < F.lit(cut)), root, batches_per_pass=7)
    assert rows(incremental.upsert_popularity(inv, root, batches_per_pass=50)) == want
    assert rows(incremental.upsert_popularity(inv, root)) == want
    early = rows(incremental.popularity_as_of(root, spark, cut))
    assert early == rows(retail.product_popularity(inv.where(F.col("batch") <= F.lit(cut))))


def test_word_count_upsert_resumes(spark, sf0001, workdir):
    lines = read_table(spark, sf0001, "text_lines")
    sources = sorted(r[0] for r in lines.select("source").distinct().collect())
    root = os.path.join(workdir, "words")
    incremental.upsert_word_counts(lines.where(F.col("source") == sources[0]), root)
    full = incremental.upsert_word_counts(lines, root)
    assert rows(full) == rows(word_counts(lines))


def test_days_merged_late_count_from_their_own_day(spark, workdir):
    # Made-up purchases: customer 7 buys A on two days, the later one is merged first; one row has no day.
    lines = [("A", "2024-01-10", 7), ("A", "2024-01-10", 8), ("A", "2024-01-05", 7), ("B", None, 7)]
    inv = spark.createDataFrame(lines, "product_id string, day string, customer_id long").selectExpr(
        "'t' as transaction_id", "product_id", "1 as quantity", "string(customer_id) as customer_id", "'Italy' as country", "timestamp(day) as loaded_at"
    )
    root = os.path.join(workdir, "late")
    incremental.upsert_popularity(inv.where("loaded_at >= '2024-01-10'"), root)
    assert rows(incremental.upsert_popularity(inv, root)) == [("A", 2), ("B", 1)]
    assert rows(incremental.upsert_popularity(inv, root)) == [("A", 2), ("B", 1)]
    as_of = [rows(incremental.popularity_as_of(root, spark, F.to_date(F.lit(f"2024-01-{d:02}")))) for d in (4, 6, 10)]
    assert as_of == [[], [("A", 1)], [("A", 2)]]


def test_lines_without_a_source_are_counted_once(spark, workdir):
    lines = spark.createDataFrame([("s", 1, "a b"), (None, 1, "b c"), (None, 2, "c")], "source string, line_no int, line string")
    lines = lines.withColumn("text", F.col("line"))
    root = os.path.join(workdir, "unnamed")
    incremental.upsert_word_counts(lines, root)
    assert rows(incremental.upsert_word_counts(lines, root)) == [("a", 1), ("b", 2), ("c", 2)]
