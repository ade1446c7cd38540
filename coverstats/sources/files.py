"""Readers for plain text inputs: lines, headerless transaction files and point files.

Lines are read with Spark's text source, so blank lines are rows (a CSV reader would drop
them). Where order matters, each line gets a dense 0-based id in file order: files by path,
then splits by their start offset, then rows within a split. A first pass counts the lines of each
split, and a second one numbers them, so lines are neither sorted nor moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverstats.functions.ids import customer_key
from coverstats.sources.points import parse_point_line, with_coordinates

TRANSACTION_FIELDS = (
    ("transaction_id", "string"),
    ("product_id", "string"),
    ("description", "string"),
    ("quantity", "int"),
    ("invoice_date", "timestamp_ntz"),
    ("unit_price", "double"),
    ("customer_id", "bigint"),
    ("country", "string"),
)


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """One row per line as ``text`` (blank lines included); with ``numbered``, also ``id``."""
    raw = spark.read.text(path).withColumnRenamed("value", "text")
    if not numbered:
        return raw
    keyed = raw.select(
        "text",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    splits = keyed.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_path", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_path", "_start", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row for each split of a file, so the lines stay where they are read.
    found = keyed.join(F.broadcast(splits), ["_path", "_start"])
    return found.select((F.col("_before") + F.col("_pos") - F.col("_first")).alias("id"), "text")


def parse_transactions(lines: DataFrame, text_col: str = "text", strict: bool = False) -> DataFrame:
    """Split headerless transaction lines on every comma into typed columns.

    Fields are read by position; a missing field is NULL. Numbers and times that cannot be
    read become NULL. With ``strict``, an unreadable quantity stops the job, and so does an
    unreadable customer number on a row with quantity > 0 (the rows a popularity count uses).
    """
    parts = F.split(F.col(text_col), ",", -1)
    cols = {}
    for i, (name, typ) in enumerate(TRANSACTION_FIELDS):
        field = F.get(parts, i)
        if name == "customer_id":
            cols[name] = customer_key(field)
        elif typ == "string":
            cols[name] = field
        else:
            cols[name] = F.btrim(field, F.lit(" ")).try_cast(typ)
    out = lines.select(*[c.alias(n) for n, c in cols.items()], F.get(parts, 3).alias("_q"), F.get(parts, 6).alias("_c"))
    if strict:
        bad_q: Column = F.col("quantity").isNull()
        bad_c: Column = (F.col("quantity") > 0) & F.col("customer_id").isNull()
        out = out.withColumn(
            "quantity",
            F.when(bad_q, F.raise_error(F.concat(F.lit("unreadable quantity: "), F.coalesce("_q", F.lit("NULL")))))
            .otherwise(F.col("quantity"))
            .cast("int"),
        ).withColumn(
            "customer_id",
            F.when(bad_c, F.raise_error(F.concat(F.lit("unreadable customer number: "), F.coalesce("_c", F.lit("NULL")))))
            .otherwise(F.col("customer_id"))
            .cast("bigint"),
        )
    return out.drop("_q", "_c")


def read_transactions(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Headerless comma-separated transaction files as typed rows."""
    return parse_transactions(read_lines(spark, path), strict=strict)


def read_points(spark: SparkSession, path: str, dim: int) -> tuple[DataFrame, DataFrame]:
    """Point files, one point per line: ``(points, rejects)``.

    Points are ``id, vec, weight, x0 ..`` with ``id`` the line's position in file order and
    weight 1; rejects are the numbered lines that are not points of ``dim`` numbers.
    """
    lines = read_lines(spark, path, numbered=True).withColumn("vec", parse_point_line(F.col("text"), dim))
    points = lines.where(F.col("vec").isNotNull()).select("id", "vec", F.lit(1).cast("bigint").alias("weight"))
    rejects = lines.where(F.col("vec").isNull()).select("id", "text")
    return with_coordinates(points, dim), rejects
