"""Load and report jobs: raw files into tables, and the end-to-end reports.

The load jobs write into a fresh folder under the session's shared folder (``spark.checkpoint.dir``)
and return the committed table read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverstats.plans import incremental, loading, reports
from coverstats.session import new_work_path, read_table
from coverstats.sources.files import read_lines


def invoice_file_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Typed invoice rows from the raw invoice files (a fresh load under the shared folder)."""
    target = target or new_work_path(spark, "invoice-load")
    store = loading.load_invoice_files(spark, read_table(spark, tables_dir, "invoice_files"), target)
    return store.rows()


def invoice_load_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The raw invoice lines the load rejects, with the first reason."""
    target = target or new_work_path(spark, "invoice-load")
    store = loading.load_invoice_files(spark, read_table(spark, tables_dir, "invoice_files"), target)
    return store.quarantine()


def point_file_load(spark: SparkSession, tables_dir: str, dim: int = 2, target: str | None = None) -> DataFrame:
    """Numbered points from the raw point files (a fresh load under the shared folder)."""
    target = target or new_work_path(spark, "point-load")
    store = loading.load_point_files(spark, read_table(spark, tables_dir, "point_files"), target, dim)
    return loading.numbered_points(store)


def text_file_load(spark: SparkSession, files: str, target: str | None = None) -> DataFrame:
    """``line_id, text``: all lines of a folder of text files, numbered from 0 in file order.

    Lines end at a line feed, a carriage return or both. The table is written under ``target``.
    """
    target = target or new_work_path(spark, "text-load")
    read_lines(spark, files, numbered=True).withColumnRenamed("id", "line_id").write.parquet(target)
    return spark.read.parquet(target)


def product_popularity_report(
    spark: SparkSession, tables_dir: str, partitions: int = 8, country: str = "all", target: str | None = None
) -> DataFrame:
    """Every product with its popularity, ranked by product id (the report with H = 0).

    The table, the unreadable customers, and the row and pair counts are written under ``target``.
    """
    target = target or new_work_path(spark, "popularity-report")
    return reports.popularity_report(read_table(spark, tables_dir, "invoice_lines"), partitions, 0, country, target).table


def top_products_report(
    spark: SparkSession, tables_dir: str, partitions: int = 8, h: int = 5, country: str = "all", target: str | None = None
) -> DataFrame:
    """The H most popular products (the report with H > 0), written like the full report."""
    if h < 1:
        raise ValueError("H must be >= 1")
    return reports.popularity_report(read_table(spark, tables_dir, "invoice_lines"), partitions, h, country, target or new_work_path(spark, "popularity-report")).table


def word_stats_report(spark: SparkSession, tables_dir: str, partitions: int = 8, target: str | None = None) -> DataFrame:
    """Documents, vocabulary and mean distinct-word length, checked across counting strategies."""
    return reports.word_stats_report(read_table(spark, tables_dir, "text_lines"), partitions, output_dir=target or new_work_path(spark, "word-report")).stats


def popularity_table_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Popularity table kept current by merging each load day's invoice lines (by ``loaded_at``)."""
    target = target or new_work_path(spark, "popularity-upsert")
    return incremental.upsert_popularity(read_table(spark, tables_dir, "invoice_lines"), target)


def word_counts_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Word count table kept current by merging one corpus (source) at a time."""
    target = target or new_work_path(spark, "word-count-upsert")
    return incremental.upsert_word_counts(read_table(spark, tables_dir, "text_lines"), target)
