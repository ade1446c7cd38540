"""Incremental loading of raw files into tables, with a quarantine and an idempotent commit log.

A load run takes raw lines (``file_name, line_no, line``), keeps only files that no committed
run has loaded, and writes three things under the target folder:

- ``rows/run=<id>``: the typed rows of those files;
- ``quarantine/run=<id>``: the lines that could not be read, each with its reason;
- ``files/run=<id>``: one row per loaded file, written last. It is the commit record.

Readers only see runs that have a commit record, so a run that stopped half-way leaves
nothing visible, and the next run loads its files again (into a new run folder). Loading a
file twice therefore adds no row twice, and a stopped load resumes without losing or
repeating files. Nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverstats.sources import invoices as inv
from coverstats.sources import points as pts


from coverstats.session import path_exists


class FileLoad:
    """A folder of loaded files: typed rows, quarantine and the commit log."""

    def __init__(self, spark: SparkSession, target: str, rows_schema: str, quarantine_schema: str):
        self.spark = spark
        self.target = target
        self.rows_schema = rows_schema
        self.quarantine_schema = quarantine_schema

    def _read(self, name: str, schema: str) -> DataFrame:
        path = os.path.join(self.target, name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema + ", run string")
        return self.spark.read.schema(schema + ", run string").parquet(path)

    def committed_files(self) -> DataFrame:
        """``file_name, n_lines, run`` of every committed file."""
        return self._read("files", "file_name string, n_lines bigint")

    def _committed(self, df: DataFrame) -> DataFrame:
        runs = self.committed_files().select("run").distinct()
        # The commit log has one row per loaded file: small next to the rows.
        return df.join(F.broadcast(runs), "run", "left_semi").drop("run")

    def rows(self) -> DataFrame:
        return self._committed(self._read("rows", self.rows_schema))

    def quarantine(self) -> DataFrame:
        return self._committed(self._read("quarantine", self.quarantine_schema))

    def load(self, raw: DataFrame, split: Callable[[DataFrame], tuple[DataFrame, DataFrame]]) -> str | None:
        """Load the files of ``raw`` not yet committed; returns the run id (None if nothing new)."""
        done = self.committed_files().select("file_name")
        new = raw.join(done, "file_name", "left_anti")
        files = new.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
        if files.limit(1).count() == 0:
            return None
        run = uuid.uuid4().hex[:16]
        good, bad = split(new)
        good.write.mode("overwrite").parquet(os.path.join(self.target, "rows", f"run={run}"))
        bad.write.mode("overwrite").parquet(os.path.join(self.target, "quarantine", f"run={run}"))
        files.write.mode("overwrite").parquet(os.path.join(self.target, "files", f"run={run}"))
        return run


INVOICE_ROWS_SCHEMA = (
    "file_name string, line_no bigint, transaction_id string, product_id string, description string, "
    "quantity int, invoice_date timestamp_ntz, unit_price double, customer_id string, country string"
)
INVOICE_QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"


def invoice_load(spark: SparkSession, target: str) -> FileLoad:
    return FileLoad(spark, target, INVOICE_ROWS_SCHEMA, INVOICE_QUARANTINE_SCHEMA)


def load_invoice_files(spark: SparkSession, raw: DataFrame, target: str) -> FileLoad:
    """Load raw invoice lines into the invoice table under ``target``."""

    cached = []

    def split(lines: DataFrame):
        classified = inv.classify_invoice_lines(lines).persist()
        cached.append(classified)
        good = classified.where(F.col("reason").isNull()).select("file_name", "line_no", *inv.INVOICE_FIELDS)
        bad = classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
        return good, bad

    store = invoice_load(spark, target)
    store.load(raw, split)
    for table in cached:
        table.unpersist()
    return store


POINT_ROWS_SCHEMA = "file_name string, line_no bigint, pos bigint, vec array<double>"
POINT_QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string"


def load_point_files(spark: SparkSession, raw: DataFrame, target: str, dim: int = 2) -> FileLoad:
    """Load raw point lines under ``target``; non-point lines go to the quarantine."""

    cached = []

    def split(lines: DataFrame):
        within = Window.partitionBy("file_name").orderBy("line_no")
        numbered = lines.withColumn("pos", (F.row_number().over(within) - 1).cast("bigint"))
        parsed = numbered.withColumn("vec", pts.parse_point_line(F.col("line"), dim)).persist()
        cached.append(parsed)
        good = parsed.where(F.col("vec").isNotNull()).select("file_name", "line_no", "pos", "vec")
        bad = parsed.where(F.col("vec").isNull()).select("file_name", "line_no", "line")
        return good, bad

    store = FileLoad(spark, target, POINT_ROWS_SCHEMA, POINT_QUARANTINE_SCHEMA)
    store.load(raw, split)
    for table in cached:
        table.unpersist()
    return store


def numbered_points(store: FileLoad) -> DataFrame:
    """``id, vec``: id is a line's 0-based position over all committed lines in file order.

    A file's offset is the number of lines in the files before it, from the commit log (one
    row per file); within a file the position was recorded at load time.
    """
    files = store.committed_files().select("file_name", "n_lines")
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file_name", F.coalesce(F.sum("n_lines").over(before), F.lit(0)).alias("_off"))
    rows = store.rows().join(offsets, "file_name")
    return rows.select((F.col("_off") + F.col("pos")).cast("bigint").alias("id"), "vec")
