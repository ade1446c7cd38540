"""Tables kept current by merging batches of new rows, with a log of commits.

Both tables live in a folder and follow one protocol:

- ``state/<commit>``: what a pass added to the state (product-customer pairs that are new, or now
  known from an earlier day, or a batch's word counts);
- ``table/<commit>``: the merged table after the pass;
- ``log/<commit>``: written last, with the batches of the pass and how many rows each had.

Commits are numbered in the order in which they happen, and the table of the last commit is
the current one, so batches may arrive in any order. A batch is merged if the log does not have
it, or has it with fewer rows than it has now: a day that was still filling is merged again,
which adds only what is new. Rows without a batch are a batch of their own. Applying a batch twice changes nothing, and a run that stopped
resumes at the first batch without a record.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstats.operators.retail import customer_purchases
from coverstats.operators.words import word_counts
from coverstats.session import path_exists


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, batch_type: str):
        self.spark = spark
        self.root = root
        self.schema = f"batch {batch_type}, n_rows bigint, commit bigint"

    def _log(self) -> list:
        p = os.path.join(self.root, "log")
        if not path_exists(self.spark, p):
            return []
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(p).collect()

    def last_rows(self) -> dict:
        """For each batch, its latest commit and the rows it had then."""
        return {r["batch"]: r for r in sorted(self._log(), key=lambda r: r["commit"])}

    def commits(self) -> list[int]:
        return sorted({r["commit"] for r in self._log()})

    def path(self, kind: str, commit: int) -> str:
        return os.path.join(self.root, kind, f"{commit:08d}")

    def pending(self, rows: DataFrame, batch_col: str) -> list[tuple]:
        """Batches of ``rows`` with rows that the log does not have yet, in order, with their sizes."""
        known = self.last_rows()
        sizes = rows.groupBy(batch_col).count().orderBy(batch_col).collect()
        return [(b, n) for b, n in sizes if b not in known or known[b]["n_rows"] < n]

    def commit(self, batches: list[tuple], number: int) -> None:
        rows = self.spark.createDataFrame([(b, n, number) for b, n in batches], self.schema)
        rows.coalesce(1).write.mode("overwrite").parquet(self.path("log", number))

    def latest_table(self, schema: str) -> DataFrame:
        commits = self.commits()
        if not commits:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path("table", commits[-1]))


POPULARITY_SCHEMA = "product_id string, popularity bigint"
PAIRS_SCHEMA = "product_id string, customer bigint, batch date, is_new boolean"


def upsert_popularity(invoices: DataFrame, root: str, time_col: str = "loaded_at", batches_per_pass: int = 512) -> DataFrame:
    """Merge the days of ``invoices`` (by ``time_col``) into a popularity table.

    The state keeps every (product, customer) pair counted so far with its first day, so a
    customer seen on two days counts once. Returns the table after the last day.
    """
    spark = invoices.sparkSession
    log = BatchLog(spark, root, "date")
    day = F.to_date(time_col)
    pending = log.pending(invoices.select(day.alias("batch")), "batch")
    for i in range(0, len(pending), batches_per_pass):
        group = pending[i : i + batches_per_pass]
        rows = invoices.where(_on_days(time_col, [b for b, _ in group]))
        keys = ["product_id", "customer"]
        pairs = customer_purchases(rows.withColumn("batch", day)).groupBy(*keys).agg(F.min("batch").alias("batch"), F.lit(True).alias("is_new"))
        seen = _committed_pairs(spark, log)
        if seen is not None:
            seen = seen.groupBy(*keys).agg(F.min("batch").alias("first"), F.lit(False).alias("is_new"))
            earlier = F.col("batch") < F.coalesce("first", F.lit(datetime.date.max))
            pairs = pairs.drop("is_new").join(seen, keys, "left").where(F.col("is_new").isNull() | earlier)
            pairs = pairs.select(*keys, "batch", F.col("is_new").isNull().alias("is_new"))
        number = (log.commits() or [0])[-1] + 1
        pairs.write.mode("overwrite").parquet(log.path("state", number))
        added = spark.read.schema(PAIRS_SCHEMA).parquet(log.path("state", number)).where("is_new").groupBy("product_id").agg(F.count("*").alias("popularity"))
        table = log.latest_table(POPULARITY_SCHEMA).unionByName(added).groupBy("product_id").agg(F.sum("popularity").alias("popularity"))
        table.write.mode("overwrite").parquet(log.path("table", number))
        log.commit(group, number)
    return log.latest_table(POPULARITY_SCHEMA)


def _on_days(time_col: str, days: list) -> Column:
    """Rows of the given days; None stands for rows without a time."""
    dated = [d for d in days if d is not None]
    chosen = F.col(time_col).isNull() if None in days else F.lit(False)
    if dated:
        # The range on the stored column reaches the scan; the list of days is exact.
        end = dated[-1] + datetime.timedelta(days=1)
        chosen |= (F.col(time_col) >= F.lit(dated[0])) & (F.col(time_col) < F.lit(end)) & F.to_date(time_col).isin(dated)
    return chosen


def _committed_pairs(spark: SparkSession, log: BatchLog) -> DataFrame | None:
    """Every pair counted by a committed pass, with its first day among the days merged by then.

    A pair comes again with each earlier day that was merged later.
    """
    commits = log.commits()
    return spark.read.schema(PAIRS_SCHEMA).parquet(*(log.path("state", c) for c in commits)) if commits else None


def popularity_as_of(root: str, spark: SparkSession, batch) -> DataFrame:
    """The popularity table from the pairs bought on days up to ``batch``, in whatever order these were merged."""
    pairs = _committed_pairs(spark, BatchLog(spark, root, "date"))
    if pairs is None:
        return spark.createDataFrame([], POPULARITY_SCHEMA)
    known = pairs.where(F.col("batch") <= F.lit(batch)).select("product_id", "customer").distinct()
    return known.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))


WORD_COUNT_SCHEMA = "word string, n bigint"


def upsert_word_counts(lines: DataFrame, root: str, batch_col: str = "source") -> DataFrame:
    """Merge the batches of ``lines`` (one per value of ``batch_col``) into word counts.

    A batch that has grown replaces what it had added before.
    """
    spark = lines.sparkSession
    log = BatchLog(spark, root, "string")
    known = log.last_rows()
    for b, n in log.pending(lines, batch_col):
        number = (log.commits() or [0])[-1] + 1
        word_counts(lines.where(F.col(batch_col).eqNullSafe(F.lit(b)))).write.mode("overwrite").parquet(log.path("state", number))
        changes = spark.read.schema(WORD_COUNT_SCHEMA).parquet(log.path("state", number))
        if b in known:
            before = spark.read.schema(WORD_COUNT_SCHEMA).parquet(log.path("state", known[b]["commit"]))
            changes = changes.unionByName(before.select("word", (-F.col("n")).alias("n")))
        table = log.latest_table(WORD_COUNT_SCHEMA).unionByName(changes).groupBy("word").agg(F.sum("n").alias("n")).where("n != 0")
        table.write.mode("overwrite").parquet(log.path("table", number))
        log.commit([(b, n)], number)
    return log.latest_table(WORD_COUNT_SCHEMA)
