"""A keyed result table published by micro-batches, exactly once.

Each micro-batch writes only the rows whose keys it changed, as ``delta/epoch=<id>``, then a
one-row commit record ``commits/epoch=<id>``. Every ``compact_every`` committed batches the
current table is also written whole as ``snap/epoch=<id>`` once the batch's delta is
committed, and the record is then marked as a snapshot; readers combine the latest snapshot with the few deltas after it, keeping the
newest value of every key. A micro-batch that runs again after a failure finds its commit
record and does nothing, and files without a record are never read, so restarts neither lose
nor double-count rows. A batch's cost is its changed keys, not the size of the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstats.session import path_exists

COMMIT_SCHEMA = "snapshot boolean, epoch bigint"


class KeyedSnapshotTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str, compact_every: int = 20):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every

    def _commits(self) -> list[tuple[int, bool]]:
        p = os.path.join(self.path, "commits")
        if not path_exists(self.spark, p):
            return []
        rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(p).collect()
        return sorted((int(r["epoch"]), bool(r["snapshot"])) for r in rows)

    def _read(self, kind: str, epochs: list[int]) -> DataFrame:
        paths = [os.path.join(self.path, kind, f"epoch={e}") for e in epochs]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df

    def current(self) -> DataFrame:
        """The table as of the latest committed micro-batch (empty before the first)."""
        commits = self._commits()
        empty = self.spark.createDataFrame([], self.schema)
        if not commits:
            return empty
        snaps = [e for e, snap in commits if snap]
        base_epoch = snaps[-1] if snaps else None
        parts = []
        if base_epoch is not None:
            parts.append(self._read("snap", [base_epoch]).withColumn("_epoch", F.lit(base_epoch).cast("bigint")))
        after = [e for e, _ in commits if base_epoch is None or e > base_epoch]
        for e in after:
            parts.append(self._read("delta", [e]).withColumn("_epoch", F.lit(e).cast("bigint")))
        if not parts:
            return empty
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        values = [c for c in rows.columns if c not in self.keys and c != "_epoch"]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("_epoch")).alias("_v"))
        return newest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def merge(self, updates: DataFrame, epoch: int) -> None:
        """Publish the new values of the keys in ``updates`` as micro-batch ``epoch`` (once)."""
        commits = self._commits()
        if any(e == epoch for e, _ in commits):
            return
        updates.write.mode("overwrite").parquet(os.path.join(self.path, "delta", f"epoch={epoch}"))
        snapshot = (len(commits) + 1) % self.compact_every == 0
        if snapshot:
            marker = self.spark.createDataFrame([(False,)], "snapshot boolean")
            marker.write.mode("overwrite").parquet(os.path.join(self.path, "commits", f"epoch={epoch}"))
            self.current().write.mode("overwrite").parquet(os.path.join(self.path, "snap", f"epoch={epoch}"))
        marker = self.spark.createDataFrame([(snapshot,)], "snapshot boolean")
        marker.write.mode("overwrite").parquet(os.path.join(self.path, "commits", f"epoch={epoch}"))
