"""A per-run folder in the shared checkpoint folder for the intermediate tables of one job.

Iterative operators write their state here after each step and read it back, which cuts
the lineage (plans stay flat) and survives the loss of an executor. The folder is created
by the run and removed by it when the run ends; nothing else is ever deleted.

A table once written needs none of the shuffles behind it. Spark removes them right away, where it would else keep
them until its driver collects garbage, which may be after the end of a long search.
"""

from __future__ import annotations

import itertools
import os

from pyspark.sql import DataFrame, SparkSession

from coverstats.session import new_work_path

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_work_path(spark, label)
        self._numbers = itertools.count(1)
        self._saved: dict[DataFrame, str] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def save(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write ``df`` as Parquet under this run's folder and return the table read back."""
        target = self.path(name or f"step-{next(self._numbers):05d}")
        conf = self.spark.conf
        before = conf.get(_REMOVE_SHUFFLES, None)
        conf.set(_REMOVE_SHUFFLES, "true")
        try:
            df.write.mode("overwrite").parquet(target)
        finally:
            conf.unset(_REMOVE_SHUFFLES) if before is None else conf.set(_REMOVE_SHUFFLES, before)
        saved = self.spark.read.parquet(target)
        self._saved[saved] = target
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Remove a table that :meth:`save` returned, once nothing reads it any more."""
        self._remove(self._saved.pop(saved))

    def close(self) -> None:
        """Remove this run's folder (made by this run only)."""
        self._remove(self.root)

    def _remove(self, folder: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc) -> None:
        self.close()
