"""Session-level helpers: where durable intermediate tables live, and table loading."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    It is taken from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder). On a
    cluster there is no fallback to a machine-local folder, which would not survive the loss
    of an executor: the caller must configure one. Only a local-mode session without the
    setting gets a private folder of its own.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current and (not d or d in current):
        return d or current
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for intermediate tables"
            )
        # Single-machine sessions: every task runs on this machine, so a private folder here
        # is as durable as the session itself.
        import tempfile

        d = tempfile.mkdtemp(prefix="coverstats-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared folder for one run's intermediate table."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per application).

    Operators backed by Arrow kernels run functions of this package inside Python workers.
    When the package is not installed on the executors, it is zipped from the driver's copy
    and added with ``addPyFile``, as ``spark-submit --py-files`` would.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import tempfile
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    fd, target = tempfile.mkstemp(prefix="coverstats-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def kernel_threads(spark: SparkSession) -> int:
    """Threads a single NumPy kernel task may use.

    ``spark.coverstats.kernel.threads`` when set; otherwise the cores of one task
    (``spark.task.cpus``), or all local cores in a local-mode session.
    """
    conf = spark.conf.get("spark.coverstats.kernel.threads", None)
    if conf:
        return max(1, int(conf))
    if spark.sparkContext.master.startswith("local"):
        return max(1, spark.sparkContext.defaultParallelism)
    return max(1, int(spark.sparkContext.getConf().get("spark.task.cpus", "1")))
