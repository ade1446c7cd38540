"""Ranking helpers that keep the work distributed.

``rank_by`` numbers the rows of a table from 1 in a total order without a window over a
single partition: the table is range-partitioned and sorted, each row gets its partition
and position from ``monotonically_increasing_id``, and a per-partition count (one row per
partition, so bounded by the partition count, never by the data) turns those into global
positions. The sorted table is checkpointed first so that both uses see the same
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverstats.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def rank_by(df: DataFrame, order: Sequence[Column | str], name: str = "rank", start: int = 1, kind: str = "int") -> DataFrame:
    """Add a column ``name`` of type ``kind`` numbering rows from ``start`` in ``order`` (ties: arbitrary).

    Use an order that is total (unique keys) for a deterministic result.
    """
    spark = df.sparkSession
    shared_dir(spark)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small by construction, so a broadcast is safe.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    pos = F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(start)
    return out.withColumn(name, pos.cast(kind)).drop("_mid", "_part", "_off")


def top_n(df: DataFrame, n: int, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a rank from 1.

    ``orderBy(...).limit(n)`` plans a ``TakeOrderedAndProject``: each task keeps only its best
    ``n`` rows, so memory is bounded by ``n`` and nothing else is sorted. The rank is then
    assigned over those ``n`` rows only.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    best = df.orderBy(*order).limit(n)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], n: int, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``.

    The ``row_number() <= n`` filter lets Spark insert a partial group limit before the
    shuffle, so at most ``n`` rows per group and task cross the network.
    """
    if n < 1:
        raise ValueError("n must be >= 1")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= n)
