"""Frequent items in one pass with bounded memory (Misra-Gries summaries).

Each task reads its Arrow batches of items and keeps a summary of at most ``capacity``
counters: a batch's exact counts are added in, and when more than ``capacity`` counters are
left, the (capacity+1)-th largest value is subtracted from all and non-positive counters are
dropped. The per-task summaries (``capacity`` rows each) are then merged in Spark the same
way: counters are summed per item and the (capacity+1)-th largest sum is subtracted. Every
estimate is at most the true count and at least the true count minus T / (capacity+1), where
T is the number of items (Agarwal et al., "Mergeable summaries", 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverstats.operators.workspace import Workspace
from coverstats.session import ship_package

_TOTAL_FLAG = "_is_total"


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summarise(capacity: int, item_col: str):
    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            items = pdf[item_col]
            total += len(items)
            if len(items) == 0:
                continue
            batch = items.value_counts(sort=False).astype("int64")
            summary = _prune(summary.add(batch, fill_value=0).astype("int64"), capacity)
        out = pd.DataFrame({item_col: summary.index.astype(object), "count": summary.values.astype("int64")})
        out[_TOTAL_FLAG] = False
        totals = pd.DataFrame({item_col: [None], "count": [total], _TOTAL_FLAG: [True]})
        yield pd.concat([out, totals], ignore_index=True)

    return kernel


def frequent_items(items: DataFrame, item_col: str, phi: float) -> DataFrame:
    """Items whose share of all occurrences is at least ``phi``, with estimated counts.

    Guarantees, with T occurrences and n an item's true count: every item with n >= phi*T is
    returned; no item with n < phi*T/2 is returned; every ``n_est`` is within phi*T/4 of n.
    Columns: ``item_col``, ``n_est`` (BIGINT).
    """
    if not 0 < phi <= 1:
        raise ValueError("phi must be in (0, 1]")
    capacity = int(math.ceil(4.0 / phi))
    schema = f"{item_col} string, count long, {_TOTAL_FLAG} boolean"
    ship_package(items.sparkSession)
    parts = items.select(item_col).mapInPandas(_summarise(capacity, item_col), schema)
    # Written once, as several results below are read from it.
    parts = Workspace(items.sparkSession, "frequent-items").save(parts)
    total = parts.where(F.col(_TOTAL_FLAG)).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("T"))
    merged = parts.where(~F.col(_TOTAL_FLAG)).groupBy(item_col).agg(F.sum("count").alias("c"))
    # The (capacity+1)-th largest merged counter, found by a bounded top-k.
    cut_rows = merged.orderBy(F.col("c").desc()).limit(capacity + 1).collect()
    cut = cut_rows[-1]["c"] if len(cut_rows) > capacity else 0
    t = total.collect()[0]["T"]
    threshold = 0.75 * phi * t
    est = (F.col("c") - F.lit(cut)).cast("bigint")
    return merged.select(item_col, est.alias("n_est")).where((F.col("n_est") > 0) & (F.col("n_est") >= F.lit(threshold)))
