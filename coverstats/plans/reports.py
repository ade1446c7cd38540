"""End-to-end reports that combine several operators and report their own timings.

- :func:`popularity_report`: product popularity for one country or all, with the row and
  pair counts, the purchases set aside for an unreadable customer, and either every
  product in id order (H = 0) or the top H.
- :func:`word_stats_report`: documents, vocabulary and mean distinct-word length, with the
  vocabulary size from every counting strategy.
- :func:`coreset_kcenter_report`: the two-round k-center job with its objective over all
  points and the time of each round.
- :func:`parameter_sweep`: the two-round job over a grid of (k, z), sharing one traversal.
"""

from __future__ import annotations

import logging
import os
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstats.operators import coreset as cs
from coverstats.operators import geometry as geo
from coverstats.operators import kcenter as kc
from coverstats.operators import retail, words


log = logging.getLogger("coverstats.reports")


def _report(spark: SparkSession, figures: dict[str, float], output_dir: str | None) -> None:
    """Log the figures of a report and write them next to its tables, one row per figure."""
    log.info("%s", ", ".join(f"{name}: {value:g}" if isinstance(value, float) else f"{name}: {value}" for name, value in figures.items()))
    if output_dir is not None:
        rows = [(name, float(value)) for name, value in figures.items()]
        spark.createDataFrame(rows, "name string, value double").coalesce(1).write.mode("overwrite").parquet(os.path.join(output_dir, "figures"))


@dataclass
class PopularityReport:
    table: DataFrame
    n_rows: int
    n_pairs: int
    set_aside: DataFrame
    timings: dict[str, float] = field(default_factory=dict)


def popularity_report(
    invoices: DataFrame,
    partitions: int = 8,
    h: int = 0,
    country: str = retail.ALL_COUNTRIES,
    output_dir: str | None = None,
) -> PopularityReport:
    """Popularity of every product (``h = 0``, ranked by id) or of the top ``h``.

    ``partitions`` is the number of buckets of the salted count; it never changes the result.
    Purchases with an unreadable customer id are set aside (listed per raw value) instead of
    stopping the job. With ``output_dir``, the table and the set-aside list are written there
    as Parquet.
    """
    if h < 0:
        raise ValueError("H must be >= 0")
    t0 = time.perf_counter()
    summary = retail.transaction_summary(invoices, country).collect()[0]
    t1 = time.perf_counter()
    popularity = retail.product_popularity(invoices, country, "salted", partitions)
    table = retail.top_products(popularity, h)
    set_aside = retail.unreadable_customers(invoices, country)
    if output_dir is not None:
        table.write.mode("overwrite").parquet(os.path.join(output_dir, "popularity"))
        set_aside.write.mode("overwrite").parquet(os.path.join(output_dir, "set_aside"))
        table = invoices.sparkSession.read.parquet(os.path.join(output_dir, "popularity"))
    timings = {"counts": t1 - t0, "popularity": time.perf_counter() - t1}
    counts = {"n_rows": int(summary["n_rows"]), "n_pairs": int(summary["n_pairs"])}
    _report(invoices.sparkSession, counts | {f"seconds_{k}": v for k, v in timings.items()}, output_dir)
    return PopularityReport(table, counts["n_rows"], counts["n_pairs"], set_aside, timings)


@dataclass
class WordStatsReport:
    stats: DataFrame
    vocabulary_by_strategy: dict[str, int]


def word_stats_report(lines: DataFrame, partitions: int = 8, check_strategies: bool = True, output_dir: str | None = None) -> WordStatsReport:
    """Documents, vocabulary and mean distinct-word length, one row.

    With ``check_strategies`` the vocabulary size is also computed by every counting strategy
    (one grouped count, hashed buckets, input partitions) and all must agree.
    """
    stats = words.word_stats(lines)
    by_strategy: dict[str, int] = {}
    if check_strategies:
        for s in words.STRATEGIES:
            by_strategy[s] = int(words.vocabulary_size(lines, s, partitions).collect()[0][0])
        if len(set(by_strategy.values())) > 1:
            raise AssertionError(f"counting strategies disagree: {by_strategy}")
    _report(lines.sparkSession, {f"vocabulary_{s}": n for s, n in by_strategy.items()}, output_dir)
    return WordStatsReport(stats, by_strategy)


@dataclass
class CoresetReport:
    summary: DataFrame
    centers: list[tuple[int, int, tuple[float, ...]]]
    timings: dict[str, float]


def coreset_kcenter_report(points: DataFrame, dim: int, k: int, z: int, partitions: int, alpha: float = 2.0, output_dir: str | None = None) -> CoresetReport:
    """Two-round k-center, its objective on all points, and the time of each part.

    One row: ``n, k, z, partitions, initial_guess, final_guess, n_guesses, objective``.
    """
    spark = points.sparkSession
    pts = points.persist()
    try:
        t0 = time.perf_counter()
        n = pts.count()
        cores = cs.coreset(pts, dim, k, z, partitions)
        t1 = time.perf_counter()
        centers, diag = cs.solved_centers(cores, dim, k, z, alpha)
        t2 = time.perf_counter()
        cs_list = [geo.Center(r, i, c) for r, i, c in centers]
        obj = geo.objective_value(pts, cs_list, dim, z) if cs_list else 0.0
        t3 = time.perf_counter()
    finally:
        pts.unpersist()
    summary = spark.createDataFrame(
        [(n, k, z, partitions, diag[0], diag[1], diag[2], obj)],
        "n bigint, k int, z bigint, partitions int, initial_guess double, final_guess double, n_guesses int, objective double",
    )
    timings = {"round1": t1 - t0, "round2": t2 - t1, "objective": t3 - t2}
    _report(spark, {f"seconds_{k}": v for k, v in timings.items()}, output_dir)
    return CoresetReport(summary, centers, timings)


def parameter_sweep(points: DataFrame, dim: int, ks, zs, partitions: int, alpha: float = 2.0) -> DataFrame:
    """The two-round job's diagnostics for every (k, z) in ``ks`` x ``zs``.

    The traversal of every bucket is run once for the largest k+z+1; smaller coresets are its
    prefixes, with weights taken at that prefix. Round 2 for all pairs runs in parallel, one
    Arrow task per pair. Columns: ``k, z, n, initial_guess, final_guess, n_guesses, objective``.
    """
    spark = points.sparkSession
    combos = [(int(k), int(z)) for k in ks for z in zs]
    for k, z in combos:
        kc.validate(k, z, alpha)
    ms = sorted({k + z + 1 for k, z in combos})
    pts = points.persist()
    try:
        n = pts.count()
        cores = cs.coreset(pts, dim, combos[0][0], combos[0][1], partitions, sizes=ms)
        xs = [f"x{i}" for i in range(dim)]
        solved = None
        for k, z in combos:
            own = cores.where(F.col("m") == k + z + 1).drop("m") if len(ms) > 1 else cores
            part = cs.reduced(own, dim, k, z).withColumns({"k": F.lit(k), "z": F.lit(z).cast("bigint")})
            solved = part if solved is None else solved.unionByName(part)
        results: dict[tuple[int, int], tuple[list, tuple]] = {}
        for r in cs.solve_coresets(solved, dim, "k", "z", alpha, group_cols=[("k", "int"), ("z", "bigint")]).collect():
            centers, _ = results.setdefault((r["k"], r["z"]), ([], (r["initial_guess"], r["final_guess"], r["n_guesses"])))
            centers.append(geo.Center(r["rank"], r["point_id"], tuple(float(r[c]) for c in xs)))
        rows = []
        for k, z in combos:
            centers, diag = results.get((k, z), ([], (0.0, 0.0, 1)))
            centers = sorted(centers, key=lambda c: c.rank)
            obj = geo.objective_value(pts, centers, dim, z) if centers else 0.0
            rows.append((k, z, n, diag[0], diag[1], diag[2], obj))
    finally:
        pts.unpersist()
    return spark.createDataFrame(
        rows, "k int, z bigint, n bigint, initial_guess double, final_guess double, n_guesses int, objective double"
    )
