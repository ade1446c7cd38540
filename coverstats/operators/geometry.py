"""Distances between a point set and a few centers, order statistics and diameters.

Point sets are ``id, vec, weight, x0 ..`` (see :mod:`coverstats.sources.points`). A list of
centers is small (a parameter such as k), so it is inlined into the expressions as
literals: every point is scored in generated code and the points are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstats.functions.vectors import euclidean, euclidean_to
from coverstats.operators.kernels import distance_block
from coverstats.operators.ranking import top_n_per_group
from coverstats.session import ship_package
from coverstats.sources.points import coords

# Values that one task may sort to end the selection of the k-th largest one.
_SORTED_AT_MOST = 10_000
# Steps of the range in which values are counted before that.
_STEPS = 1024


@dataclass(frozen=True)
class Center:
    rank: int
    id: int | None
    coords: tuple[float, ...]


def centers_by_id(points: DataFrame, ids: list[int], dim: int) -> list[Center]:
    """Look up the coordinates of the given point ids; rank is the position in ``ids``."""
    rows = points.where(F.col("id").isin([int(i) for i in ids])).select("id", *[f"x{i}" for i in range(dim)]).collect()
    found = {r["id"]: tuple(float(r[f"x{i}"]) for i in range(dim)) for r in rows}
    missing = [i for i in ids if i not in found]
    if missing:
        raise ValueError(f"centers are not valid point ids: {missing}")
    return [Center(rank, int(i), found[int(i)]) for rank, i in enumerate(ids)]


def first_ids(points: DataFrame, m: int) -> list[int]:
    """The ``m`` smallest ids (a bounded top-m, never a full sort)."""
    return [r["id"] for r in points.select("id").orderBy("id").limit(m).collect()]


def default_centers(points: DataFrame, dim: int, count: int = 5) -> list[Center]:
    """The points with the ``count`` smallest ids, as centers."""
    return centers_by_id(points, first_ids(points, count), dim)


def centers_from_coordinates(positions: list[list[float]]) -> list[Center]:
    """Centers given as positions rather than point ids."""
    return [Center(rank, None, tuple(float(v) for v in p)) for rank, p in enumerate(positions)]


def nearest_center_columns(dim: int, centers: list[Center]):
    """(rank column, distance column) of the nearest center; ties go to the smaller rank."""
    if not centers:
        raise ValueError("at least one center is needed")
    x = coords(dim)
    cands = [F.struct(euclidean_to(x, c.coords).alias("d"), F.lit(c.rank).alias("r")) for c in centers]
    best = F.array_min(F.array(*cands)) if len(cands) > 1 else cands[0]
    return best["r"].cast("int"), best["d"]


def nearest_center(points: DataFrame, centers: list[Center], dim: int) -> DataFrame:
    """``point_id, center_rank, distance`` for every point."""
    rank, dist = nearest_center_columns(dim, centers)
    return points.select(F.col("id").alias("point_id"), rank.alias("center_rank"), dist.alias("distance"))


def center_weights(points: DataFrame, centers: list[Center], dim: int) -> DataFrame:
    """``rank, point_id, weight``: points nearest to each center, zeros kept."""
    spark = points.sparkSession
    rank, _ = nearest_center_columns(dim, centers)
    counts = points.groupBy(rank.alias("rank")).agg(F.count(F.lit(1)).alias("weight"))
    listing = spark.createDataFrame([(c.rank, c.id) for c in centers], "rank int, point_id bigint")
    # The center list is a parameter of bounded size.
    out = listing.join(F.broadcast(counts), "rank", "left")
    return out.select("rank", "point_id", F.coalesce("weight", F.lit(0)).cast("bigint").alias("weight"))


def uncovered(points: DataFrame, centers: list[Center], dim: int, radius: float) -> DataFrame:
    """Points farther than ``radius`` from every center (a point at exactly ``radius`` is covered)."""
    x = coords(dim)
    cond = None
    for c in centers:
        far = euclidean_to(x, c.coords) > F.lit(float(radius))
        cond = far if cond is None else cond & far
    return points.where(cond)


def kth_largest(values: DataFrame, col: str, k: int):
    """The k-th largest value counting duplicates (the smallest if fewer), or None if empty.

    While more than ``_SORTED_AT_MOST`` values may come before it, the values are counted in steps of
    their range, and the search goes on in the step that holds the wanted one. Then a bounded
    top-k finishes, so no task holds k rows. Values must be finite numbers.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    v = F.col(col)
    values = values.select(v).where(v.isNotNull())
    within = values
    if k > _SORTED_AT_MOST:
        n, low, high = values.agg(F.count(v), F.min(v), F.max(v)).first()
        if n <= k:
            return low
        while k > _SORTED_AT_MOST:
            if low == high:
                return low
            if not math.isfinite(high - low):
                raise ValueError(f"{col} must be finite")
            step = F.least(F.floor((v - F.lit(low)) / F.lit(high - low) * _STEPS), F.lit(_STEPS - 1))
            for _, n, low, high in sorted(within.groupBy(step).agg(F.count(v), F.min(v), F.max(v)).collect(), reverse=True):
                if n >= k:
                    break
                k -= n
            within = values.where(v.between(F.lit(low), F.lit(high)))
    return within.orderBy(v.desc()).limit(k).agg(F.min(v)).first()[0]


def objective_value(points: DataFrame, centers: list[Center], dim: int, z: int) -> float:
    """The (z+1)-th largest distance to the nearest center; the smallest if z >= n; 0 if empty."""
    _, dist = nearest_center_columns(dim, centers)
    v = kth_largest(points.select(dist.alias("d")), "d", z + 1)
    return 0.0 if v is None else float(v)


def kcenter_objective(points: DataFrame, centers: list[Center], dim: int, z: int) -> DataFrame:
    """One row: ``n, z, objective``."""
    if z < 0:
        raise ValueError("z must be >= 0")
    spark = points.sparkSession
    n = points.count()
    obj = objective_value(points, centers, dim, z)
    return spark.createDataFrame([(n, z, obj)], "n bigint, z bigint, objective double")


def approx_objective_value(points: DataFrame, centers: list[Center], dim: int, z: int, n: int, accuracy: int = 100000) -> float:
    """An estimate of the (z+1)-th largest distance from a mergeable quantile sketch.

    The sketch's rank error is at most n / ``accuracy``, well inside max(1, 0.001 n).
    """
    if n == 0:
        return 0.0
    _, dist = nearest_center_columns(dim, centers)
    if z >= n:
        return float(points.select(dist.alias("d")).agg(F.min("d")).collect()[0][0])
    # Rank z+1 from the top is rank n-z from the bottom.
    q = (n - z) / n
    v = points.select(dist.alias("d")).agg(F.percentile_approx("d", q, accuracy)).collect()[0][0]
    return float(v)


def approx_kcenter_objective(points: DataFrame, centers: list[Center], dim: int, z: int) -> DataFrame:
    """One row: ``n, objective_est``."""
    spark = points.sparkSession
    n = points.count()
    est = approx_objective_value(points, centers, dim, z, n)
    return spark.createDataFrame([(n, est)], "n bigint, objective_est double")


# ---------------------------------------------------------------------------------------
# Diameters


def _eccentricities(points: DataFrame, batch: list[tuple[float, ...]], dim: int) -> list[float]:
    """Largest distance from each point of ``batch`` (a bounded list) to any point.

    Each partition computes its partial maxima with NumPy over Arrow batches (one row per
    batch point), and Spark takes the maximum per batch point.
    """
    import pandas as pd

    from coverstats.operators.kernels import distance_block

    targets = np.array(batch, dtype=np.float64)
    xs = [f"x{i}" for i in range(dim)]

    def partial(frames):
        best = np.full(len(targets), -np.inf)
        for pdf in frames:
            if len(pdf):
                best = np.maximum(best, distance_block(targets, pdf[xs].to_numpy(dtype=np.float64)).max(axis=1))
        yield pd.DataFrame({"j": np.arange(len(targets), dtype=np.int32), "e": best})

    ship_package(points.sparkSession)
    rows = points.select(*xs).mapInPandas(partial, "j int, e double").groupBy("j").agg(F.max("e").alias("e")).collect()
    found = {r["j"]: float(r["e"]) for r in rows}
    return [found[j] for j in range(len(batch))]


def diameter_value(points: DataFrame, dim: int, batch_size: int = 256, sweeps: int = 4) -> float:
    """Exact largest pairwise distance; 0 below two points.

    A few farthest-point sweeps give a lower bound L and pivots p with exact eccentricity
    e(p). Every point x has eccentricity at most min over pivots of d(x, p) + e(p); only
    points whose bound exceeds L can raise it. Their exact eccentricities are computed in
    batches of ``batch_size`` candidates (each batch is one linear pass over the points,
    with the batch inlined as literals), largest bound first, until no bound exceeds L.
    No pair of points is ever materialised.
    """
    pts = points.select("id", *[f"x{i}" for i in range(dim)]).persist()
    try:
        first = pts.orderBy("id").limit(1).collect()
        if not first:
            return 0.0
        x = coords(dim)
        pivot = tuple(float(first[0][f"x{i}"]) for i in range(dim))
        pivots: list[tuple[tuple[float, ...], float]] = []
        lower = 0.0
        for _ in range(max(1, sweeps)):
            d = euclidean_to(x, pivot)
            far = pts.select(*[f"x{i}" for i in range(dim)], d.alias("_d")).orderBy(F.col("_d").desc()).limit(1).collect()[0]
            ecc = float(far["_d"])
            pivots.append((pivot, ecc))
            lower = max(lower, ecc)
            nxt = tuple(float(far[f"x{i}"]) for i in range(dim))
            if nxt in [p for p, _ in pivots]:
                break
            pivot = nxt
        bound = None
        for p, ecc in pivots:
            # A relative margin keeps rounding from pruning a point that ties the diameter.
            b = (euclidean_to(x, p) + F.lit(ecc)) * F.lit(1.0 + 1e-12)
            bound = b if bound is None else F.least(bound, b)
        cands = pts.select("id", *[f"x{i}" for i in range(dim)], bound.alias("_u")).where(F.col("_u") > F.lit(lower))
        cands = cands.persist()
        try:
            # Keyset pagination in (bound desc, id asc) order, so tied bounds are never skipped.
            after = None
            while True:
                todo = cands.where(F.col("_u") > F.lit(lower))
                if after is not None:
                    u0, id0 = after
                    todo = todo.where((F.col("_u") < F.lit(u0)) | ((F.col("_u") == F.lit(u0)) & (F.col("id") > F.lit(id0))))
                batch_rows = todo.orderBy(F.col("_u").desc(), F.col("id").asc()).limit(batch_size).collect()
                if not batch_rows:
                    return lower
                batch = [tuple(float(r[f"x{i}"]) for i in range(dim)) for r in batch_rows]
                lower = max([lower, *_eccentricities(pts, batch, dim)])
                after = (float(batch_rows[-1]["_u"]), int(batch_rows[-1]["id"]))
        finally:
            cands.unpersist()
    finally:
        pts.unpersist()


def diameter(points: DataFrame, dim: int) -> DataFrame:
    """One row: ``n, diameter``."""
    spark = points.sparkSession
    n = points.count()
    d = diameter_value(points, dim) if n >= 2 else 0.0
    return spark.createDataFrame([(n, d)], "n bigint, diameter double")


def approx_diameter(points: DataFrame, dim: int) -> DataFrame:
    """One row: ``n, diameter_est``, the largest distance from the first point, within [D/2, D]."""
    spark = points.sparkSession
    first = points.orderBy("id").limit(1).collect()
    if not first:
        return spark.createDataFrame([(0, 0.0)], "n bigint, diameter_est double")
    p = tuple(float(first[0][f"x{i}"]) for i in range(dim))
    row = points.agg(F.count(F.lit(1)).alias("n"), F.max(euclidean_to(coords(dim), p)).alias("e")).collect()[0]
    return spark.createDataFrame([(int(row["n"]), float(row["e"] or 0.0))], "n bigint, diameter_est double")


def initial_radius_value(points: DataFrame, k: int, z: int, dim: int) -> tuple[int, float]:
    """(m, r): the first m = min(n, k+z+1) points by id, and half their smallest distance.

    Only those m points (a number fixed by the parameters) reach the driver.
    """
    m_max = k + z + 1
    rows = points.select("id", *[f"x{i}" for i in range(dim)]).orderBy("id").limit(m_max).collect()
    m = len(rows)
    if m < 2:
        return m, 0.0
    arr = np.array([[r[f"x{i}"] for i in range(dim)] for r in rows], dtype=np.float64)
    best = np.inf
    step = 2048
    for s in range(0, m, step):
        d = distance_block(arr[s : s + step], arr)
        rows_idx = np.arange(s, min(s + step, m))[:, None]
        d = np.where(np.arange(m)[None, :] > rows_idx, d, np.inf)
        best = min(best, float(d.min()))
    return m, best / 2.0


def initial_radius(points: DataFrame, k: int, z: int, dim: int) -> DataFrame:
    """One row: ``m, initial_radius``."""
    spark: SparkSession = points.sparkSession
    m, r = initial_radius_value(points, k, z, dim)
    return spark.createDataFrame([(m, r)], "m bigint, initial_radius double")


def distinct_weighted_points(points: DataFrame, dim: int) -> DataFrame:
    """Collapse points with equal coordinates: ``point_id`` (smallest id), ``weight``, ``vec``.

    Grouping is on the coordinates as doubles; a hot position is combined map-side.
    """
    keys = [f"x{i}" for i in range(dim)]
    grouped = points.groupBy(*keys).agg(
        F.min("id").alias("point_id"),
        F.sum("weight").cast("bigint").alias("weight"),
        F.min_by("vec", "id").alias("vec"),
    )
    return grouped.select("point_id", "weight", "vec", *keys)


def closest_positive_distance(points: DataFrame, dim: int, group_size: int = 2048) -> float | None:
    """Smallest positive distance between two points, or None if all points coincide.

    An upper bound comes from the closest pair inside random groups of at most
    ``group_size`` distinct positions (an Arrow kernel per group); the exact answer is then
    the minimum over a range join at that bound, which only yields pairs that close.
    """
    from coverstats.operators.rangejoin import pairs_within

    keys = [f"x{i}" for i in range(dim)]
    distinct = points.groupBy(*keys).agg(F.min("id").alias("id")).withColumn("weight", F.lit(1).cast("bigint"))
    distinct = distinct.persist()
    try:
        n = distinct.count()
        if n < 2:
            return None
        groups = max(1, (n + group_size - 1) // group_size)
        grouped = distinct.withColumn("_g", F.pmod(F.xxhash64("id"), F.lit(groups)))

        def local_min(pdf):
            import pandas as pd

            arr = pdf[keys].to_numpy(dtype=np.float64)
            if len(arr) < 2:
                return pd.DataFrame({"m": []}, dtype=np.float64)
            d = distance_block(arr, arr)
            iu = np.triu_indices(len(arr), 1)
            vals = d[iu]
            vals = vals[vals > 0]
            return pd.DataFrame({"m": [float(vals.min())]} if len(vals) else {"m": []}, dtype=np.float64)

        ship_package(points.sparkSession)
        bound_row = grouped.groupBy("_g").applyInPandas(local_min, "m double").agg(F.min("m")).collect()[0][0]
        if bound_row is None:
            # Every group had one position: use any pair's distance as the bound.
            two = distinct.orderBy("id").limit(2).collect()
            a = np.array([[two[0][k] for k in keys]]); b = np.array([[two[1][k] for k in keys]])
            bound_row = float(distance_block(a, b)[0, 0])
        pairs = pairs_within(distinct, distinct, float(bound_row), dim, right_keep=())
        best = pairs.where((F.col("d") > 0)).agg(F.min("d")).collect()[0][0]
        return float(best) if best is not None else float(bound_row)
    finally:
        distinct.unpersist()


def clusters(points: DataFrame, centers: list[Center], dim: int, z: int) -> DataFrame:
    """``point_id, center_rank, distance, is_outlier``: every point with its nearest center.

    The ``z`` points farthest from their centers are outliers, smaller ids first on equal
    distances. Only the distance and id of the last of them reach the driver.
    """
    found = nearest_center(points, centers, dim)
    distance, outlier = F.col("distance"), F.lit(False)
    least = kth_largest(found, "distance", z) if z else None
    if least is not None:
        farther = found.where(distance > F.lit(least)).count()
        last = kth_largest(found.where(distance == F.lit(least)).select((-F.col("point_id")).alias("low")), "low", z - farther)
        outlier = (distance > F.lit(least)) | ((distance == F.lit(least)) & (F.col("point_id") <= F.lit(-last)))
    return found.withColumn("is_outlier", outlier)


def objective_by_group(points: DataFrame, centers: DataFrame, dim: int, z: int, group: str) -> DataFrame:
    """``group, n, n_centers, objective``: each group's points measured against its own centers.

    ``centers`` has ``group`` and ``point_id``, a few rows for each group. The objective is the
    (z+1)-th largest distance to the nearest center, or the smallest if there are fewer points.
    """
    xs = [f"x{i}" for i in range(dim)]
    placed = centers.select(group, F.col("point_id").alias("id")).join(points.select(group, "id", *xs), [group, "id"])
    listed = placed.groupBy(group).agg(F.collect_list(F.struct(*xs)).alias("centers"))
    nearest = F.array_min(F.transform("centers", lambda c: euclidean(coords(dim), [c[x] for x in xs])))
    measured = points.join(listed, group).select(group, F.size("centers").alias("n_centers"), nearest.alias("d"))
    sizes = measured.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.first("n_centers").alias("n_centers"))
    top = top_n_per_group(measured, [group], z + 1, [F.col("d").desc()])
    return sizes.join(top.groupBy(group).agg(F.min("d").alias("objective")), group)
