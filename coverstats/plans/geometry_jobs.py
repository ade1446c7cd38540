"""Geometry and clustering jobs over ``pickups`` (2-D) and ``feature_points`` (8-D, weighted).

Pickups: a row is valid with two finite coordinates, and a repeated row counts once.
Feature points: valid with eight finite coordinates and a non-null weight >= 0.
Distances are Euclidean in double precision and always compared unsquared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstats.operators import blocks
from coverstats.operators import coreset as cs
from coverstats.operators import geometry as geo
from coverstats.operators import kcenter as kc
from coverstats.session import new_work_path, read_table
from coverstats.sources import points as src

PICKUPS, PICKUP_DIM = "pickups", 2
FEATURES, FEATURE_DIM = "feature_points", 8


def pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pickups, one row per point id, unit weights."""
    return src.valid_points(read_table(spark, tables_dir, PICKUPS), PICKUP_DIM)


def feature_points(spark: SparkSession, tables_dir: str, unit_weights: bool = False) -> DataFrame:
    """Valid feature points with their weights (or weight 1 with ``unit_weights``)."""
    table = read_table(spark, tables_dir, FEATURES)
    pts = src.valid_points(table, FEATURE_DIM, weight_col="weight", dedupe=False)
    if unit_weights:
        pts = pts.withColumn("weight", F.lit(1).cast("bigint"))
    return pts


def _centers(pts: DataFrame, ids: list[int] | None, dim: int) -> list[geo.Center]:
    return geo.default_centers(pts, dim) if ids is None else geo.centers_by_id(pts, ids, dim)


def nearest_center(spark: SparkSession, tables_dir: str, centers: list[int] | None = None) -> DataFrame:
    """Every pickup's nearest center among ``centers`` (default: the 5 smallest ids)."""
    pts = pickups(spark, tables_dir)
    return geo.nearest_center(pts, _centers(pts, centers, PICKUP_DIM), PICKUP_DIM)


def center_weights(spark: SparkSession, tables_dir: str, centers: list[int] | None = None) -> DataFrame:
    """Pickups nearest to each center, zeros kept."""
    pts = pickups(spark, tables_dir)
    return geo.center_weights(pts, _centers(pts, centers, PICKUP_DIM), PICKUP_DIM)


def kcenter_objective(spark: SparkSession, tables_dir: str, centers: list[int] | None = None, z: int = 100) -> DataFrame:
    """Radius of the centers after ignoring the z farthest pickups."""
    pts = pickups(spark, tables_dir).persist()
    try:
        return geo.kcenter_objective(pts, _centers(pts, centers, PICKUP_DIM), PICKUP_DIM, z)
    finally:
        pts.unpersist()


def approx_kcenter_objective(spark: SparkSession, tables_dir: str, centers: list[int] | None = None, z: int = 100) -> DataFrame:
    """The same radius estimated with a quantile sketch."""
    pts = pickups(spark, tables_dir).persist()
    try:
        return geo.approx_kcenter_objective(pts, _centers(pts, centers, PICKUP_DIM), PICKUP_DIM, z)
    finally:
        pts.unpersist()


def uncovered_points(spark: SparkSession, tables_dir: str, centers: list[int] | None = None, radius: float = 0.01) -> DataFrame:
    """Pickups farther than ``radius`` from every center."""
    pts = pickups(spark, tables_dir)
    return geo.uncovered(pts, _centers(pts, centers, PICKUP_DIM), PICKUP_DIM, radius).select(F.col("id").alias("point_id"))


def distinct_weighted_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups at identical positions collapsed into one weighted point."""
    return geo.distinct_weighted_points(pickups(spark, tables_dir), PICKUP_DIM).select("point_id", "weight", "vec")


def point_validation(spark: SparkSession, tables_dir: str, table: str = PICKUPS) -> DataFrame:
    """Point rows that clustering rejects, with the reason."""
    if table == PICKUPS:
        return src.point_validation(read_table(spark, tables_dir, PICKUPS), PICKUP_DIM)
    if table == FEATURES:
        return src.point_validation(read_table(spark, tables_dir, FEATURES), FEATURE_DIM, weight_col="weight")
    raise ValueError(f"unknown point table {table!r}")


def diameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact diameter of the feature points."""
    return geo.diameter(feature_points(spark, tables_dir), FEATURE_DIM)


def approx_diameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diameter of the feature points within a factor of two, in one pass."""
    return geo.approx_diameter(feature_points(spark, tables_dir), FEATURE_DIM)


def initial_radius(spark: SparkSession, tables_dir: str, k: int = 9, z: int = 300) -> DataFrame:
    """Half the closest gap among the first k+z+1 feature points."""
    return geo.initial_radius(feature_points(spark, tables_dir), k, z, FEATURE_DIM)


def ball_weights(spark: SparkSession, tables_dir: str, radius: float = 20.0) -> DataFrame:
    """Total weight within ``radius`` of each feature point."""
    pts = feature_points(spark, tables_dir)
    return blocks.ball_weights(pts, radius, FEATURE_DIM).select(F.col("id").alias("point_id"), "ball_weight")


def farthest_first(spark: SparkSession, tables_dir: str, m: int = 10) -> DataFrame:
    """m pickups spread over the whole set."""
    return cs.farthest_first(pickups(spark, tables_dir), PICKUP_DIM, m)


def coreset(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 100, partitions: int = 16) -> DataFrame:
    """Weighted coreset of the pickups."""
    core = cs.coreset(pickups(spark, tables_dir), PICKUP_DIM, k, z, partitions)
    return core.select("bucket", "rank", "point_id", "weight")


def greedy_cover(spark: SparkSession, tables_dir: str, radius: float = 8.0, k: int = 9, alpha: float = 0.0) -> DataFrame:
    """One greedy covering pass over the weighted feature points."""
    picks, _ = kc.greedy_cover(feature_points(spark, tables_dir), FEATURE_DIM, k, radius, alpha)
    rows = [(p.rank, p.id, p.ball_weight, p.uncovered_after) for p in picks]
    return spark.createDataFrame(rows, "rank int, point_id bigint, ball_weight bigint, uncovered_after bigint")


def _centers_frame(spark: SparkSession, centers) -> DataFrame:
    return spark.createDataFrame([(int(r), int(i)) for r, i in centers], "rank int, point_id bigint")


def kcenter_outliers(spark: SparkSession, tables_dir: str, k: int = 9, z: int = 300) -> DataFrame:
    """Centers of the unit-weight search on the feature points."""
    res = kc.kcenter_search(feature_points(spark, tables_dir, unit_weights=True), FEATURE_DIM, k, z, 0.0)
    return _centers_frame(spark, [(p.rank, p.id) for p in res.centers])


def kcenter_weighted(spark: SparkSession, tables_dir: str, k: int = 9, z: int = 300, alpha: float = 0.0) -> DataFrame:
    """Centers of the weighted search on the feature points."""
    res = kc.kcenter_search(feature_points(spark, tables_dir), FEATURE_DIM, k, z, alpha)
    return _centers_frame(spark, [(p.rank, p.id) for p in res.centers])


def kcenter_summary(spark: SparkSession, tables_dir: str, k: int = 9, z: int = 300) -> DataFrame:
    """Diagnostics of the unit-weight search: guesses, objective and diameters."""
    # Read again for each figure: a cached copy would take up memory or disk throughout the search, which keeps its own.
    pts = feature_points(spark, tables_dir, unit_weights=True)
    res = kc.kcenter_search(pts, FEATURE_DIM, k, z, 0.0)
    centers = [geo.Center(p.rank, p.id, p.coords) for p in res.centers]
    n = pts.count()
    obj = geo.objective_value(pts, centers, FEATURE_DIM, z) if centers else 0.0
    d_in = geo.diameter_value(pts, FEATURE_DIM) if n >= 2 else 0.0
    cpts = spark.createDataFrame(
        [(p.id, *p.coords) for p in res.centers],
        ", ".join(["id bigint"] + [f"x{i} double" for i in range(FEATURE_DIM)]),
    )
    d_c = geo.diameter_value(cpts, FEATURE_DIM) if len(centers) >= 2 else 0.0
    row = (n, k, z, res.initial_guess, res.final_guess, res.n_guesses, obj, d_in, d_c)
    return spark.createDataFrame(
        [row],
        "n bigint, k int, z bigint, initial_guess double, final_guess double, n_guesses int, "
        "objective double, input_diameter double, center_diameter double",
    )


def kcenter_outlier_points(spark: SparkSession, tables_dir: str, k: int = 9, z: int = 300) -> DataFrame:
    """Feature points farther than 3r from every center of the unit-weight search."""
    pts = feature_points(spark, tables_dir, unit_weights=True)
    res = kc.kcenter_search(pts, FEATURE_DIM, k, z, 0.0)
    centers = [geo.Center(p.rank, p.id, p.coords) for p in res.centers]
    if not centers:
        return pts.select(F.col("id").alias("point_id"))
    return geo.uncovered(pts, centers, FEATURE_DIM, 3.0 * res.final_guess).select(F.col("id").alias("point_id"))


def kcenter_weighted_distinct(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 100) -> DataFrame:
    """Weighted search on pickups after collapsing identical positions."""
    dw = geo.distinct_weighted_points(pickups(spark, tables_dir), PICKUP_DIM).withColumnRenamed("point_id", "id")
    res = kc.kcenter_search(dw, PICKUP_DIM, k, z, 0.0)
    return _centers_frame(spark, [(p.rank, p.id) for p in res.centers])


def coreset_kcenter(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 100, partitions: int = 16) -> DataFrame:
    """Two-round k-center centers on all pickups."""
    centers, _ = cs.coreset_kcenter(pickups(spark, tables_dir), PICKUP_DIM, k, z, partitions)
    return _centers_frame(spark, [(r, i) for r, i, _ in centers])


def coreset_kcenter_summary(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 100, partitions: int = 16, target: str | None = None) -> DataFrame:
    """Diagnostics of the two-round job, with the objective over all pickups.

    The time of each part is logged and written under ``target``.
    """
    from coverstats.plans.reports import coreset_kcenter_report

    return coreset_kcenter_report(pickups(spark, tables_dir), PICKUP_DIM, k, z, partitions, output_dir=target or new_work_path(spark, "kcenter-report")).summary


def pickup_clusters(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 100, partitions: int = 16) -> DataFrame:
    """Every pickup with its cluster, its distance to the center and whether it is an outlier."""
    pts = pickups(spark, tables_dir)
    centers, _ = cs.coreset_kcenter(pts, PICKUP_DIM, k, z, partitions)
    if not centers:
        return spark.createDataFrame([], "point_id bigint, center_rank int, distance double, is_outlier boolean")
    return geo.clusters(pts, [geo.Center(*c) for c in centers], PICKUP_DIM, z)


def _daily_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = src.valid_points(read_table(spark, tables_dir, PICKUPS), PICKUP_DIM, keep=("pickup_at",))
    return pts.withColumn("day", F.to_date("pickup_at")).drop("pickup_at")


def daily_pickup_centers(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 20, partitions: int = 4) -> DataFrame:
    """Two-round k-center run separately on each day's pickups."""
    solved = cs.two_round_per_group(_daily_pickups(spark, tables_dir), PICKUP_DIM, k, z, partitions, [("day", "date")])
    return solved.select("day", "rank", "point_id")


def kcenter_objective_by_day(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 20, partitions: int = 4) -> DataFrame:
    """How well each day's centers cover that day's pickups."""
    centers = daily_pickup_centers(spark, tables_dir, k, z, partitions)
    return geo.objective_by_group(_daily_pickups(spark, tables_dir), centers, PICKUP_DIM, z, "day")


def kcenter_parameter_sweep(
    spark: SparkSession,
    tables_dir: str,
    ks: tuple[int, ...] = (5, 10, 20),
    zs: tuple[int, ...] = (0, 100, 1000),
    partitions: int = 16,
) -> DataFrame:
    """The two-round job's diagnostics for every (k, z) of a grid, sharing one traversal."""
    from coverstats.plans.reports import parameter_sweep

    return parameter_sweep(pickups(spark, tables_dir), PICKUP_DIM, ks, zs, partitions)
