"""Point sets: validation of stored points and loading of raw point files.

A point set for clustering is a DataFrame ``id BIGINT, vec ARRAY<DOUBLE>, weight BIGINT`` plus
one scalar column per coordinate (``x0``, ``x1``, ...), so that distance arithmetic stays in
generated code. ``id`` carries the order that the algorithms depend on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverstats.functions.vectors import coordinate_columns, finite_vector

def coords(dim: int, prefix: str = "x") -> list[Column]:
    """Column references ``x0 .. x{dim-1}`` of a point set."""
    return [F.col(f"{prefix}{i}") for i in range(dim)]


def with_coordinates(points: DataFrame, dim: int) -> DataFrame:
    """Add ``x0 .. x{dim-1}`` from ``vec``."""
    return points.select("*", *coordinate_columns("vec", dim))


def valid_points(
    table: DataFrame,
    dim: int,
    id_col: str = "point_id",
    weight_col: str | None = None,
    dedupe: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The points that clustering accepts, as ``id, vec, weight, x0..``.

    A point is kept when ``vec`` has exactly ``dim`` finite elements and, with ``weight_col``,
    the weight is non-null and >= 0. Without ``weight_col`` every weight is 1. With ``dedupe``,
    rows that repeat an id count once (the tables deliver exact copies).
    """
    ok = finite_vector(F.col("vec"), dim)
    if weight_col is not None:
        ok = ok & F.col(weight_col).isNotNull() & (F.col(weight_col) >= 0)
        weight = F.col(weight_col).cast("bigint")
    else:
        weight = F.lit(1).cast("bigint")
    pts = table.where(ok).select(F.col(id_col).cast("bigint").alias("id"), "vec", weight.alias("weight"), *keep)
    if dedupe:
        pts = pts.dropDuplicates(["id"])
    return with_coordinates(pts, dim)


def point_validation(table: DataFrame, dim: int, id_col: str = "point_id", weight_col: str | None = None) -> DataFrame:
    """``point_id, reason`` for every id with a row that clustering must reject.

    The first failing check names the reason: ``null``, ``dimension``, ``not_finite`` and,
    with ``weight_col``, ``weight``. Exact repeats of a row give one row.
    """
    v = F.col("vec")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    reason = (
        F.when(v.isNull(), F.lit("null"))
        .when(F.size(v) != dim, F.lit("dimension"))
        .when(~finite, F.lit("not_finite"))
    )
    if weight_col is not None:
        w = F.col(weight_col)
        reason = reason.when(w.isNull() | (w < 0), F.lit("weight"))
    bad = table.select(F.col(id_col).cast("bigint").alias("point_id"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    # An id with several different bad rows keeps the smallest reason so the output is one row per id.
    return bad.groupBy("point_id").agg(F.min("reason").alias("reason"))


# A decimal number: optional sign, digits with an optional fraction (or a leading point),
# and an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_point_line(line: Column, dim: int) -> Column:
    """ARRAY<DOUBLE> of a point line, or NULL when the line is not a point of ``dim`` numbers.

    Spaces around the line and around each number are allowed, and commas at the end of the
    trimmed line are removed first. Every field must be a finite decimal number; ``NaN`` and other separators
    make the line a non-point.
    """
    body = F.regexp_replace(F.btrim(line, F.lit(" ")), r",+\z", "")
    fields = F.transform(F.split(body, ","), lambda f: F.btrim(f, F.lit(" ")))
    all_numeric = F.forall(fields, lambda f: f.rlike(DECIMAL_TEXT))
    nums = F.transform(fields, lambda f: f.try_cast("double"))
    finite = F.forall(nums, lambda x: x.isNotNull() & (F.abs(x) != F.lit(float("inf"))))
    return F.when((F.size(fields) == dim) & all_numeric & finite, nums)


__all__ = [
    "coords",
    "with_coordinates",
    "valid_points",
    "point_validation",
    "parse_point_line",
]
