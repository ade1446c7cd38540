"""Distance (range) joins: all pairs of points within a radius, as an equi-join.

Catalyst would plan a predicate ``d(a, b) <= r`` as a nested-loop join over all pairs. Here
both sides are keyed by a grid cell on up to ``grid_dims`` coordinates, with cells slightly
wider than the radius, and the right side is copied into the neighbouring cells
(3 ** grid_dims copies). The equi-join on cell keys is a normal shuffled (or AQE skew-split)
join, and the exact distance test runs on the candidate pairs only. No pair within the
radius is lost, because a coordinate gap never exceeds the distance. A radius of 0 joins on
the coordinates themselves.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverstats.functions.vectors import euclidean

# Cells are this much wider than the radius, so rounding in x / width can never move two
# points within the radius more than one cell apart.
_CELL_MARGIN = 1.0 + 1e-9


def _floor(v: Column) -> Column:
    # Exact floor of a double that stays a double, so huge quotients cannot overflow a long.
    return v - F.pmod(v, F.lit(1.0))


def _side(df: DataFrame, dim: int, prefix: str, keep: tuple[str, ...]) -> DataFrame:
    cols = [F.col("id").alias(f"{prefix}id")]
    cols += [F.col(c).alias(f"{prefix}{c}") for c in keep]
    cols += [F.col(f"x{i}").alias(f"{prefix}x{i}") for i in range(dim)]
    return df.select(*cols)


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    dim: int,
    left_keep: tuple[str, ...] = (),
    right_keep: tuple[str, ...] = ("weight",),
    grid_dims: int = 2,
) -> DataFrame:
    """Every (left, right) pair with Euclidean distance <= ``radius``.

    Both inputs carry ``id`` and ``x0 .. x{dim-1}``. The result has ``lid``, ``rid``, the
    ``l``/``r``-prefixed ``keep`` columns and ``d``, the distance.
    """
    if radius < 0:
        raise ValueError("radius must be >= 0")
    lhs = _side(left, dim, "l", left_keep)
    rhs = _side(right, dim, "r", right_keep)
    lx = [F.col(f"lx{i}") for i in range(dim)]
    rx = [F.col(f"rx{i}") for i in range(dim)]
    if radius == 0:
        cond = None
        for a, b in zip(lx, rx):
            cond = (a == b) if cond is None else cond & (a == b)
        joined = lhs.join(rhs, cond)
        return joined.withColumn("d", euclidean(lx, rx)).where(F.col("d") <= F.lit(0.0))
    g = max(1, min(grid_dims, dim))
    width = float(radius) * _CELL_MARGIN
    lhs = lhs.select("*", *[_floor(lx[i] / F.lit(width)).alias(f"_c{i}") for i in range(g)])
    offsets = [list(o) for o in itertools.product((-1.0, 0.0, 1.0), repeat=g)]
    shifts = F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets])
    rhs = rhs.select("*", F.explode(shifts).alias("_off"))
    rhs = rhs.select(
        *[c for c in rhs.columns if c != "_off"],
        *[(_floor(rx[i] / F.lit(width)) + F.col("_off")[i]).alias(f"_k{i}") for i in range(g)],
    )
    cond = None
    for i in range(g):
        c = F.col(f"_c{i}") == F.col(f"_k{i}")
        cond = c if cond is None else cond & c
    joined = lhs.join(rhs, cond)
    out = joined.withColumn("d", euclidean(lx, rx)).where(F.col("d") <= F.lit(float(radius)))
    return out.drop(*[f"_c{i}" for i in range(g)], *[f"_k{i}" for i in range(g)])
