"""Euclidean distance and vector checks as plain, code-generated column arithmetic.

Distances follow one fixed evaluation order so that every path (Spark expressions, the
NumPy kernels, the DuckDB checks) gives the same double: squared differences are added
left to right starting from the first coordinate, and the square root is taken last.
Comparisons always use the rooted distance, never its square, because ties at a radius
are decided by the last bit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_element(vec: Column | str, i: int) -> Column:
    """Element ``i`` (0-based) of an array column; NULL when out of range."""
    return F.get(_as_col(vec), i)


def coordinate_columns(vec: Column | str, dim: int, prefix: str = "x") -> list[Column]:
    """The ``dim`` coordinates of ``vec`` as scalar columns named ``prefix0``, ``prefix1``, ..."""
    return [vector_element(vec, i).alias(f"{prefix}{i}") for i in range(dim)]


def squared_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Sum of squared coordinate differences, added left to right."""
    if len(a) != len(b) or not a:
        raise ValueError("coordinate lists must be non-empty and of equal length")
    total = None
    for x, y in zip(a, b):
        diff = x - y
        term = diff * diff
        total = term if total is None else total + term
    return total


def euclidean(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Euclidean distance between two points given as lists of coordinate columns."""
    return F.sqrt(squared_distance(a, b))


def euclidean_to(a: Sequence[Column], point: Sequence[float]) -> Column:
    """Distance from coordinate columns to a fixed point given as Python floats."""
    return euclidean(a, [F.lit(float(v)) for v in point])


def finite_vector(vec: Column | str, dim: int) -> Column:
    """True when ``vec`` is non-null, has exactly ``dim`` elements and all are finite."""
    v = _as_col(vec)
    cond = v.isNotNull() & (F.size(v) == dim)
    for i in range(dim):
        x = vector_element(v, i)
        cond = cond & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return cond
