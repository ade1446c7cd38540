"""A farthest-first traversal of one array of points, to compare the distributed one with."""

from dataclasses import dataclass, field

import numpy as np

from coverstats.operators.kernels import distances_to


@dataclass
class Traversal:
    picks: list[int]
    distances: list[float]
    weights_by_m: dict[int, np.ndarray] = field(default_factory=dict)


def farthest_first(x: np.ndarray, m: int, weight_counts_for: tuple[int, ...] = (), w: np.ndarray | None = None) -> Traversal:
    """Farthest-first traversal of the rows of ``x`` (already in order).

    The first pick is row 0; each next pick is the row farthest from its nearest pick, the
    earliest row on ties; picking stops after ``m`` picks or when that distance is 0. For
    every size in ``weight_counts_for`` it also returns, per pick among the first that many,
    the total weight of the rows nearest to it (the earlier pick on ties).
    """
    n = len(x)
    out = Traversal([], [])
    if n == 0 or m < 1:
        return out
    w = np.ones(n, dtype=np.int64) if w is None else w.astype(np.int64)
    sizes = sorted(set(s for s in weight_counts_for if s >= 1))
    dmin = distances_to(x, x[0])
    assign = np.zeros(n, dtype=np.int64)
    out.picks.append(0)
    out.distances.append(0.0)

    def snapshot():
        out.weights_by_m[len(out.picks)] = np.bincount(assign, weights=w, minlength=len(out.picks)).astype(np.int64)

    while len(out.picks) < m:
        if len(out.picks) in sizes:
            snapshot()
        j = int(np.argmax(dmin))
        dj = float(dmin[j])
        if not dj > 0.0:
            break
        out.picks.append(j)
        out.distances.append(dj)
        d = distances_to(x, x[j])
        closer = d < dmin
        assign[closer] = len(out.picks) - 1
        dmin = np.minimum(dmin, d)
    # Sizes at or beyond the number of picks all see the final assignment.
    final = np.bincount(assign, weights=w, minlength=len(out.picks)).astype(np.int64)
    for s in sizes:
        if s >= len(out.picks):
            out.weights_by_m[s] = final
    out.weights_by_m.setdefault(len(out.picks), final)
    return out
