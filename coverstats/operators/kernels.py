"""NumPy kernels run inside Spark tasks on one bounded group of points.

They are called on blocks of points, or on a coreset whose size is bounded. Distances follow the same evaluation order as
:mod:`coverstats.functions.vectors`, so a kernel and a Spark expression give the same double.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np


def distances_to(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Distance from every row of ``x`` to the point ``p``, squares added left to right."""
    acc = None
    for i in range(x.shape[1]):
        diff = x[:, i] - p[i]
        sq = diff * diff
        acc = sq if acc is None else acc + sq
    return np.sqrt(acc)


def distance_block(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between every row of ``a`` and every row of ``b``."""
    acc = None
    for i in range(a.shape[1]):
        diff = a[:, i][:, None] - b[:, i][None, :]
        sq = diff * diff
        acc = sq if acc is None else acc + sq
    return np.sqrt(acc)


# Rows compared at once, so that the distances to some hundred others stay in the cache.
_CACHED_ROWS = 512


@dataclass
class Search:
    centers: list[int]
    ball_weights: list[int]
    uncovered_after: list[int]
    initial_guess: float
    final_guess: float
    n_guesses: int


def within_radii(a: np.ndarray, b: np.ndarray, radii: Sequence[float], shift: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """For each radius, the boolean matrix of ``distance(a[i], b[j]) <= r``, decided on the exact distance.

    Squared distances are first estimated with one matrix product on coordinates shifted by
    ``shift`` (translation does not change distances and keeps the estimate's rounding
    small). Pairs clearly inside or outside the radius, by a margin about fifty times the
    estimate's rounding error, are settled there; only pairs near the radius get the exact,
    ordered computation that every other path uses.
    """
    sa = a - shift if shift is not None else a
    sb = b - shift if shift is not None else b
    na = np.einsum("ij,ij->i", sa, sa)
    nb = np.einsum("ij,ij->i", sb, sb)
    est = sa @ sb.T
    est *= -2.0
    est += na[:, None]
    est += nb[None, :]
    tol = 1e-12 * max(1.0, a.shape[1] / 8.0) * (float(na.max(initial=0.0)) + float(nb.max(initial=0.0))) + 1e-300
    for r in radii:
        r2 = r * r
        inside = est <= r2 - tol
        unsure = est < r2 + tol
        unsure &= ~inside
        if unsure.any():
            i, j = np.nonzero(unsure)
            acc = None
            for c in range(a.shape[1]):
                diff = a[i, c] - b[j, c]
                sq = diff * diff
                acc = sq if acc is None else acc + sq
            inside[i, j] = np.sqrt(acc) <= r
        yield inside


def within_block(a: np.ndarray, b: np.ndarray, r: float, shift: np.ndarray | None = None) -> np.ndarray:
    """:func:`within_radii` for one radius."""
    return next(within_radii(a, b, [r], shift))


def weights_within(a: np.ndarray, b: np.ndarray, r: float, weights: np.ndarray) -> np.ndarray:
    """For each row of ``a``, the weight of the rows of ``b`` within ``r``, decided on the exact distance.

    As in :func:`within_radii`, one matrix product settles most pairs, here in single precision with
    wider margins. Coordinates or radii out of its range are left to that function.
    """
    middle, dim, r2 = a.mean(axis=0), a.shape[1], r * r
    sa, sb = a - middle, b - middle
    na, nb = np.einsum("ij,ij->i", sa, sa), np.einsum("ij,ij->i", sb, sb)
    norms = na.max() + nb
    if not (1e-24 < r2 < 1e30 and norms.max() < 1e30):
        return np.rint(within_block(a, b, r, middle) @ weights.astype(np.float64)).astype(np.int64)
    kind = np.float32 if int(weights.sum()) < 1 << 24 else np.float64
    own = weights.astype(kind)
    left = np.column_stack([-2.0 * sa, na, np.ones(len(a))]).astype(np.float32)
    right = np.vstack([sb.T, np.ones(len(b)), nb]).astype(np.float32)
    margin = 2.5e-7 * (dim + 6) * norms
    least, most = (r2 - margin).astype(np.float32), (r2 + margin).astype(np.float32)
    found = np.zeros(len(a), dtype=np.float64)
    # New arrays for every piece would cost more than the work on them.
    shape = len(a), min(len(b), _CACHED_ROWS)
    buffers = np.empty(shape, np.float32), np.empty(shape, bool), np.empty(shape, bool), np.empty(shape, kind)
    for start in range(0, len(b), _CACHED_ROWS):
        piece = slice(start, start + _CACHED_ROWS)
        est, inside, near, counted = (buffer[:, : len(b) - start] for buffer in buffers)
        np.matmul(left, right[:, piece], out=est)
        np.less_equal(est, least[piece], out=inside)
        np.less(est, most[piece], out=near)
        if np.count_nonzero(near) != np.count_nonzero(inside):
            i, j = np.nonzero(near & ~inside)
            acc = None
            for c in range(dim):
                diff = a[i, c] - b[start + j, c]
                sq = diff * diff
                acc = sq if acc is None else acc + sq
            inside[i, j] = np.sqrt(acc) <= r
        np.copyto(counted, inside)
        found += counted @ own[piece]
    return np.rint(found).astype(np.int64)


def _map(fn, items: list, threads: int) -> list:
    """Apply ``fn`` to ``items`` on ``threads`` threads (NumPy releases the GIL in the heavy parts)."""
    if threads <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=min(threads, len(items))) as ex:
        return list(ex.map(fn, items))


def cover(x: np.ndarray, w: np.ndarray, k: int, r: float, alpha: float, block: int = 1024, threads: int = 1):
    """One greedy cover at radius ``r``: (centers, ball weights, weight left after each, left).

    Rows are processed sorted by their first coordinate: two points within the radius differ
    by at most the radius there, so each block of rows is only compared with a contiguous
    window of columns, which makes small radii nearly linear. Ties still go to the earliest
    row of the input order. Memory is O(threads x block x n): a chosen center's cover is one
    row of distances, and the balls that lose weight are found from the rows of the newly
    covered points (distances are symmetric).
    """
    n = len(x)
    r_min = (1.0 + 2.0 * alpha) * r
    r_max = (3.0 + 4.0 * alpha) * r
    order = np.argsort(x[:, 0], kind="stable") if n else np.zeros(0, dtype=np.int64)
    xs = x[order]
    key = xs[:, 0] if n else np.zeros(0)
    wf = w[order].astype(np.float64)
    pad = r_min * 1e-9 + 1e-300

    def window(lo_val: float, hi_val: float) -> tuple[int, int]:
        lo = int(np.searchsorted(key, lo_val - r_min - pad, side="left"))
        hi = int(np.searchsorted(key, hi_val + r_min + pad, side="right"))
        return lo, hi

    mid = x.mean(axis=0) if n else None

    def ball_part(s: int) -> np.ndarray:
        rows = xs[s : s + block]
        lo, hi = window(rows[0, 0], rows[-1, 0])
        return within_block(rows, xs[lo:hi], r_min, mid) @ wf[lo:hi]

    def decrement(rows: np.ndarray):
        lo, hi = window(key[rows[0]], key[rows[-1]])
        return lo, hi, wf[rows] @ within_block(xs[rows], xs[lo:hi], r_min, mid)

    unc = np.ones(n, dtype=bool)
    left = int(w.sum())
    parts = _map(ball_part, list(range(0, n, block)), threads)
    ball = np.concatenate(parts) if parts else np.zeros(0)
    centers, balls, after = [], [], []
    while len(centers) < k and left > 0:
        best = ball.max()
        tied = np.flatnonzero(ball == best)
        c = int(tied[np.argmin(order[tied])])
        newly = np.flatnonzero(unc & (distances_to(xs, xs[c]) <= r_max))
        centers.append(int(order[c]))
        balls.append(int(round(best)))
        left -= int(wf[newly].sum())
        after.append(left)
        chunks = [newly[s : s + block] for s in range(0, len(newly), block)]
        for lo, hi, dec in _map(decrement, chunks, threads):
            ball[lo:hi] -= dec
        unc[newly] = False
    return centers, balls, after, left


def _min_pair(x: np.ndarray, positive_only: bool, block: int = 2048) -> float:
    n = len(x)
    best = np.inf
    for s in range(0, n, block):
        d = distance_block(x[s : s + block], x)
        idx = np.arange(s, min(s + block, n))[:, None]
        mask = np.arange(n)[None, :] > idx
        if positive_only:
            mask = mask & (d > 0)
        if mask.any():
            best = min(best, float(d[mask].min()))
    return best


def greedy_search(x: np.ndarray, w: np.ndarray, k: int, z: int, alpha: float, threads: int = 1) -> Search:
    """Weighted k-center with outliers on a bounded point set (rows already in order).

    The first radius is half the smallest distance among the first min(n, k+z+1) rows. A
    guess picks up to k centers, each the row (covered or not) with the most uncovered weight
    within (1+2a)r, earliest on ties, then covers the uncovered rows within (3+4a)r. It
    succeeds when at most weight z is left; otherwise r doubles, and a failed r = 0 moves on
    to half the smallest positive distance.
    """
    n = len(x)
    if n == 0:
        return Search([], [], [], 0.0, 0.0, 1)
    m = min(n, k + z + 1)
    r0 = _min_pair(x[:m], positive_only=False) / 2.0 if m >= 2 else 0.0
    r = r0
    guesses = 1
    while True:
        centers, balls, after, left = cover(x, w, k, r, alpha, threads=threads)
        if left <= z:
            return Search(centers, balls, after, r0, r, guesses)
        guesses += 1
        if r == 0.0:
            smallest = _min_pair(x, positive_only=True)
            if not np.isfinite(smallest):
                raise RuntimeError("no positive distance, yet radius 0 failed")
            r = smallest / 2.0
        else:
            r = 2.0 * r
