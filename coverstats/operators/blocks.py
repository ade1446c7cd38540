"""Point sets cut into small blocks of neighbours, and ball weights computed over them.

A ball weight is the total weight of the points within a radius of a point. Testing every pair
of points takes time that grows with n squared, so points are first sorted along a Z-order
curve and packed into blocks of at most ``BLOCK_ROWS`` rows, each with its bounding box and
total weight. For two blocks, the boxes mostly settle the matter: targets too far away are
skipped, targets wholly within the radius add their total weight, and only blocks at the edge of
the balls are compared point by point, by a NumPy kernel. Tasks read whole groups of blocks from storage, so
that no points are shuffled for it.

Balls of several radii, and of several choices of points, are weighed in one pass (see
:class:`Cover`).

Blocks are numbered within groups, about as many groups as there are blocks in each, so that groups are
compared first and then the blocks of the near ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverstats.operators.kernels import distances_to, weights_within
from coverstats.operators.workspace import Workspace
from coverstats.session import ship_package

BLOCK_ROWS = 1024
# Shares of the groups that one group is compared with, each in another task, for so many points.
_SHARES = 4
_SHARED_POINTS = 4_000_000
_KERNEL_ROWS = 128
# Points that one task may pick to lie apart, each of which takes a pass over its points.
_APART_AT_MOST = 4096
# Rows of a block that share a box of their own.
RUN_ROWS = 32
# Fewer points than this in a box of their own are stray. Those of some groups share one group.
_FEW = 4
_STRAY_FROM = 16
# Blocks with so many times the usual diagonal hold points that are judged one by one.
_WIDE = 4.0
# Boxes are judged with this relative margin, so that rounding never settles a pair at the edge.
_MARGIN = 1e-9
_SCHEMA = "g int, b bigint, w bigint, lo array<double>, hi array<double>, ids array<bigint>, weights array<bigint>, x array<double>, runs array<double>"


@dataclass(frozen=True)
class Blocks:
    """``table`` has one row per block: its group ``g``, number ``b``, total weight ``w``, box
    (``lo``, ``hi``) and its points (``ids``, ``weights``, and coordinates ``x`` row by row).
    ``runs`` has the box of each ``RUN_ROWS`` points: the lower corner, then the upper one.
    ``whole`` has one row per group: its box, and lists of ``b``, ``weights`` and ``x`` of its blocks. It is
    missing where blocks were packed by columns. Blocks with a diagonal above ``wide`` hold points far from each other."""

    table: DataFrame
    dim: int
    points: int
    whole: DataFrame | None = None
    wide: float = math.inf

    def unpacked(self) -> DataFrame:
        """The points again: ``id, weight, x0 ..``."""
        xs = ", ".join(f"'x{i}', x[{self.dim} * i + {i}]" for i in range(self.dim))
        return self.table.select(F.expr(f"inline(transform(ids, (id, i) -> named_struct('id', id, 'weight', weights[i], {xs})))"))


@dataclass(frozen=True)
class Cover:
    """The points to weigh in balls of ``radius``: those that the ``new`` last centers reach first.

    A center covers the points within ``reach``. With ``rest``, the points that no center covers are
    weighed instead.
    """

    radius: float
    reach: float = 0.0
    centers: tuple[tuple[float, ...], ...] = ()
    new: int = 0
    rest: bool = False

    def owners(self, x: np.ndarray) -> np.ndarray:
        """Which new center (from 0) is the first to cover each point; -1 for older ones, ``new`` for none."""
        found = np.full(len(x), self.new)
        old = len(self.centers) - self.new
        for i, center in reversed(list(enumerate(self.centers))):
            found[distances_to(x, center) <= self.reach] = max(-1, i - old)
        return found

    def chosen(self, x: np.ndarray) -> np.ndarray:
        owners = self.owners(x)
        return owners == self.new if self.rest else (owners >= 0) & (owners < self.new)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["g", "b", "w", "lo", "hi", "ids", "weights", "x", "runs"])


def _block(g: int, b: int, ids: np.ndarray, weights: np.ndarray, x: np.ndarray) -> tuple:
    cuts = np.arange(0, len(x), RUN_ROWS)
    runs = np.concatenate([np.minimum.reduceat(x, cuts), np.maximum.reduceat(x, cuts)], axis=1)
    return g, b, int(weights.sum()), x.min(axis=0), x.max(axis=0), ids, weights, x.ravel(), runs.ravel()


def _neighbours(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the points in the order of boxes that are halved again and again, and those of stray points."""
    near, stray, left = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.arange(len(x))]
    while left:
        part = left.pop()
        own = x[part]
        lo, hi = own.min(axis=0), own.max(axis=0)
        widest = int(np.argmax(hi / 2 - lo / 2))
        if len(part) <= RUN_ROWS or lo[widest] == hi[widest]:
            (stray if len(part) < _FEW else near).append(part)
            continue
        upper = own[:, widest] >= max(lo[widest] / 2 + hi[widest] / 2, np.nextafter(lo[widest], np.inf))
        left += [part[upper], part[~upper]]
    return np.concatenate(near), np.concatenate(stray)


def _diagonal(dim: int) -> Column:
    """Of the box of a block."""
    return F.expr("sqrt(" + " + ".join(f"pow(hi[{i}] - lo[{i}], 2)" for i in range(dim)) + ")")


def pack(points: DataFrame, dim: int, ws: Workspace, by: Sequence[str] = (), once: bool = False) -> Blocks:
    """Sort ``id, weight, x0 ..`` along a Z-order curve, cut it into blocks and write them.

    With ``by``, each block holds points of one value of these columns, which the table keeps. Coordinates are scaled by quantiles, so that far outliers do not squeeze all other points
    into one cell. Equal positions are spread over blocks by their ids. Without ``by``, points far from all others
    get blocks and groups of their own, so that they do not stretch the boxes of their neighbours.
    With ``once``, ``points`` is a table saved in ``ws`` that nothing else reads; it is removed when the blocks are written.
    """
    xs = [f"x{i}" for i in range(dim)]
    shares = [i / 64 for i in range(65)]
    found = points.agg(F.count(F.lit(1)).alias("n"), *[F.percentile_approx(c, shares, 1000).alias(c) for c in xs]).collect()[0]
    groups = max(1, math.isqrt(found["n"] // BLOCK_ROWS))
    cuts = [np.unique(np.array(found[c] or [0.0])) for c in xs]
    bits = max(1, min(20, 62 // dim))

    def with_key(frames):
        for pdf in frames:
            key = np.zeros(len(pdf), dtype=np.int64)
            for i, c in enumerate(xs[:62]):
                scaled = np.interp(pdf[c].to_numpy(), cuts[i], np.linspace(0.0, 1.0, len(cuts[i])))
                code = (scaled * (2**bits - 1)).astype(np.int64)
                for bit in range(bits):
                    key |= ((code >> bit) & 1) << (bit * min(dim, 62) + i)
            yield pdf.assign(key=key)

    def cut(frames):
        made = 0
        for pdf in frames:
            rows, owners = [], []
            for owner, own in pdf.groupby(by, sort=False, dropna=False) if by else [((), pdf)]:
                if not len(own):
                    continue
                g = int(own["g"].iloc[0])
                ids, weights, x = own["id"].to_numpy(), own["weight"].to_numpy(), own[xs].to_numpy(dtype=np.float64)
                near, stray = (np.arange(len(own)), np.zeros(0, np.int64)) if by else _neighbours(x)
                for places, group in ((near, g), (stray, groups + g // _STRAY_FROM)):
                    for part in np.array_split(places, -(-len(places) // BLOCK_ROWS)) if len(places) else []:
                        rows.append(_block(group, (group << 32) + (g % _STRAY_FROM << 27) + made, ids[part], weights[part], x[part]))
                        owners.append(owner)
                        made += 1
            yield pd.concat([_frame(rows), pd.DataFrame(owners, columns=by)], axis=1)

    ship_package(points.sparkSession)
    by = list(by)
    kinds = "".join(f", {f.name} {f.dataType.simpleString()}" for f in points.select(by).schema)
    columns = ", ".join(["id bigint", "weight bigint"] + [f"{c} double" for c in xs])
    keyed = points.select("id", "weight", *xs, *by).mapInPandas(with_key, f"{columns}{kinds}, key bigint")
    ordered = keyed.repartitionByRange(groups, *by, "key", "id").sortWithinPartitions(*by, "key", "id")
    table = ordered.select(F.spark_partition_id().alias("g"), "id", "weight", *xs, *by).mapInPandas(cut, _SCHEMA + kinds)
    table = ws.save(table)
    if once:
        ws.drop(points)
    if by:
        return Blocks(table, dim, found["n"])
    usual = table.agg(F.percentile_approx(_diagonal(dim), 0.5)).first()[0]
    corners = [F.array(*[least(F.col(side)[i]) for i in range(dim)]).alias(side) for least, side in ((F.min, "lo"), (F.max, "hi"))]
    whole = table.repartition(groups, "g").groupBy("g").agg(F.collect_list(F.struct("b", "weights", "x")).alias("blocks"), *corners)
    return Blocks(table, dim, found["n"], ws.save(whole.select("g", "lo", "hi", "blocks.b", "blocks.weights", "blocks.x")), _WIDE * (usual or 0.0))


def chosen_boxes(blocks: Blocks, covers: dict[int, Cover]) -> DataFrame:
    """``cover, rest, g, t, w, lo, hi``: weight and box of the points that each cover chooses in each block.

    There is a row for the newly covered points and one for the ``rest``, which no center covers.
    ``shares`` splits the weight by the new center that covers it.
    """
    dim = blocks.dim

    def run(frames):
        for pdf in frames:
            rows = []
            for r in pdf.itertuples():
                x = r.x.reshape(-1, dim)
                for number, cover in covers.items():
                    owners = cover.owners(x)
                    shares = [int(r.weights[owners == i].sum()) for i in range(cover.new + 1)]
                    for rest, own, parts in ((False, (owners >= 0) & (owners < cover.new), shares[:-1]), (True, owners == cover.new, shares[-1:])):
                        if own.any():
                            rows.append((number, rest, r.g, r.b, sum(parts), parts, x[own].min(axis=0), x[own].max(axis=0)))
            yield pd.DataFrame(rows, columns=["cover", "rest", "g", "t", "w", "shares", "lo", "hi"])

    ship_package(blocks.table.sparkSession)
    schema = "cover int, rest boolean, g int, t bigint, w bigint, shares array<bigint>, lo array<double>, hi array<double>"
    return blocks.table.select("g", "b", "weights", "x").mapInPandas(run, schema)


def _far(table: DataFrame, dim: int, most: int) -> DataFrame:
    """One row: up to ``most`` points with weight that lie far from each other, and the ``least`` distance if there are so many.

    Each task picks points far from each other, and one task picks from theirs.
    """

    def run(frames):
        picks, weights, least = np.zeros((0, dim)), np.zeros(0, np.int64), 0.0
        for pdf in frames:
            x = np.concatenate([picks, *(r.x.reshape(-1, dim)[r.weights > 0] for r in pdf.itertuples())])
            w = np.concatenate([weights, *(own[own > 0] for own in pdf["weights"])])
            left, chosen, least = np.full(len(x), np.inf), [], 0.0
            while len(chosen) < most and left.max(initial=0.0) > 0.0:
                chosen.append(int(np.argmax(left)))
                least = float(left[chosen[-1]])
                left = np.minimum(left, distances_to(x, x[chosen[-1]]))
            picks, weights = x[chosen], w[chosen]
        yield pd.DataFrame({"weights": [weights], "x": [picks.ravel()], "least": [least if len(picks) == most else 0.0]})

    ship_package(table.sparkSession)
    schema = "weights array<bigint>, x array<double>, least double"
    found = table.select("weights", "x").mapInPandas(run, schema).repartition(1)
    return found.select("weights", "x").mapInPandas(run, schema)


def apart(blocks: Blocks, most: int) -> float:
    """A distance that ``most`` points with weight keep from each other at least, or 0 if none was found.

    Not looked for among more than ``_APART_AT_MOST`` points.
    """
    return 0.0 if most > _APART_AT_MOST else _far(blocks.table, blocks.dim, most).first()["least"]


def uncoverable(blocks: Blocks, k: int, enough: int, reaches: list[float]) -> int:
    """How many of the first ``reaches`` are certain to leave more than ``enough`` weight with any ``k`` centers.

    Told by stray points far from each other: one center covers no more of their weight than the point that
    reaches most of it, and ``k`` centers no more than ``k`` times as much.
    """
    dim = blocks.dim
    stray = _far(blocks.table.where(_diagonal(dim) > blocks.wide), dim, min(_APART_AT_MOST, 4 * (k + enough + 1))).first()
    weights, x = np.array(stray["weights"], dtype=np.int64), np.array(stray["x"], dtype=np.float64).reshape(-1, dim)
    if weights.sum() <= enough:
        return 0

    def run(frames):
        most = np.zeros(len(reaches), dtype=np.int64)
        for pdf in frames:
            for own in pdf["x"]:
                rows = own.reshape(-1, dim)
                for first in range(0, len(rows), _KERNEL_ROWS):
                    for i, reach in enumerate(reaches):
                        most[i] = max(most[i], weights_within(rows[first : first + _KERNEL_ROWS], x, reach, weights).max())
        yield pd.DataFrame({"i": np.arange(len(reaches)), "most": most})

    covered = blocks.table.select("x").mapInPandas(run, "i int, most bigint").groupBy("i").agg(F.max("most").alias("most")).orderBy("i").collect()
    return next((r["i"] for r in covered if weights.sum() - k * r["most"] <= enough), len(reaches))


def _boxes_apart(lo: np.ndarray, hi: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and the largest distance that points of each box (``lo``, ``hi``) can have from those of another."""
    gap, span = np.maximum(0.0, np.maximum(least - hi, lo - most)), np.maximum(most - lo, hi - least)
    return np.sqrt(np.einsum("ij,ij->i", gap, gap)), np.sqrt(np.einsum("ij,ij->i", span, span))


def _compare_stray(sources: dict[int, np.ndarray], targets: list[tuple[np.ndarray, np.ndarray]], covers: dict[int, Cover], sums: dict[tuple[int, int], np.ndarray]) -> None:
    """:func:`_compare` for ``sources`` far from each other, whose common box would settle nothing: each is judged by itself."""
    points = np.concatenate(list(sources.values()))
    for number, cover in covers.items():
        found = np.zeros(len(points), dtype=np.int64)
        for weights, x in targets:
            own = cover.chosen(x) & (weights > 0)
            if own.any():
                weights, x = weights[own], x[own]
                gap, span = _boxes_apart(points, points, x.min(axis=0), x.max(axis=0))
                inside = span <= cover.radius * (1.0 - _MARGIN)
                found[inside] += weights.sum()
                edge = np.flatnonzero(~inside & (gap <= cover.radius * (1.0 + _MARGIN)))
                for first in range(0, len(edge), _KERNEL_ROWS):
                    rows = edge[first : first + _KERNEL_ROWS]
                    found[rows] += weights_within(points[rows], x, cover.radius, weights)
        if found.any():
            for q, part in zip(sources, np.split(found, np.cumsum([len(x) for x in sources.values()])[:-1]), strict=True):
                sums[number, q] = sums.get((number, q), 0) + part


def _compare(sources: dict[int, np.ndarray], targets: list[tuple[np.ndarray, np.ndarray]], covers: dict[int, Cover], sums: dict[tuple[int, int], np.ndarray], length: int = RUN_ROWS) -> None:
    """Add to ``sums``, by cover and block of ``sources``, the chosen weight of ``targets`` in the balls of its points.

    Each target has its weights and its points. Runs of ``length`` points are settled by their boxes where possible.
    """
    # The last run of a block is filled up with its last point, without weight.
    places = [np.arange(-(-len(x) // length) * length) for _, x in targets]
    runs = np.concatenate([x[np.minimum(own, len(x) - 1)] for own, (_, x) in zip(places, targets, strict=True)])
    filled = np.concatenate([np.pad(w, (0, len(own) - len(w))) for own, (w, _) in zip(places, targets, strict=True)])
    weights = {number: (filled * cover.chosen(runs)).reshape(-1, length) for number, cover in covers.items()}
    totals = {number: w.sum(axis=1) for number, w in weights.items()}
    runs = runs.reshape(-1, length, runs.shape[1])
    lo, hi = runs.min(axis=1), runs.max(axis=1)

    def settle(rows: np.ndarray, number: int, among: np.ndarray) -> tuple[int, np.ndarray]:
        """The weight of the runs within the radius of all ``rows``, and the runs at the edge."""
        radius = covers[number].radius
        gap, span = _boxes_apart(lo[among], hi[among], rows.min(axis=0), rows.max(axis=0))
        inside = span <= radius * (1.0 - _MARGIN)
        return int(totals[number][among[inside]].sum()), among[~inside & (gap <= radius * (1.0 + _MARGIN))]

    every = np.concatenate(list(sources.values()))
    # Few single points are left at the edge, so that smaller pieces would cost more than they settle.
    step = _KERNEL_ROWS if length > 1 else BLOCK_ROWS

    for number, cover in covers.items():
        common, chosen = settle(every, number, np.flatnonzero(totals[number]))
        for q, x in sources.items():
            whole, edge = settle(x, number, chosen)
            whole += common
            if not whole and not len(edge):
                continue
            found = sums.setdefault((number, q), np.zeros(len(x), dtype=np.int64))
            found += whole
            for first in range(0, len(x) if len(edge) else 0, step):
                rows = x[first : first + step]
                whole, near = settle(rows, number, edge)
                found[first : first + step] += whole
                if len(near):
                    found[first : first + step] += weights_within(rows, runs[near].reshape(-1, x.shape[1]), cover.radius, weights[number][near].ravel())


def weigh(blocks: Blocks, boxes: DataFrame, covers: dict[int, Cover]) -> DataFrame:
    """``cover, q, part``: shares of the chosen weight in the balls of block ``q``, to be added up by :func:`total`.

    Every task reads some groups and compares them with a share of all groups, which it reads too. So no points are
    shuffled, and a block has one row for each share at most. Boxes of the chosen points settle most pairs of groups;
    there are about as many groups as blocks in a group, so their boxes go to all tasks.
    """
    dim, wide = blocks.dim, blocks.wide
    chosen = F.struct("cover", "rest").isin([F.struct(F.lit(n), F.lit(c.rest)) for n, c in covers.items()])
    corners = [F.min(F.col("lo")[i]) for i in range(dim)] + [F.max(F.col("hi")[i]) for i in range(dim)]
    found = boxes.where(chosen).groupBy("cover", "g").agg(F.sum("w").alias("w"), F.array(*corners).alias("box")).collect()
    near: dict[int, list[tuple[int, int, np.ndarray, np.ndarray]]] = {}
    for r in found:
        near.setdefault(r["g"], []).append((r["cover"], r["w"], np.array(r["box"][:dim]), np.array(r["box"][dim:])))

    def spread(x: np.ndarray) -> bool:
        return bool(np.sqrt(((x.max(axis=0) - x.min(axis=0)) ** 2).sum()) > wide)

    def run(frames):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for pdf in frames:
            for r in pdf.itertuples():
                sources = {int(q): x.reshape(-1, dim) for q, x in zip(r.q_b, r.q_x, strict=True)}
                edge = {}
                for number, w, lo, hi in near[r.g]:
                    radius = covers[number].radius
                    gap = np.sqrt((np.maximum(0.0, np.maximum(r.q_lo - hi, lo - r.q_hi)) ** 2).sum())
                    span = np.sqrt((np.maximum(r.q_hi - lo, hi - r.q_lo) ** 2).sum())
                    if span <= radius * (1.0 - _MARGIN):
                        for q, x in sources.items():
                            sums.setdefault((number, q), np.zeros(len(x), dtype=np.int64))[:] += w
                    elif gap <= radius * (1.0 + _MARGIN):
                        edge[number] = covers[number]
                if not edge:
                    continue
                far = {q: x for q, x in sources.items() if spread(x)}
                near_by = {q: x for q, x in sources.items() if q not in far}
                targets: dict[bool, list] = {True: [], False: []}
                for w, x in zip(r.weights, r.x, strict=True):
                    targets[spread(x.reshape(-1, dim))].append((w, x.reshape(-1, dim)))
                if far:
                    _compare_stray(far, targets[True] + targets[False], edge, sums)
                for scattered, own in targets.items():
                    if near_by and own:
                        _compare(near_by, own, edge, sums, 1 if scattered else RUN_ROWS)
        yield pd.DataFrame([(number, q, part) for (number, q), part in sums.items()], columns=["cover", "q", "part"])

    ship_package(blocks.table.sparkSession)
    sources = blocks.whole.select(*[F.col(c).alias(f"q_{c}") for c in ("b", "x", "lo", "hi")])
    shares = _SHARES * -(-blocks.points // _SHARED_POINTS)
    targets = blocks.whole.where(F.col("g").isin(list(near))).coalesce(max(1, shares))
    gaps = " + ".join(f"pow(greatest(0D, q_lo[{i}] - hi[{i}], lo[{i}] - q_hi[{i}]), 2)" for i in range(dim))
    reach = max(c.radius for c in covers.values()) * (1.0 + _MARGIN)
    pairs = sources.join(targets.hint("shuffle_replicate_nl"), F.sqrt(F.expr(gaps)) <= F.lit(reach))
    return pairs.mapInPandas(run, "cover int, q bigint, part array<bigint>")


def total(blocks: Blocks, parts: DataFrame) -> DataFrame:
    """``cover, q, part, best, best_ids``: the sums of the ``parts`` of each cover and block.

    ``best`` has the heaviest ball of each run of the block, and ``best_ids`` its point (ties: the smaller id).
    """

    def run(frames):
        for pdf in frames:
            rows = []
            for r in pdf.itertuples():
                cuts = np.arange(0, len(r.ids), RUN_ROWS)
                sums: dict[int, np.ndarray] = {}
                for found in r.found:
                    own = sums.setdefault(int(found["cover"]), np.zeros(len(r.ids), dtype=np.int64))
                    own += found["part"]
                for number, own in sums.items():
                    best = np.maximum.reduceat(own, cuts)
                    first = np.where(own == np.repeat(best, RUN_ROWS)[: len(own)], r.ids, np.iinfo(np.int64).max)
                    rows.append((number, r.q, own, best, np.minimum.reduceat(first, cuts)))
            yield pd.DataFrame(rows, columns=["cover", "q", "part", "best", "best_ids"])

    found = parts.groupBy("q").agg(F.collect_list(F.struct("cover", "part")).alias("found"))
    found = found.join(blocks.table.select(F.col("b").alias("q"), "ids"), "q")
    return found.mapInPandas(run, "cover int, q bigint, part array<bigint>, best array<bigint>, best_ids array<bigint>")


@dataclass
class Heaviest:
    """The heaviest balls of some runs of points, heaviest first, with their places, the runs' boxes and their points.

    Where not ``sure``, some balls of the run may have lost weight since, and none of them comes before the one
    given. Runs not listed have no ball that comes before the last one if the list is not ``whole``.
    """

    weights: np.ndarray
    ids: np.ndarray
    at: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    run_ids: list[np.ndarray]
    run_x: list[np.ndarray]
    whole: bool

    def __post_init__(self):
        self.sure = np.ones(len(self.ids), dtype=bool)
        self.last = (0, 0) if self.whole else (int(self.weights[-1]), -int(self.ids[-1]))

    def next(self) -> int | None:
        """The place in the list of the ball that is heaviest now, if that is certain."""
        top = np.flatnonzero(self.weights == self.weights.max())
        best = int(top[np.argmin(self.ids[top])])
        certain = self.sure[best] and self.weights[best] > 0 and (int(self.weights[best]), -int(self.ids[best])) >= self.last
        return best if certain else None

    def doubtful(self, most: int) -> np.ndarray:
        """Places of the heaviest runs that may hold the next center but are not sure."""
        known = self.weights[self.sure].max(initial=1)
        places = np.flatnonzero(~self.sure & (self.weights >= known))
        return places[np.argsort(-self.weights[places], kind="stable")[:most]]

    def correct(self, places: np.ndarray, weights: np.ndarray) -> None:
        """Put in what all balls of the runs at ``places`` weigh now."""
        ends = np.cumsum([len(self.run_ids[p]) for p in places])
        for place, own in zip(places, np.split(weights, ends[:-1]), strict=True):
            ids = self.run_ids[place]
            best = np.lexsort((ids, -own))[0]
            self.weights[place], self.ids[place], self.at[place] = own[best], ids[best], self.run_x[place][best]
        self.sure[places] = True

    def cover(self, center: np.ndarray, cover: Cover) -> None:
        """Take account of a new center: it leaves balls alone that do not meet its reach, and empties those within it."""
        far = np.sqrt((np.maximum(center - self.lo, self.hi - center) ** 2).sum(axis=1))
        emptied = far + cover.radius <= cover.reach * (1.0 - _MARGIN)
        self.sure &= distances_to(self.at, center) > (cover.radius + cover.reach) * (1.0 + _MARGIN)
        self.weights = np.where(emptied, 0, self.weights)


def heaviest(blocks: Blocks, balls: DataFrame, most: int) -> dict[int, Heaviest]:
    """For each cover, the ``most`` runs of points with the heaviest balls."""
    best = balls.select("cover", "q", F.posexplode(F.arrays_zip("best", "best_ids")).alias("run", "top"))
    best = best.select("cover", "q", "run", F.struct(F.col("top.best").alias("ball_weight"), (-F.col("top.best_ids")).alias("low")).alias("best"))
    best = best.withColumn("n", F.row_number().over(Window.partitionBy("cover").orderBy(F.desc("best")))).where(F.col("n") <= most)
    at = F.slice("x", (F.array_position("ids", -F.col("best.low")).cast("int") - 1) * blocks.dim + 1, blocks.dim)
    box = F.slice("runs", F.col("run") * (2 * blocks.dim) + 1, 2 * blocks.dim)
    ids = F.slice("ids", F.col("run") * RUN_ROWS + 1, RUN_ROWS).alias("run_ids")
    x = F.slice("x", F.col("run") * (RUN_ROWS * blocks.dim) + 1, RUN_ROWS * blocks.dim).alias("run_x")
    # At most ``most`` rows a cover.
    rows = blocks.table.join(F.broadcast(best), F.col("b") == F.col("q")).select("cover", "n", "best.*", F.concat(at, box).alias("places"), ids, x).toArrow().to_pandas()
    found = {}
    for cover, own in rows.sort_values("n").groupby("cover"):
        at, lo, hi = (part.copy() for part in np.split(np.stack(own["places"].to_list()), 3, axis=1))
        run_x = [x.reshape(-1, blocks.dim) for x in own["run_x"]]
        found[int(cover)] = Heaviest(own["ball_weight"].to_numpy(copy=True), -own["low"].to_numpy(), at, lo, hi, own["run_ids"].to_list(), run_x, len(own) < most)
    return found


def weigh_some(blocks: Blocks, covers: dict[int, Cover], centers: dict[int, np.ndarray]) -> dict[int, tuple[int, np.ndarray]]:
    """For each cover, the chosen weight of all points, and of those in the balls around some ``centers``.

    One pass over the blocks. The centers are few: they go to every task, and their weights to Spark's driver.
    """

    dim = blocks.dim

    def run(frames):
        sums = {n: np.zeros(len(q) + 1, np.int64) for n, q in centers.items()}
        for pdf in frames:
            for r in pdf.itertuples():
                x = r.x.reshape(-1, dim)
                for n, q in centers.items():
                    own = covers[n].chosen(x)
                    gap = np.sqrt((np.maximum(0.0, np.maximum(r.lo - q, q - r.hi)) ** 2).sum(axis=1))
                    near = np.flatnonzero(gap <= covers[n].radius * (1.0 + _MARGIN))
                    sums[n][0] += r.weights[own].sum()
                    if len(near) and own.any():
                        sums[n][near + 1] += weights_within(q[near], x[own], covers[n].radius, r.weights[own])
        for n, found in sums.items():
            yield pd.DataFrame({"cover": np.int32(n), "place": np.arange(len(found)), "part": found})

    ship_package(blocks.table.sparkSession)
    parts = blocks.table.select("lo", "hi", "weights", "x").mapInPandas(run, "cover int, place bigint, part bigint")
    found = parts.groupBy("cover", "place").agg(F.sum("part").alias("part")).toArrow().to_pandas().sort_values("place")
    return {int(n): (int(own["part"].iloc[0]), own["part"].to_numpy()[1:]) for n, own in found.groupby("cover")}


def ball_weights(points: DataFrame, radius: float, dim: int) -> DataFrame:
    """``id, ball_weight``: total weight of the points within ``radius`` of each point, itself included.

    ``points`` has unique ``id``, ``weight`` and ``x0 ..``. The result is written to the shared
    folder; the blocks are removed.
    """
    if radius < 0:
        raise ValueError("radius must be >= 0")
    out = Workspace(points.sparkSession, "ball-weights")
    with Workspace(points.sparkSession, "ball-blocks") as ws:
        blocks, covers = pack(points, dim, ws), {0: Cover(radius, rest=True)}
        balls = total(blocks, weigh(blocks, chosen_boxes(blocks, covers), covers)).join(blocks.table.select(F.col("b").alias("q"), "ids"), "q")
        return out.save(balls.select(F.inline(F.arrays_zip("ids", "part")).alias("id", "ball_weight")))
