"""Sparse linear text models: character n-gram features and online training.

Features are character n-grams, hashed into a fixed number of buckets. Letters are lower-cased
and every other character counts as a gap between words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverstats.llm.arrays import characters, map_slices, owners


@cache
def _folded() -> np.ndarray:
    """The lower-case letter for each letter of the first plane, 0 for other characters."""
    return np.array([ord(low) if (c := chr(i)).isalpha() and len(low := c.lower()) == 1 else 0 for i in range(0x10000)], np.uint32)


def grams(column: pa.Array, orders: Sequence[int], bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each order, the bucket of the n-gram that starts at each character; text offsets."""
    points, offsets = characters(column)
    symbols = np.where(points < 0x10000, _folded()[points & 0xFFFF], points)
    last = offsets[1:][np.diff(offsets) > 0] - 1
    state, out = np.zeros(len(points), np.uint32), []
    for order in range(1, max(orders) + 1):
        state = state * np.uint32(0x01000193) + symbols
        if order in orders:
            mixed = (state ^ (state >> np.uint32(15))) * np.uint32(0x2C1B3C6D) + np.uint32(order * 0x1B873593 & 0xFFFFFFFF)
            out.append((mixed ^ (mixed >> np.uint32(13))) * np.uint32(0x297A2D39) >> np.uint32(32 - bits))
        symbols = np.append(symbols[1:], np.uint32(0)) if len(symbols) else symbols
        symbols[last] = 0
    return out, offsets


def bounded_sample(rows: DataFrame, label: str, per_label: int, key: str = "text") -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label, picked by a hash of ``key``; all if there are fewer.

    Also returns the number of rows of each label.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share: Column = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, min(1.0, per_label / n)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_003)) / 1_000_003 < share), counts


class Examples(NamedTuple):
    """Sparse rows: feature ``index`` and ``value`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    index: np.ndarray
    value: np.ndarray
    label: np.ndarray

    def batches(self, rows: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Mini-batches as (row within the batch, feature, value, labels)."""
        length = np.diff(self.offsets)
        for start in range(0, len(rows), size):
            own = rows[start : start + size]
            row = np.repeat(np.arange(len(own)), length[own])
            first = np.cumsum(length[own]) - length[own]
            at = np.arange(len(row)) + np.repeat(self.offsets[own] - first, length[own])
            yield row, self.index[at], self.value[at], self.label[own]


def examples(rows: DataFrame, label: str, orders: Sequence[int], bits: int, relative: bool) -> Examples:
    """Bring the n-gram counts of a bounded sample of labelled texts to the driver.

    ``relative`` divides counts by the length of the text.
    """

    def kernel(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found, offsets = grams(piece.column("text"), orders, bits)
        owner = owners(offsets)
        key = np.concatenate([(owner << bits) | g for g in found])
        key, count = np.unique(key, return_counts=True)
        cuts = np.searchsorted(key, np.arange(piece.num_rows + 1) << bits)
        value = count.astype(np.float32)
        if relative:
            value /= np.maximum(np.diff(offsets), 1)[key >> bits]
        lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(v)) for v in ((key & ((1 << bits) - 1)).astype(np.int32), value)]
        yield pa.RecordBatch.from_arrays([piece.column(label), *lists], ["label", "feature", "value"])

    kind = rows.schema[label].dataType.simpleString()
    found = map_slices(rows.select("text", label), kernel, f"label {kind}, feature array<int>, value array<float>").toArrow()
    feature, value = found.column("feature").combine_chunks(), found.column("value").combine_chunks()
    offsets = np.concatenate([[0], np.cumsum(feature.value_lengths().to_numpy())]).astype(np.int64)
    return Examples(offsets, feature.flatten().to_numpy(), value.flatten().to_numpy(), np.array(found.column("label").to_pylist()))


class FollowTheLeader:
    """Follow-the-regularised-leader with elastic-net penalties, one step size per weight."""

    def __init__(self, shape: tuple[int, ...], rate: float, l1: float, l2: float):
        self.sums, self.squares = np.zeros(shape), np.zeros(shape)
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, index: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums, squares = self.sums[index], self.squares[index]
        shrunk = np.sign(sums) * self.l1 - sums
        return np.where(np.abs(sums) <= self.l1, 0.0, shrunk / ((1.0 + np.sqrt(squares)) / self.rate + self.l2))

    def step(self, index: np.ndarray, gradient: np.ndarray) -> None:
        """Apply one gradient for each of the (distinct) features in ``index``."""
        old, squares = self.weights(index), self.squares[index]
        grown = squares + gradient**2
        self.sums[index] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / self.rate * old
        self.squares[index] = grown


def document_frequencies(docs: DataFrame, orders: Sequence[int], bits: int) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, over the whole table, and the number of texts."""

    def kernel(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found, offsets = grams(piece.column("text"), orders, bits)
        count = np.zeros(1 << bits, np.int64)
        for first in range(0, piece.num_rows, 32):
            part = offsets[first : first + 33]
            seen = np.zeros((len(part) - 1, 1 << bits), bool)
            owner = owners(part - part[0])
            for g in found:
                seen[owner, g[part[0] : part[-1]]] = True
            count += seen.sum(axis=0)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(count[used], piece.num_rows))], ["bucket", "n"])

    found = map_slices(docs.select("text"), kernel, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros((1 << bits) + 1, np.int64)
    out[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return out[:-1], int(out[-1])


def inverse_frequencies(counts: np.ndarray, n: int) -> np.ndarray:
    return np.log((1 + n) / (1 + counts)) + 1


def smallest(loss, low: float, high: float, steps: int = 40) -> float:
    """The argument between ``low`` and ``high`` with the smallest loss, for one valley."""
    ratio = (math.sqrt(5) - 1) / 2
    for _ in range(steps):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (low, b) if loss(a) < loss(b) else (a, high)
    return (low + high) / 2
