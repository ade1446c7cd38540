"""Text columns as flat byte arrays, and fingerprints of byte ranges and words.

Arrow hands a text column to Python as one block of UTF-8 bytes plus offsets. The operators
of this package work on that block with NumPy, so no Python object is made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from coverstats.session import ship_package

SLICE_BYTES = 3 << 20
_LONG_WORD = 128
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))

_lower = np.arange(256)
_lower[65:91] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[48:58] = _IS_WORD[65:91] = _IS_WORD[97:123] = _IS_WORD[128:] = True
_FOLDED = _lower.astype(np.uint8)

_BASE = 0x9E3779B97F4A7C55
_powers: list[np.ndarray] = [np.ones(1, _U), np.ones(1, _U)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, _U)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=_U)
    return _powers


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of ``values[start:end]`` for each range, equal for equal contents.

    The ranges may overlap. They should be short, or be compared again: some patterned sequences of
    a thousand values and more share a fingerprint.
    """
    up, down = _powers_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * up[: len(values)], dtype=_U, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of the bytes ``data[start:end]`` of each word, whatever their pattern.

    Eight bytes of every word are mixed in at a time; long words are digested one by one.
    """
    size = ends - starts
    hashes = mix(size.astype(_U) + _U(1))
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    left = np.flatnonzero((size > 0) & (size <= _LONG_WORD))
    for done in range(0, _LONG_WORD, 8):
        if not len(left):
            break
        unused = np.maximum(0, 8 - (size[left] - done)) * 8
        hashes[left] = mix(hashes[left] ^ (eights[starts[left] + done] << unused.astype(_U)))
        left = left[size[left] > done + 8]
    for i in np.flatnonzero(size > _LONG_WORD).tolist():
        hashes[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return hashes


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes in one array, and where each row starts (one offset more than rows).

    Null texts count as empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64, len(column) + 1, 8 * column.offset)
    first, last = offsets[0], offsets[-1]
    block = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    return block, offsets - first


class Words(NamedTuple):
    """Words of several texts: fingerprints, and the position of each text's first word."""

    hashes: np.ndarray
    offsets: np.ndarray


def words(column: pa.Array) -> Words:
    """Runs of digits, letters and non-ASCII characters, with A-Z read as a-z."""
    data, offsets = utf8(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    breaks = offsets[1:-1]
    starts = inside[1:] & ~inside[:-1]
    starts[breaks] |= inside[breaks + 1]
    ends = ~inside[1:] & inside[:-1]
    ends[breaks] |= inside[breaks]
    first = np.flatnonzero(starts)
    return Words(word_hashes(_FOLDED[data], first, np.flatnonzero(ends)), np.searchsorted(first, offsets))


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range between neighbouring offsets; empty ranges give 0."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each position below the last offset, the index of the range that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``limit`` bytes of text, or one longer row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def map_slices(docs: DataFrame, kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str | T.StructType, text: str = "text") -> DataFrame:
    """Run ``kernel`` over the table in pieces of bounded text size."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text):
                yield from kernel(piece)

    return docs.mapInArrow(run, schema)


def add_columns(docs: DataFrame, kernel: Callable[[pa.Array], dict[str, pa.Array]], schema: str, text: str = "text") -> DataFrame:
    """Add columns computed from the text column, replacing columns of the same name.

    ``kernel`` gets the text of some rows and returns the new columns for them.
    """
    new = T.StructType.fromDDL(schema)
    taken = {name.lower() for name in new.names}
    kept = [f for f in docs.schema if f.name.lower() not in taken]
    arrow = {f.name: f.type for f in to_arrow_schema(new)}

    def run(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        made = kernel(piece.column(text))
        columns = [piece.column(f.name) for f in kept] + [made[n].cast(arrow[n]) for n in new.names]
        yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + new.names)

    return map_slices(docs, run, T.StructType(kept + list(new)), text)


def characters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in one array, and where each text starts."""
    data, offsets = utf8(column)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    if len(points) < len(data):
        offsets = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    return points, offsets
