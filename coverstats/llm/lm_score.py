"""Score documents by cross-entropy difference between two language models.

One model describes the wanted texts, the other all remaining texts. Both are bigram models over
all words of the corpus, smoothed alike, so that their losses can be compared word by word. A
document's score is its mean loss under the wanted model minus that under the background model,
in bits: the lower, the more it resembles the wanted texts.

Words are runs of letters, digits and marks; in scripts without spaces each character is a word,
as is every other visible character. Each text ends with an end mark, which is predicted too and
also stands before the first word. Each document is judged by the counts of all other documents:
words that only it has would else tell which model it belongs to, not what it resembles.

Null texts and texts without a word have no losses. Rows without an id belong to the background.
With no wanted text at all, the wanted model equals that of all texts.

Repeated rows are documents of their own. Columns named like a result, in any case, are replaced.

Counts grow with the corpus, so they stay in a table. Documents are dealt into blocks, each one
compressed row; a block counts each word and pair once and gets back the totals of those that other
blocks have too, in the order of its own. No word is counted more often than there are blocks,
however frequent it is. Counts are added up in ranges of fingerprints, whose number grows with the
corpus, and travel as differences of sorted fingerprints.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from coverstats.llm.arrays import characters, group_sums, map_slices, mix, owners, range_hashes
from coverstats.operators.workspace import Workspace

#: Thai to Tibetan, Burmese, Khmer, kana, Chinese characters: written without spaces between words.
_UNSPACED = ((0x0E00, 0x1000), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3040, 0x3100), (0x31F0, 0x3200), (0x3400, 0xA000), (0xF900, 0xFB00))
_END = np.int64(2)
#: Bytes of text for each range of fingerprints.
_RANGE_BYTES = 8 << 20
_LOSSES = T.StructType([T.StructField("n_scored", T.LongType()), *(T.StructField(c, T.DoubleType()) for c in ("wanted_loss", "background_loss", "loss_difference"))])
_COUNTS = "range long, block long, n long, counts binary"
_SUMS = ("n_words", "wanted_words", "background_words")
_TOTALS = "range long, block long, n long, totals binary, " + ", ".join(f"{c} long" for c in _SUMS)


@cache
def _kinds() -> np.ndarray:
    """For each character of the first plane: 0 for gaps, 1 inside words, 2 for a word of its own."""
    first = {"L": 1, "N": 1, "M": 1, "Z": 0, "C": 0}
    kinds = np.array([first.get(unicodedata.category(chr(i))[0], 2) for i in range(0x10000)], np.uint8)
    for start, end in _UNSPACED:
        kinds[start:end][kinds[start:end] == 1] = 2
    return kinds


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Even fingerprints of all words, odd ones of each word with the one before; text offsets."""
    points, offsets = characters(column)
    kind = np.where(points < 0x10000, _kinds()[points & 0xFFFF], 2)
    joined = np.zeros(len(points) + 1, bool)
    joined[1:-1] = (kind[1:] == 1) & (kind[:-1] == 1)
    joined[offsets] = False
    starts, ends = np.flatnonzero((kind > 0) & ~joined[:-1]), np.flatnonzero((kind > 0) & ~joined[1:]) + 1
    values = mix((points.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    words = range_hashes(values, starts, ends).view(np.int64) & ~np.int64(1)
    bounds = np.searchsorted(starts, offsets)
    full = np.diff(bounds) > 0
    words = np.insert(words, bounds[1:][full], _END)
    before = np.concatenate([[_END], words[:-1]])[: len(words)]
    pairs = mix(mix(before.view(np.uint64)) + words.view(np.uint64)).view(np.int64) | np.int64(1)
    return words, pairs, bounds + np.concatenate([[0], np.cumsum(full)])


def _pack(values: np.ndarray) -> bytes:
    """Compress rows of 64-bit numbers, with all their first bytes together, then all second ones, and so on."""
    digits = np.ascontiguousarray(values).view(np.uint8).reshape(*values.shape, 8)
    return pa.compress(digits.transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def _unpack(column: pa.ChunkedArray, sizes: np.ndarray, rows: int) -> np.ndarray:
    """The numbers of all entries of a column side by side."""
    parts = [np.zeros((rows, 0), np.int64)]
    for data, n in zip(column, sizes.tolist(), strict=True):
        digits = np.frombuffer(pa.decompress(data.as_buffer(), rows * n * 8, "zstd"), np.uint8).reshape(rows, 8, n)
        parts.append(np.ascontiguousarray(digits.transpose(0, 2, 1)).view(np.int64)[..., 0])
    return np.concatenate(parts, axis=1)


class _Block:
    """The documents of one block, and how often wanted and other ones have each word and pair."""

    def __init__(self, row: pa.Table, text: str):
        self.docs = pa.ipc.open_stream(row.column("docs")[0].as_buffer()).read_all().combine_chunks()
        ids, marked = row.column("ids")[0].values, row.column("wanted")[0].values
        self.wanted = np.zeros(len(ids), bool) if marked is None else pc.is_in(ids, marked).to_numpy(zero_copy_only=False)
        self.words, pairs, self.offsets = _grams(self.docs.column(text).combine_chunks())
        self.owner = np.tile(owners(self.offsets), 2)
        self.gram, self.place = np.unique(np.concatenate([self.words, pairs]), return_inverse=True)
        side = self.wanted[self.owner]
        self.totals = np.stack([np.bincount(self.place[s], minlength=len(self.gram)) for s in (side, ~side)])

    def counts_elsewhere(self, shared: np.ndarray) -> np.ndarray:
        """For each word, then each pair, how often all other documents have it: wanted ones, then the rest."""
        totals = np.where(shared.any(axis=0), shared, self.totals)
        _, same, n = np.unique(self.owner * len(self.gram) + self.place, return_inverse=True, return_counts=True)
        own, side = n[same], self.wanted[self.owner]
        return totals[:, self.place] - np.stack([own * side, own * ~side])


def _count(block: _Block, number: pa.Scalar, bits: int) -> pa.Table:
    """The counts of a block, one row for each range of fingerprints."""
    ranges, first = np.unique(block.gram >> np.int64(63 - bits), return_index=True)
    ends = np.append(first, len(block.gram))[1:]
    packed = [_pack(np.stack([np.diff(block.gram[a:b], prepend=0), *block.totals[:, a:b]])) for a, b in zip(first, ends, strict=True)]
    return pa.table([pa.array(ranges), pa.repeat(number, len(ranges)), pa.array(ends - first), pa.array(packed, pa.binary())], ["range", "block", "n", "counts"])


def _add_up(counts: pa.Table) -> pa.Table:
    """For each block, the totals of one range, or 0 where no other block has the word; its words are summed in the first row."""
    sizes = counts.column("n").to_numpy()
    ends = np.cumsum(sizes)
    steps, *numbers = _unpack(counts.column("counts"), sizes, 3)
    sums = np.cumsum(steps)
    before = np.concatenate([[0], sums])[ends - sizes]
    gram, place, n = np.unique(sums - np.repeat(before, sizes), return_inverse=True, return_counts=True)
    totals = np.stack([np.bincount(place, c, len(gram)) for c in numbers]).astype(np.int64)
    shared = totals[:, place] * (n[place] > 1)
    packed = [_pack(shared[:, b - k : b]) for b, k in zip(ends, sizes, strict=True)]
    words = np.zeros((3, len(counts)), np.int64)
    is_word = gram % 2 == 0
    words[:, 0] = is_word.sum(), *(t[is_word].sum() for t in totals)
    return pa.table([*(counts.column(c) for c in ("range", "block", "n")), pa.array(packed, pa.binary()), *map(pa.array, words)], ["range", "block", "n", "totals", *_SUMS])


def _mean_losses(block: _Block, elsewhere: np.ndarray, sizes: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and its mean loss under both models."""
    offsets, length = block.offsets, np.diff(block.offsets)
    owner = owners(offsets)
    single, double = np.split(elsewhere, 2, axis=1)
    before = np.arange(len(block.words)) - 1
    before[offsets[:-1][length > 0]] = offsets[1:][length > 0] - 1
    chance = (single.sum(axis=0) + 1) / ((sizes.sum() - length)[owner] + vocabulary + 1)
    out = []
    for side, mine in enumerate((block.wanted, ~block.wanted)):
        own = chance
        for count, total in ((single[side], (sizes[side] - length * mine)[owner]), (double[side], single[side][before])):
            own = np.where(total > 0, (count / np.maximum(total, 1) + own) / 2, own)
        out.append(group_sums(-np.log2(own), offsets) / np.maximum(length, 1))
    return length, *out


def score(docs: DataFrame, wanted: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace the text by ``n_scored`` words, ``wanted_loss``, ``background_loss`` and ``loss_difference``.

    Texts whose id is in the table ``wanted`` make up the wanted model, all others the background.
    """
    work = Workspace(docs.sparkSession, "language-models")

    def deal(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, piece.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(piece)
        ids = piece.column(id_column)
        row = {
            "block": pa.array([int.from_bytes(os.urandom(8)) >> 1]),
            "size": pa.array([pc.sum(pc.binary_length(piece.column(text))).as_py() or 0], pa.int64()),
            "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            "docs": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
        }
        yield pa.RecordBatch.from_pydict(row)

    id_type = T.ArrayType(docs.schema[id_column].dataType)
    blocks = T.StructType([T.StructField("block", T.LongType()), T.StructField("size", T.LongType()), T.StructField("ids", id_type), T.StructField("docs", T.BinaryType())])
    # Block numbers are random: once saved, they stay the same for both uses.
    blocks = work.save(map_slices(docs, deal, blocks, text))
    # An id counts once for each block, however many rows have it.
    listed = blocks.select("block", F.explode(F.array_distinct("ids")).alias("id"))
    marked = listed.join(wanted.select(F.col(id_column).alias("id")), "id", "left_semi").groupBy("block").agg(F.collect_list("id").alias("wanted"))
    rows = blocks.join(work.save(marked), "block", "left").select("block", "ids", "wanted", "docs")

    bits = ((blocks.agg(F.sum("size")).first()[0] or 0) // _RANGE_BYTES).bit_length()
    counted = rows.groupBy("block").applyInArrow(lambda row: _count(_Block(row, text), row.column("block")[0], bits), _COUNTS)
    totals = work.save(counted.groupBy("range").applyInArrow(_add_up, _TOTALS))
    vocabulary, *sizes = (n or 0 for n in totals.agg(*(F.sum(c) for c in _SUMS)).first())
    sizes = np.array(sizes)

    taken = {text.lower(), *_LOSSES.names}
    schema = T.StructType([*(f for f in docs.schema if f.name.lower() not in taken), *_LOSSES])
    arrow = to_arrow_schema(schema)

    def judge(row: pa.Table, known: pa.Table) -> pa.Table:
        block, known = _Block(row, text), known.sort_by("range")
        shared = _unpack(known.column("totals"), known.column("n").to_numpy(), 2)
        length, good, rest = _mean_losses(block, block.counts_elsewhere(shared), sizes, vocabulary)
        losses = [pa.array(length), *(pa.array(v, mask=length == 0) for v in (good, rest, good - rest))]
        kept = [block.docs.column(name) for name in arrow.names[: -len(losses)]]
        return pa.table([*kept, *losses], arrow.names).cast(arrow)

    known = totals.select("block", "range", "n", "totals")
    return rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(judge, schema)
