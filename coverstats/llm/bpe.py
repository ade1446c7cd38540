"""Byte-level BPE: token counts, encoding and decoding of whole texts.

Texts are split into pre-tokens by character class, and every distinct pre-token of a piece
of the table is encoded once. Encoding runs in rounds over one flat array that holds the
symbols of many pre-tokens: a round finds the lowest-ranked pair of each pre-token by binary
search over the sorted pair keys and merges it. Results equal those of the ``tokenizers``
library for the same vocabulary file, including special tokens that occur inside texts.

Null texts are encoded as empty texts: no tokens, decoded to an empty text. Rows are handled
one by one, so repeated rows give repeated results, and an empty table gives an empty table.
"""

from __future__ import annotations

import heapq
import json
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from coverstats.llm.arrays import add_columns, group_sums, owners, utf8, word_hashes

_NONE = np.int32(2**31 - 1)
LONG_WORD = 512
_LETTER, _NUMBER, _SPACE, _OTHER = 1, 2, 3, 4

_classes = np.zeros(0x110000, np.uint8)


def _classes_of(points: np.ndarray) -> np.ndarray:
    """Character classes as the library's own splitter sees them, looked up once per character."""
    found = _classes[points]
    if not found.all():
        splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        for point in np.unique(points[found == 0]).tolist():
            char = chr(point)
            spans = [span for _, span in splitter.pre_tokenize_str(f"a{char}1")]
            if char.isspace() and not 0x1C <= point <= 0x1F:
                _classes[point] = _SPACE
            elif spans[0] == (0, 2):
                _classes[point] = _LETTER
            elif spans[-1] == (1, 3):
                _classes[point] = _NUMBER
            else:
                _classes[point] = _OTHER
        found = _classes[points]
    return found


def pre_token_starts(data: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Byte positions at which pre-tokens start; ``segments`` are the starts of separate texts.

    A pre-token is a run of letters, of digits or of other signs, with one space before it if
    there is one; white space that is left over; or an English contraction such as ``'re``.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = None
    if len(points) < len(data):
        at = np.flatnonzero((data & 0xC0) != 0x80)
        segments = np.searchsorted(at, segments)
    kind = _classes_of(points)
    first = np.zeros(len(points) + 3, bool)
    first[segments] = True
    start = first.copy()
    start[1 : len(points)] |= kind[1:] != kind[:-1]
    after_space = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~first[1 : len(points)])
    start[after_space] = True
    start[after_space[points[after_space] == 32] + 1] = False

    quotes = np.flatnonzero((points == 39) & start[: len(points)])
    padded = np.concatenate([points, np.zeros(2, np.uint32)])
    one, two = padded[quotes + 1], padded[quotes + 2]
    one = np.where(first[quotes + 1], 0, one)
    two = np.where(first[quotes + 2], 0, two)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
    start[quotes[short | long] + 1] = False
    start[quotes[short] + 2] = True
    start[quotes[long] + 3] = True
    found = np.flatnonzero(start[: len(points)])
    return found if at is None else at[found]


class Vocabulary:
    """Merges and token bytes of a byte-level BPE vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        signs = _byte_signs()
        bytes_of = {sign: value for value, sign in enumerate(signs)}
        vocab = spec["model"]["vocab"]
        self.byte_ids = np.array([vocab[s] for s in signs], np.int32)
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        texts = {i: bytes(bytes_of[c] for c in token) for token, i in vocab.items() if i not in self.special.values()}
        texts |= {i: token for token, i in self.special.items()}
        self.token_bytes = [texts.get(i, b"") for i in range(max(texts) + 1)]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_flat"}

    @cached_property
    def _flat(self) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(t) for t in self.token_bytes])
        return np.frombuffer(b"".join(self.token_bytes), np.uint8), np.concatenate([[0], np.cumsum(lengths)])

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, lower merging first; a large value if it never merges."""
        wanted = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[place] == wanted, self.ranks[place], _NONE)

    def encode_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many words in one array, and the position of each word's first id."""
        symbols, word = self.byte_ids[data], owners(offsets)
        n_words = len(offsets) - 1
        long = np.flatnonzero(np.diff(offsets) > LONG_WORD)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        for w in long.tolist():
            ids = self._encode_long(symbols[offsets[w] : offsets[w + 1]].tolist())
            done.append((np.full(len(ids), w), np.array(ids, np.int32)))
        if len(long):
            short = ~np.isin(word, long)
            symbols, word = symbols[short], word[short]
        rank = np.full(len(symbols), _NONE, np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self.pair_ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            start = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            size = np.diff(np.concatenate([start, [len(word)]]))
            lowest = np.minimum.reduceat(rank, start)
            if (lowest == _NONE).mean() > 0.2 or len(lowest) < 1000:
                ended = np.repeat(lowest == _NONE, size)
                done.append((word[ended], symbols[ended]))
                symbols, word, rank = symbols[~ended], word[~ended], rank[~ended]
                size, lowest = size[lowest != _NONE], lowest[lowest != _NONE]
                if not len(symbols):
                    break
            chosen = np.flatnonzero((rank == np.repeat(lowest, size)) & (rank != _NONE))
            # In a run such as "aaa" the pairs overlap: take every other one from the left.
            run = np.concatenate([[True], np.diff(chosen) > 1])
            place = np.arange(len(chosen))
            chosen = chosen[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            keep = np.ones(len(symbols), bool)
            keep[chosen + 1] = False
            moved = np.cumsum(keep)[chosen] - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            touched = np.concatenate([moved, moved[moved > 0] - 1])
            last = np.concatenate([word[1:] != word[:-1], [True]])[touched]
            rank[touched[last]] = _NONE
            touched = touched[~last]
            rank[touched] = self.pair_ranks(symbols[touched], symbols[touched + 1])
        if not done:
            return np.zeros(0, np.int32), np.zeros(n_words + 1, np.int64)
        word, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return ids[order], np.concatenate([[0], np.cumsum(np.bincount(word, minlength=n_words))])

    def _encode_long(self, ids: list[int]) -> list[int]:
        """One long word, with a heap of its pairs, so that the time stays near its length."""
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        pair = self._pair_table

        def entry(i: int) -> tuple[int, int, int, int] | None:
            j = after[i]
            rank = pair.get((ids[i], ids[j])) if j < size else None
            return None if rank is None else (rank, i, ids[i], ids[j])

        heap = [e for i in range(size - 1) if (e := entry(i))]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i] if ids[i] >= 0 else size
            if j >= size or ids[i] != left or ids[j] != right:
                continue
            ids[i], ids[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[j] < size:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and (e := entry(k)):
                    heapq.heappush(heap, e)
        return [i for i in ids if i >= 0]

    @cached_property
    def _pair_table(self) -> dict[tuple[int, int], int]:
        return {(k >> 32, k & 0xFFFFFFFF): r for k, r in zip(self.keys.tolist(), self.ranks.tolist(), strict=True)}

    def _pieces(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """Distinct pre-tokens with their ids, and which of them each text is made of."""
        data, offsets = utf8(column)
        segments, special = [offsets[:-1]], []
        block = data.tobytes()
        for token, number in self.special.items():
            at = block.find(token)
            while at >= 0:
                row = np.searchsorted(offsets, at, side="right")
                if at + len(token) <= offsets[row]:
                    special.append((at, number))
                    segments.append(np.array([at, at + len(token)]))
                    at = block.find(token, at + len(token))
                else:
                    at = block.find(token, at + 1)
        cuts = np.unique(np.concatenate(segments))
        starts = pre_token_starts(data, cuts[cuts < len(data)])
        for at, number in special:
            size = len(self.token_bytes[number])
            starts = starts[(starts <= at) | (starts >= at + size)]
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        _, first, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        length = (ends - starts)[first]
        bounds = np.concatenate([[0], np.cumsum(length)])
        flat = data[np.arange(bounds[-1]) + np.repeat(starts[first] - bounds[:-1], length)]
        ids, id_bounds = self.encode_words(flat, bounds)
        if special:
            single = {int(which[np.searchsorted(starts, at)]): number for at, number in special}
            parts = [np.array([single[w]], np.int32) if w in single else ids[id_bounds[w] : id_bounds[w + 1]] for w in range(len(length))]
            ids, id_bounds = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, id_bounds, which, np.searchsorted(starts, offsets)

    def count(self, column: pa.Array) -> np.ndarray:
        """Number of tokens of each text, from the sizes of its pre-tokens."""
        _, bounds, which, texts = self._pieces(column)
        return group_sums(np.diff(bounds)[which], texts)

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Token ids of each text."""
        ids, bounds, which, texts = self._pieces(column)
        size = np.diff(bounds)[which]
        ends = np.concatenate([[0], np.cumsum(size)])
        flat = ids[np.arange(ends[-1]) + np.repeat(bounds[which] - ends[:-1], size)] if len(which) else ids
        return pa.ListArray.from_arrays(pa.array(ends[texts], pa.int32()), pa.array(flat))

    def decode(self, column: pa.ListArray) -> pa.Array:
        """Texts of lists of token ids; bytes that are not UTF-8 become replacement characters."""
        ids = column.flatten().to_numpy(zero_copy_only=False)
        sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        data, bounds = self._flat
        length = np.diff(bounds)[ids]
        ends = np.concatenate([[0], np.cumsum(length)])
        flat = data[np.arange(ends[-1]) + np.repeat(bounds[ids] - ends[:-1], length)].tobytes()
        cuts = ends[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        return pa.array([flat[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:], strict=False)], pa.string())


def _byte_signs() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


def token_counts(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` of each text.

    The pieces of a pre-token are counted once; a text's count is the sum over its
    pre-tokens, and its ids are never built.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))

    def kernel(column: pa.Array) -> dict[str, pa.Array]:
        return {"n_bytes": pa.array(np.diff(utf8(column)[1])), "n_tokens": pa.array(vocabulary.value.count(column))}

    return add_columns(docs, kernel, "n_bytes long, n_tokens long", text)


def encode(docs: DataFrame, vocabulary_path: str, text: str = "text", output: str = "ids") -> DataFrame:
    """Add the token ids of each text as an array column."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))
    return add_columns(docs, lambda column: {output: vocabulary.value.encode(column)}, f"`{output}` array<int>", text)


def encode_decode(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add the token ids of each text (``ids``) and the text read back from them (``decoded``)."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))

    def kernel(column: pa.Array) -> dict[str, pa.Array]:
        ids = vocabulary.value.encode(column)
        return {"ids": ids, "decoded": vocabulary.value.decode(ids)}

    return add_columns(docs, kernel, "ids array<int>, decoded string", text)
