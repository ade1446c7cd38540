"""Digests of texts that are spread over many rows, without putting them together."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverstats.session import ship_package


def ordered_digests(rows: DataFrame, key: str, order: list[str], pieces: dict[str, Column], separator: str = "") -> DataFrame:
    """For each key, the SHA-256 digest and length in characters of its pieces, joined in order.

    Gives ``<name>_sha256`` and ``<name>_chars`` for each entry of ``pieces``; null pieces are left out.
    Sorted rows stream through a task, which holds one digest at a time, however long the texts are.
    """
    ship_package(rows.sparkSession)
    kind, names = rows.select(key).schema[0].dataType.simpleString(), list(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, states, done, kind = None, [], [], pa.null()

        def finished() -> list:
            return [current, *(v for digest, size, _ in states for v in (digest.hexdigest(), size))]

        def table() -> pa.RecordBatch:
            columns = [pa.array(c, kind if i == 0 else None) for i, c in enumerate(zip(*done, strict=True))]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, [key, *(f"{n}_{what}" for n in names for what in ("sha256", "chars"))])

        for batch in batches:
            kind = batch.column(0).type
            for owner, *own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not states or owner != current:
                    if states:
                        done.append(finished())
                    current, states = owner, [[hashlib.sha256(), 0, False] for _ in names]
                for state, piece in zip(states, own, strict=True):
                    if piece is not None:
                        piece = separator + piece if state[2] else piece
                        state[0].update(piece.encode())
                        state[1], state[2] = state[1] + len(piece), True
            if len(done) >= 1000:
                yield table()
        if states:
            done.append(finished())
            yield table()

    dealt = rows.select(key, *order, *(c.alias(f"piece {n}") for n, c in pieces.items())).repartition(key).sortWithinPartitions(key, *order)
    schema = ", ".join([f"`{key}` {kind}", *(f"{n}_sha256 string, {n}_chars long" for n in names)])
    return dealt.select(key, *(f"piece {n}" for n in names)).mapInArrow(run, schema)
