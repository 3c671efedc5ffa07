"""A count-min sketch over all texts that tells which elements may repeat.

Every task hashes the elements of its texts to cells and sends each slice of
cells to the task that merges it.  A merged cell counts at least as much as
any element in it, so an element whose cell counted once is certainly unique;
others are *estimated* repeated and need an exact look.  Only one bit per cell
(counted twice or more) reaches the workers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import utf8

SLICE_BITS = 16
_BUFFERED = 4_000_000


def _slices(cells: np.ndarray) -> pa.RecordBatch:
    """Sorted cells, cut into slices of 2^16; a slice holds 2-byte offsets."""
    cells = np.sort(cells)
    part = cells >> np.uint32(SLICE_BITS)
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(cells) else np.empty(0, int)
    offsets = pa.py_buffer(np.r_[starts, len(cells)].astype(np.int32) * np.int32(2))
    data = pa.py_buffer(cells.astype(np.uint16))
    return pa.RecordBatch.from_arrays(
        [pa.array(part[starts].astype(np.int32)),
         pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, data])], ["slice", "cells"])


def repeated_elements(docs: DataFrame, text: str, elements: Callable[[bytes], np.ndarray],
                      per_byte: float, max_bits: int = 30) -> Broadcast:
    """Sketch ``elements(text)`` (64-bit hashes, each once per text) of all rows.

    There are at least two cells per expected element (``per_byte`` elements a
    byte of text), up to ``2^max_bits`` cells: the broadcast bitmap takes at most
    ``2^(max_bits - 3)`` bytes.  Beyond that size more elements are estimated
    repeated, never fewer.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = int(min(max_bits, max(SLICE_BITS, np.ceil(np.log2(2 * size * per_byte + 1)))))
    shift = np.uint64(64 - bits)

    def partition_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for value in utf8(batch, text):
                held.append((elements(value) >> shift).astype(np.uint32))
                n += len(held[-1])
                if n >= _BUFFERED:
                    yield _slices(np.concatenate(held))
                    held, n = [], 0
        if n:
            yield _slices(np.concatenate(held))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        held: dict[int, list[bytes]] = {}
        n = 0

        def settle() -> None:
            for k, parts in held.items():
                new = np.bincount(np.frombuffer(b"".join(parts), np.uint16), minlength=1 << SLICE_BITS)
                counts[k] = np.minimum(new + counts.get(k, 0), 2).astype(np.uint8)
            held.clear()

        for batch in batches:
            for k, cells in zip(batch.column("slice").to_pylist(), batch.column("cells").to_pylist()):
                held.setdefault(k, []).append(cells)
                n += len(cells)
            if n > 8 * _BUFFERED:
                settle()
                n = 0
        settle()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.int32()),
             pa.array([np.packbits(c >= 2, bitorder="little").tobytes() for c in counts.values()], pa.binary())],
            ["slice", "cells"])

    schema = "slice INT, cells BINARY"
    merged = docs.select(text).mapInArrow(partition_sketch, schema).repartition("slice").mapInArrow(merge, schema)
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    width = (1 << SLICE_BITS) // 8
    for k, cells in merged.toLocalIterator():
        bitmap[k * width:(k + 1) * width] = np.frombuffer(cells, np.uint8)
    return docs.sparkSession.sparkContext.broadcast((bits, bitmap))


def maybe_repeated(sketch: tuple[int, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Per element, whether its cell counted twice or more."""
    bits, bitmap = sketch
    cells = hashes >> np.uint64(64 - bits)
    return (bitmap[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 > 0
