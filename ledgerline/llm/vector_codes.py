"""Compression of vectors to a few bytes: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks are learnt over all vectors in integers, so reruns agree to the last
bit.  The nearest entry is found with fixed pivots: every part's distances to
the pivots are computed once; in each round the pivots' distances to the
entries bound how far the part is from an entry (the two differ by no more than
that), so entries are tried in the order of that bound, and those that can't be
nearer than the best are never compared with.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import stored

PARTS = 16
ENTRIES = 64
SCALE = 256
PIVOTS = 4
LIMIT = 1 << 26  # integers of at most this size keep squared distances within 64 bits


def _ints(column: pa.Array, parts: int) -> np.ndarray:
    """A binary column of 32-bit integers as rows x parts x width."""
    flat = np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.int64)
    return flat.reshape(len(column), parts, -1)


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries far from each other: the first, then always the one farthest from all chosen."""
    chosen, nearest = [0], None
    while len(chosen) < min(count, len(entries)):
        far = ((entries - entries[chosen[-1]]) ** 2).sum(1)
        nearest = far if nearest is None else np.minimum(nearest, far)
        chosen.append(int(nearest.argmax()))
    return entries[chosen]


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every row to every pivot."""
    return np.sqrt(((parts[:, None] - pivots[None]) ** 2).sum(2).astype(np.float64))


def nearest_entries(parts: np.ndarray, known: np.ndarray, entries: np.ndarray, pivots: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry per row, the lowest of equal ones, and its squared distance.

    ``known`` holds the rows' pivot distances.
    """
    to_entries = pivot_distances(entries, pivots)
    bound = np.abs(known[:, :1] - to_entries[:, 0])
    for p in range(1, len(pivots)):
        np.maximum(bound, np.abs(known[:, p:p + 1] - to_entries[:, p]), out=bound)
    slack = 1e-3 + 1e-6 * known.max(1)  # rounding must not hide an entry that is as near as the best one
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.zeros(len(parts), np.int64)
    rows = np.arange(len(parts))
    for _ in range(len(entries)):
        tried = bound.argmin(1)
        lowest = bound[np.arange(len(rows)), tried]
        open_rows = lowest - slack[rows] <= np.sqrt(best[rows].astype(np.float64))
        if not open_rows.all():
            rows, bound, tried = rows[open_rows], bound[open_rows], tried[open_rows]
        if not len(rows):
            break
        exact = ((parts[rows] - entries[tried]) ** 2).sum(1)
        better = (exact < best[rows]) | ((exact == best[rows]) & (tried < index[rows]))
        best[rows[better]], index[rows[better]] = exact[better], tried[better]
        bound[np.arange(len(rows)), tried] = np.inf
    return index, best


def _assign(batch: pa.RecordBatch, tables: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per part position: the rows' parts, nearest entries and squared distances."""
    books, pivots = tables["books"], tables["pivots"]
    parts = _ints(batch.column("parts"), len(books))
    known = np.frombuffer(b"".join(batch.column("known").to_pylist()), "<f4").astype(np.float64)
    known = known.reshape(len(parts), len(books), -1)
    for j, (entries, fixed) in enumerate(zip(books, pivots)):
        yield parts[:, j], *nearest_entries(parts[:, j], known[:, j], entries, fixed)


def compress(vectors: DataFrame, key: Column, vector: Column, label: Column, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = 2, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (parts x entries x width, integers).

    Vectors that are NULL, empty or hold NULL or infinite components are left out.  A
    component x counts as floor(scale * x).  Codebooks start from the vectors of
    the ``entries`` smallest keys; each of ``rounds`` assigns every part to its
    nearest entry and moves the entries to the floored means of their parts.
    Returns ``key, label, code`` (a byte per part) and ``error`` (squared distances,
    summed).  Fewer vectors give fewer entries, none an empty table.  Vectors
    whose lengths differ, can't be cut into ``parts`` or exceed ``LIMIT`` raise an error.
    """
    spark = vectors.sparkSession
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.select(key.alias("key"), label.alias("label"), vector.cast("array<double>").alias("vector")).filter(
        F.coalesce(usable, F.lit(False)))
    first = rows.orderBy("key", "vector").limit(entries).collect()
    if not first:
        return (spark.createDataFrame([], rows.select("key", "label").schema.add("code", "binary").add("error", "long")),
                np.empty((parts, 0, 0), np.int64))
    length = len(first[0].vector)
    if length % parts or not length:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    seeds = np.floor(np.array([r.vector for r in first]) * scale).astype(np.int64).reshape(len(first), parts, -1)
    books = seeds.transpose(1, 0, 2).copy()
    pivots = [choose_pivots(book) for book in books]

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            flat = np.floor(column.flatten().to_numpy(zero_copy_only=False) * scale)
            if len(flat) != len(column) * length or (np.abs(flat) > LIMIT).any():
                raise ValueError(f"a vector has other than {length} components, or one beyond {LIMIT // scale}")
            ints = flat.astype(np.int64).reshape(len(column), parts, length // parts)
            known = np.stack([pivot_distances(ints[:, j], fixed) for j, fixed in enumerate(pivots)], 1).astype("<f4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"), pa.array([r.tobytes() for r in ints.astype("<i4")], pa.binary()),
                 pa.array([r.tobytes() for r in known], pa.binary())], ["key", "label", "parts", "known"])

    kept = rows.select("key", "label").schema
    prepared = stored(rows.mapInArrow(prepare, kept.add("parts", "binary").add("known", "binary")), "vector-parts")

    for _ in range(rounds):
        tables = spark.sparkContext.broadcast({"books": books, "pivots": pivots})

        def sums(batches: Iterator[pa.RecordBatch], tables=tables) -> Iterator[pa.RecordBatch]:
            shape = tables.value["books"].shape
            total, count = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
            for batch in batches:
                for j, (values, index, _) in enumerate(_assign(batch, tables.value)):
                    np.add.at(total[j], index, values)
                    count[j] += np.bincount(index, minlength=shape[1])
            part, entry = np.nonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(
                list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "count", "total"])

        partial = prepared.select("parts", "known").mapInArrow(sums, "part LONG, entry LONG, count LONG, total ARRAY<LONG>")
        width = length // parts
        moved = partial.groupBy("part", "entry").agg(
            F.sum("count").alias("count"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total"))
        books = books.copy()
        for r in moved.collect():  # at most parts * entries rows
            books[r.part, r.entry] = [t // r["count"] for t in r.total]
        tables.destroy()

    tables = spark.sparkContext.broadcast({"books": books, "pivots": pivots})

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(index, far) for _, index, far in _assign(batch, tables.value)]
            code = np.stack([index for index, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"), pa.array([c.tobytes() for c in code], pa.binary()),
                 pa.array(sum(far for _, far in found))], ["key", "label", "code", "error"])

    schema = rows.select("key", "label").schema.add("code", "binary").add("error", "long")
    return stored(prepared.mapInArrow(codes, schema), "vector-codes"), books


def books_hash(books: np.ndarray) -> str:
    """SHA-256 of all codebook components as decimals joined by commas, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
