"""Packing tokenized documents into as few sequences of a fixed length as possible.

Only the number of documents of each length matters to a packing, and there are
at most as many lengths as a sequence has tokens.  Patterns of a few lengths
that fill a sequence exactly are fitted to this histogram by non-negative least
squares; each pattern is repeated as often as the rounded fit says.  What is left
is packed best-fit, again by length.  Documents then take the places that the
plan has for their length, in parallel.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import PATTERN, default_ranks, read_ranks
from ledgerline.llm.numbering import numbered
from ledgerline.llm.texts import stored, utf8

CAPACITY = 1024
END_OF_TEXT = 2
STEPS = 400  # of the least-squares fit

PIECES = "piece INT, start LONG, length LONG, ids BINARY"


def cut(size: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document of ``size`` tokens: all full but the first."""
    first = size % capacity or min(size, capacity)
    return [(0, first)] * bool(size) + [(start, capacity) for start in range(first, size, capacity)]


def token_pieces(docs: DataFrame, key: str, text: str, capacity: int = CAPACITY, end: int | None = END_OF_TEXT,
                 ranks_path: str | None = None) -> DataFrame:
    """Every text as token ids, closed by ``end`` and cut to at most ``capacity``: ``key, piece, start, length, ids``.

    ``ids`` are little-endian 32-bit integers.  A NULL text is an empty one.
    Strings of special tokens are ordinary text.  The vocabulary, of bounded size, is broadcast.
    """
    tables = docs.sparkSession.sparkContext.broadcast({"ranks": read_ranks(ranks_path or default_ranks())})
    closing = [] if end is None else [end]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=tables.value["ranks"], special_tokens={})
        for batch in batches:
            rows: list[tuple] = []
            for key_value, value in zip(batch.column("key").to_pylist(), utf8(batch, "text")):
                ids = np.array(encoding.encode_ordinary(value.decode()) + closing, "<u4")
                rows += [(key_value, i, start, size, ids[start:start + size].tobytes())
                         for i, (start, size) in enumerate(cut(len(ids), capacity))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [batch.schema.field("key").type, pa.int32(), pa.int64(),
                                                          pa.int64(), pa.binary()])], ["key", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, {PIECES}").withColumnRenamed("key", key)


def patterns(lengths: list[int], capacity: int) -> list[tuple[int, ...]]:
    """All ways to fill a sequence exactly with two or three of the ``lengths``, longest first."""
    present = set(lengths)
    pairs = [(a, capacity - a) for a in lengths if 2 * a >= capacity and capacity - a in present]
    triples = [(a, b, capacity - a - b) for a in lengths for b in lengths
               if b <= a and 0 < capacity - a - b <= b and capacity - a - b in present]
    return sorted(pairs + triples, reverse=True)


def fit_repeats(ways: list[tuple[int, ...]], counts: dict[int, int], capacity: int, steps: int = STEPS) -> np.ndarray:
    """Repeats x >= 0 of each pattern that minimise the squared difference between used and given lengths.

    Accelerated projected gradient; every step costs as much as there are patterns.
    """
    if not ways:
        return np.empty(0)
    wide = np.array([w + (0,) * (3 - len(w)) for w in ways])  # length 0 stands for none
    goal = np.zeros(capacity + 1)
    for length, count in counts.items():
        goal[length] = count
    weight = np.ones(capacity + 1)
    weight[0] = 0

    def used(x: np.ndarray) -> np.ndarray:
        return weight * np.bincount(wide.ravel(), np.repeat(x, 3), capacity + 1)

    probe = np.ones(len(ways))
    for _ in range(20):  # power iteration: the largest curvature bounds the step
        probe = used(probe)[wide].sum(1)
        curvature = np.linalg.norm(probe)
        probe /= curvature
    x = y = np.zeros(len(ways))
    momentum = 1.0
    for _ in range(steps):
        new = np.maximum(0, y - (used(y) - goal)[wide].sum(1) / (1.01 * curvature))
        following = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        y, x, momentum = new + (momentum - 1) / following * (new - x), new, following
    return x


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """How many sequences of each combination of lengths hold all documents of the histogram ``counts``."""
    left = Counter({length: count for length, count in counts.items() if count})
    plan = [((capacity,), left.pop(capacity))] if capacity in left else []
    ways = patterns(sorted(left), capacity)
    fitted = fit_repeats(ways, left, capacity)
    for i in np.argsort(-fitted, kind="stable"):
        need = Counter(ways[i])
        repeats = min(round(fitted[i]), *(left[length] // n for length, n in need.items()))
        if repeats > 0:
            plan.append((ways[i], repeats))
            left.subtract({length: n * repeats for length, n in need.items()})

    # Best fit, longest first; sequences of equal content are one entry, so the work doesn't grow with the documents.
    open_by_room: dict[int, list[list]] = {}
    rooms: list[int] = []

    def put(content: tuple[int, ...], count: int, room: int) -> None:
        if room not in open_by_room:
            open_by_room[room] = []
            rooms.insert(bisect_left(rooms, room), room)
        open_by_room[room].append([content, count])

    for length in sorted((n for n, count in left.items() if count), reverse=True):
        count = left[length]
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fits = min(count, capacity // length)
                put((length,) * fits, count // fits, capacity - fits * length)
                count %= fits
                continue
            room = rooms[at]
            entry = open_by_room[room][-1]
            filled = min(count, entry[1])
            entry[1] -= filled
            if not entry[1]:
                open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            put((*entry[0], length), filled, room - length)
            count -= filled
    return plan + [(content, count) for entries in open_by_room.values() for content, count in entries]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """Runs of places by length and rank: the ``rank``-th piece of a length finds its sequence and offset."""
    taken: Counter = Counter()
    rows, first = [], 0
    for content, count in plan:
        offset = 0
        for length in content:
            rows.append((length, taken[length], first, offset))
            taken[length] += count
            offset += length
        first += count
    rows.sort()
    return dict(zip(("length", "rank", "first", "offset"), np.array(rows, np.int64).reshape(-1, 4).T))


def pack(pieces: DataFrame, length: str, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Sequences are filled from offset 0 without gaps.  The histogram of lengths
    reaches the driver (at most ``capacity`` rows); the plan made from it is
    broadcast, and its size depends on ``capacity``, not on the number of
    pieces.  ``order`` decides which piece of a length takes which place.
    """
    places = numbered(pieces, length, order)
    histogram = {r[length]: r["count"] for r in places.groupBy(length).count().collect()}
    table = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(histogram, capacity)))

    @F.pandas_udf("sequence_id LONG, offset LONG")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        runs = table.value
        span = 1 << 40  # ranks of one length
        at = np.searchsorted(runs["length"] * span + runs["rank"],
                             lengths.to_numpy() * span + ranks.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": runs["first"][at] + ranks.to_numpy() - runs["rank"][at],
                             "offset": runs["offset"][at]})

    return places.withColumn("_place", place(length, "pos")).select(*pieces.columns, "_place.*")


def sequences(pieces: DataFrame, packed: DataFrame, keys: list[str]) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and the ``ids`` of its pieces in place.

    ``keys`` identify a piece in both tables.
    """
    inside = pieces.select(*keys, "ids").join(packed.select(*keys, "sequence_id", "offset"), keys)
    joined = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most one sequence's tokens
    return inside.groupBy("sequence_id").agg(joined.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def placed_documents(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Where the tokens of every document go, with a checksum of each piece's ids."""
    pieces = token_pieces(docs, key, text).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "pieces"), "length", [key, "piece"])
