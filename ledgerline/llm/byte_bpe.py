"""Byte-level BPE by a table of token ranks.

A text is cut into pre-tokens by the split pattern, and each is looked up in two
tiers.  A minimal perfect hash over the vocabulary resolves a pre-token that is a
token itself: one probe, one comparison.  Any other starts as linked single bytes,
and a heap yields the adjacent pair of lowest rank (the leftmost on a tie) until
no pair is in the vocabulary.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import slices

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED = 1_000_000
_LOW = (1 << 64) - 1


class PerfectHash:
    """A minimal perfect hash of byte strings: bucket, then a displacement that
    puts the bucket's keys into free slots.  ``slots`` maps a slot to its key's number."""

    def __init__(self, keys: list[bytes]):
        self.n = n = max(len(keys), 1)
        self.shifts = [0] * (n // 3 + 1)
        self.slots = [-1] * n
        buckets: list[list[tuple[int, int, int]]] = [[] for _ in self.shifts]
        for number, key in enumerate(keys):
            a, b = self._hashes(key)
            buckets[a % len(buckets)].append((a, b, number))
        free = n - 1
        for k in sorted(range(len(buckets)), key=lambda k: -len(buckets[k])):
            if len(buckets[k]) > 1:
                shift = 1
                while True:
                    at = {self._place(a, b, shift) for a, b, _ in buckets[k]}
                    if len(at) == len(buckets[k]) and all(self.slots[i] < 0 for i in at):
                        break
                    shift += 1
                self.shifts[k] = shift
                for a, b, number in buckets[k]:
                    self.slots[self._place(a, b, shift)] = number
            elif buckets[k]:
                # A single key goes straight to a free slot, written as a negative displacement.
                while self.slots[free] >= 0:
                    free -= 1
                self.slots[free] = buckets[k][0][2]
                self.shifts[k] = -free - 1

    @staticmethod
    def _hashes(key: bytes) -> tuple[int, int]:
        h = xxhash.xxh3_128_intdigest(key)
        return h >> 64, h & _LOW

    def _place(self, a: int, b: int, shift: int) -> int:
        return (((a + shift * 0x9E3779B97F4A7C15) * (b | 1) & _LOW) >> 20) % self.n

    def slot(self, key: bytes) -> int:
        """The number of the only key that ``key`` can equal; -1 if there is none."""
        a, b = self._hashes(key)
        shift = self.shifts[a % len(self.shifts)]
        return self.slots[-shift - 1 if shift < 0 else self._place(a, b, shift)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


class ByteBPE:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = list(ranks)
        self.ids = list(ranks.values())
        self.whole = PerfectHash(self.tokens)
        self.bytes_of = {i: t for t, i in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.cache: dict[str, bytes] = {}

    def _merge(self, piece: bytes) -> list[int]:
        """Join linked bytes pair by pair, lowest rank first."""
        n, ranks = len(piece), self.ranks
        end = list(range(1, n + 1))       # of the part that starts here; 0 once it joined another
        before = list(range(-1, n - 1))   # start of the part before
        heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (rank := ranks.get(piece[i:end[stop]])) is not None:
                    heappush(heap, (rank, i, end[stop]))
            if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
                heappush(heap, (rank, left, stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:end[i]]])
            i = end[i]
        return out

    def _resolve(self, part: str) -> bytes:
        """Ids of a pre-token as little-endian 32-bit integers."""
        piece = part.encode()
        k = self.whole.slot(piece)
        ids = [self.ids[k]] if k >= 0 and self.tokens[k] == piece else self._merge(piece)
        packed = pack(f"<{len(ids)}I", *ids)
        if len(self.cache) >= CACHED:
            self.cache.clear()
        if len(part) < 64:
            self.cache[part] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of the text as little-endian 32-bit integers."""
        cached, resolve = self.cache.get, self._resolve
        return b"".join([cached(part) or resolve(part) for part in self.split(text)])

    def decode(self, packed: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def encode_all(self, batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        """Ids and decoded bytes for batches of texts, a few rows at a time."""
        for texts in slices(batches):
            ids = [self.encode(t or "") for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [self.decode(i) for i in ids]})


def _encoder(tables: dict) -> ByteBPE:
    """The encoder of a broadcast vocabulary; it lives as long as its worker, and so does its cache."""
    if "encoder" not in tables:
        tables["encoder"] = ByteBPE(tables["ranks"], tables["pattern"])
    return tables["encoder"]


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(docs: DataFrame, text: str, ranks_path: str | None = None, pattern: str = PATTERN) -> Column:
    """A struct per row: ``ids`` (little-endian 32-bit integers) and ``decoded`` (the bytes read back from them).

    The file is read on the driver and its ranks, bounded by the vocabulary, are
    broadcast.  NULL is encoded as empty text.  No special tokens are made.
    """
    tables = docs.sparkSession.sparkContext.broadcast(
        {"ranks": read_ranks(ranks_path or default_ranks()), "pattern": pattern})

    @F.pandas_udf("ids BINARY, decoded BINARY")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from _encoder(tables.value).encode_all(batches)

    return encoded(text)
