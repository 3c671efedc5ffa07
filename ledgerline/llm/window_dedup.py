"""Removal of word windows that an earlier document already has.

A count-min sketch over all texts first tells which windows may repeat; only
those are then grouped exactly, by a 96-bit hash of their words.  The sketch
counts two anchors per window, the smallest and the largest hash among its shorter
windows: equal windows share their anchors, so neither count is below the window's
and no repeated window is lost, while neighbouring windows mostly share a cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.repeat_sketch import maybe_repeated, repeated_elements
from ledgerline.llm.texts import utf8, window_hashes, word_hashes


def _anchors(hashes: np.ndarray, window: int) -> list[np.ndarray]:
    """Per window, the smallest and the largest hash among the windows of half its length in it."""
    short = window // 2 + 1
    small = window_hashes(hashes, short)
    m = max(len(hashes) - window + 1, 0)
    out = []
    for small in (small, ~small):
        least = small[:m].copy()
        for j in range(1, window - short + 1):
            np.minimum(least, small[j:j + m], out=least)
        # The smallest of several hashes is no longer uniform; spread it over all cells.
        out.append((least ^ (least >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9))
    return out


def remove_repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            window: int = 13) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    Words are runs of characters other than ASCII white space.  Returns
    ``doc_id, n_words, n_removed, kept`` with ``kept`` the remaining words
    joined by one space, one row per input row.  A NULL text has no words; rows
    with the same id never remove each other's words; a row whose id is NULL is
    left whole and affects no other row.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.hash(F.col(text)).alias("version"))
    sketch = repeated_elements(
        docs.filter("doc_id IS NOT NULL"), "text",
        lambda t: np.unique(np.concatenate(_anchors(word_hashes(t.split()), window))), per_byte=0.12)

    # All windows of a whole copy start in the first document with that text, so only the first is cut into windows.
    keys = docs.select("doc_id", "version", F.xxhash64("text").alias("x"), F.xxhash64("text", F.lit(1)).alias("y")).filter(
        "doc_id IS NOT NULL")
    firsts = keys.groupBy("x", "y").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = (keys.join(firsts.filter("first < last"), ["x", "y"]).filter("doc_id > first")
              .select("doc_id", "version", F.lit(True).alias("copy")).distinct())
    marked = docs.join(copies, ["doc_id", "version"], "left")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], [[np.empty(0, np.uint64)], [np.empty(0, np.int32)], [np.empty(0, np.int32)]]
            skip = pc.or_(batch.column("copy").is_valid(), batch.column("doc_id").is_null()).to_pylist()
            for value, skipped in zip(utf8(batch, "text"), skip):
                hashes = word_hashes([] if skipped else value.split())
                low, high = _anchors(hashes, window)
                at = np.flatnonzero(maybe_repeated(sketch.value, low) & maybe_repeated(sketch.value, high))
                rows.append(len(at))
                if len(at):
                    second = window_hashes(hashes, window, 1)[at].astype(np.uint32).view(np.int32)
                    for column, values in zip(found, (window_hashes(hashes, window)[at], second, at.astype(np.int32))):
                        column.append(values)
            a, b, at = map(np.concatenate, found)
            row = pa.array(np.repeat(np.arange(len(rows)), rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b), batch.column("doc_id").take(row),
                 pa.array(batch.column("version").take(row).to_numpy().astype(np.int64) << 32 | at)],
                ["a", "b", "doc_id", "place"])

    # `place` is the text version and the start, 32 bits each.  Both uses of the windows share one shuffle, which
    # holds as long as they need the same rows and columns: hence the filter, `count(place)` for `count(*)`, and
    # the version's default, without which the last join would filter one of them.
    windows = (marked.mapInArrow(candidates, "a LONG, b INT, doc_id LONG, place LONG")
               .filter("a IS NOT NULL AND b IS NOT NULL AND doc_id IS NOT NULL").repartition("a", "b"))
    shared = (windows.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.count("place").alias("n"))
              .filter("n > 1").select("a", "b", "first"))
    starts = (windows.join(shared, ["a", "b"]).filter("doc_id > first")
              .groupBy("doc_id", F.coalesce(F.shiftright("place", 32).cast("int"), F.lit(0)).alias("version"))
              .agg(F.collect_set(F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")).alias("starts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, copy, repeated in zip(utf8(batch, "text"), batch.column("copy"), batch.column("starts")):
                words = value.split()
                if copy.is_valid:
                    kept = words if len(words) < window else []
                elif repeated.is_valid:
                    edge = np.zeros(len(words) + 1, np.int32)
                    at = repeated.values.to_numpy(zero_copy_only=False)
                    edge[at] += 1
                    edge[at + window] -= 1
                    covered = np.cumsum(edge)[:-1] > 0
                    kept = [w for w, gone in zip(words, covered.tolist()) if not gone]
                else:
                    kept = words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n, gone, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return marked.join(starts, ["doc_id", "version"], "left").select("doc_id", "text", "copy", "starts").mapInArrow(
        cut, "doc_id LONG, n_words LONG, n_removed LONG, kept STRING")
