"""Words, hashes of word windows, and work tables shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from ledgerline.session import new_run_dir

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))
# Rows whose results a step holds at once.
SLICE_ROWS = 256


def utf8(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A text column as UTF-8 bytes; a NULL text is empty."""
    return [b or b"" for b in batch.column(name).cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The batches in slices of a few rows.

    A batch has 10,000 texts by default.  A step that returns new texts slice by
    slice never holds a second copy of them all, nor does the executor that reads it.
    """
    for texts in batches:
        for first in range(0, len(texts), SLICE_ROWS):
            yield texts.iloc[first:first + SLICE_ROWS]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, n: int, which: int = 0) -> np.ndarray:
    """A 64-bit hash per window of ``n`` consecutive words; ``which`` picks one
    of two independent functions.  Empty when there are fewer than ``n`` words."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.empty(0, np.uint64)
    out = np.full(m, n, np.uint64)
    for j in range(n):
        out = out * _FACTORS[which] + hashes[j:j + m]
    out ^= out >> np.uint64(32)
    out *= _MIX
    return out ^ (out >> np.uint64(29))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet work table below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage, so a lost executor never repeats earlier steps.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
