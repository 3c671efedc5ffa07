"""A quality score from compression: does a text shrink more with good or with bad examples?

Two zstandard dictionaries are built, from texts labelled good and bad.  A text is
compressed with each, in pieces short enough for the dictionary to matter, and the
difference of the two sizes, as a share of their sum, is calibrated to a
probability on labelled texts that went into neither dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import stored

LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries and calibration; a few hundred kilobytes, whatever the corpus."""

    good: bytes
    bad: bytes
    edges: tuple[float, ...]    # of the size difference
    scores: tuple[float, ...]   # at the edges; linear between them
    piece_bytes: int


def _pieces(text: bytes, size: int) -> list[bytes]:
    return [text[i:i + size] for i in range(0, len(text), size)] or [b""]


def _compressors(model: CompressionModel) -> list[zstandard.ZstdCompressor]:
    out = []
    for content in (model.good, model.bad):
        d = zstandard.ZstdCompressionDict(content)
        d.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_checksum=False,
                                            write_dict_id=False))
    return out


def size_difference(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor, piece: int) -> float:
    """(bad size - good size) / (bad size + good size) over the whole text."""
    a = b = 0
    for part in _pieces(text, piece):
        a += len(good.compress(part))
        b += len(bad.compress(part))
    return (b - a) / (a + b)


def _calibrate(x: np.ndarray, y: np.ndarray, bins: int = 40) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Share of good texts by size difference: equal bins, made to rise by pooling neighbours."""
    order = np.argsort(x, kind="stable")
    pools = [[p.mean(), q.sum() + 0.5, len(q) + 1.0] for p, q in zip(
        np.array_split(x[order], bins), np.array_split(y[order], bins)) if len(q)]
    out: list[list[float]] = []
    for at, good, n in pools:
        out.append([at, good, n])
        while len(out) > 1 and out[-2][1] / out[-2][2] >= out[-1][1] / out[-1][2]:
            at, good, n = out.pop()
            last = out[-1]
            last[0] = (last[0] * last[2] + at * n) / (last[2] + n)
            last[1] += good
            last[2] += n
    return tuple(float(p[0]) for p in out), tuple(float(p[1] / p[2]) for p in out)


def _dictionary(parts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the examples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, parts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(parts)[-size:].rjust(8)


def fit(docs: DataFrame, labels: DataFrame, key: str, text: str = "text", label: str = "label", max_texts: int = 4000,
        dictionary_bytes: int = 262_144, piece_bytes: int = 256, seed: int = 7) -> CompressionModel:
    """Fit on a bounded sample of labelled texts: ``max_texts`` distinct texts of each class, chosen by a seeded hash,
    each in full length.  Half of them build the dictionaries, the rest calibrate the score.

    ``key`` names the column that ``docs`` and ``labels`` share.  The sample is
    chosen by keys and hashes of the texts; only the texts of the chosen keys
    are read then, so no text goes through a shuffle.  Rows whose text, key or label is
    NULL are left out.  With fewer than eight texts of a class every score is the share of good labels.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("text IS NOT NULL").withColumn(
        "order", F.xxhash64("text", F.lit(seed)))
    marks = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).filter("label IN (0, 1)")
    # One key stands for all copies of a text under a label.
    distinct = stored(texts.select("key", "order").join(marks, "key").groupBy("label", "order").agg(F.min("key").alias("key")),
                      "labelled-texts")
    first = [distinct.filter(F.col("label") == value).orderBy("order").limit(max_texts) for value in (0, 1)]
    chosen = texts.join(F.broadcast(first[0].union(first[1]).select("key", "order", "label")), ["key", "order"])
    rows = sorted(set(map(tuple, chosen.select("order", "text", "label").collect())))
    samples = [[t.encode() for _, t, mark in rows if mark == value] for value in (0, 1)]
    bad, good = samples[0], samples[1]
    share = (len(good) + 1) / (len(good) + len(bad) + 2)
    if min(len(good), len(bad)) < 8:
        return CompressionModel(b"", b"", (0.0,), (share,), piece_bytes)
    dictionaries = [_dictionary([p for t in texts[::2] for p in _pieces(t, 1024)], dictionary_bytes)
                    for texts in (good, bad)]
    model = CompressionModel(*dictionaries, (0.0,), (share,), piece_bytes)
    tools = _compressors(model)
    # A text may carry both labels; it doesn't calibrate what it helped to build.
    known = {*good[::2], *bad[::2]}
    rest = [(t, y) for texts, y in ((good, 1.0), (bad, 0.0)) for t in texts[1::2] if t not in known]
    if not rest:
        return model
    x = np.array([size_difference(t, *tools, piece_bytes) for t, _ in rest])
    edges, scores = _calibrate(x, np.array([y for _, y in rest]))
    return CompressionModel(*dictionaries, edges, scores, piece_bytes)


def quality_score(text: Column | str, model: CompressionModel) -> Column:
    """Estimated probability (0 to 1) that a text is good; NULL counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not model.good:
            return pd.Series([model.scores[0]] * len(texts), dtype="float64")
        tools = _compressors(model)
        x = [size_difference((t or "").encode(), *tools, model.piece_bytes) for t in texts]
        return pd.Series(np.interp(x, model.edges, model.scores), dtype="float64")

    return score(text)
