"""Small hand-built record logs for tests."""

from __future__ import annotations

import datetime as dt

from ledgerline.sources.logs import RECORD_SCHEMA

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def make_log(spark, rows):
    """rows: (seq, seconds after T0, key, value)."""
    return spark.createDataFrame([(s, at(t), k, v) for s, t, k, v in rows], RECORD_SCHEMA)
