"""Run a streaming job over a log that grows, stopping and resuming it in between."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame

from ledgerline.session import new_run_dir
from logs import make_log


def write_tables(spark, **tables) -> str:
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        make_log(spark, rows).write.parquet(f"{base}/{name}.parquet")
    return base


def grow(spark, job, table: str, rows: list[tuple], segments: int) -> list[list]:
    """Add ``rows`` to an empty log in ``segments`` parts; the job's rows after each, resumed from its checkpoint."""
    base, run_dir, results = tempfile.mkdtemp(prefix="run-", dir="/tmp"), new_run_dir(spark, "grow"), []
    size = -(-len(rows) // segments)
    for start in range(0, len(rows), size):
        make_log(spark, rows[start:start + size]).coalesce(1).write.mode("append").parquet(f"{base}/{table}.parquet")
        results.append(job(spark, base, run_dir).collect())
    return results


def rows(df: DataFrame | list, columns: list[str]) -> list[tuple]:
    """Sorted tuples of ``columns``, NULL first."""
    found = df if isinstance(df, list) else df.collect()
    return sorted((tuple(r[c] for c in columns) for r in found), key=lambda t: [(v is not None, v) for v in t])
