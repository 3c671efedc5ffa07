"""Row-set comparison between a Spark result and a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("rating_actions", "colour_lines", "text_lines", "account_transactions")


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 5) if math.isfinite(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(records, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def compare(spark_df, con, sql: str, limit: int = 5) -> tuple[bool, str]:
    """True when the Spark rows equal the SQL rows on the SQL's columns."""
    rel = con.sql(sql)
    cols = list(rel.columns)
    expected = rows_of([dict(zip(cols, r)) for r in rel.fetchall()], cols)
    got = rows_of([r.asDict() for r in spark_df.select(*cols).collect()], cols)
    if expected == got:
        return True, f"{sum(got.values())} rows equal"
    missing = list((expected - got).items())[:limit]
    extra = list((got - expected).items())[:limit]
    return False, (f"spark {sum(got.values())} rows, sql {sum(expected.values())} rows; "
                   f"missing {missing}; extra {extra}")
