"""Record-at-a-time operators on event streams; each works in batch and streaming.

They mirror the shape of keyed stream processing: filter records, derive a
new key, transform values, expand one record into many, turn records into
deletes, and fold records per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import exact_sum, nearest_long


def keep_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep records for which ``predicate`` holds (NULL counts as false)."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def keep_in_set(df: DataFrame, col: str, allowed: list[str]) -> DataFrame:
    """Keep records whose ``col`` is exactly one of ``allowed`` (case-sensitive)."""
    return df.filter(F.col(col).isin(*allowed))


def select_key(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Derive a new record key."""
    return df.withColumn(name, key)


def map_values(df: DataFrame, value: Column, name: str = "value") -> DataFrame:
    """Transform each record's value, keeping its key."""
    return df.withColumn(name, value)


def table_map_values(df: DataFrame, value: Column, name: str = "value") -> DataFrame:
    """Transform a table's values; deletes (NULL values) pass through unmapped."""
    return df.withColumn(name, F.when(F.col(name).isNotNull(), value))


def map_key_value(df: DataFrame, key: Column, value: Column, keep: list[str] | None = None) -> DataFrame:
    """Replace key and value together."""
    return df.select(*(keep or []), key.alias("key"), value.alias("value"))


def flat_map_values(df: DataFrame, values: Column, name: str = "value", position: str | None = None) -> DataFrame:
    """Expand each record into zero or more records, one per array element."""
    others = [c for c in df.columns if c != name]
    if position:
        return df.select(*others, F.posexplode(values).alias(position, name))
    return df.select(*others, F.explode(values).alias(name))


def to_tombstone(df: DataFrame, keep_value: Column, name: str = "value") -> DataFrame:
    """Turn a record into a delete (NULL value) where ``keep_value`` is false."""
    return df.withColumn(name, F.when(keep_value, F.col(name)))


def stream_count(df: DataFrame, key: str, out: str = "count") -> DataFrame:
    """Records per key, skipping NULL keys; partial counts combine map-side."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def stream_fold(df: DataFrame, key: str, amount: str, time: str, initial_count: int = 1,
                time_floor: int = 0) -> DataFrame:
    """Fold records per key from a seed: count (starting at ``initial_count``),
    sum of ``amount`` (the nearest 64-bit integer beyond that range) and the greatest ``time`` floored at ``time_floor``."""
    return df.groupBy(key).agg(
        (F.count(F.lit(1)) + F.lit(initial_count)).cast("bigint").alias("count"),
        F.coalesce(nearest_long(F.sum(exact_sum(F.col(amount)))), F.lit(0)).alias("balance"),
        F.greatest(F.max(time), F.lit(time_floor)).cast("bigint").alias("time"))


def tumbling_count(df: DataFrame, key: str, ts: str, size: str = "30 seconds") -> DataFrame:
    """Records per key and epoch-aligned ``[start, end)`` window of ``ts``."""
    return (df.groupBy(key, F.window(ts, size).alias("window"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(key, F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "count"))
