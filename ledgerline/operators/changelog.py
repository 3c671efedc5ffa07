"""Changelog tables: latest value per key, retraction and retracting aggregates.

A changelog is a log of keyed upserts in which a NULL value deletes its key.
Reading it as a table keeps the latest row per key.  Re-grouping that table
turns every change into signed deltas (the replaced value leaves its group,
the new value enters), and summing deltas gives counts and sums that correct
themselves; a group emptied by deletes stays, at zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import exact_sum, safe_divide
from ledgerline.operators.keyed_scan import SeqBlocks, previous_values


def latest_per_key(df: DataFrame, keys: list[str], order_col: str, columns: list[str]) -> DataFrame:
    """The row with the greatest ``order_col`` per key, as ``keys`` + ``columns``.

    ``max_by`` combines map-side, so a key with many rows is reduced before the
    shuffle instead of being gathered in one task.
    """
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*columns, F.col(order_col).alias("_o")), F.col(order_col)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns if c not in keys])


def read_as_table(changelog: DataFrame, keys: list[str], order_col: str, columns: list[str],
                  present: str) -> DataFrame:
    """Latest row per key, then drop keys whose latest row is a delete
    (``present`` NULL).  Deletes are dropped after choosing the latest row, so
    a delete hides every older upsert of its key."""
    return latest_per_key(changelog, keys, order_col, columns).filter(F.col(present).isNotNull())


def signed_deltas(changes: DataFrame, keys: list[str], order_col: str, blocks: SeqBlocks,
                  values: dict[str, Column], present: str) -> DataFrame:
    """Per key in ``order_col`` order: the previous live value with sign -1, then
    the new value with sign +1 unless the change is a delete.

    ``values`` are the carried columns; the change is a delete where
    ``values[present]`` is NULL.  Output: ``keys``, ``order_col``, ``sign`` and
    the value columns.  An equal re-write emits both rows; deleting nothing
    emits none.
    """
    with_prev = previous_values(changes, keys, order_col, blocks, values)
    return deltas_between(with_prev, keys, order_col, values, present)


def deltas_between(with_previous: DataFrame, keys: list[str], order_col: str, values: dict[str, Column],
                   present: str) -> DataFrame:
    """The deltas of ``signed_deltas`` for rows that carry their key's earlier values in the struct ``previous``."""
    names = list(values)
    cur = F.struct(F.lit(1).alias("sign"), *[values[n].alias(n) for n in names])
    prev = F.struct(F.lit(-1).alias("sign"), *[F.col(f"previous.{n}").alias(n) for n in names])
    both = F.array(
        F.when(F.col(f"previous.{present}").isNotNull(), prev),
        F.when(values[present].isNotNull(), cur))
    exploded = with_previous.select(*keys, order_col, F.explode(F.filter(both, lambda x: x.isNotNull())).alias("_d"))
    return exploded.select(*keys, order_col, F.col("_d.sign").cast("int").alias("sign"),
                           *[F.col(f"_d.{n}").alias(n) for n in names if n not in keys])


def sum_deltas(deltas: DataFrame, group: list[str], weights: dict[str, Column | None]) -> DataFrame:
    """Retracting aggregates over signed deltas: for each output name, the sum of
    ``sign`` (a live count) when its weight is None, else of ``sign * weight``."""
    aggs = [F.sum(F.col("sign") if w is None else F.col("sign") * w).cast("bigint").alias(n)
            for n, w in weights.items()]
    return deltas.groupBy(*group).agg(*aggs)


def live_group_stats(changes: DataFrame, row_keys: list[str], group: str, order_col: str,
                     present: Column, weight: Column | None = None) -> DataFrame:
    """Count (and sum of ``weight``) of live rows per group, keeping emptied groups at 0.

    Equal to summing ``signed_deltas`` per group, computed from the latest row
    per key instead: a group is listed when any upsert ever reached it, and
    counts only keys whose latest change is a live row of that group.  Two
    map-side-combining hash aggregations (the per-key values are fixed-width),
    no ordered scan.  ``sum`` is exact beyond 64 bits.  ``group`` must be one of ``row_keys`` (rows never move
    between groups).
    """
    w = weight if weight is not None else F.lit(0)
    live = present.isNotNull()
    per_key = changes.groupBy(*row_keys).agg(
        F.max_by(live.cast("int"), F.col(order_col)).alias("_live"),
        F.max_by(w, F.col(order_col)).alias("_w"),
        F.max(live).alias("_ever"))
    stats = per_key.groupBy(group).agg(
        F.sum("_live").cast("bigint").alias("count"),
        F.coalesce(F.sum(F.when(F.col("_live") == 1, exact_sum(F.col("_w")))), F.lit(0)).alias("sum"),
        F.max("_ever").alias("_ever"))
    return stats.filter(F.col("_ever")).drop("_ever")


def live_value_counts(changes: DataFrame, row_keys: list[str], order_col: str, value: str) -> DataFrame:
    """Live rows per value of ``value`` (which may move between values), keeping
    at 0 every value that any upsert ever held.

    One aggregation per (key, value) keeps the last position at which each key
    held each value; a window over a key's few (key, value) rows marks the
    value it holds now.  The input is decoded and shuffled once, and a window
    group holds one row per distinct value of a key, never the key's records.
    """
    held = changes.groupBy(*row_keys, value).agg(F.max(order_col).alias("_last"))
    latest = F.max("_last").over(Window.partitionBy(*row_keys))
    marked = held.withColumn("_now", (F.col("_last") == latest).cast("int"))
    return (marked.filter(F.col(value).isNotNull())
            .groupBy(value).agg(F.sum("_now").cast("bigint").alias("count")))


def average(sum_col: Column, count_col: Column) -> Column:
    """Mean from one consistent sum and count, as 32-bit float, 0.0 when empty."""
    return safe_divide(sum_col, count_col)


def table_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner equi-join of two keyed tables on their key."""
    return left.join(right, keys, "inner")
