"""Positions of rows within ordered groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import stored


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``pos``, from 0 in ``order`` within each ``group``, and ``n``, the group's rows.

    ``group`` must not be NULL.  Rows are dealt by ranges of group and order, so
    a group of any size is spread over tasks; each task's share of a group then
    starts where the earlier ones end.  Rows that are equal in ``order`` get
    different positions.
    """
    spread = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    spread = stored(spread.withColumn("_part", F.spark_partition_id())
                    .withColumn("_row", F.monotonically_increasing_id()), "numbered")
    shares = spread.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_row").alias("_first"))
    whole = Window.partitionBy(group)
    earlier = F.coalesce(F.sum("_size").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shares = shares.select(group, "_part", (earlier - F.col("_first")).alias("_shift"), F.sum("_size").over(whole).alias("n"))
    return spread.join(shares, [group, "_part"]).select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias("pos"), "n")
