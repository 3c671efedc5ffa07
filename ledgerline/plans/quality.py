"""Data quality across the logs: how many records each job quarantines, and why.

Every job keeps unreadable records aside instead of failing; this report
counts them per source table and reason so that a rise in one kind of bad
input is visible at a glance.  It is a map-side-combining count over the
quarantine outputs of the four logs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import accounts, colours, ratings, words
from ledgerline.sources.logs import read_log


def quarantine_counts(rejected: dict[str, DataFrame]) -> DataFrame:
    """Records per (table, reason) over named quarantine outputs."""
    parts = [df.select(F.lit(name).alias("table"), F.col("reason")) for name, df in rejected.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("table", "reason").agg(F.count(F.lit(1)).alias("records"))


def strict_stops(logs: dict[str, DataFrame], rejected: dict[str, DataFrame]) -> DataFrame:
    """Per log, the first unreadable record in ``seq`` order and the number of log positions before it.

    A log without such a record counts in full; an empty one has a row too.
    """
    def tagged(parts: dict[str, DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("source"), "seq") for name, df in parts.items()])

    names = next(iter(logs.values())).sparkSession.createDataFrame([(name,) for name in logs], "source STRING")
    first = tagged(rejected).groupBy("source").agg(F.min("seq").alias("first_bad_seq"))  # a row per log at most
    stops = names.join(F.broadcast(first), "source", "left")
    before = F.when(F.col("first_bad_seq").isNull() | (F.col("seq") < F.col("first_bad_seq")), F.col("seq"))
    counts = (tagged(logs).join(F.broadcast(stops), "source").groupBy("source")
              .agg(F.count_distinct(before).alias("records_before")))
    return stops.join(counts, "source", "left").select(
        "source", "first_bad_seq", F.coalesce("records_before", F.lit(0)).cast("bigint").alias("records_before"))


def _rejected(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The quarantine of each log."""
    return {
        ratings.TABLE: ratings.rejected_actions(read_log(spark, base_dir, ratings.TABLE)),
        colours.TABLE: colours.rejected_lines(read_log(spark, base_dir, colours.TABLE)),
        words.TABLE: words.rejected_lines(read_log(spark, base_dir, words.TABLE))
        .withColumn("reason", F.lit("null line")),
        accounts.TABLE: accounts.rejected_transactions(read_log(spark, base_dir, accounts.TABLE)),
    }


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined records per source table and reason."""
    return quarantine_counts(_rejected(spark, base_dir))


def strict_run_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where a run that fails on unreadable records would stop in each log."""
    rejected = _rejected(spark, base_dir)
    return strict_stops({name: read_log(spark, base_dir, name) for name in rejected}, rejected)
