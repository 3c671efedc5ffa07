"""Bounded-memory summaries of very large token streams.

Frequent items use Misra-Gries summaries: each partition keeps at most ``k``
counters while it streams its tokens (one Arrow batch at a time), so a
token's summary count underestimates its true count by at most that
partition's size / (k + 1).
Summing the partitions' summaries keeps that bound for the whole stream
(error <= N / (k + 1)), so every token with count above N / (k + 1) survives
as a candidate.  The candidates, few by construction, are then counted
exactly in a second pass.  Distinct counts use HyperLogLog++.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

# The summary step runs in Python workers; ship its code with the task so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _misra_gries(batches: Iterator[pd.DataFrame], col: str, k: int) -> Iterator[pd.DataFrame]:
    counters = pd.Series(dtype="int64")
    seen = 0
    for batch in batches:
        counts = batch[col].value_counts(dropna=True)
        seen += len(batch)
        merged = counters.add(counts, fill_value=0)
        if len(merged) > k:
            # Drop the (k+1)-th largest count from every counter; keep positives.
            cut = merged.nlargest(k + 1).iloc[-1]
            merged = merged[merged > cut] - cut
        counters = merged.astype("int64")
    # One extra row with no token carries the number of tokens this task saw.
    tokens = pd.Series([*counters.index.astype(object), None], dtype=object)
    yield pd.DataFrame({col: tokens, "n": [*counters.to_numpy(dtype="int64").tolist(), seen]})


def heavy_hitter_summaries(tokens: DataFrame, col: str, k: int) -> DataFrame:
    """Per-partition Misra-Gries summaries: ``col, n`` rows with
    ``true count - partition size/(k+1) <= n <= true count`` per partition, plus
    one row per partition whose ``col`` is NULL and ``n`` its token count."""
    schema = f"`{col}` STRING, n BIGINT"
    return tokens.select(col).mapInPandas(lambda it: _misra_gries(it, col, k), schema)


def frequent_items(tokens: DataFrame, col: str, report_share: float, k: int) -> DataFrame:
    """Tokens whose exact count reaches ``report_share`` of all tokens, with that
    count, using memory bounded by ``k`` counters per task.

    The summaries (at most k + 1 rows per partition) are checkpointed, which
    gives the total N and the candidates without another pass over the text.
    Candidates are tokens whose summed summary count reaches
    ``report_share * N - N/(k+1)``; there are at most
    ``1 / (report_share - 1/(k+1))`` of them, a bound independent of the data,
    so they are broadcast for the one exact pass.  ``tokens[col]`` must not be
    NULL.
    """
    checkpoint_root(tokens.sparkSession)
    summaries = heavy_hitter_summaries(tokens, col, k).checkpoint(eager=True)
    total = summaries.filter(F.col(col).isNull()).agg(F.sum("n")).first()[0] or 0
    floor = max(report_share * total - total / (k + 1), 1.0)
    candidates = (summaries.filter(F.col(col).isNotNull()).groupBy(col).agg(F.sum("n").alias("n"))
                  .filter(F.col("n") >= F.lit(floor)).select(col))
    exact = (tokens.join(F.broadcast(candidates), col, "left_semi")
             .groupBy(col).agg(F.count(F.lit(1)).alias("est_count")))
    return exact.filter(F.col("est_count") >= F.lit(report_share * total))


def distinct_estimate(tokens: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct values (HyperLogLog++, relative std. dev. ``rsd``)."""
    return tokens.agg(F.approx_count_distinct(col, rsd).cast("double").alias("distinct_words"))
