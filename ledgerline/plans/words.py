"""Word counting over lines of text.

Each non-null line is lower-cased with the Unicode full mapping and split on
single spaces: empty tokens between spaces are kept, trailing ones dropped,
and tabs, newlines and punctuation stay inside tokens.  Tokenizing is one
``split`` + ``posexplode`` inside whole-stage codegen; counting combines
map-side, so a word holding a third of all tokens is reduced before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.checks import readable
from ledgerline.functions.text import lower_text, split_on_space
from ledgerline.operators.sketches import distinct_estimate, frequent_items
from ledgerline.sources.logs import read_log

TABLE = "text_lines"
# Frequent-word report: words with at least 1/1000 of all tokens, found with
# Misra-Gries summaries of 4000 counters (error <= N/4001 < N/2000).
REPORT_SHARE = 1 / 1000
SUMMARY_COUNTERS = 4000


def tokenize(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """One row per token occurrence: ``seq, position, token``.

    Lines with no value are left out, or raise an error with ``on_error="fail"``.
    """
    return (lines.filter(readable(F.when(F.col("value").isNull(), F.lit("null line")), on_error))
            .select("seq", F.posexplode(split_on_space(lower_text(F.col("value")))).alias("position", "token"))
            .select("seq", F.col("position").cast("int").alias("position"), "token"))


def count_words(lines: DataFrame) -> DataFrame:
    """Occurrences per token: ``word, count``."""
    tokens = lines.filter(F.col("value").isNotNull()).select(
        F.explode(split_on_space(lower_text(F.col("value")))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: lines with no value."""
    return lines.filter(F.col("value").isNull()).select("seq", "ts")


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, TABLE)


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token occurrences as word counting sees them."""
    return tokenize(_log(spark, base_dir))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences per lower-cased token."""
    return count_words(_log(spark, base_dir))


def text_lines_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines without a value."""
    return rejected_lines(_log(spark, base_dir))


def distinct_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct tokens."""
    return distinct_estimate(tokenize(_log(spark, base_dir)), "token")


def frequent_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words with at least a thousandth of all tokens, found in bounded memory."""
    tokens = tokenize(_log(spark, base_dir)).select(F.col("token").alias("word"))
    return frequent_items(tokens, "word", REPORT_SHARE, SUMMARY_COUNTERS).select("word", "est_count")
