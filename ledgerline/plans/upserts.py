"""Stored tables kept current by merging successive batches of a log.

Each merge reads the stored state, combines it with one batch and commits a
new version (see ``ledgerline.sources.stored``).  Batches are applied in log
order; a batch merged twice is skipped through the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numeric import exact_sum, nearest_long
from ledgerline.plans import accounts, ratings, words
from ledgerline.session import new_run_dir
from ledgerline.sources.logs import RECORD_SCHEMA, read_log
from ledgerline.sources.stored import Publisher, VersionedTable, in_range, seq_ranges

CURRENT_RATINGS_SCHEMA = ("user_id STRING, book_id STRING, rating STRING, rating_int BIGINT, "
                          "seq BIGINT, value STRING")
BALANCES_SCHEMA = "key STRING, count BIGINT, balance DECIMAL(38,0), time BIGINT"
WORD_COUNTS_SCHEMA = "word STRING, count BIGINT"
DEFAULT_BATCHES = 4


def merge_rating_batch(table: VersionedTable, batch_id: str, actions: DataFrame) -> bool:
    """Upsert a batch of rating actions into the current-ratings table; deletes
    remove stored rows and a later rating brings them back."""
    def step(stored: DataFrame):
        incoming = ratings.valid_actions(actions).select(*ratings.PAIR, "rating", "rating_int", "seq", "value")
        return ratings.current_rating_table(stored.unionByName(incoming)), None
    return table.merge(batch_id, step)


def merge_balance_batch(table: VersionedTable, batch_id: str, log_batch: DataFrame) -> bool:
    """Fold a batch of transactions into stored balances, skipping positions
    already applied by an earlier batch (replays may span batches)."""
    def step(stored: DataFrame):
        txns = accounts.transactions(log_batch)
        bounds = txns.agg(F.min("seq"), F.max("seq")).first()
        applied = table.extras()
        if bounds[0] is not None:
            # Only applied positions inside this batch's range can collide.
            applied = applied.filter(F.col("seq").between(bounds[0], bounds[1]))
        new = txns.join(applied, "seq", "left_anti")
        delta = new.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum(exact_sum(F.col("amount"))).alias("balance"),
                                       F.max("time").alias("time"))
        old = stored.select("key", (F.col("count") - accounts.INITIAL_COUNT).alias("n"), "balance", "time")
        state = old.unionByName(delta).groupBy("key").agg(
            (F.sum("n") + F.lit(accounts.INITIAL_COUNT)).cast("bigint").alias("count"),
            F.sum("balance").cast("decimal(38,0)").alias("balance"),
            F.greatest(F.max("time"), F.lit(accounts.TIME_FLOOR)).cast("bigint").alias("time"))
        return state, new.select("seq")
    return table.merge(batch_id, step)


def merge_word_batch(table: VersionedTable, batch_id: str, lines: DataFrame) -> bool:
    """Add a batch's word counts to the stored counts, inserting new words."""
    def step(stored: DataFrame):
        state = (stored.unionByName(words.count_words(lines))
                 .groupBy("word").agg(F.sum("count").cast("bigint").alias("count")))
        return state, None
    return table.merge(batch_id, step)


def _merge_all(log: DataFrame, table: VersionedTable, merge, batches: int) -> DataFrame:
    for i, bounds in enumerate(seq_ranges(log, batches)):
        merge(table, f"batch-{i:06d}", in_range(log, bounds))
    return table.current()


def current_ratings_upsert(spark: SparkSession, base_dir: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Current ratings maintained by merging seq-range batches of actions."""
    table = VersionedTable(spark, new_run_dir(spark, "current-ratings"), CURRENT_RATINGS_SCHEMA)
    return _merge_all(read_log(spark, base_dir, ratings.TABLE), table, merge_rating_batch, batches)


def account_balances_upsert(spark: SparkSession, base_dir: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Balances maintained by merging batches of transactions, each position once."""
    table = VersionedTable(spark, new_run_dir(spark, "balances"), BALANCES_SCHEMA, extra_schema="seq BIGINT")
    stored = _merge_all(read_log(spark, base_dir, accounts.TABLE), table, merge_balance_batch, batches)
    return stored.withColumn("balance", nearest_long("balance"))


def word_count_upsert(spark: SparkSession, base_dir: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Word counts maintained by merging batches of lines."""
    table = VersionedTable(spark, new_run_dir(spark, "word-counts"), WORD_COUNTS_SCHEMA)
    return _merge_all(read_log(spark, base_dir, words.TABLE), table, merge_word_batch, batches)


def publish_log(log: DataFrame, publisher: Publisher, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Publish ``log`` in numbered seq-range batches and read the result back."""
    for i, bounds in enumerate(seq_ranges(log, batches)):
        publisher.publish(i, in_range(log, bounds), bounds)
    return publisher.published()


def transaction_publish(spark: SparkSession, base_dir: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """The transaction log published in numbered batches, each of which replaces itself on a retry."""
    log = read_log(spark, base_dir, accounts.TABLE)
    publisher = Publisher(spark, new_run_dir(spark, "published-transactions"), RECORD_SCHEMA)
    return publish_log(log, publisher, batches)
