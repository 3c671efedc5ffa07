"""Account balances: money movements per customer folded into count, balance and
latest time, each log record applied exactly once.

A transaction is JSON ``{"name", "amount", "time"}`` keyed by customer.  A log
position (``seq``) may be delivered more than once; its copies are identical
and count once, while equal payloads at different positions are different
transactions.  ``amount`` and ``time`` are read leniently as 64-bit integers.
Keyless or empty records are skipped, unreadable payloads quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.checks import readable
from ledgerline.functions.json import expand_decoded, is_object, lenient_long, parse_object, text_or_default
from ledgerline.functions.numeric import exact_sum, nearest_long
from ledgerline.functions.timefmt import utc_date_of
from ledgerline.operators.keyed_scan import SeqBlocks, running_totals
from ledgerline.operators.records import stream_fold
from ledgerline.sources.logs import read_log

TABLE = "account_transactions"
# The fold's seed: a customer's count starts at 1, balance at 0, time at 0.
INITIAL_COUNT = 1
TIME_FLOOR = 0
TRANSACTION_PAYLOAD = "amount VARIANT, time VARIANT"


def decode_transactions(log: DataFrame) -> DataFrame:
    """Decode every keyed, non-empty record once: ``seq, ts, key, value, amount,
    time, reason`` (``reason`` NULL when readable)."""
    value = F.col("value")
    keyed = log.filter(F.col("key").isNotNull() & value.isNotNull())
    parsed = keyed.select("seq", "ts", "key", "value", parse_object(value, TRANSACTION_PAYLOAD).alias("_p"))
    amount, time = F.col("_p.amount"), F.col("_p.time")
    reason = (F.when(~is_object(F.col("_p")), F.lit("not a JSON object"))
              .when(amount.isNull(), F.lit("no amount field"))
              .when(time.isNull(), F.lit("no time field")))
    return expand_decoded(parsed, ["seq", "ts", "key", "value"], [
        lenient_long(amount).alias("amount"), lenient_long(time).alias("time"), reason.alias("reason")])


def once_per_seq(df: DataFrame) -> DataFrame:
    """Keep one copy of each log position (``seq``), whatever its other columns.

    The deduplication combines map-side, so a position replayed very many
    times is collapsed before the shuffle.
    """
    return df.dropDuplicates(["seq"])


def transactions(log: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Readable transactions, one per log position: ``seq, ts, key, amount, time``.

    Unreadable payloads are left out, or raise an error with ``on_error="fail"``.
    Decoding happens before deduplication so only typed columns are shuffled.
    """
    decoded = decode_transactions(log).filter(readable(F.col("reason"), on_error))
    return once_per_seq(decoded.select("seq", "ts", "key", "amount", "time"))


def rejected_transactions(log: DataFrame) -> DataFrame:
    """Quarantine: keyed, non-empty records whose payload cannot be read."""
    bad = decode_transactions(log).filter(F.col("reason").isNotNull())
    return once_per_seq(bad.select("seq", "ts", "key", "value", "reason"))


def balances(txns: DataFrame, initial_count: int = INITIAL_COUNT, time_floor: int = TIME_FLOOR) -> DataFrame:
    """Per key: transactions + ``initial_count``, 64-bit balance, latest time floored."""
    return stream_fold(txns, "key", "amount", "time", initial_count, time_floor)


def balance_history(txns: DataFrame, blocks: SeqBlocks, initial_count: int = INITIAL_COUNT,
                    time_floor: int = TIME_FLOOR) -> DataFrame:
    """The balance record after every transaction, per key in seq order."""
    scanned = running_totals(txns.select("seq", "key", "amount", "time"), ["key"], ["seq"], blocks,
                             sums={"_n": F.lit(1), "balance": exact_sum(F.col("amount"))}, maxes={"_t": F.col("time")})
    return scanned.select("seq", "key", (F.col("_n") + F.lit(initial_count)).cast("bigint").alias("count"),
                          nearest_long("balance").alias("balance"),
                          F.greatest(F.col("_t"), F.lit(time_floor)).cast("bigint").alias("time"))


def daily_statements(txns: DataFrame) -> DataFrame:
    """Opening balance, money in, money out and closing balance per key and UTC date of ``ts``.

    Each day is summed before the balance is carried on, so a busy key is
    one row per day in the ordered step.
    """
    amount = exact_sum(F.col("amount"))
    days = txns.groupBy("key", utc_date_of(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(F.greatest(amount, F.lit(0))).alias("paid_in"),
        (-F.sum(F.least(amount, F.lit(0)))).alias("paid_out"))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    net = F.col("paid_in") - F.col("paid_out")
    return (days.withColumn("opening", F.coalesce(F.sum(net).over(earlier), F.lit(0)))
            .select("key", "day", "transactions", *[nearest_long(c).alias(c) for c in ("opening", "paid_in", "paid_out")],
                    nearest_long(F.col("opening") + net).alias("closing")))


def late_times(txns: DataFrame, blocks: SeqBlocks, limit_ms: int = 3_600_000) -> DataFrame:
    """Transactions whose time field is more than ``limit_ms`` behind their record time,
    with the latest time that the balance record of their key then holds."""
    scanned = running_totals(txns.select("seq", "ts", "key", "time"), ["key"], ["seq"], blocks,
                             maxes={"_latest": F.col("time")})
    behind = F.try_subtract(F.unix_millis("ts"), F.col("time"))
    # Only a hugely negative time takes the difference beyond 64 bits.
    behind = F.coalesce(behind, F.when(F.col("time") < 0, F.lit((1 << 63) - 1)))
    return scanned.select("seq", "ts", "key", "time", behind.alias("behind_ms"),
                          F.greatest("_latest", F.lit(TIME_FLOOR)).cast("bigint").alias("latest_time")).filter(
        F.col("behind_ms") > limit_ms)


def replays(log: DataFrame) -> DataFrame:
    """Log positions delivered more than once, with their number of copies."""
    return (log.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def field_or_default(log: DataFrame, field: str = "name", default: str = "") -> DataFrame:
    """A top-level field's text per log position, ``default`` when absent or null;
    records that are not JSON objects give no row."""
    parsed = log.select("seq", parse_object(F.col("value"), f"`{field}` STRING").alias("_p"))
    decoded = expand_decoded(parsed, ["seq"], [
        text_or_default(F.col(f"_p.{field}"), default).alias(field), is_object(F.col("_p")).alias("_ok")])
    return once_per_seq(decoded.filter(F.col("_ok")).select("seq", field))


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, TABLE)


def transactions_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable transactions, one per log position."""
    return transactions(_log(spark, base_dir))


def transactions_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions whose payload cannot be read."""
    return rejected_transactions(_log(spark, base_dir))


def account_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, balance and latest time per customer key."""
    return balances(transactions(_log(spark, base_dir)))


def account_balance_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The running balance record after every transaction."""
    log = _log(spark, base_dir)
    return balance_history(transactions(log), SeqBlocks.of(log.select("seq")))


def daily_account_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """A statement per customer and day."""
    return daily_statements(transactions(_log(spark, base_dir)))


def late_transaction_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions whose time field is over an hour behind their record."""
    log = _log(spark, base_dir)
    return late_times(transactions(log), SeqBlocks.of(log.select("seq")))


def transaction_replays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replayed log positions."""
    return replays(_log(spark, base_dir))


def json_field_or_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer name of each transaction record, "" when absent."""
    return field_or_default(_log(spark, base_dir), "name", "")
