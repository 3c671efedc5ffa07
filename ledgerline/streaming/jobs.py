"""Continuously updated forms of the jobs, on Structured Streaming.

Each job reads its log as a stream where it lies and applies the same
DataFrame transformations as its batch form.

* Append-only outputs without state (changelogs, quarantines) go to file sinks,
  which write each row once and can be read back as a stream.
* Plain counts are streaming aggregations; each micro-batch stores the counts
  that changed.
* Everything that takes values back, joins tables or must not keep its state in
  memory merges each micro-batch into stored tables
  (``ledgerline.streaming.retraction``).

The query functions run a job over what its log holds and return the result.
Called again with the same ``run_dir``, they go on where they stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerline.functions.encode import long_to_bytes
from ledgerline.functions.json import to_json_object, truncate_to_long
from ledgerline.functions.numeric import exact_sum, nearest_long, number_text
from ledgerline.functions.timefmt import window_label
from ledgerline.operators.changelog import average
from ledgerline.operators.keyed_scan import SeqBlocks
from ledgerline.plans import accounts, colours, ratings, words
from ledgerline.session import new_run_dir
from ledgerline.sources.logs import log_path, read_log_stream, record_version, topic_offset, topic_partition
from ledgerline.sources.stored import BatchLog, KeyedTable
from ledgerline.streaming.retraction import (
    POSITIONS_SCHEMA,
    add_to_totals,
    latest_rows,
    mark_applied,
    net_changes,
    not_applied,
    ordered_deltas,
    running_results,
    store_latest,
)
from ledgerline.streaming.runner import Step, run_available

# Lateness bound of the watermarked windowed counts.
WATERMARK_DELAY = "1 day"


# ---------------------------------------------------------------- sinks

def output_dir(run_dir: str, name: str) -> str:
    return f"{run_dir}/out/{name}"


@dataclass(frozen=True)
class Output:
    """A table that a job keeps below its run folder."""

    name: str
    keys: list[str]
    schema: str

    def at(self, spark: SparkSession, run_dir: str) -> KeyedTable:
        return KeyedTable(spark, output_dir(run_dir, self.name), self.keys, self.schema)

    def read(self, spark: SparkSession, run_dir: str) -> DataFrame:
        """The current row of every key."""
        return self.at(spark, run_dir).read()


def update_sink(df: DataFrame, run_dir: str, output: Output) -> DataStreamWriter:
    """Store the rows that each micro-batch changed."""
    return df.writeStream.outputMode("update").foreachBatch(
        lambda batch, n: output.at(batch.sparkSession, run_dir).write(n, batch))


def merge_sink(df: DataFrame, run_dir: str, merge: Callable[[DataFrame, int, str], None]) -> DataStreamWriter:
    """Merge each micro-batch into stored tables with ``merge(rows, batch number, run_dir)``.

    The rows are kept while the merge reads them several times.
    """
    def merge_batch(batch: DataFrame, n: int) -> None:
        batch.persist()
        try:
            merge(batch, n, run_dir)
        finally:
            batch.unpersist()
    return df.writeStream.foreachBatch(merge_batch)


def append_sink(df: DataFrame, run_dir: str, name: str) -> DataStreamWriter:
    """Append-only rows into a parquet file sink."""
    return df.writeStream.outputMode("append").format("parquet").option("path", output_dir(run_dir, name))


def appended(spark: SparkSession, run_dir: str, name: str) -> DataFrame:
    """Everything an append sink committed."""
    return spark.read.parquet(output_dir(run_dir, name))


def changelog_stream(spark: SparkSession, run_dir: str, name: str, schema: str) -> DataFrame:
    """Read an append sink back as a stream (a changelog read as a table)."""
    return spark.readStream.schema(schema).parquet(output_dir(run_dir, name))


def _run(spark: SparkSession, base_dir: str, table: str, steps: list[Step], run_dir: str | None) -> str:
    """Run a job over what ``<base_dir>/<table>.parquet`` holds; a new run starts at its earliest record."""
    run_dir = run_dir or new_run_dir(spark, "stream")
    run_available(read_log_stream(spark, log_path(base_dir, table)), run_dir, steps)
    return run_dir


# ---------------------------------------------------------------- counts

WORD_COUNTS = Output("word-counts", ["word"], "word STRING, count BIGINT")
BOOK_ACTIONS = Output("book-actions", ["book_id"], "book_id STRING, count BIGINT")
WINDOW_COUNTS = Output("windows", ["rating", "window_start"],
                       "rating STRING, window_start TIMESTAMP, window_end TIMESTAMP, label STRING, count BIGINT")


def word_count_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Word counts kept current while lines arrive."""
    run_dir = _run(spark, base_dir, words.TABLE, [
        {"counts": lambda log, d: update_sink(words.count_words(log), d, WORD_COUNTS)}], run_dir)
    return WORD_COUNTS.read(spark, run_dir)


def book_action_counts_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Actions per book kept current."""
    run_dir = _run(spark, base_dir, ratings.TABLE, [
        {"counts": lambda log, d: update_sink(ratings.book_action_totals(log), d, BOOK_ACTIONS)}], run_dir)
    return BOOK_ACTIONS.read(spark, run_dir)


def rating_counts_windowed_watermarked(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Windowed rating counts with a one-day lateness bound that caps the state held in memory."""
    def windows(log, d):
        valid = ratings.valid_actions(log).withWatermark("ts", WATERMARK_DELAY)
        return update_sink(ratings.windowed_counts(valid), d, WINDOW_COUNTS)
    run_dir = _run(spark, base_dir, ratings.TABLE, [{"windows": windows}], run_dir)
    return WINDOW_COUNTS.read(spark, run_dir)


# ---------------------------------------------------------------- changelogs and quarantines

def colour_updates_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Append-only changelog of valid colour choices (and its quarantine)."""
    run_dir = _run(spark, base_dir, colours.TABLE, [
        {"choices": lambda log, d: append_sink(colours.parse_choices(log), d, "choices"),
         "rejected": lambda log, d: append_sink(colours.rejected_lines(log), d, "rejected")}], run_dir)
    return appended(spark, run_dir, "choices")


def user_ratings_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Append-only user-ratings changelog (and its quarantine)."""
    run_dir = _run(spark, base_dir, ratings.TABLE, [
        {"changelog": lambda log, d: append_sink(ratings.ratings_changelog(ratings.valid_actions(log)), d, "changelog"),
         "rejected": lambda log, d: append_sink(ratings.rejected_actions(log), d, "rejected")}], run_dir)
    return appended(spark, run_dir, "changelog")


# ---------------------------------------------------------------- totals of current ratings

LATEST_RATINGS = Output("latest-ratings", ratings.PAIR,
                        "user_id STRING, book_id STRING, rating STRING, rating_int BIGINT, seq BIGINT")
# Totals per rating text, user or book of the current ratings, and per rating text and window of all actions.
# Totals outside windows have the window NO_WINDOW, since keys are never NULL.
RATING_TOTALS = Output("rating-totals", ["grouping", "key", "window_start"],
                       "grouping STRING, key STRING, window_start TIMESTAMP, count BIGINT, sum DECIMAL(38,0)")
NO_WINDOW = datetime(1970, 1, 1, tzinfo=timezone.utc)
RATING_GROUPINGS = ["rating", "user_id", "book_id"]


def _rating_columns(valid: DataFrame) -> DataFrame:
    return valid.select("seq", *ratings.PAIR, "rating", "rating_int")


def rating_steps(changes: DataFrame, sign: str, groupings: list[str], *carry: str) -> DataFrame:
    """What signed rating changes add to the totals of the ``groupings`` that they touch."""
    groups = F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(g).alias("key")) for g in groupings])
    return changes.select(
        *carry, F.inline(groups), F.lit(NO_WINDOW).alias("window_start"), F.col(sign).cast("bigint").alias("count"),
        exact_sum(F.col(sign) * exact_sum(F.col("rating_int"))).alias("sum"))


def window_steps(valid: DataFrame, *carry: str) -> DataFrame:
    """What actions add to the counts of their windows."""
    return valid.select(
        *carry, F.lit("window").alias("grouping"), F.coalesce("rating", F.lit(ratings.DELETE_RATING)).alias("key"),
        F.window("ts", ratings.WINDOW).start.alias("window_start"), F.lit(1).cast("bigint").alias("count"),
        exact_sum(F.lit(0)).alias("sum"))


def _merge_ratings(groupings: list[str]):
    """Retract replaced and deleted ratings from the totals of ``groupings`` and add the new ones."""
    def merge(rows: DataFrame, batch: int, run_dir: str) -> None:
        latest = LATEST_RATINGS.at(rows.sparkSession, run_dir)
        changes = net_changes(rows, latest, batch, "seq", ["rating", "rating_int"]).persist()
        latest.write(batch, latest_rows(changes))
        steps = rating_steps(changes.filter("rating IS NOT NULL"), "change", groupings)
        add_to_totals(RATING_TOTALS.at(rows.sparkSession, run_dir), batch, steps)
        changes.unpersist()
    return merge


def _merge_windows(rows: DataFrame, batch: int, run_dir: str) -> None:
    add_to_totals(RATING_TOTALS.at(rows.sparkSession, run_dir), batch, window_steps(rows))


def _grouped_ratings(spark: SparkSession, base_dir: str, grouping: str, run_dir: str | None) -> DataFrame:
    """Count, sum and average of the current ratings per ``grouping``, always from one consistent row."""
    run_dir = _run(spark, base_dir, ratings.TABLE, [{"totals": lambda log, d: merge_sink(
        _rating_columns(ratings.valid_actions(log)), d, _merge_ratings([grouping]))}], run_dir)
    return RATING_TOTALS.read(spark, run_dir).select(
        F.col("key").alias(grouping), "count", nearest_long("sum").alias("sum"),
        average(F.col("sum"), F.col("count")).alias("average"))


def ratings_distribution_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Current ratings per rating text, retracting replaced and deleted ratings."""
    return _grouped_ratings(spark, base_dir, "rating", run_dir).select("rating", "count")


def user_rating_counts_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Books each user currently rates, on a stream."""
    return _grouped_ratings(spark, base_dir, "user_id", run_dir).select("user_id", "count")


def user_rating_sums_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Sum of each user's current ratings, on a stream."""
    return _grouped_ratings(spark, base_dir, "user_id", run_dir).select("user_id", "sum")


def user_rating_averages_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each user's average current rating, on a stream."""
    return _grouped_ratings(spark, base_dir, "user_id", run_dir).select("user_id", "average")


def book_rating_counts_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Users currently rating each book, on a stream."""
    return _grouped_ratings(spark, base_dir, "book_id", run_dir).select("book_id", "count")


def book_rating_averages_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each book's average current rating, on a stream."""
    return _grouped_ratings(spark, base_dir, "book_id", run_dir).select("book_id", "average")


def rating_counts_windowed_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Windowed rating counts on a stream; an action revises its window however late it is."""
    run_dir = _run(spark, base_dir, ratings.TABLE, [{"windows": lambda log, d: merge_sink(
        ratings.valid_actions(log).select("rating", "ts"), d, _merge_windows)}], run_dir)
    end = F.col("window_start") + F.expr(f"INTERVAL {ratings.WINDOW}")
    return RATING_TOTALS.read(spark, run_dir).select(
        F.col("key").alias("rating"), "window_start", end.alias("window_end"),
        window_label(F.col("key"), F.col("window_start"), end).alias("label"), "count")


# ---------------------------------------------------------------- topics of several partitions

TOPIC_RATINGS = Output("topic-ratings", ratings.PAIR, "user_id STRING, book_id STRING, rating STRING, "
                       "rating_int BIGINT, ts TIMESTAMP, partition INT, offset BIGINT")


def topic_ratings_steps() -> list[Step]:
    """Current ratings from ``kafka_records``, where one pair's actions may lie in several partitions.

    The latest action is found by ``record_version``, whatever order the
    partitions are read in.  Deletes are remembered, so an older action that
    arrives after one changes nothing.
    """
    def latest(log, d):
        action = F.struct("rating", "rating_int", "ts", topic_partition(), topic_offset())
        newest = ratings.valid_actions(log).groupBy(*ratings.PAIR).agg(
            F.max_by(action, record_version()).alias("action"))
        return update_sink(newest.select(*ratings.PAIR, "action.*"), d, TOPIC_RATINGS)

    def quarantine(log, d):
        return append_sink(ratings.rejected_actions(log).select(
            topic_partition(), topic_offset(), "ts", "value", "reason"), d, "rejected")

    return [{"quarantine": quarantine, "latest": latest}]


def topic_ratings(records: DataFrame, run_dir: str) -> DataFrame:
    """Run ``topic_ratings_steps`` over what the stream ``records`` holds; the current rating of every pair."""
    run_available(records, run_dir, topic_ratings_steps())
    return TOPIC_RATINGS.read(records.sparkSession, run_dir).filter("rating IS NOT NULL")


# ---------------------------------------------------------------- two tables joined on a stream

SCOREBOARD = Output("scoreboard", ["book_id"],
                    "book_id STRING, actions BIGINT, ratings BIGINT, sum DECIMAL(38,0), rated INT")


def _merge_scoreboard(rows: DataFrame, batch: int, run_dir: str) -> None:
    """Revise a book's row from the changes of either table: its actions, or its current ratings."""
    spark = rows.sparkSession
    latest = LATEST_RATINGS.at(spark, run_dir)
    changes = net_changes(_rating_columns(ratings.valid_actions(rows)), latest, batch, "seq",
                          ["rating", "rating_int"]).persist()
    latest.write(batch, latest_rows(changes))
    zero = F.lit(0).cast("bigint")
    actions = ratings.book_action_totals(rows).select(
        "book_id", F.col("count").alias("actions"), zero.alias("ratings"), exact_sum(zero).alias("sum"),
        F.lit(0).alias("rated"))
    rated = rating_steps(changes.filter("rating IS NOT NULL"), "change", ["book_id"]).select(
        F.col("key").alias("book_id"), zero.alias("actions"), F.col("count").alias("ratings"), "sum",
        F.lit(1).alias("rated"))
    add_to_totals(SCOREBOARD.at(spark, run_dir), batch, actions.unionByName(rated), maxima=("rated",))
    changes.unpersist()


def scoreboard_rows(table: DataFrame) -> DataFrame:
    """Books that both tables know: all actions beside the current ratings and their average."""
    return table.filter("actions > 0 AND rated = 1").select(
        "book_id", "actions", "ratings", average(F.col("sum"), F.col("ratings")).alias("average"))


def book_scoreboard(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """All actions of each book beside its current ratings and their average, current after every micro-batch."""
    run_dir = _run(spark, base_dir, ratings.TABLE, [
        {"scoreboard": lambda log, d: merge_sink(log.select("seq", "ts", "value"), d, _merge_scoreboard)}], run_dir)
    return scoreboard_rows(SCOREBOARD.read(spark, run_dir))


# ---------------------------------------------------------------- every interim result

DELTAS_SCHEMA = "user_id STRING, book_id STRING, seq BIGINT, sign INT, rating STRING, rating_int BIGINT"
RECORDS_SCHEMA = "seq BIGINT, sign INT, topic STRING, key STRING, window_start TIMESTAMP, value STRING"


def _deltas(run_dir: str, spark: SparkSession) -> BatchLog:
    return BatchLog(spark, output_dir(run_dir, "deltas"), DELTAS_SCHEMA)


def _append_deltas(rows: DataFrame, batch: int, run_dir: str) -> None:
    latest = LATEST_RATINGS.at(rows.sparkSession, run_dir)
    _deltas(run_dir, rows.sparkSession).write(
        batch, ordered_deltas(rows, latest, batch, ["rating", "rating_int"], SeqBlocks.of(rows)))
    store_latest(rows, latest, batch)


def rating_deltas_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Append-only stream of signed rating changes."""
    run_dir = _run(spark, base_dir, ratings.TABLE, [{"deltas": lambda log, d: merge_sink(
        _rating_columns(ratings.valid_actions(log)), d, _append_deltas)}], run_dir)
    return _deltas(run_dir, spark).read().select("seq", "sign", *ratings.PAIR, "rating", "rating_int")


# The topics that publish each grouping's totals, and what they publish.
TOPICS = {
    "window": {"rating-counts-windowed": "count"},
    "rating": {"all-ratings-distribution": "count"},
    "user_id": {"user-rating-counts": "count", "user-rating-sums": "sum", "user-rating-averages": "average"},
    "book_id": {"book-rating-counts": "count", "book-rating-averages": "average"},
}


def topic_records(totals: DataFrame, *carry: str) -> DataFrame:
    """Rows of rating totals as text records: ``carry, topic, key, window_start, value``."""
    values = {"count": F.col("count"), "sum": nearest_long("sum"), "average": average(F.col("sum"), F.col("count"))}
    # Only names go through the generator; values are computed once behind it, in compiled code.
    published = F.coalesce(*[F.when(F.col("grouping") == grouping, F.array(*[
        F.struct(F.lit(topic).alias("topic"), F.lit(what).alias("_what")) for topic, what in topics.items()]))
        for grouping, topics in TOPICS.items()])
    value = F.coalesce(*[F.when(F.col("_what") == what, number_text(number)) for what, number in values.items()])
    in_window = F.col("grouping") == "window"
    start = F.when(in_window, F.col("window_start"))
    label = window_label(F.col("key"), start, start + F.expr(f"INTERVAL {ratings.WINDOW}"))
    rows = totals.select(*carry, F.when(in_window, label).otherwise(F.col("key")).alias("key"),
                         start.alias("window_start"), "count", "sum", F.inline(published))
    return rows.select(*carry, "topic", "key", "window_start", value.alias("value"))


def _history(run_dir: str, spark: SparkSession) -> BatchLog:
    return BatchLog(spark, output_dir(run_dir, "history"), RECORDS_SCHEMA)


def _append_history(rows: DataFrame, batch: int, run_dir: str) -> None:
    """Publish the totals after every single change, going on from the stored totals."""
    spark = rows.sparkSession
    latest, totals = LATEST_RATINGS.at(spark, run_dir), RATING_TOTALS.at(spark, run_dir)
    blocks = SeqBlocks.of(rows)
    deltas = ordered_deltas(rows, latest, batch, ["rating", "rating_int"], blocks).persist()
    steps = rating_steps(deltas, "sign", RATING_GROUPINGS, "seq", "sign").unionByName(
        window_steps(rows.withColumn("sign", F.lit(1)), "seq", "sign"))
    results = running_results(steps, totals, batch, ["seq", "sign"], ["count", "sum"], blocks)
    _history(run_dir, spark).write(batch, topic_records(results, "seq", "sign"))
    add_to_totals(totals, batch, steps.drop("seq", "sign"))
    store_latest(rows, latest, batch)
    deltas.unpersist()


def rating_stats_app_history(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every record that the rating-statistics job publishes: one per change and topic, not only a batch's last."""
    run_dir = _run(spark, base_dir, ratings.TABLE, [{"history": lambda log, d: merge_sink(
        ratings.valid_actions(log).select("seq", "ts", *ratings.PAIR, "rating", "rating_int"), d, _append_history)}],
        run_dir)
    return _history(run_dir, spark).read().drop("batch_id")


# ---------------------------------------------------------------- favourite colours

LATEST_COLOURS = Output("latest-colours", ["key"], "key STRING, value STRING, seq BIGINT")
COLOUR_COUNTS = Output("colour-counts", ["colour"], "colour STRING, count BIGINT")
COLOUR_CHANGELOG_SCHEMA = "seq BIGINT, key STRING, value STRING"


def _merge_colours(rows: DataFrame, batch: int, run_dir: str) -> None:
    """Take a user's old colour out of its count when they choose a new one."""
    latest = LATEST_COLOURS.at(rows.sparkSession, run_dir)
    changes = net_changes(rows, latest, batch, "seq", ["value"]).persist()
    latest.write(batch, latest_rows(changes))
    add_to_totals(COLOUR_COUNTS.at(rows.sparkSession, run_dir), batch, changes.filter("value IS NOT NULL").select(
        F.col("value").alias("colour"), F.col("change").cast("bigint").alias("count")))
    changes.unpersist()


def _colour_changelog(log: DataFrame) -> DataFrame:
    return colours.parse_choices(log).select("seq", F.col("user").alias("key"), F.col("colour").alias("value"))


def colour_counts_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Users per colour, retracting a user's old colour when they choose a new one."""
    run_dir = _run(spark, base_dir, colours.TABLE, [
        {"counts": lambda log, d: merge_sink(_colour_changelog(log), d, _merge_colours)}], run_dir)
    return COLOUR_COUNTS.read(spark, run_dir)


# ---------------------------------------------------------------- end-to-end applications

BINARY_COUNTS = Output("counts-output", ["key"], "key STRING, value BINARY")
TEXT_COUNTS = Output("counts-output", ["key"], "key STRING, value STRING")


def word_count_app_steps() -> list[Step]:
    """Word-count job: lines in, each word's count out as an 8-byte big-endian value."""
    def counts(log, d):
        rows = words.count_words(log)
        return update_sink(rows.select(F.col("word").alias("key"), long_to_bytes(F.col("count")).alias("value")),
                           d, BINARY_COUNTS)
    return [{"quarantine": lambda log, d: append_sink(words.rejected_lines(log), d, "rejected"), "counts": counts}]


def word_count_app(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """The word-count job run over a log; the last record written per word."""
    return BINARY_COUNTS.read(spark, _run(spark, base_dir, words.TABLE, word_count_app_steps(), run_dir))


def most_read_books_app_steps() -> list[Step]:
    """Most-read-books job: every action counted per book, published as text."""
    def counts(log, d):
        rows = ratings.book_action_totals(log)
        return update_sink(rows.select(F.col("book_id").alias("key"), number_text(F.col("count")).alias("value")),
                           d, TEXT_COUNTS)
    return [{"counts": counts}]


def most_read_books_app(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """The most-read-books job run over a log; the last record written per book."""
    return TEXT_COUNTS.read(spark, _run(spark, base_dir, ratings.TABLE, most_read_books_app_steps(), run_dir))


def favourite_colour_app_steps() -> list[Step]:
    """Favourite-colour job: choices published as a changelog keyed by user, read
    back as a table, users per colour published as 8-byte values."""
    def merge(rows: DataFrame, batch: int, run_dir: str) -> None:
        _merge_colours(rows, batch, run_dir)
        changed = COLOUR_COUNTS.at(rows.sparkSession, run_dir).changed_by(batch)
        BINARY_COUNTS.at(rows.sparkSession, run_dir).write(batch, changed.select(
            F.col("colour").alias("key"), long_to_bytes(F.col("count")).alias("value")))

    def counts(log, d):
        return merge_sink(changelog_stream(log.sparkSession, d, "colour-updates", COLOUR_CHANGELOG_SCHEMA), d, merge)

    return [{"quarantine": lambda log, d: append_sink(colours.rejected_lines(log), d, "rejected"),
             "updates": lambda log, d: append_sink(_colour_changelog(log), d, "colour-updates")},
            {"counts": counts}]


def favourite_colour_app(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """The favourite-colour job run over a log; the last record written per colour."""
    return BINARY_COUNTS.read(spark, _run(spark, base_dir, colours.TABLE, favourite_colour_app_steps(), run_dir))


BALANCES = Output("balances", ["key"], "key STRING, count BIGINT, balance DECIMAL(38,0), time BIGINT")
APPLIED = Output("applied-positions", ["block"], POSITIONS_SCHEMA)


def account_balance_app_steps() -> list[Step]:
    """Exactly-once balance job: each position folded once into count, balance and
    latest time per key, published as JSON; a re-run micro-batch replaces itself."""
    def merge(rows: DataFrame, batch: int, run_dir: str) -> None:
        spark = rows.sparkSession
        applied, totals = APPLIED.at(spark, run_dir), BALANCES.at(spark, run_dir)
        new = not_applied(rows, applied, batch).persist()
        mark_applied(new, applied, batch)
        add_to_totals(totals, batch, new.groupBy("key").agg(
            F.count(F.lit(1)).alias("count"), exact_sum(F.sum(exact_sum(F.col("amount")))).alias("balance"),
            F.max("time").alias("time")), maxima=("time",))
        value = to_json_object(("count", F.col("count") + accounts.INITIAL_COUNT), ("balance", nearest_long("balance")),
                               ("time", F.greatest("time", F.lit(accounts.TIME_FLOOR))))
        TEXT_COUNTS.at(spark, run_dir).write(batch, totals.changed_by(batch).select("key", value.alias("value")))
        new.unpersist()

    def balances(log, d):
        readable = accounts.decode_transactions(log).filter(F.col("reason").isNull())
        return merge_sink(readable.select("seq", "key", "amount", "time"), d, merge)

    def quarantine(log, d):
        bad = accounts.decode_transactions(log).filter(F.col("reason").isNotNull())
        return append_sink(bad.select("seq", "ts", "key", "value", "reason"), d, "rejected")

    return [{"quarantine": quarantine, "balances": balances}]


def account_balance_app(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """The balance job run over a log; the last record written per key."""
    return TEXT_COUNTS.read(spark, _run(spark, base_dir, accounts.TABLE, account_balance_app_steps(), run_dir))


RATING_RECORDS = Output("rating-records", ["topic", "key", "window_start"],
                        "topic STRING, key STRING, window_start TIMESTAMP, value STRING")
WINDOW_RECORDS = Output("window-records", RATING_RECORDS.keys, RATING_RECORDS.schema)
USER_RATINGS_SCHEMA = "seq BIGINT, key STRING, user_id STRING, book_id STRING, rating STRING, value STRING"


def rating_stats_app_steps() -> list[Step]:
    """Rating-statistics job: the user-ratings changelog, windowed action counts,
    and retracting counts, sums and averages per rating, user and book, each
    published as text records under its topic."""
    def publishing(merge, records: Output):
        def merge_and_publish(rows: DataFrame, batch: int, run_dir: str) -> None:
            merge(rows, batch, run_dir)
            changed = RATING_TOTALS.at(rows.sparkSession, run_dir).changed_by(batch)
            records.at(rows.sparkSession, run_dir).write(batch, topic_records(changed))
        return merge_and_publish

    def changelog(log, d):
        return append_sink(ratings.ratings_changelog(ratings.valid_actions(log)), d, "user-ratings")

    def windows(log, d):
        return merge_sink(ratings.valid_actions(log).select("rating", "ts"), f"{d}/windows",
                          publishing(_merge_windows, WINDOW_RECORDS))

    def totals(log, d):
        table = changelog_stream(log.sparkSession, d, "user-ratings", USER_RATINGS_SCHEMA)
        rows = table.withColumn("rating_int", truncate_to_long("rating"))
        return merge_sink(_rating_columns(rows), d, publishing(_merge_ratings(RATING_GROUPINGS), RATING_RECORDS))

    return [{"quarantine": lambda log, d: append_sink(ratings.rejected_actions(log), d, "rejected"),
             "changelog": changelog, "windows": windows},
            {"totals": totals}]


def rating_stats_app(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """The rating-statistics job run over a log; the last record per topic and key."""
    run_dir = _run(spark, base_dir, ratings.TABLE, rating_stats_app_steps(), run_dir)
    return RATING_RECORDS.read(spark, run_dir).unionByName(WINDOW_RECORDS.read(spark, f"{run_dir}/windows"))
