"""Rating statistics: readers' actions on books turned into current ratings and
self-correcting counts, sums and averages per rating value, user and book.

An action is JSON ``{"user_id", "book_id", "rating"}``; a NULL or absent
rating deletes the user's rating of that book.  The latest action per
(user_id, book_id) pair, by ``seq``, is the pair's current rating.  Pairs are
always identified by both texts; the joined ``user-book`` text is for output
only, since different pairs can share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.checks import readable
from ledgerline.functions.json import (
    expand_decoded,
    is_decimal_text,
    is_infinite_number,
    is_object,
    is_text_or_number,
    json_number,
    json_string,
    number_as_written,
    parse_object,
    truncate_to_long,
)
from ledgerline.functions.numeric import nearest_long
from ledgerline.functions.timefmt import dated_window_label, window_label
from ledgerline.operators.changelog import (
    average,
    live_group_stats,
    live_value_counts,
    read_as_table,
    signed_deltas,
)
from ledgerline.operators.keyed_scan import SeqBlocks, previous_values, running_totals
from ledgerline.session import store_table
from ledgerline.sources.logs import read_log

TABLE = "rating_actions"
PAIR = ["user_id", "book_id"]
WINDOW = "30 seconds"
# The rating group that deletes are counted under in windowed counts.
DELETE_RATING = "0"

RATING_PAYLOAD = "user_id STRING, book_id STRING, rating STRING"


# ---------------------------------------------------------------- decoding

def decode_actions(actions: DataFrame) -> DataFrame:
    """Decode every action once against the declared payload.

    Output: ``seq, ts, value, user_id, book_id, rating, rating_int, reason``
    where ``reason`` is NULL for a valid action and names the first problem
    otherwise.  Valid: a JSON object whose ``user_id`` and ``book_id`` are JSON
    strings or numbers and whose ``rating`` is absent, null, a number or a
    string holding a decimal number.
    """
    value = F.col("value")
    parsed = actions.select("seq", "ts", "value", parse_object(value, RATING_PAYLOAD).alias("_p"))
    decoded = expand_decoded(parsed, ["seq", "ts", "value"], [
        *[F.col(f"_p.{c}").alias(c) for c in (*PAIR, "rating")], is_object(F.col("_p")).alias("_object")])
    uid, bid, rating = F.col("user_id"), F.col("book_id"), F.col("rating")
    reason = (F.when(value.isNull(), F.lit("null value"))
              .when(~F.col("_object"), F.lit("not a JSON object"))
              .when(~is_text_or_number(value, "user_id", uid), F.lit("user_id missing or not a string or number"))
              .when(~is_text_or_number(value, "book_id", bid), F.lit("book_id missing or not a string or number"))
              .when(rating.isNotNull() & ~is_decimal_text(rating) & ~is_infinite_number(value, "rating", rating),
                    F.lit("rating not a number")))
    texts = [number_as_written(c).alias(c) for c in (*PAIR, "rating")]
    return decoded.select("seq", "ts", "value", *texts, truncate_to_long("rating").alias("rating_int"),
                          reason.alias("reason"))


def valid_actions(actions: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Valid actions: ``seq, ts, value, user_id, book_id, rating, rating_int``.

    Others are left out, or raise an error with ``on_error="fail"``.
    """
    return decode_actions(actions).filter(readable(F.col("reason"), on_error)).drop("reason")


def rejected_actions(actions: DataFrame) -> DataFrame:
    """Quarantine: actions the rating jobs cannot read, with the reason."""
    return (decode_actions(actions).filter(F.col("reason").isNotNull())
            .select("seq", "ts", "value", "reason"))


def counted_book_actions(actions: DataFrame) -> DataFrame:
    """Rows the all-actions book counts see: any JSON object with a string or
    number ``book_id``, whatever its user or rating.  ``seq, book_id``."""
    value = F.col("value")
    parsed = actions.select("seq", "value", parse_object(value, "book_id STRING").alias("_p"))
    bid = F.col("_p.book_id")
    ok = value.isNotNull() & is_object(F.col("_p")) & is_text_or_number(value, "book_id", bid)
    decoded = expand_decoded(parsed, ["seq", "value"], [bid.alias("book_id"), ok.alias("_ok")])
    return decoded.filter(F.col("_ok")).select(
        "seq", number_as_written("book_id").alias("book_id"))


# ---------------------------------------------------------------- changelog

def ratings_changelog(valid: DataFrame) -> DataFrame:
    """The user-ratings changelog: key ``user-book``, original JSON for an upsert,
    NULL for a delete."""
    return valid.select(
        "seq", F.concat(F.col("user_id"), F.lit("-"), F.col("book_id")).alias("key"),
        "user_id", "book_id", "rating",
        F.when(F.col("rating").isNotNull(), F.col("value")).alias("value"))


def current_rating_table(valid: DataFrame) -> DataFrame:
    """Latest valid action per pair, pairs whose latest action is a delete removed."""
    table = read_as_table(valid, PAIR, "seq", ["rating", "rating_int", "seq", "value"], present="rating")
    return table.select(*PAIR, "rating", "rating_int", "seq", "value")


def rating_deltas_of(valid: DataFrame, blocks: SeqBlocks) -> DataFrame:
    """Signed changes to grouped aggregates: ``seq, sign, user_id, book_id, rating, rating_int``."""
    needed = valid.select("seq", *PAIR, "rating", "rating_int")  # no payload goes through the ordered scan
    deltas = signed_deltas(needed, PAIR, "seq", blocks,
                           {"rating": F.col("rating"), "rating_int": F.col("rating_int")}, present="rating")
    return deltas.select("seq", "sign", *PAIR, "rating", "rating_int")


def change_kinds(valid: DataFrame, blocks: SeqBlocks) -> DataFrame:
    """Each action's effect on the current table: insert, update, delete or noop_delete."""
    with_prev = previous_values(valid.select("seq", *PAIR, "rating"), PAIR, "seq", blocks, {"rating": F.col("rating")})
    prev = F.col("previous.rating")
    rating = F.col("rating")
    kind = (F.when(prev.isNull() & rating.isNotNull(), "insert")
            .when(prev.isNotNull() & rating.isNotNull(), "update")
            .when(prev.isNotNull(), "delete")
            .otherwise("noop_delete"))
    return with_prev.select("seq", *PAIR, kind.alias("kind"), prev.alias("previous_rating"), "rating")


# ---------------------------------------------------------------- grouped outputs

def distribution(valid: DataFrame) -> DataFrame:
    """Current ratings per rating text; values that no longer occur stay at 0."""
    return live_value_counts(valid, PAIR, "seq", "rating").select("rating", "count")


def group_stats(valid: DataFrame, group: str) -> DataFrame:
    """Count, sum and average of current ratings per ``group`` (user_id or book_id)
    from one consistent state; groups emptied by deletes stay at 0 / 0.0."""
    stats = live_group_stats(valid, PAIR, group, "seq", F.col("rating"), F.col("rating_int"))
    return stats.select(group, "count", nearest_long("sum").alias("sum"), average(F.col("sum"), F.col("count")).alias("average"))


def windowed_counts(valid: DataFrame, window: str = WINDOW) -> DataFrame:
    """Actions per rating text (deletes under "0") per tumbling window of ``ts``, 30 seconds by default."""
    keyed = valid.select(F.coalesce(F.col("rating"), F.lit(DELETE_RATING)).alias("rating"), "ts")
    counts = (keyed.groupBy("rating", F.window("ts", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("count")))
    return counts.select("rating", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         window_label(F.col("rating"), F.col("w.start"), F.col("w.end")).alias("label"),
                         "count")


def dated_windowed_counts(valid: DataFrame, window: str = WINDOW) -> DataFrame:
    """``windowed_counts`` with the date in the label, so that no label occurs twice."""
    label = dated_window_label(F.col("rating"), F.col("window_start"), F.col("window_end"))
    return windowed_counts(valid, window).withColumn("label", label)


def key_collisions(valid: DataFrame) -> DataFrame:
    """Joined ``user-book`` texts shared by two or more distinct pairs."""
    keyed = valid.select(F.concat(F.col("user_id"), F.lit("-"), F.col("book_id")).alias("key"), *PAIR)
    per_pair = keyed.groupBy("key", *PAIR).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_pair.groupBy("key").agg(F.count(F.lit(1)).alias("pairs"), F.sum("n").cast("bigint").alias("actions"))
    return per_key.filter(F.col("pairs") >= 2)


def late_actions(valid: DataFrame, blocks: SeqBlocks) -> DataFrame:
    """Actions whose 30-second window had closed in stream time when they arrived.

    Stream time is the greatest ``ts`` of the valid actions before it in ``seq``
    order; a global ordered scan done in seq blocks.
    """
    micros = valid.select("seq", "ts", F.unix_micros("ts").alias("_us"))
    scanned = running_totals(micros, [], ["seq"], blocks, maxes={"_st": F.col("_us")}, inclusive=False)
    w_start = F.window("ts", WINDOW).start
    w_end = F.window("ts", WINDOW).end
    st = F.timestamp_micros(F.col("_st"))
    late = scanned.filter(F.col("_st").isNotNull() & (F.unix_micros(w_end) <= F.col("_st")))
    return late.select("seq", "ts", w_start.alias("window_start"), st.alias("stream_time"),
                       F.floor((F.col("_st") - F.col("_us")) / 1000).cast("bigint").alias("late_ms"))


def canonical_json(valid: DataFrame) -> DataFrame:
    """Each valid action re-encoded as ``{"user_id":U,"book_id":B,"rating":V}``."""
    text = F.concat(F.lit('{"user_id":'), json_string(F.col("user_id")),
                    F.lit(',"book_id":'), json_string(F.col("book_id")),
                    F.lit(',"rating":'), F.coalesce(json_number(F.col("rating")), F.lit("null")), F.lit("}"))
    return valid.select("seq", text.alias("json"))


def book_action_totals(actions: DataFrame) -> DataFrame:
    """All counted actions per book."""
    return counted_book_actions(actions).groupBy("book_id").agg(F.count(F.lit(1)).alias("count"))


def top_books(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` books with most actions, by count then book_id (code point order)."""
    top = book_action_totals(actions).orderBy(F.col("count").desc(), F.col("book_id").asc()).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("book_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "book_id", "count")


def top_rated(valid: DataFrame, n: int = 10, min_ratings: int = 5) -> DataFrame:
    """The ``n`` books with the highest current average among books with at least
    ``min_ratings`` current ratings, by average, then count, then book_id."""
    stats = group_stats(valid, "book_id").filter(F.col("count") >= min_ratings)
    order = [F.col("average").desc(), F.col("count").desc(), F.col("book_id").asc()]
    top = stats.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "book_id", "count", "average")


def book_action_history(actions: DataFrame, blocks: SeqBlocks) -> DataFrame:
    """Running action count per book after every counted action, in seq order."""
    counted = counted_book_actions(actions)
    scanned = running_totals(counted, ["book_id"], ["seq"], blocks, sums={"count": F.lit(1)})
    return scanned.select("seq", "book_id", F.col("count").cast("bigint").alias("count"))


def book_rater_history(deltas: DataFrame, blocks: SeqBlocks) -> DataFrame:
    """Per-book current-rater count after every signed change, in (seq, sign) order."""
    scanned = running_totals(deltas.select("seq", "sign", "book_id"), ["book_id"], ["seq", "sign"], blocks,
                             sums={"count": F.col("sign")})
    return scanned.select("seq", "sign", "book_id", F.col("count").cast("bigint").alias("count"))


# ---------------------------------------------------------------- jobs over a log folder

def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, base_dir, TABLE)


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_actions(_log(spark, base_dir))


def _blocks(spark: SparkSession, base_dir: str) -> SeqBlocks:
    return SeqBlocks.of(_log(spark, base_dir).select("seq"))


def rating_actions_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rating actions as typed rows."""
    return _valid(spark, base_dir).select("seq", "ts", *PAIR, "rating", "rating_int")


def rating_actions_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating actions that cannot be read, kept with a reason."""
    return rejected_actions(_log(spark, base_dir))


def user_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user-ratings changelog keyed by ``user-book``, written once as a table."""
    return store_table(ratings_changelog(_valid(spark, base_dir)), "user-ratings")


def current_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rating per (user_id, book_id)."""
    return current_rating_table(_valid(spark, base_dir))


def rating_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed rating changes, written once for the grouped results."""
    return store_table(rating_deltas_of(_valid(spark, base_dir), _blocks(spark, base_dir)), "rating-deltas")


def rating_change_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert / update / delete / noop_delete per action."""
    return change_kinds(_valid(spark, base_dir), _blocks(spark, base_dir))


def ratings_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings per rating text."""
    return distribution(_valid(spark, base_dir))


def user_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum and average of current ratings per user."""
    return group_stats(_valid(spark, base_dir), "user_id")


def book_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum and average of current ratings per book."""
    return group_stats(_valid(spark, base_dir), "book_id")


def user_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Books each user currently rates."""
    return user_rating_summary(spark, base_dir).select("user_id", "count")


def user_rating_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of each user's current truncated ratings."""
    return user_rating_summary(spark, base_dir).select("user_id", "sum")


def user_rating_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average current rating per user, 32-bit float."""
    return user_rating_summary(spark, base_dir).select("user_id", "average")


def book_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users currently rating each book."""
    return book_rating_summary(spark, base_dir).select("book_id", "count")


def book_rating_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of current truncated ratings per book."""
    return book_rating_summary(spark, base_dir).select("book_id", "sum")


def book_rating_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average current rating per book, 32-bit float."""
    return book_rating_summary(spark, base_dir).select("book_id", "average")


def rating_counts_windowed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions per rating per 30-second window, with label."""
    return windowed_counts(_valid(spark, base_dir))


def window_counts_per_day(spark: SparkSession, base_dir: str, window: str = WINDOW) -> DataFrame:
    """Actions per rating per window, with a label that carries the date."""
    return dated_windowed_counts(_valid(spark, base_dir), window)


def rating_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined keys shared by different pairs."""
    return key_collisions(_valid(spark, base_dir))


def late_rating_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions arriving after their window closed in stream time."""
    return late_actions(_valid(spark, base_dir), _blocks(spark, base_dir))


def canonical_rating_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid actions as canonical JSON text."""
    return canonical_json(_valid(spark, base_dir))


def book_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All actions per book."""
    return book_action_totals(_log(spark, base_dir))


def top_read_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten books with the most actions, ranked."""
    return top_books(_log(spark, base_dir))


def top_rated_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten best-rated books with at least five current ratings, ranked."""
    return top_rated(_valid(spark, base_dir))


def book_action_count_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running action count per book, per counted action."""
    return book_action_history(_log(spark, base_dir), _blocks(spark, base_dir))


def book_rating_count_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running current-rater count per book, per signed change."""
    blocks = _blocks(spark, base_dir)
    return book_rater_history(rating_deltas_of(_valid(spark, base_dir), blocks), blocks)
