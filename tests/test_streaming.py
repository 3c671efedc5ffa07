"""Streaming forms equal their batch forms for any split of the log, and survive restarts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from ledgerline.plans import accounts, colours, ratings
from ledgerline.session import new_run_dir
from ledgerline.sources.logs import kafka_records, read_log_stream
from ledgerline.sources.stored import KeyedTable
from ledgerline.streaming import jobs
from ledgerline.streaming.runner import run_available, start_stages
from logs import at, make_log
from streams import grow, rows, write_tables
from test_golden import RATING_ROWS

# Re-ratings, a delete, a re-insert after delete and a delete of nothing for one pair.
CHURN_ROWS = RATING_ROWS + [
    (20, 70, None, '{"user_id":"u1","book_id":"b1","rating":null}'),
    (21, 71, None, '{"user_id":"u1","book_id":"b1","rating":3}'),
    (22, 72, None, '{"user_id":"u1","book_id":"b1","rating":3}'),
    (23, 73, None, '{"user_id":"u9","book_id":"b1"}'),
]


def test_retracting_streams_equal_batch(spark):
    base = write_tables(spark, rating_actions=CHURN_ROWS)
    for stream, batch, columns in [
            (jobs.ratings_distribution_stream, ratings.ratings_distribution, ["rating", "count"]),
            (jobs.user_rating_averages_stream, ratings.user_rating_averages, ["user_id", "average"]),
            (jobs.rating_deltas_stream, ratings.rating_deltas,
             ["seq", "sign", "user_id", "book_id", "rating", "rating_int"])]:
        assert rows(grow(spark, stream, ratings.TABLE, CHURN_ROWS, 3)[-1], columns) == rows(
            batch(spark, base), columns)


def test_windowed_and_colour_streams_equal_batch(spark):
    lines = [(0, 0, None, "ann,blue"), (1, 1, None, "bob,green"), (2, 2, None, "ann,red"), (3, 3, None, "bob,"),
             (4, 4, None, "cy,red"), (5, 5, None, None), (6, 6, None, "cy,blue"), (7, 7, None, "ann,red")]
    base = write_tables(spark, rating_actions=CHURN_ROWS, colour_lines=lines)
    columns = ["rating", "window_start", "window_end", "label", "count"]
    got = grow(spark, jobs.rating_counts_windowed_stream, ratings.TABLE, CHURN_ROWS, 2)[-1]
    assert rows(got, columns) == rows(ratings.rating_counts_windowed(spark, base), columns)
    got = grow(spark, jobs.colour_counts_stream, colours.TABLE, lines, 2)[-1]
    assert rows(got, ["colour", "count"]) == rows(colours.colour_counts(spark, base), ["colour", "count"])


def test_history_has_every_interim_result_for_any_split(spark):
    columns = ["seq", "sign", "topic", "key", "window_start", "value"]
    whole = rows(grow(spark, jobs.rating_stats_app_history, ratings.TABLE, CHURN_ROWS, 1)[-1], columns)
    assert rows(grow(spark, jobs.rating_stats_app_history, ratings.TABLE, CHURN_ROWS, 3)[-1], columns) == whole
    # Taking back the rating 3 and giving it again: the book's count falls, then rises.
    steps = [r for r in whole if r[0] == 22 and r[2] in ("book-rating-counts", "all-ratings-distribution")]
    low, high = ([int(r[5]) for r in steps if r[1] == sign] for sign in (-1, 1))
    assert len(steps) == 4 and [n + 1 for n in low] == high
    last = {}
    for r in sorted(whole, key=lambda r: r[:2]):
        last[r[2:5]] = r[5]
    final = jobs.rating_stats_app(spark, write_tables(spark, rating_actions=CHURN_ROWS)).collect()
    assert {(r.topic, r.key, r.window_start): r.value for r in final} == last


def test_scoreboard_is_revised_when_either_table_changes(spark):
    # Made-up actions: a rating, then an unreadable rating (an action only), then a re-rating.
    actions = [(0, 0, None, '{"user_id":"u","book_id":"b","rating":4}'),
               (1, 1, None, '{"user_id":"v","book_id":"b","rating":"good"}'),
               (2, 2, None, '{"user_id":"u","book_id":"b","rating":2}')]
    seen = grow(spark, jobs.book_scoreboard, ratings.TABLE, actions, 3)
    assert [tuple(r) for found in seen for r in found] == [("b", 1, 1, 4.0), ("b", 2, 1, 4.0), ("b", 3, 1, 2.0)]


def test_balance_app_counts_replays_once(spark):
    # Made-up transactions: a replayed position, a quoted amount and a keyless record.
    log = [
        (0, 0, "ann", '{"name":"ann","amount":10,"time":1000}'),
        (1, 1, "ann", '{"name":"ann","amount":30,"time":3000}'),
        (0, 2, "ann", '{"name":"ann","amount":10,"time":1000}'),
        (2, 3, "bob", '{"amount":"5","time":7}'),
        (3, 4, "bob", '{"amount":5,"time":7}'),
        (4, 5, None, '{"amount":99,"time":1}'),
    ]
    got = {r.key: r.value for r in grow(spark, jobs.account_balance_app, accounts.TABLE, log, 3)[-1]}
    assert got == {"ann": '{"count":3,"balance":40,"time":3000}', "bob": '{"count":3,"balance":10,"time":7}'}


def test_many_batches_are_one_scan(spark):
    table = KeyedTable(spark, new_run_dir(spark, "scan"), ["k"], "k BIGINT, v BIGINT", compact_every=6)
    for n in range(9):
        table.write(n, spark.range(n, n + 2).select(F.col("id").alias("k"), F.lit(n).cast("bigint").alias("v")))
    assert rows(table.read(), ["k", "v"]) == [(k, min(k, 8)) for k in range(10)]
    plan = table.before(9)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [k#") == 1
    assert "generation=1/data" in "".join(table.before(9).inputFiles())


def test_failure_between_write_and_commit_is_not_doubled(spark):
    base, run_dir, failures = write_tables(spark, rating_actions=CHURN_ROWS), new_run_dir(spark, "recovery"), [1]

    def flaky(log, d):
        def write(batch, n):
            jobs.BOOK_ACTIONS.at(batch.sparkSession, d).write(n, batch)
            if failures:
                failures.pop()
                raise RuntimeError("injected failure after the sink write")
        return ratings.book_action_totals(log).writeStream.outputMode("update").foreachBatch(write)

    log = read_log_stream(spark, f"{base}/rating_actions.parquet")
    with pytest.raises(Exception, match="injected failure"):
        run_available(log, run_dir, [{"counts": flaky}])
    run_available(log, run_dir, [{"counts": flaky}])
    expected = rows(ratings.book_action_counts(spark, base), ["book_id", "count"])
    assert rows(jobs.BOOK_ACTIONS.read(spark, run_dir), ["book_id", "count"]) == expected


def test_topic_partitions_read_in_any_order_give_the_same_ratings(spark):
    # Made-up actions of one topic: offsets repeat across partitions, and a pair's actions lie in both.
    schema = "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    body = lambda user, rating: f'{{"user_id":"{user}","book_id":"b","rating":{rating}}}'.encode()
    topic = [(None, body("ann", 4), 0, 0, at(10)), (None, body("ann", 2), 1, 0, at(5)),
             (None, body("bob", 3), 0, 1, at(1)), (None, body("bob", "null"), 1, 1, at(9)),
             (None, body("bob", 5), 0, 2, at(8)), (None, body("cy", 1), 0, 3, at(7)), (None, body("cy", 2), 1, 3, at(7)),
             (None, b"not json", 1, 2, at(3))]
    for seed in range(2):
        folder, run_dir = f"{new_run_dir(spark, 'topic')}/log", new_run_dir(spark, "topic-ratings")
        order = random.Random(seed).sample(topic, len(topic))
        for part in (order[:3], order[3:] + order[:1]):  # one record is delivered twice
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
            got = jobs.topic_ratings(kafka_records(spark.readStream.schema(schema).parquet(folder)), run_dir)
        assert rows(got, got.columns) == [("ann", "b", "4", 4, at(10), 0, 0), ("cy", "b", "2", 2, at(7), 1, 3)]
        assert {(r.partition, r.offset) for r in jobs.appended(spark, run_dir, "rejected").collect()} == {(1, 2)}


def test_app_runs_continuously_on_a_landing_folder(spark):
    run_dir = new_run_dir(spark, "continuous")
    make_log(spark, [(0, 0, None, "A a b"), (1, 1, None, None), (2, 2, None, "b  c")]).write.parquet(f"{run_dir}/lines")
    queries = start_stages(read_log_stream(spark, f"{run_dir}/lines"), run_dir, jobs.word_count_app_steps(), "1 second")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    got = {r.key: int.from_bytes(r.value, "big", signed=True) for r in jobs.BINARY_COUNTS.read(spark, run_dir).collect()}
    assert got == {"a": 2, "b": 2, "": 1, "c": 1}
    assert [r.seq for r in jobs.appended(spark, run_dir, "rejected").collect()] == [1]


def test_empty_log_gives_empty_results(spark):
    base = write_tables(spark, rating_actions=[])
    assert jobs.book_rating_counts_stream(spark, base).count() == 0
    assert jobs.rating_stats_app_history(spark, base).count() == 0


def test_watermark_drops_actions_older_than_a_day(spark):
    day = 86400
    # Made-up actions: the second half brings one action 2 days and one 12 hours behind.
    log = [(0, 0, None, '{"user_id":"u1","book_id":"b1","rating":4}'),
           (1, 2 * day, None, '{"user_id":"u2","book_id":"b1","rating":5}'),
           (10, 0 + 10, None, '{"user_id":"u3","book_id":"b1","rating":4}'),
           (11, 1.5 * day, None, '{"user_id":"u4","book_id":"b1","rating":3}')]
    got, unbounded = ({(r.rating, r.window_start): r["count"] for r in grow(spark, job, ratings.TABLE, log, 2)[-1]}
                      for job in (jobs.rating_counts_windowed_watermarked, jobs.rating_counts_windowed_stream))
    assert sum(unbounded.values()) == 4 and sum(got.values()) == 3
    assert got[("4", at(0))] == 1 and unbounded[("4", at(0))] == 2
