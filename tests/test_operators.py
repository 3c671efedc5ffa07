"""Reusable operators on small hand-built frames."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from ledgerline.functions.text import split_on_space
from ledgerline.operators import changelog, records
from ledgerline.operators.keyed_scan import SeqBlocks
from ledgerline.plans import ratings
from logs import at, make_log
from test_golden import RATING_ROWS


def test_record_operators(spark):
    df = spark.createDataFrame([(1, "a b", "x"), (2, None, "y"), (3, "", "z")], "seq long, value string, key string")
    assert records.keep_where(df, F.col("value").contains("a")).count() == 1
    assert records.keep_in_set(df, "key", ["x", "z"]).count() == 2
    assert records.select_key(df, F.upper("key")).where("key = 'X'").count() == 1
    assert [r.value for r in records.map_values(df, F.length("value")).orderBy("seq").collect()] == [3, None, 0]
    assert [r.value for r in records.table_map_values(df, F.upper("value")).orderBy("seq").collect()] == ["A B", None, ""]
    assert records.map_key_value(df, F.col("key"), F.col("seq"), keep=["seq"]).columns == ["seq", "key", "value"]
    exploded = records.flat_map_values(df.filter("value is not null"), split_on_space(F.col("value")), position="pos")
    assert sorted((r.seq, r.pos, r.value) for r in exploded.collect()) == [(1, 0, "a"), (1, 1, "b"), (3, 0, "")]
    assert records.to_tombstone(df, F.col("seq") > 1).filter("value is null").count() == 2
    assert {r.key: r["count"] for r in records.stream_count(df, "key").collect()} == {"x": 1, "y": 1, "z": 1}


def test_fold_and_tumbling_count(spark):
    df = spark.createDataFrame([("a", 5, -3, at(1)), ("a", -2, 9, at(31)), ("b", 1, -1, at(29.999))],
                               "key string, amount long, time long, ts timestamp")
    folded = {r.key: (r["count"], r.balance, r.time) for r in records.stream_fold(df, "key", "amount", "time").collect()}
    assert folded == {"a": (3, 3, 9), "b": (2, 1, 0)}
    windows = sorted((r.key, r.window_start.second, r["count"]) for r in records.tumbling_count(df, "key", "ts").collect())
    assert windows == [("a", 0, 1), ("a", 30, 1), ("b", 0, 1)]


def test_summing_deltas_equals_live_group_stats(spark):
    log = make_log(spark, RATING_ROWS)
    valid = ratings.valid_actions(log)
    deltas = ratings.rating_deltas_of(valid, SeqBlocks.of(log, min_block_rows=2))
    summed = changelog.sum_deltas(deltas, ["user_id"], {"count": None, "sum": F.col("rating_int")})
    stats = changelog.live_group_stats(valid, ratings.PAIR, "user_id", "seq", F.col("rating"), F.col("rating_int"))
    def as_dict(df):
        return {r.user_id: (r["count"], r["sum"]) for r in df.collect()}

    assert as_dict(summed) == as_dict(stats)
    by_value = changelog.sum_deltas(deltas, ["rating"], {"count": None})
    assert {r.rating: r["count"] for r in by_value.collect()} == {
        r.rating: r["count"] for r in changelog.live_value_counts(valid, ratings.PAIR, "seq", "rating").collect()}


def test_table_join_and_read_as_table(spark):
    log = spark.createDataFrame([(1, "k", "a"), (2, "k", None), (3, "j", "b"), (4, "j", "c")],
                                "seq long, key string, value string")
    table = changelog.read_as_table(log, ["key"], "seq", ["value"], present="value")
    assert [(r.key, r.value) for r in table.collect()] == [("j", "c")]
    other = spark.createDataFrame([("j", 1)], "key string, n int")
    assert changelog.table_join(table, other, ["key"]).collect()[0].n == 1
