"""Hand-worked cases covering each edge case of the jobs in a few rows."""

from __future__ import annotations

import pytest

from ledgerline.functions.encode import bytes_to_long, long_to_bytes
from ledgerline.operators.keyed_scan import SeqBlocks
from ledgerline.plans import accounts, colours, ratings, words
from logs import make_log
from pyspark.sql import functions as F

# Made-up rating actions for the tests.
RATING_ROWS = [
    (0, 1, None, '{"user_id":"u1","book_id":"b1","rating":5}'),
    (1, 10, None, '{"user_id":"u2","book_id":"b1","rating":3}'),
    (2, 29.999, None, '{"user_id":"u1","book_id":"b2","rating":4}'),
    (3, 30, None, '{"user_id":"u1","book_id":"b1","rating":2}'),
    (4, 45, None, '{"user_id":"u2","book_id":"b1","rating":null}'),
    (5, 50, None, '{"user_id":"u3","book_id":"b3"}'),
    (6, 5, None, '{"user_id":"u1","book_id":"b3","rating":4}'),
    (7, 61, None, '{"user_id":"u4","book_id":"b2","rating":4.5}'),
    # Made-up corrupted rows for the test: each is quarantined, not fatal.
    (8, 62, None, None),
    (9, 63, None, '{oops'),
    (10, 64, None, '[{"user_id":"u1","book_id":"b1","rating":1}]'),
    (11, 65, None, '{"book_id":"b1","rating":3}'),
    (12, 66, None, '{"user_id":"u1","book_id":"b1","rating":"good"}'),
    (13, 67, None, '{"user_id":true,"book_id":"b1","rating":1}'),
    (14, 68, None, '{"user_id":"u5","book_id":"b9","rating":""}'),
]


@pytest.fixture()
def rating_log(spark):
    return make_log(spark, RATING_ROWS)


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_rating_decode_splits_valid_and_rejected(rating_log):
    valid = ratings.valid_actions(rating_log)
    rejected = ratings.rejected_actions(rating_log)
    assert sorted(r.seq for r in valid.collect()) == list(range(8))
    assert sorted(r.seq for r in rejected.collect()) == list(range(8, 15))
    assert _as_dict(valid, "seq", "rating")[7] == "4.5"
    assert _as_dict(valid, "seq", "rating_int")[7] == 4


def test_book_action_counts_count_every_readable_book(rating_log):
    # Rows 11-14 carry a readable book_id though the rating jobs reject them; row 10 is an array.
    assert _as_dict(ratings.book_action_totals(rating_log), "book_id", "count") == {
        "b1": 7, "b2": 2, "b3": 2, "b9": 1}


def test_current_table_and_distribution(rating_log):
    valid = ratings.valid_actions(rating_log)
    table = {(r.user_id, r.book_id): r.rating for r in ratings.current_rating_table(valid).collect()}
    assert table == {("u1", "b1"): "2", ("u1", "b2"): "4", ("u1", "b3"): "4", ("u4", "b2"): "4.5"}
    assert _as_dict(ratings.distribution(valid), "rating", "count") == {"2": 1, "3": 0, "4": 2, "4.5": 1, "5": 0}


def test_user_and_book_stats_keep_emptied_groups(rating_log):
    valid = ratings.valid_actions(rating_log)
    users = {r.user_id: (r["count"], r["sum"], round(r.average, 6)) for r in ratings.group_stats(valid, "user_id").collect()}
    assert users == {"u1": (3, 10, round(10 / 3, 6)), "u2": (0, 0, 0.0), "u4": (1, 4, 4.0)}
    books = {r.book_id: (r["count"], r.average) for r in ratings.group_stats(valid, "book_id").collect()}
    assert books == {"b1": (1, 2.0), "b2": (2, 4.0), "b3": (1, 4.0)}


def test_windowed_counts_and_labels(rating_log):
    got = {r.label: r["count"] for r in ratings.windowed_counts(ratings.valid_actions(rating_log)).collect()}
    assert got == {"[5:00:00:00/00:00:30]": 1, "[3:00:00:00/00:00:30]": 1, "[4:00:00:00/00:00:30]": 2,
                   "[2:00:00:30/00:01:00]": 1, "[0:00:00:30/00:01:00]": 2, "[4.5:00:01:00/00:01:30]": 1}


@pytest.mark.parametrize("min_block_rows", [1, 3, 1 << 20])
def test_deltas_and_kinds_do_not_depend_on_blocks(spark, rating_log, min_block_rows):
    blocks = SeqBlocks.of(rating_log, min_block_rows=min_block_rows)
    valid = ratings.valid_actions(rating_log)
    deltas = sorted((r.seq, r.sign, r.user_id, r.book_id, r.rating) for r in ratings.rating_deltas_of(valid, blocks).collect())
    assert deltas == [
        (0, 1, "u1", "b1", "5"), (1, 1, "u2", "b1", "3"), (2, 1, "u1", "b2", "4"),
        (3, -1, "u1", "b1", "5"), (3, 1, "u1", "b1", "2"), (4, -1, "u2", "b1", "3"),
        (6, 1, "u1", "b3", "4"), (7, 1, "u4", "b2", "4.5")]
    kinds = _as_dict(ratings.change_kinds(valid, blocks), "seq", "kind")
    assert kinds == {0: "insert", 1: "insert", 2: "insert", 3: "update", 4: "delete", 5: "noop_delete",
                     6: "insert", 7: "insert"}
    history = sorted((r.seq, r.sign, r.book_id, r["count"]) for r in
                     ratings.book_rater_history(ratings.rating_deltas_of(valid, blocks), blocks).collect())
    assert history[-1] == (7, 1, "b2", 2)
    assert (3, -1, "b1", 1) in history and (3, 1, "b1", 2) in history and (4, -1, "b1", 1) in history


def test_late_actions(rating_log):
    valid = ratings.valid_actions(rating_log)
    late = ratings.late_actions(valid, SeqBlocks.of(rating_log, min_block_rows=2)).collect()
    # seq 6 (00:00:05) arrives after stream time 00:00:50 has closed its window.
    assert [(r.seq, r.late_ms) for r in late] == [(6, 45000)]


def test_key_collisions_keep_pairs_apart(spark):
    log = make_log(spark, [(0, 0, None, '{"user_id":"a-b","book_id":"c","rating":1}'),
                           (1, 1, None, '{"user_id":"a","book_id":"b-c","rating":5}')])
    valid = ratings.valid_actions(log)
    assert [(r.key, r.pairs, r.actions) for r in ratings.key_collisions(valid).collect()] == [("a-b-c", 2, 2)]
    assert ratings.current_rating_table(valid).count() == 2


def test_canonical_json_escapes(spark):
    # Made-up ids with a quote, a backslash and a control character.
    log = make_log(spark, [(0, 0, None, '{"book_id":7,"user_id":"q\\"\\\\\\u0001","rating":"4","x":1}')])
    got = ratings.canonical_json(ratings.valid_actions(log)).collect()[0].json
    assert got == '{"user_id":"q\\"\\\\\\u0001","book_id":"7","rating":4}'


def test_word_tokens_follow_single_space_split(spark):
    log = make_log(spark, [(0, 0, None, "Spark streams spark"), (1, 1, None, "a  b "), (2, 2, None, " A"),
                           (3, 3, None, ""), (4, 4, None, "   "), (5, 5, None, "b,\tb"), (6, 6, None, None),
                           (7, 7, None, "ΟΔΟΣ İ")])
    counts = _as_dict(words.count_words(log), "word", "count")
    assert counts == {"spark": 2, "streams": 1, "a": 2, "b": 1, "": 3, "b,\tb": 1, "οδος": 1, "i̇": 1}
    assert [r.seq for r in words.rejected_lines(log).collect()] == [6]


def test_colour_choices(spark):
    log = make_log(spark, [(0, 0, None, "ann,blue"), (1, 1, None, "bob,green"), (2, 2, None, "ann,red"),
                           (3, 3, None, "cy,red,extra"), (4, 4, None, "bob,yellow"), (5, 5, None, "dee,Red"),
                           (6, 6, None, "dee, red"), (7, 7, None, "nocomma"), (8, 8, None, "a,b"),
                           (9, 9, None, ",red"), (10, 10, None, "bob,"), (11, 11, None, ",,,,"),
                           (12, 12, None, None), (13, 13, None, "eve,red\r")])
    choices = colours.parse_choices(log)
    assert sorted(r.seq for r in choices.collect()) == [0, 1, 2, 3, 9]
    assert _as_dict(colours.counts_per_colour(choices), "colour", "count") == {"red": 3, "green": 1, "blue": 0}
    assert sorted(r.seq for r in colours.rejected_lines(log).collect()) == [10, 11, 12]


def test_account_balances(spark):
    # Made-up transactions, including a replay, a keyless and a corrupted record.
    log = make_log(spark, [
        (0, 0, "ann", '{"name":"ann","amount":10,"time":1000}'),
        (1, 1, "bob", '{"name":"bob","amount":5,"time":2000}'),
        (2, 2, "ann", '{"name":"ann","amount":30,"time":3000}'),
        (2, 2, "ann", '{"name":"ann","amount":30,"time":3000}'),
        (3, 3, "ann", '{"name":"ann","amount":-15,"time":2500}'),
        (4, 4, None, '{"name":"ann","amount":99,"time":4000}'),
        (5, 5, "bob", '{"name":"cy","amount":7.9,"time":1500}'),
        (6, 6, "bob", '{"amount":"45","time":true}'),
        (7, 7, "bob", '{"amount":true,"time":-5}'),
        (8, 8, "bob", '{"name":"bob","time":1}'),
        (9, 9, "bob", '{oops'),
    ])
    txns = accounts.transactions(log)
    got = {r.key: (r["count"], r.balance, r.time) for r in accounts.balances(txns).collect()}
    assert got == {"ann": (4, 25, 3000), "bob": (5, 58, 2000)}
    history = [(r.seq, r["count"], r.balance, r.time) for r in
               accounts.balance_history(txns, SeqBlocks.of(log, min_block_rows=2)).orderBy("seq").collect()
               if r.key == "ann"]
    assert history == [(0, 2, 10, 1000), (2, 3, 40, 3000), (3, 4, 25, 3000)]
    assert sorted(r.seq for r in accounts.rejected_transactions(log).collect()) == [8, 9]
    assert [(r.seq, r.copies) for r in accounts.replays(log).collect()] == [(2, 2)]


def test_long_bytes_round_trip(spark):
    df = spark.createDataFrame([(0,), (1,), (-1,), (2 ** 40,), (-(2 ** 63),)], "n bigint")
    out = df.select("n", long_to_bytes(F.col("n")).alias("b")).select("n", "b", bytes_to_long(F.col("b")).alias("m"))
    for r in out.collect():
        assert r.n == r.m and len(r.b) == 8
        assert int.from_bytes(r.b, "big", signed=True) == r.n


def test_window_length_is_a_parameter(spark):
    valid = ratings.valid_actions(make_log(spark, [
        (i, 40 * i, None, '{"user_id":"u1","book_id":"b1","rating":4}') for i in range(3)]))
    counts = ratings.windowed_counts(valid, "1 minute").collect()
    assert sorted((r.label, r["count"]) for r in counts) == [("[4:00:00:00/00:01:00]", 2), ("[4:00:01:00/00:02:00]", 1)]
