"""Strict decoding, daily statements and late times against hand-worked rows."""

from __future__ import annotations

import datetime

import pytest

from ledgerline.operators.keyed_scan import SeqBlocks
from ledgerline.plans import accounts, colours, quality, ratings, words
from logs import make_log

HOUR = 3600


def _txn(seq: int, seconds: int, amount: int, time: int) -> tuple:
    return seq, seconds, "ann", f'{{"name":"ann","amount":{amount},"time":{time}}}'


@pytest.mark.parametrize("decode,good,bad", [
    (ratings.valid_actions, '{"user_id":"u","book_id":"b","rating":1}', "not json"),
    (colours.parse_choices, "ann,blue", "ann,,"),
    (words.tokenize, "word", None),
    (accounts.transactions, '{"amount":1,"time":1}', "[]"),
])
def test_strict_run_stops_at_an_unreadable_record(spark, decode, good, bad):
    clean, mixed = make_log(spark, [(0, 0, "k", good)]), make_log(spark, [(0, 0, "k", good), (1, 1, "k", bad)])
    assert decode(clean, on_error="fail").count() == 1
    with pytest.raises(Exception, match="seq 1"):
        decode(mixed, on_error="fail").collect()
    assert decode(mixed).count() == 1


def test_strict_stops(spark):
    log = make_log(spark, [(s, s, None, None if s == 3 else "x") for s in (5, 3, 1, 1, 2)])
    empty = log.limit(0)
    got = quality.strict_stops({"a": log, "b": log, "c": empty},
                               {"a": words.rejected_lines(log), "b": words.rejected_lines(empty)}).collect()
    assert sorted(tuple(r) for r in got) == [("a", 3, 2), ("b", None, 4), ("c", None, 0)]


def test_daily_statements_carry_the_balance_on(spark):
    log = make_log(spark, [_txn(0, 0, 10, 0), _txn(1, 25 * HOUR, -4, 0), _txn(2, HOUR, -3, 0), _txn(2, HOUR, -3, 0)])
    got = sorted(tuple(r)[1:] for r in accounts.daily_statements(accounts.transactions(log)).collect())
    day = got[0][0]
    assert got == [(day, 2, 0, 10, 3, 7), (day + datetime.timedelta(days=1), 1, 7, 0, 4, 3)]


def test_late_times_name_the_latest_time_held(spark):
    first = make_log(spark, [_txn(0, 0, 1, 0)]).selectExpr("unix_millis(ts)").first()[0]
    log = make_log(spark, [_txn(0, 0, 1, first), _txn(1, HOUR, 1, first), _txn(2, HOUR, 1, first - 1),
                           _txn(3, 0, 1, -(1 << 63))])
    got = accounts.late_times(accounts.transactions(log), SeqBlocks.of(log.select("seq"))).collect()
    assert sorted((r.seq, r.behind_ms, r.latest_time) for r in got) == [
        (2, HOUR * 1000 + 1, first), (3, (1 << 63) - 1, first)]
