"""Stored tables: merging a batch twice changes nothing; replays apply once."""

from __future__ import annotations

from ledgerline.plans import upserts
from ledgerline.session import new_run_dir
from ledgerline.sources.stored import Publisher, VersionedTable
from logs import make_log

# Made-up transactions for the tests.
TXNS = [
    (0, 0, "ann", '{"amount":10,"time":1000}'),
    (1, 1, "ann", '{"amount":30,"time":3000}'),
    (2, 2, "bob", '{"amount":5,"time":7}'),
]


def test_balance_merges_apply_each_position_once(spark):
    table = VersionedTable(spark, new_run_dir(spark, "t-balances"), upserts.BALANCES_SCHEMA, extra_schema="seq BIGINT")
    batch_a = make_log(spark, TXNS[:2])
    # A replay of position 1 lands in the next batch together with a new position.
    batch_b = make_log(spark, [TXNS[1], TXNS[2]])
    assert upserts.merge_balance_batch(table, "a", batch_a)
    assert upserts.merge_balance_batch(table, "b", batch_b)
    assert not upserts.merge_balance_batch(table, "b", batch_b)
    got = {r.key: (r["count"], r.balance, r.time) for r in table.current().collect()}
    assert got == {"ann": (3, 40, 3000), "bob": (2, 5, 7)}


def test_rating_merges_delete_and_restore(spark):
    table = VersionedTable(spark, new_run_dir(spark, "t-ratings"), upserts.CURRENT_RATINGS_SCHEMA)
    upserts.merge_rating_batch(table, "1", make_log(spark, [(0, 0, None, '{"user_id":"u","book_id":"b","rating":4}')]))
    upserts.merge_rating_batch(table, "2", make_log(spark, [(1, 1, None, '{"user_id":"u","book_id":"b"}')]))
    assert table.current().count() == 0
    upserts.merge_rating_batch(table, "3", make_log(spark, [(2, 2, None, '{"user_id":"u","book_id":"b","rating":2}')]))
    upserts.merge_rating_batch(table, "1", make_log(spark, [(0, 0, None, '{"user_id":"u","book_id":"b","rating":4}')]))
    assert [(r.rating, r.seq) for r in table.current().collect()] == [("2", 2)]


def test_publishing_retries_replace_and_never_duplicate(spark):
    publisher = Publisher(spark, new_run_dir(spark, "t-publish"), "seq BIGINT, ts TIMESTAMP, key STRING, value STRING")
    log = make_log(spark, TXNS + [TXNS[0]])
    publisher.publish(0, log.filter("seq <= 1"))
    publisher.publish(1, log)
    publisher.publish(0, log.filter("seq <= 1"))
    assert sorted(r.seq for r in publisher.published().collect()) == [0, 1, 2]
