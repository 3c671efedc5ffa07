"""Ordered scans over many blocks return exactly what a scan over one block returns."""

from __future__ import annotations

import pytest

from compare import rows_of
from ledgerline.operators.keyed_scan import SeqBlocks
from ledgerline.plans import accounts, colours, ratings
from ledgerline.sources.logs import read_log


def _same(a, b) -> bool:
    cols = a.columns
    return (rows_of([r.asDict() for r in a.collect()], cols)
            == rows_of([r.asDict() for r in b.select(*cols).collect()], cols))


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def test_rating_scans(spark, base):
    log = read_log(spark, base, ratings.TABLE)
    one, many = SeqBlocks.of(log.select("seq")), SeqBlocks.of(log.select("seq"), min_block_rows=500)
    assert len(one.starts) == 1 and len(many.starts) > 10
    valid = ratings.valid_actions(log)
    assert _same(ratings.rating_deltas_of(valid, one), ratings.rating_deltas_of(valid, many))
    assert _same(ratings.late_actions(valid, one), ratings.late_actions(valid, many))
    assert _same(ratings.book_action_history(log, one), ratings.book_action_history(log, many))


def test_hot_key_scans(spark, base):
    # Three colours and one house account: each key holds a large share of its log.
    lines = read_log(spark, base, colours.TABLE)
    one, many = SeqBlocks.of(lines.select("seq")), SeqBlocks.of(lines.select("seq"), min_block_rows=100)
    choices = colours.parse_choices(lines)
    assert _same(colours.colour_history(colours.colour_deltas_of(choices, one), one),
                 colours.colour_history(colours.colour_deltas_of(choices, many), many))
    txns_log = read_log(spark, base, accounts.TABLE)
    one, many = SeqBlocks.of(txns_log.select("seq")), SeqBlocks.of(txns_log.select("seq"), min_block_rows=100)
    txns = accounts.transactions(txns_log)
    assert _same(accounts.balance_history(txns, one), accounts.balance_history(txns, many))


def test_a_far_off_position_leaves_blocks_balanced(spark):
    log = spark.range(1800).select("id").union(spark.sql("SELECT 1000000000000 AS id"))
    sizes = log.groupBy(SeqBlocks.of(log, "id", min_block_rows=300).column("id").alias("block")).count().collect()
    assert len(sizes) >= 6 and max(r["count"] for r in sizes) <= 400


def test_blocks_follow_the_order(spark):
    log = spark.range(-5000, 5000).selectExpr("id * abs(id) AS id")
    blocks = SeqBlocks.of(log, "id", min_block_rows=50)
    assert blocks.pieces > 1
    numbers = [r["block"] for r in log.orderBy("id").select(blocks.column("id").alias("block")).collect()]
    assert numbers == sorted(numbers) and len(set(numbers)) > 64


def test_blocks_of_an_empty_log(spark):
    assert SeqBlocks.of(spark.range(0), "id").starts == (0,)
