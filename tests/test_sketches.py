"""Approximate word jobs against brute-force exact counts."""

from __future__ import annotations

from ledgerline.operators.sketches import frequent_items
from ledgerline.plans import words


def test_frequent_words_meet_their_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    exact = {r.word: r["count"] for r in words.word_count(spark, base).collect()}
    total = sum(exact.values())
    est = {r.word: r.est_count for r in words.frequent_words_approx(spark, base).collect()}
    assert {w for w, c in exact.items() if c >= total / 1000} <= set(est)
    assert all(exact[w] >= total / 2000 and abs(c - exact[w]) <= total / 2000 for w, c in est.items())


def test_distinct_words_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    exact = words.word_count(spark, base).count()
    estimate = words.distinct_words_approx(spark, base).first().distinct_words
    assert abs(estimate - exact) <= 0.05 * exact


def test_small_summaries_keep_a_hot_token(spark):
    # One token holds a third of the stream; a thousand others appear once or twice.
    rows = [("hot",)] * 1000 + [(f"w{i}",) for i in range(1000)] + [(f"w{i}",) for i in range(1000)][:1000:2]
    tokens = spark.createDataFrame(rows, "word string").repartition(4)
    got = {r.word: r.est_count for r in frequent_items(tokens, "word", 0.2, k=10).collect()}
    assert got == {"hot": 1000}
