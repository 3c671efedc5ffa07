"""Streaming jobs against hand-worked results."""

from __future__ import annotations

import pytest

from ledgerline.streaming import jobs
from logs import at
from streams import grow, rows, write_tables


def _action(seq: int, seconds: int, user: str, book: str, rating: str) -> tuple:
    return seq, seconds, None, f'{{"user_id":"{user}","book_id":"{book}","rating":{rating}}}'


# Made-up actions: u1 rates b1 again, u2 takes its only rating back, one record is unreadable.
ACTIONS = [
    _action(0, 0, "u1", "b1", "4"),
    _action(1, 10, "u1", "b2", "2"),
    _action(2, 20, "u2", "b1", "5"),
    _action(3, 40, "u1", "b1", "3"),
    _action(4, 50, "u2", "b1", "null"),
    (5, 55, None, "not json"),
]


@pytest.fixture(scope="module")
def base(spark):
    return write_tables(spark, rating_actions=ACTIONS, colour_lines=[
        (0, 0, None, "ann,blue"), (1, 1, None, "bob,green"), (2, 2, None, "ann,red"), (3, 3, None, "cy,pink")],
        text_lines=[(0, 0, None, "A a b"), (1, 1, None, "b B"), (2, 2, None, None)])


def test_rating_statistics(spark, base):
    got = {(r.topic, r.key, r.window_start): r.value
           for r in grow(spark, jobs.rating_stats_app, "rating_actions", ACTIONS, 2)[-1]}
    expected = {
        "all-ratings-distribution": {"4": "0", "2": "1", "5": "0", "3": "1"},
        "user-rating-counts": {"u1": "2", "u2": "0"},
        "user-rating-sums": {"u1": "5", "u2": "0"},
        "user-rating-averages": {"u1": "2.5", "u2": "0.0"},
        "book-rating-counts": {"b1": "1", "b2": "1"},
        "book-rating-averages": {"b1": "3.0", "b2": "2.0"},
    }
    first, second = ("00:00:00/00:00:30", at(0)), ("00:00:30/00:01:00", at(30))
    windows = {("rating-counts-windowed", f"[{rating}:{label}]", start): "1"
               for rating, (label, start) in [("4", first), ("2", first), ("5", first), ("3", second), ("0", second)]}
    assert got == windows | {
        (topic, key, None): value for topic, values in expected.items() for key, value in values.items()}


def test_user_and_book_statistics(spark, base):
    assert rows(jobs.user_rating_counts_stream(spark, base), ["user_id", "count"]) == [("u1", 2), ("u2", 0)]
    assert rows(jobs.user_rating_sums_stream(spark, base), ["user_id", "sum"]) == [("u1", 5), ("u2", 0)]
    assert rows(jobs.book_rating_counts_stream(spark, base), ["book_id", "count"]) == [("b1", 1), ("b2", 1)]
    assert rows(jobs.book_rating_averages_stream(spark, base), ["book_id", "average"]) == [("b1", 3.0), ("b2", 2.0)]


def test_book_scoreboard(spark, base):
    assert rows(jobs.book_scoreboard(spark, base), ["book_id", "actions", "ratings", "average"]) == [
        ("b1", 4, 1, 3.0), ("b2", 1, 1, 2.0)]


def test_actions_per_book(spark, base):
    assert rows(jobs.book_action_counts_stream(spark, base), ["book_id", "count"]) == [("b1", 4), ("b2", 1)]
    assert rows(jobs.most_read_books_app(spark, base), ["key", "value"]) == [("b1", "4"), ("b2", "1")]


def test_rating_changelog(spark, base):
    rows = jobs.user_ratings_stream(spark, base).collect()
    assert sorted((r.seq, r.key, r.rating) for r in rows) == [
        (0, "u1-b1", "4"), (1, "u1-b2", "2"), (2, "u2-b1", "5"), (3, "u1-b1", "3"), (4, "u2-b1", None)]
    assert [r.seq for r in rows if r.value is None] == [4]


def test_favourite_colours(spark, base):
    assert rows(jobs.colour_updates_stream(spark, base), ["seq", "user", "colour"]) == [
        (0, "ann", "blue"), (1, "bob", "green"), (2, "ann", "red")]
    counts = {r.key: int.from_bytes(r.value, "big") for r in jobs.favourite_colour_app(spark, base).collect()}
    assert counts == {"blue": 0, "green": 1, "red": 1}


def test_words(spark, base):
    assert rows(jobs.word_count_stream(spark, base), ["word", "count"]) == [("a", 2), ("b", 3)]
