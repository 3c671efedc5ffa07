"""Every job that has reference SQL returns exactly the SQL's rows at sf0.01."""

from __future__ import annotations

import pytest

from compare import compare, duck_connection
from ledgerline.plans import (accounts, accounts_sql, colours, colours_sql, quality, quality_sql, ratings, ratings_sql,
                              upserts, words, words_sql)

CASES = [
    (ratings, ratings_sql, ["rating_actions_decoded", "rating_actions_rejected", "user_ratings", "current_ratings",
                            "rating_deltas", "rating_change_kinds", "ratings_distribution", "user_rating_counts",
                            "user_rating_sums", "user_rating_averages", "user_rating_summary", "book_rating_counts",
                            "book_rating_sums", "book_rating_averages", "book_rating_summary",
                            "rating_counts_windowed", "window_counts_per_day", "rating_key_collisions", "late_rating_actions",
                            "canonical_rating_json", "book_action_counts", "top_read_books", "top_rated_books",
                            "book_action_count_history", "book_rating_count_history"]),
    (colours, colours_sql, ["colour_updates", "colour_lines_rejected", "current_colours", "colour_counts",
                            "colour_deltas", "colour_count_history"]),
    (words, words_sql, ["word_tokens", "word_count", "text_lines_rejected"]),
    (quality, quality_sql, ["quarantine_summary", "strict_run_check"]),
    (accounts, accounts_sql, ["transactions_decoded", "transactions_rejected", "account_balances",
                              "account_balance_history", "daily_account_statements", "late_transaction_times",
                              "transaction_replays", "json_field_or_default"]),
]
PARAMS = [(mod, getattr(sqlmod, name.upper() + "_SQL"), name) for mod, sqlmod, names in CASES for name in names]
UPSERTS = [("current_ratings_upsert", ratings_sql.CURRENT_RATINGS_SQL),
           ("account_balances_upsert", accounts_sql.ACCOUNT_BALANCES_SQL),
           ("word_count_upsert", words_sql.WORD_COUNT_SQL),
           ("transaction_publish", accounts_sql.TRANSACTION_PUBLISH_SQL)]


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def con(base):
    return duck_connection(base)


@pytest.mark.parametrize("mod,sql,name", PARAMS, ids=[p[2] for p in PARAMS])
def test_job_equals_reference_sql(spark, base, con, mod, sql, name):
    ok, msg = compare(getattr(mod, name)(spark, base), con, sql)
    assert ok, msg


@pytest.mark.parametrize("name,sql", UPSERTS, ids=[u[0] for u in UPSERTS])
def test_stored_table_equals_reference_sql(spark, base, con, name, sql):
    ok, msg = compare(getattr(upserts, name)(spark, base, batches=3), con, sql)
    assert ok, msg
