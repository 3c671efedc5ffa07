"""Physical plans: batch jobs stay in the JVM and scans read only what they need."""

from __future__ import annotations

import re

import pytest

from ledgerline.plans import accounts, colours, ratings, words

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")

JVM_ONLY = [ratings.rating_actions_decoded, ratings.current_ratings, ratings.rating_deltas,
            ratings.ratings_distribution, ratings.user_rating_summary, ratings.book_rating_averages,
            ratings.rating_counts_windowed, ratings.late_rating_actions, ratings.book_rating_count_history,
            colours.colour_counts, colours.colour_count_history, words.word_count, words.distinct_words_approx,
            accounts.account_balances, accounts.account_balance_history]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_batch_jobs_have_no_python_steps(spark, base, job):
    assert not PYTHON_NODES.search(_plan(job(spark, base)))


def test_scans_prune_columns(spark, base):
    assert "ReadSchema: struct<value:string>" in _plan(ratings.book_action_counts(spark, base))
    assert "ReadSchema: struct<seq:bigint,value:string>" in _plan(ratings.user_rating_summary(spark, base))
    assert "ReadSchema: struct<value:string>" in _plan(words.word_count(spark, base))


def test_counts_combine_before_the_shuffle(spark, base):
    plan = _plan(ratings.book_action_counts(spark, base))
    assert "partial_count" in plan


def test_ordered_scans_leave_payloads_out(spark, base, monkeypatch):
    from ledgerline.operators import keyed_scan

    scanned = []
    materialize = keyed_scan._materialize
    monkeypatch.setattr(keyed_scan, "_materialize", lambda df: scanned.append(df.columns) or materialize(df))
    ratings.rating_deltas(spark, base)
    ratings.rating_change_kinds(spark, base)
    assert len(scanned) == 2 and not {"value", "ts", "key"} & {c for columns in scanned for c in columns}
