"""Random upsert and delete sequences against a plain Python model."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators.keyed_scan import SeqBlocks
from ledgerline.plans import ratings
from logs import make_log

ACTION = st.tuples(st.sampled_from(["u1", "u2", "a-b", "a"]), st.sampled_from(["b1", "c", "b-c"]),
                   st.one_of(st.none(), st.sampled_from([1, 2, 4.5, "3", 0])))


def _model(actions):
    current, deltas, ever_users, ever_ratings = {}, [], set(), set()
    for seq, (user, book, rating) in enumerate(actions):
        text = None if rating is None else str(rating)
        prev = current.get((user, book))
        if prev is not None:
            deltas.append((seq, -1, user, book, prev))
        if text is not None:
            deltas.append((seq, 1, user, book, text))
            current[(user, book)] = text
            ever_users.add(user)
            ever_ratings.add(text)
        else:
            current.pop((user, book), None)
    counts = {u: sum(1 for (cu, _), _r in current.items() if cu == u) for u in ever_users}
    dist = {r: sum(1 for v in current.values() if v == r) for r in ever_ratings}
    return current, sorted(deltas), counts, dist


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ACTION, min_size=1, max_size=25), st.integers(min_value=1, max_value=6))
def test_changelog_matches_model(spark, actions, block_rows):
    rows = [(seq, seq, None, json.dumps({"user_id": u, "book_id": b, "rating": r} if r is not None
                                        else {"user_id": u, "book_id": b}))
            for seq, (u, b, r) in enumerate(actions)]
    log = make_log(spark, rows)
    valid = ratings.valid_actions(log)
    current, deltas, counts, dist = _model(actions)
    table = {(r.user_id, r.book_id): r.rating for r in ratings.current_rating_table(valid).collect()}
    assert table == current
    blocks = SeqBlocks.of(log, min_block_rows=block_rows)
    got = sorted((r.seq, r.sign, r.user_id, r.book_id, r.rating) for r in ratings.rating_deltas_of(valid, blocks).collect())
    assert got == deltas
    assert {r.user_id: r["count"] for r in ratings.group_stats(valid, "user_id").collect()} == counts
    assert {r.rating: r["count"] for r in ratings.distribution(valid).collect()} == dist


CHOICE = st.tuples(st.sampled_from(["ann", "bob", "", "Ann"]),
                   st.sampled_from(["red", "green", "blue", "Red", "yellow", "", " red"]))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CHOICE, min_size=1, max_size=25))
def test_colour_counts_match_model(spark, choices):
    from ledgerline.plans import colours

    lines = [(seq, seq, None, f"{user},{colour}") for seq, (user, colour) in enumerate(choices)]
    current, ever = {}, set()
    for user, colour in choices:
        if len(f"{user},{colour}") > 3 and colour in ("red", "green", "blue"):
            current[user] = colour
            ever.add(colour)
    expected = {c: sum(1 for v in current.values() if v == c) for c in ever}
    got = {r.colour: r["count"] for r in colours.counts_per_colour(colours.parse_choices(make_log(spark, lines))).collect()}
    assert got == expected


TXN = st.tuples(st.sampled_from(["c1", "c2", "C1"]), st.integers(-50, 100), st.integers(-5, 5000))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TXN, min_size=1, max_size=20), st.lists(st.integers(0, 19), max_size=6))
def test_balances_count_each_position_once(spark, txns, replays):
    from ledgerline.plans import accounts

    rows = [(seq, seq, key, json.dumps({"amount": amount, "time": time}))
            for seq, (key, amount, time) in enumerate(txns)]
    # Replayed copies are identical in every column, delivered later in the log.
    rows += [rows[i] for i in replays if i < len(rows)]
    model = {}
    for key, amount, time in txns:
        count, balance, latest = model.get(key, (1, 0, 0))
        model[key] = (count + 1, balance + amount, max(latest, time))
    got = {r.key: (r["count"], r.balance, r.time) for r in
           accounts.balances(accounts.transactions(make_log(spark, rows))).collect()}
    assert got == model
