"""JSON decoding helpers on hand-written payloads."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.functions.json import (
    is_decimal_text,
    is_object,
    is_text_or_number,
    lenient_long,
    parse_object,
    truncate_to_long,
)
from ledgerline.operators.keyed_scan import SeqBlocks
from ledgerline.plans import accounts, ratings
from logs import make_log


def test_ids_are_strings_or_numbers_even_when_they_look_like_json(spark):
    payloads = [
        ('{"id":"true"}', True), ('{"id":true}', False), ('{"id":"{x}"}', True), ('{"id":{"x":1}}', False),
        ('{"id":"[1]"}', True), ('{"id":[1]}', False), ('{"id":42}', True), ('{"id":4.5}', True),
        ('{"id":null}', False), ('{"other":1}', False), ('{"id":""}', True),
    ]
    df = spark.createDataFrame(payloads, "value string, expected boolean")
    parsed = df.select("value", "expected", parse_object(F.col("value"), "id STRING").alias("p"))
    got = parsed.select("expected", is_text_or_number(F.col("value"), "id", F.col("p.id")).alias("ok")).collect()
    assert all(r.ok == r.expected for r in got)


def test_objects_and_number_text(spark):
    values = ['{"r":1e1}', '{"r":4.50}', '{"r":"4"}', "[1]", "null", "{oops", "{'r':1}", '{"r":NaN}', '{"r":1} tail',
              '{"r":1}{"r":2}', '{"r":1},{"r":2}', ' {"r":1} ']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = df.select(parse_object(F.col("value"), "r STRING").alias("p")).select(
        is_object(F.col("p")).alias("obj"), F.col("p.r").alias("r")).collect()
    assert [r.obj for r in rows] == [True, True, True, False, False, False, False, False, False, False, False, True]
    assert [r.r for r in rows[:3]] == ["10.0", "4.5", "4"]


def test_number_readings(spark):
    df = spark.createDataFrame([("4.75",), ("-1",), ("1.0E7",), ("+4",), ("good",), ("",), ("-0.5",), ("good.e", )], "t string")
    rows = df.select(is_decimal_text(F.col("t")).alias("ok"), truncate_to_long("t").alias("n")).collect()
    assert [r.ok for r in rows] == [True, True, True, True, False, False, True, False]
    assert [r.n for r in rows if r.ok] == [4, -1, 10000000, 4, 0]
    amounts = ['{"a":7.9}', '{"a":-3.5}', '{"a":"45"}', '{"a":" 45 "}', '{"a":true}', '{"a":false}',
               '{"a":null}', '{"a":"n/a"}', '{"a":[1]}', '{"a":2500000000}']
    js = spark.createDataFrame([(a,) for a in amounts], "value string")
    got = [r.a for r in js.select(lenient_long(parse_object(F.col("value"), "a VARIANT")["a"]).alias("a")).collect()]
    assert got == [7, -3, 45, 45, 1, 0, 0, 0, 0, 2500000000]


def test_numbers_with_other_text_are_no_numbers(spark):
    df = spark.createDataFrame([("4",), ("4\n",), ("4.5",), ("45d",), ("1e1",)], "t string")
    assert [r[0] for r in df.select(is_decimal_text(F.col("t"))).collect()] == [True, False, True, False, True]
    values = F.from_json(F.concat(F.lit('{"a":"'), F.col("t"), F.lit('"}')), "a VARIANT")["a"]
    assert [r[0] for r in df.filter("t <> '4\n'").select(lenient_long(values)).collect()] == [4, 4, 0, 10]


def test_numbers_of_any_size_in_rating_actions(spark):
    """Each case: the JSON rating, its text, its integer part and its canonical JSON number."""
    top, low = 2**63 - 1, -2**63
    cases = [
        ("1e30", "1.0E30", top, "1.0E30"), ("1E400", "Infinity", top, '"Infinity"'), ("-1E400", "-Infinity", low, '"-Infinity"'),
        ("2e23", "2.0E23", top, "2.0E23"), ('"2e23"', "2e23", top, "2e23"),
        ('"9007199254740993.5"', "9007199254740993.5", 9007199254740993, "9007199254740993.5"),
        ('"+4"', "+4", 4, "4"), ('".5"', ".5", 0, "0.5"), ('"007"', "007", 7, "7"), ('"5."', "5.", 5, "5.0"),
        ('"-00.50"', "-00.50", 0, "-0.50"), ('"0.001e4"', "0.001e4", 10, "0.001e4"),
        ('"1e-99999999999"', "1e-99999999999", 0, "1e-99999999999"), ('"0e99999999999"', "0e99999999999", 0, "0e99999999999")]
    values = [f'{{"user_id":1e400,"book_id":2,"rating":{c[0]}}}' for c in cases]
    rejected = ['{"user_id":1,"book_id":2}] junk', '{"user_id":1,"book_id":2}} x', '{"user_id":1,"book_id":2}], [{}',
                '{"user_id":1,"book_id":2,"rating":"Infinity"}', '{"user_id":1,"book_id":2,"rating":"\\"Infinity\\""}']
    log = make_log(spark, [(i, i, None, v) for i, v in enumerate(values + rejected)])
    valid = ratings.valid_actions(log)
    assert [(r.rating, r.rating_int) for r in valid.orderBy("seq").collect()] == [c[1:3] for c in cases]
    assert [r.json for r in ratings.canonical_json(valid).orderBy("seq").collect()] == [
        f'{{"user_id":"Infinity","book_id":"2","rating":{c[3]}}}' for c in cases]
    assert [r.seq for r in ratings.rejected_actions(log).orderBy("seq").collect()] == [len(cases) + i for i in range(5)]


def test_sums_beyond_64_bits_give_the_nearest_integer(spark):
    # Made-up ratings and transactions.
    log = make_log(spark, [(i, i, None, f'{{"user_id":"u","book_id":"b{i}","rating":1e30}}') for i in range(2)])
    assert [(r["count"], r["sum"]) for r in ratings.group_stats(ratings.valid_actions(log), "user_id").collect()] == [
        (2, 2**63 - 1)]
    log = make_log(spark, [(i, i, "k", f'{{"amount":{a},"time":1}}') for i, a in enumerate([9 * 10**18, 9 * 10**18, -9 * 10**18])])
    txns = accounts.transactions(log)
    assert accounts.balances(txns.filter("seq < 2")).first()["balance"] == 2**63 - 1
    history = accounts.balance_history(txns, SeqBlocks.of(log)).orderBy("seq").collect()
    assert [r.balance for r in history] == [9 * 10**18, 2**63 - 1, 9 * 10**18]
