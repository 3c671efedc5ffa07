"""Per-text operators: tokens, licenses and quality."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from samples import SCHEMA, documents, prose

from ledgerline.llm import byte_bpe, compression_quality, queries
from ledgerline.llm.compression_quality import fit, quality_score
from ledgerline.llm.license_scan import license_mentions, scan, signature_rules
from ledgerline.llm.line_quality import LineRules, clean_documents, judge_all, line_quality
from ledgerline.llm.texts import SLICE_ROWS


def _fit(rows, **more):
    """Fit on one table that holds texts and labels."""
    return fit(rows.drop("label"), rows.drop("text"), "doc_id", **more)


@pytest.fixture
def fitted_on(monkeypatch):
    """The texts that dictionaries and calibration of later fits get."""
    seen = {"dictionaries": [], "calibration": []}
    build, measure = compression_quality._dictionary, compression_quality.size_difference
    monkeypatch.setattr(compression_quality, "_dictionary",
                        lambda parts, size: seen["dictionaries"].extend(parts) or build(parts, size))
    monkeypatch.setattr(compression_quality, "size_difference",
                        lambda text, *more: seen["calibration"].append(text) or measure(text, *more))
    return seen


def test_tokens_equal_tiktoken(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [*documents(), (900, "<|endoftext|> it's  we'LL\x85\x1c \r\n\n x", *[None] * 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    for r in df.select("text", byte_bpe.encode_texts(df, "text").alias("t")).collect():
        assert np.frombuffer(r.t.ids, "<u4").tolist() == known.encode_ordinary(r.text or "")
        assert bytes(r.t.decoded) == (r.text or "").encode()


def test_steps_return_large_batches_in_slices():
    texts = pd.Series([f"one two {i}" for i in range(3 * SLICE_ROWS + 1)])
    bpe = byte_bpe.ByteBPE({bytes([i]): i for i in range(256)})
    for results, column in ((bpe.encode_all(iter([texts])), "decoded"), (judge_all(iter([texts]), LineRules()), "clean_text")):
        parts = [part[column] for part in results]
        assert max(map(len, parts)) == SLICE_ROWS
        assert [t if isinstance(t, str) else t.decode() for part in parts for t in part] == list(texts)


def test_every_key_has_its_slot():
    keys = [str(i).encode() for i in range(5000)]
    table = byte_bpe.PerfectHash(keys)
    assert [table.slot(k) for k in keys] == list(range(5000))
    assert sorted(table.slots) == list(range(5000))
    assert byte_bpe.PerfectHash([]).slot(b"x") == -1


def test_license_phrases_against_a_plain_scan(spark):
    texts = [None, "", "MIT License", "mit\nlicense, MIT-LICENSE mit licenses", "xmit license", "apache license mit license",
             "The GNU General Public License", "general public license general public license", "émit license"]
    df = spark.createDataFrame([(t,) for t in texts], "text STRING").select("text", license_mentions("text").alias("m"))
    for r in df.collect():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        at = [(i, label) for label, p in (("mit", "mit license"), ("apache", "apache license"),
                                          ("gpl", "general public license"))
              for i in range(len(w)) if w[i:i + len(p.split())] == p.split()]
        places = [i for i, _ in at]
        assert (r.m.n_words, r.m.n_base) == (len(w), len(at))
        assert (r.m.first_word, r.m.last_word) == (min(places, default=None), max(places, default=None))
        assert r.m.base_labels == ",".join(sorted({label for _, label in at}))
        assert set(r.m.base_labels.split(",")) - {""} <= set(r.m.labels.split(","))


def test_license_rules_suppress_what_lies_inside():
    assert len(signature_rules()) > 200
    found = lambda text: [label for _, label, _ in scan(text)[-1]]
    assert found("under the GNU Lesser General Public License v2.1") == ["lgpl"]
    assert found("SPDX-License-Identifier: GPL-2.0-or-later") == ["gpl"]
    assert found("Creative Commons Attribution-ShareAlike 4.0 and Mozilla Public Licence 2.0") == ["cc-by-sa", "mpl"]
    assert found("This is released into the public domain.") == ["unlicense"]
    assert found("a driving license, a mission") == []


def test_short_license_names_count_after_a_use():
    found = lambda text: [label for _, label, _ in scan(text)[-1]]
    assert found("Licensed under CC BY-NC 4.0.") == ["cc-by-nc"]
    assert found("Licensed under GPL-3.0.") == ["gpl"]
    assert found("Released under the terms of Apache-2.0, provided under MIT.") == ["apache", "mit"]
    assert found("The data is under ODbL-1.0 and subject to LGPL-2.1-or-later") == ["odbl", "lgpl"]
    assert found("Licensed under the MIT License") == ["mit"]
    assert found("She studied under MIT professors, runs it under Python 2.0 and has a license.") == []
    for name, label in {"BSD-3-Clause": "bsd-3-clause", "0BSD": "bsd", "AGPL-3.0-only": "agpl", "MPL-2.0": "mpl", "CC0-1.0": "cc0",
                        "PSF-2.0": "python", "PHP-3.01": "php", "MS-PL": "ms-pl", "CC-BY-SA-4.0": "cc-by-sa", "ISC": "isc",
                        "the Unlicense": "unlicense", "CECILL-2.1": "cecill", "zlib": "zlib", "Artistic-2.0": "artistic"}.items():
        assert found(f"It is distributed under {name}.") == [label], name


def test_quality_counts_against_a_plain_count(spark):
    rows = documents()
    df = spark.createDataFrame(rows, SCHEMA)
    for r in df.select("text", line_quality("text").alias("q")).collect():
        text = r.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        n = Counter(windows)
        covered = {i + j for i, x in enumerate(windows) if n[x] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert r.q[:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                           len(covered), len(w) < 50 or 2 * len(covered) > len(w))
    cleaned = clean_documents(df)
    assert cleaned.columns == df.columns
    kept = {r.doc_id for r in cleaned.collect()}
    assert {r[0] for r in rows[:40] if len(r[1].split()) >= 50} <= kept


def test_bad_lines_and_documents_go(spark):
    good = prose(random.Random(2), 120, vocabulary=9999)
    bad = {"menu": "home | news | about | contact | help", "symbols": "buy*** this### now$$$ or%%% else&&&",
           "shout": "WIN!! A!! FREE!! CAR!! NOW!!", "cookies": "We use cookies. Accept all cookies to go on."}
    rows = [(0, good), *((i, good + "\n" + line) for i, line in enumerate(bad.values(), 1)),
            (9, good + "\n" + "\n".join(list(bad.values()) * 20))]
    got = {r.doc_id: r.text for r in clean_documents(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()}
    assert got == {i: good for i in range(5)}


def test_compression_tells_held_out_texts_apart(spark):
    rng = random.Random(3)
    words = [f"{a}{b}{c}" for a in ("th", "re", "in", "st") for b in ("a", "e", "o") for c in ("n", "r", "nd", "st")]
    rows = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(rng.randrange(30, 120))]
        rows.append((i, " ".join(w + "***" if i % 3 == 0 else w for w in text), int(i % 3 > 0)))
    df = spark.createDataFrame(rows, "doc_id INT, text STRING, label INT")
    model = _fit(df.filter("doc_id < 300"))
    scored = df.filter("doc_id >= 300").select("label", quality_score("text", model).alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == r.label for r in scored]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text STRING")
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score("text", model)).collect())
    few = _fit(df.limit(3))
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score(F.col("text"), few)).collect())
    assert _fit(df.limit(0)).scores == (0.5,)


def test_quality_learns_from_whole_texts(spark, fitted_on):
    rows = [(f"t{i} " + "word " * 2000 + f"end{i}", i % 2) for i in range(40)]
    _fit(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id INT, text STRING, label INT"))
    ends = lambda parts: sum(len(re.findall(rb"end\d+$", x)) for x in parts)
    assert ends(fitted_on["dictionaries"]) == ends(fitted_on["calibration"]) == 20


def test_quality_samples_distinct_texts(spark, fitted_on):
    rows = [(f"text {i}", i % 2) for i in range(60)] + [(f"text {i % 6}", i % 2) for i in range(300)] + [("text 8", 1)]
    _fit(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id INT, text STRING, label INT"), max_texts=30)
    built, calibrated = fitted_on["dictionaries"], fitted_on["calibration"]
    assert len(built) == 30 and len(set(calibrated)) == len(calibrated) >= 25
    assert not set(built) & set(calibrated)


def test_held_out_labels_change_no_score(spark, tmp_path):
    rng, rows = random.Random(2), []
    for i in range(200):
        rows.append((i, " ".join(rng.choice(["good", "fine", "calm"] if i % 2 else ["buy", "now", "$$$"]) for _ in range(40))))
    spark.createDataFrame(rows, "doc_id LONG, text STRING").write.parquet(f"{tmp_path}/a/documents.parquet")
    spark.createDataFrame(rows, "doc_id LONG, text STRING").write.parquet(f"{tmp_path}/b/documents.parquet")
    held_out = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 4 == 2}
    scores = []
    for name, flip in (("a", False), ("b", True)):
        labels = [(i, (i % 2) ^ (flip and i in held_out)) for i, _ in rows]
        spark.createDataFrame(labels, "doc_id LONG, quality INT").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        scores.append({r.doc_id: r.score for r in queries.document_quality(spark, f"{tmp_path}/{name}").collect()})
    assert scores[0] == scores[1] and held_out
    assert np.mean([(scores[0][i] >= 0.5) == i % 2 for i in held_out]) > 0.9
