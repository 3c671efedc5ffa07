"""Archives, search, mixing and the pipeline."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from samples import SCHEMA, documents

from ledgerline.llm import bm25_search, source_mix, warc_archive


def test_archives_give_back_every_payload(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>x</p>"), (2, "http://a/c", None), (3, None, ""), (4, "u", "é" * 500),
             (5, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc" * 4), (6, "u", "<p>x</p>"), (7, "u\r\n", "\r\n" * 90),
             (8, "u", "WARC/1.1\r\n"), (9, "u", "é" * 500), (None, "u", "no id"), (11, "u", "x" * 300_000)]
    path = f"{tmp_path}/warc"
    warc_archive.write_archives(spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING"), path, chunk_bytes=100)
    chunks = warc_archive.read_chunks(spark, path)
    assert chunks.agg(F.max(F.octet_length("payload"))).first()[0] == 100
    texts = {}
    for r in sorted(chunks.collect(), key=lambda r: (r.record, r.chunk)):
        texts[r.page_id] = texts.get(r.page_id, b"") + bytes(r.payload)
    assert texts == {p: (html or "").encode() for p, _, html in pages}
    got = {r.page_id: tuple(r)[1:] for r in warc_archive.read_records(chunks).collect()}
    first: dict = {}
    for p, _, html in pages:
        first.setdefault(html or "", p)
    for p, _, html in pages:
        payload = (html or "").encode()
        to = first[html or ""]
        assert got[p] == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                          "response" if to == p else "revisit", None if to == p else to)


def test_search_equals_scoring_everything(spark):
    rows = [r[:2] for r in documents() if r[0] != 5][:-2]
    df = spark.createDataFrame(rows, "doc_id LONG, text STRING").repartition(3)
    got = bm25_search.search(bm25_search.build_index(df), df.filter("doc_id % 4 = 0"), F.col("doc_id"), F.col("text"),
                             k=7, terms_at_once=2000).collect()
    bags = {d: Counter(re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for d, t in rows}
    n, mean = len(bags), sum(sum(b.values()) for b in bags.values()) / len(bags)
    df_of = Counter(w for b in bags.values() for w in b)
    for q in (d for d in bags if d % 4 == 0):
        scores = []
        for d, bag in bags.items():
            norm = 1.2 * (0.25 + 0.75 * sum(bag.values()) / mean)
            score = sum(c * math.log1p((n - df_of[w] + 0.5) / (df_of[w] + 0.5)) * bag[w] * 2.2 / (bag[w] + norm)
                        for w, c in bags[q].items() if w in bag)
            if score > 0:
                scores.append((-round(score, 6), d))
        mine = sorted((r.rank, round(r.score, 6)) for r in got if r.query_id == q)
        assert [s for _, s in mine] == pytest.approx([-s for s, _ in sorted(scores)[:7]], rel=1e-6)
        assert {r.doc_id for r in got if r.query_id == q} <= {d for s, d in scores if -s >= mine[-1][1] - 1e-5}


def test_search_with_odd_rows(spark):
    rows = [(1, "red fox", 5), (1, "red fox", 5), (2, None, 1), (3, "", None), (None, "red fox", 2), (4, "Red hen", 3)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, query INT")
    index = bm25_search.build_index(docs)
    found = lambda index, asked: [(r.query_id, r.rank, r.doc_id) for r in bm25_search.search(
        index, asked, F.col("doc_id"), F.col("text"), k=3).orderBy("query_id", "rank").collect()]
    # Both rows with id 1 are indexed; they ask one question.
    assert found(index, docs) == [(1, 1, 1), (1, 2, 1), (1, 3, 4), (4, 1, 4), (4, 2, 1), (4, 3, 1)]
    assert found(index, docs.filter("doc_id = 2")) == []
    assert found(bm25_search.build_index(docs.filter("false")), docs) == []


def test_a_score_to_beat_drops_no_result(spark, monkeypatch):
    """With every shard scored first, each query starts with its final k-th score."""
    docs = spark.createDataFrame([r[:2] for r in documents()[:90]], "doc_id LONG, text STRING").repartition(4)
    index = bm25_search.build_index(docs)
    found = lambda: sorted(map(tuple, bm25_search.search(index, docs, F.col("doc_id"), F.col("text"), k=5).collect()))
    monkeypatch.setattr(bm25_search, "FIRST_SHARE", 1)
    known = found()
    monkeypatch.setattr(bm25_search, "FIRST_SHARE", 10**9)
    assert found() == known and len(known) > 400


def _shard_and_queries(n_docs: int, n_queries: int):
    """One shard of random documents, the first of which are the queries, and every query's score for every document."""
    rng = np.random.default_rng(7)
    counts = rng.poisson(np.minimum(3, 40 / np.arange(1, 401)), (n_docs, 400))
    words = np.sort(rng.integers(1, 2**63, 400).astype(np.uint64))
    docs = [(i, words[c > 0], c[c > 0]) for i, c in enumerate(counts)]
    found, lengths = (counts > 0).sum(axis=0), counts.sum(axis=1)
    weights = counts[:n_queries] * np.log1p((n_docs - found + 0.5) / (found + 0.5))
    query, term = np.nonzero(weights)
    queries = bm25_search._Queries(np.arange(n_queries), np.cumsum(np.bincount(query, minlength=n_queries)),
                                   words[term], weights[query, term], found[term])
    row = {k: pa.py_buffer(v) for k, v in bm25_search._shard(docs).items() if isinstance(v, bytes)}
    norm = 1.2 * (0.25 + 0.75 * lengths / lengths.mean())
    return bm25_search._Shard(row, queries, lengths.mean()), queries, weights @ (counts * 2.2 / (counts + norm[:, None])).T


@pytest.mark.parametrize("common, often", [(4, 40), (40, 41), (200, 300), (512, 1024)])
def test_every_group_of_terms_counts(monkeypatch, common, often):
    monkeypatch.setattr(bm25_search, "COMMON", common)
    monkeypatch.setattr(bm25_search, "OFTEN", often)
    shard, queries, scores = _shard_and_queries(205, 70)
    monkeypatch.setattr(bm25_search, "SHARD_POSTINGS", 5000)
    best = -np.sort(-scores, axis=1)[:, :6]
    for floors in (np.zeros(70), best[:, 5] - 1e-8):
        got = {query: (ids, found) for query, ids, found in shard.top(queries, 6, floors)}
        assert len(got) == 70
        for query, (ids, found) in got.items():
            assert -np.sort(-found)[:6] == pytest.approx(best[query])
            assert found == pytest.approx(scores[query, ids])


def test_queries_without_results_take_no_steps_of_their_own():
    """Most queries find nothing in most shards, so their number must not multiply the steps."""
    shard, queries, scores = _shard_and_queries(600, 512)
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(event) if event in ("call", "c_call") else None)
    try:
        found = list(shard.top(queries, 10, scores.max(axis=1) * 1.5))
    finally:
        sys.setprofile(None)
    assert found == [] and len(calls) < 4 * 512


def test_targets_stop_at_three_times_a_source():
    got = source_mix.targets({"a": 600, "b": 1000, "c": 10, None: 0})
    assert got["c"] == 30 and got[None] == 0
    assert got["b"] == pytest.approx(2 * got["a"]) and sum(got.values()) == pytest.approx(1610)
    assert source_mix.targets({}) == {}


def test_overlapping_sources_share_documents():
    taken = source_mix.min_cost_flow({("a",): 100, ("a", "b"): 50, ("b",): 10}, {"a": 100, "b": 100})
    # b needs its 10 words and the shared 50, and repeats the cheapest for the rest.
    assert sum(taken.values()) == pytest.approx(200)
    assert taken[("b",)] <= 30 and taken[("a", "b")] <= 150


def test_each_source_comes_near_its_target(spark):
    rows = documents()
    df = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mix.mix(df, F.array("source"), source_mix.word_count("text"), F.col("doc_id")).select(
        "row.doc_id", "row.source", "row.text", "size", "uses", F.col("targets")[0]["target"].alias("target"))
    got = mixed.collect()
    assert len(got) == len(rows) and sorted(map(str, mixed.collect())) == sorted(map(str, got))
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.uses <= 3 for r in own)
        # Rows that repeat an id are used alike, so together they are the smallest step.
        steps = Counter()
        for r in own:
            steps[r.doc_id] += r.size
        assert abs(sum(r.size * r.uses for r in own) - own[0].target) <= 0.5 * max(steps.values()) + 1
    empty = source_mix.mix(df.limit(0), F.array("source"), source_mix.word_count("text"), F.col("doc_id"))
    assert empty.collect() == []


def test_stages_keep_the_columns(spark):
    import corpus_pipeline
    rows = documents()
    for docs in (spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
            assert docs.columns == columns, name
    ids = [r.doc_id for r in corpus_pipeline.clean(spark, spark.createDataFrame(rows, SCHEMA), "").collect()]
    assert ids and set(ids) <= {r[0] for r in rows}
