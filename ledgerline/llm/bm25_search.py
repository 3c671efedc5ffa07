"""Exact top-k search by BM25 over an inverted index with block-max pruning.

Every task turns its documents into shards: postings by term, over documents
ordered so that similar ones share a block.  A shard scores many queries at once.
Their most common terms touch most documents, so one matrix product adds up their
part.  The rare terms weigh most and have few postings, which are all read.  For the
terms between them a shard keeps the largest contribution per block; only documents
that can still beat the k-th best score with it have these terms looked up.
Scoring a small share of the shards first gives every query a score to beat from
the start.  Scores use document counts and lengths of the whole corpus, so the
shards' results merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import SLICE_ROWS, stored, utf8, word_hashes
from ledgerline.session import new_run_dir

K1, B = 1.2, 0.75
SHARD_DOCS, SHARD_POSTINGS, BLOCK = 2048, 1_000_000, 8
# Of the queries' terms, by number of matches: the first COMMON are multiplied out, those up to OFTEN have block maxima.
COMMON, OFTEN = 512, 1024
# Queries in one matrix product (a multiple of the next), queries whose rare terms are added up at once, and the share of
# shards (one in so many) scored first.
TOGETHER, AT_ONCE, FIRST_SHARE = 512, 32, 16
# Documents whose middle terms are looked up at once.
LOOKED_UP = 2048
# More than single precision can lose in a sum of OFTEN products.
SLACK = 1e-4
RESULT = "query_id LONG, rank INT, doc_id LONG, score DOUBLE"
_SHARD = {"ids": "BINARY", "lengths": "BINARY", "terms": "BINARY", "starts": "BINARY", "places": "BINARY",
          "counts": "BINARY", "n_docs": "LONG", "n_words": "LONG"}


def term_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct lower-cased words, and how often each occurs."""
    return np.unique(word_hashes(text.lower().split()), return_counts=True)


def _shard(docs: list[tuple[int, np.ndarray, np.ndarray]]) -> dict:
    """The inverted index of some documents; those with the same leading word share a block.

    Place ``i`` belongs to block ``i % n_blocks``, so that arrays over places fold into rows of blocks.
    """
    docs.sort(key=lambda d: (int(d[1][d[2].argmax()]) if len(d[1]) else 0, int(d[2].sum())))
    by_block = np.argsort(np.arange(len(docs)) % -(-len(docs) // BLOCK), kind="stable")
    docs = [docs[i] for i in np.argsort(by_block)]
    sizes = [len(d[1]) for d in docs]
    terms = np.concatenate([d[1] for d in docs])
    order = np.argsort(terms, kind="stable")
    unique, starts = np.unique(terms[order], return_index=True)
    lengths = np.array([d[2].sum() for d in docs], np.int64)
    return {"ids": np.array([d[0] for d in docs], np.int64).tobytes(), "lengths": lengths.tobytes(),
            "terms": unique.tobytes(), "starts": np.r_[starts, len(terms)].astype(np.int32).tobytes(),
            "places": np.repeat(np.arange(len(docs), dtype=np.uint16), sizes)[order].tobytes(),
            "counts": np.concatenate([d[2] for d in docs])[order].astype(np.uint32).tobytes(),
            "n_docs": len(docs), "n_words": int(lengths.sum())}


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per shard of at most 2048 documents.  Rows whose id is NULL aren't indexed; a NULL text has no words."""
    types = pa.schema([(k, pa.binary() if v == "BINARY" else pa.int64()) for k, v in _SHARD.items()])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, postings = [], 0
        for batch in (batch.slice(first, SLICE_ROWS) for batch in batches for first in range(0, len(batch), SLICE_ROWS)):
            for doc, value in zip(batch.column("id").to_pylist(), utf8(batch, "text")):
                held.append((doc, *term_counts(value)))
                postings += len(held[-1][1])
                if len(held) == SHARD_DOCS or postings >= SHARD_POSTINGS:
                    yield pa.RecordBatch.from_pylist([_shard(held)], types)
                    held, postings = [], 0
        if held:
            yield pa.RecordBatch.from_pylist([_shard(held)], types)

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).filter("id IS NOT NULL")
    return stored(rows.mapInArrow(shards, ", ".join(f"{k} {v}" for k, v in _SHARD.items())), "index")


class _Queries:
    """A block of queries: their distinct terms, the most common ones apart, and each query's weights."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, terms: np.ndarray, weights: np.ndarray, found: np.ndarray):
        self.ids = ids
        unique, first, at = np.unique(terms, return_index=True, return_inverse=True)
        order = np.argsort(-found[first] * np.bincount(at), kind="stable")
        order[OFTEN:].sort()
        self.often, self.rare = unique[order[:OFTEN]], unique[order[OFTEN:]]
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        at, is_often = place[at], place[at] < OFTEN
        before = np.r_[0, np.cumsum(is_often)]
        edges = np.r_[0, ends]
        # Where each query starts, and the places of its terms with their weights.
        self.often_terms = before[edges], at[is_often], weights[is_often]
        # Rare terms side by side for all queries that are added up at once: where these start, places, weights and queries.
        query = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(edges))[~is_often]
        at, weights = at[~is_often] - OFTEN, weights[~is_often]
        order = np.lexsort((at, query // AT_ONCE))
        starts = np.searchsorted(query, np.arange(0, len(ids) + AT_ONCE, AT_ONCE))
        self.rare_terms = starts, at[order], weights[order], query[order] % AT_ONCE

    @cached_property
    def matrix(self) -> np.ndarray:
        """Weights of the often used terms, one row per query."""
        starts, at, weights = self.often_terms
        out = np.zeros((len(self.ids), OFTEN), np.float32)
        out[np.repeat(np.arange(len(self.ids)), np.diff(starts)), at] = weights
        return out


def _ranges(starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of some ranges, where range ``i`` ends at the start of the next, and the ranges' sizes."""
    begin = starts[which]
    sizes = starts[which + 1] - begin
    ends = np.cumsum(sizes)
    positions = np.repeat(begin - ends + sizes, sizes)
    positions += np.arange(len(positions))
    return positions, sizes


class _Shard:
    """A shard prepared for a block of queries: what each of their terms contributes to its documents."""

    def __init__(self, row: dict[str, pa.Buffer], queries: _Queries, mean_length: float):
        get = lambda name, kind: np.frombuffer(row[name], kind)
        self.ids, own, starts = get("ids", np.int64), get("terms", np.uint64), get("starts", np.int32).astype(np.int64)
        places, counts = get("places", np.uint16), get("counts", np.uint32)
        norm = K1 * (1 - B + B * get("lengths", np.int64) / mean_length)
        value = lambda places, counts: counts * (K1 + 1) / (counts + norm[places])
        self.n_blocks = -(-len(self.ids) // BLOCK)

        # Often used terms: one row per document with the contributions of all these terms.
        self.often = np.zeros((self.n_blocks * BLOCK, OFTEN))
        at = np.searchsorted(own, queries.often)
        found = np.flatnonzero(np.r_[own, np.uint64(0)][at] == queries.often) if len(own) else np.empty(0, int)
        found = found[at[found] < len(own)]
        taken, sizes = _ranges(starts, at[found])
        self.often[places[taken], np.repeat(found, sizes)] = value(places[taken], counts[taken])
        self.common = self.often[:, :COMMON].astype(np.float32).T
        self.middle = self.often[:, COMMON:].astype(np.float32)
        self.largest = self.middle.reshape(BLOCK, self.n_blocks, -1).max(axis=0).T

        # Rare terms: their postings, in the order of the queries' terms.
        at = np.searchsorted(queries.rare, own)
        found = np.r_[queries.rare, np.uint64(0)][at] == own
        found &= at < len(queries.rare)
        sizes = np.zeros(len(queries.rare) + 1, np.int64)
        sizes[at[found] + 1] = np.diff(starts)[found]
        self.starts = np.cumsum(sizes)
        taken = np.repeat(found, np.diff(starts))
        self.places = places[taken]
        self.values = value(self.places, counts[taken])

    def _rare_part(self, queries: _Queries, first: int) -> np.ndarray:
        """What the rare terms of the ``AT_ONCE`` queries from ``first`` on add to every document, one row per query."""
        width = len(self.often)
        starts, terms, weights, query = queries.rare_terms
        start, stop = starts[first // AT_ONCE:first // AT_ONCE + 2]
        # Very long queries are added up in pieces of bounded size.
        reached = np.cumsum(self.starts[terms[start:stop] + 1] - self.starts[terms[start:stop]])
        cuts = start + np.searchsorted(reached, np.arange(SHARD_POSTINGS, reached[-1] if len(reached) else 0, SHARD_POSTINGS))
        out = np.zeros(AT_ONCE * width)
        for inside in map(slice, [start, *cuts], [*cuts, stop]):
            postings, sizes = _ranges(self.starts, terms[inside])
            # All positions are valid; "clip" only spares the check of each.
            cells = np.repeat(query[inside].astype(np.int64) * width, sizes)
            cells += self.places.take(postings, mode="clip")
            shares = np.repeat(weights[inside], sizes)
            shares *= self.values.take(postings, mode="clip")
            out += np.bincount(cells, shares, len(out))
        return out.reshape(AT_ONCE, width)

    def top(self, queries: _Queries, k: int, floors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per query, ids and scores that may belong to the best ``k``; none below its floor matters.

        ``floors`` is read query by query, so the caller may raise it on the way.
        """
        for start in range(0, len(queries.ids) if len(self.ids) else 0, TOGETHER):
            weights = queries.matrix[start:start + TOGETHER]
            common, most = weights[:, :COMMON] @ self.common, weights[:, COMMON:] @ self.largest
            for first in range(0, len(weights), AT_ONCE):
                some = slice(first, min(first + AT_ONCE, len(weights)))
                rare = self._rare_part(queries, start + first)[:some.stop - first]
                yield from self._best(queries, k, floors, start + first, rare, rare + common[some], weights[some, COMMON:],
                                      most[some])

    def _best(self, queries: _Queries, k: int, floors: np.ndarray, first: int, rare: np.ndarray, known: np.ndarray,
              weights: np.ndarray, most: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Results of the queries from ``first`` on.

        ``known`` has each document's score without the terms between common and rare ones.  ``weights`` are those
        of these terms, and ``most`` is what they can add in each block.
        """
        beat = floors[first:first + len(rare)].copy()
        new = np.flatnonzero(beat <= 0)
        if len(new) and known.shape[1] > k:
            beat[new] = np.partition(known[new], -k, axis=1)[:, -k] - 1e-8
        beat = np.maximum(beat * (1 - SLACK), np.finfo(float).tiny)
        bounds = known.reshape(len(rare), BLOCK, self.n_blocks) + most[:, None]
        open_places = np.flatnonzero(bounds >= beat[:, None, None])
        left = [np.empty(0, int)]
        for piece in range(0, len(open_places), LOOKED_UP):
            at = open_places[piece:piece + LOOKED_UP]
            query, docs = np.divmod(at, known.shape[1])
            scores = known[query, docs] + np.einsum("ij,ij->i", weights[query], self.middle[docs])
            left.append(at[scores >= beat[query]])
        query, docs = np.divmod(np.concatenate(left), known.shape[1])

        # What is left gets its score in double precision.
        edges = np.searchsorted(query, np.arange(len(rare) + 1))
        starts, terms, values = queries.often_terms
        for i in np.flatnonzero(np.diff(edges)):
            at, inside = docs[edges[i]:edges[i + 1]], slice(starts[first + i], starts[first + i + 1])
            scores = rare[i, at] + self.often[at[:, None], terms[inside]] @ values[inside]
            best = np.flatnonzero((scores > 0) & (scores >= floors[first + i]))
            if len(best) > k:
                best = best[scores[best] >= np.partition(scores[best], -k)[-k] - 1e-9]
            if len(best):
                yield first + i, self.ids[at[best]], scores[best]


def _query_vectors(found: DataFrame, n_docs: int, queries: DataFrame, query_id: Column, text: Column,
                   terms_at_once: int) -> tuple[str, int]:
    """Store ``query, term, n, weight`` by blocks of queries; returns the folder and the number of blocks."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, value in zip(batch.column("query"), utf8(batch, "text")):
                own, counts = term_counts(value)
                yield pa.RecordBatch.from_arrays([pa.repeat(query, len(own)), pa.array(own.view(np.int64)), pa.array(counts)],
                                                 ["query", "term", "count"])

    asked = stored(queries.select(query_id.cast("long").alias("query"), text.alias("text")).filter("query IS NOT NULL")
                   .mapInArrow(terms, "query LONG, term LONG, count LONG"), "query-terms")
    n_blocks = -(-asked.count() // terms_at_once)
    idf = F.log1p((F.lit(n_docs) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    path = new_run_dir(found.sparkSession, "query-vectors")
    (asked.groupBy("query", "term").agg(F.max("count").alias("count")).join(found, "term")
     .select("query", "term", "n", (F.col("count") * idf).alias("weight"),
             F.pmod(F.xxhash64("query"), F.lit(max(n_blocks, 1))).alias("block"))
     .repartition("block").write.partitionBy("block").parquet(path))
    return path, n_blocks


def search(index: DataFrame, queries: DataFrame, query_id: Column, text: Column, k: int = 10,
           terms_at_once: int = 1_000_000) -> DataFrame:
    """The ``k`` best documents of every query: ``query_id, rank, doc_id, score``.

    All words of a query count.  Equal scores rank by document id.  Documents
    without a common word aren't results.  Rows that share a query id make one
    query, with each word as often as in the row that has it most; a document
    id that occurs twice in the index can fill two places.  Queries run in blocks
    of about ``terms_at_once`` distinct words, which bounds what is broadcast.
    """
    spark = index.sparkSession
    total = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    n_docs, mean = total[0] or 0, max((total[1] or 0) / max(total[0] or 0, 1), 1e-9)

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, starts in zip(batch.column("terms").to_pylist(), batch.column("starts").to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(terms, np.int64)),
                     pa.array(np.diff(np.frombuffer(starts, np.int32)).astype(np.int64))], ["term", "n"])

    found = stored(index.select("terms", "starts").mapInArrow(document_counts, "term LONG, n LONG")
                   .groupBy("term").agg(F.sum("n").alias("n")), "document-counts")
    vectors, n_blocks = _query_vectors(found, n_docs, queries, query_id, text, terms_at_once)

    def best_of(shards: DataFrame, shared: Broadcast) -> DataFrame:
        """The best ``k`` of each query among ``shards``; ``shared`` holds the queries and the scores to beat."""

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block, least = shared.value
            floors = least.copy()
            tops: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for batch in batches:
                for i in range(len(batch)):
                    shard = _Shard({c: batch.column(c)[i].as_buffer() for c in batch.schema.names}, block, mean)
                    for query, ids, scores in shard.top(block, k, floors):
                        if query in tops:
                            ids, scores = np.r_[tops[query][0], ids], np.r_[tops[query][1], scores]
                        order = np.lexsort((ids, -np.round(scores, 9)))[:k]
                        tops[query] = ids[order], scores[order]
                        if len(order) == k:
                            floors[query] = max(floors[query], scores[order[-1]] - 1e-8)
            if tops:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(block.ids[list(tops)], [len(ids) for ids, _ in tops.values()])),
                     pa.array(np.concatenate([ids for ids, _ in tops.values()])),
                     pa.array(np.round(np.concatenate([s for _, s in tops.values()]), 9))], ["query_id", "doc_id", "score"])

        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
        return (shards.drop("n_docs", "n_words").mapInArrow(best, "query_id LONG, doc_id LONG, score DOUBLE")
                .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                .select("query_id", "rank", "doc_id", "score"))

    results = new_run_dir(spark, "results")
    spark.createDataFrame([], RESULT).write.parquet(results)
    for number in range(n_blocks):
        rows = (spark.read.schema("query LONG, term LONG, n LONG, weight DOUBLE, block LONG").parquet(vectors)
                .filter(F.col("block") == number).drop("block").toArrow().sort_by("query"))
        if not len(rows):
            continue
        query, term, n, weight = (rows.column(c).to_numpy() for c in ("query", "term", "n", "weight"))
        ends = np.r_[np.flatnonzero(query[1:] != query[:-1]) + 1, len(query)]
        block = _Queries(query[ends - 1], ends, term.view(np.uint64), weight, n)
        floors = np.zeros(len(ends))
        shared = spark.sparkContext.broadcast((block, floors))
        first = best_of(index.filter(F.pmod(F.xxhash64("ids"), F.lit(FIRST_SHARE)) == 0), shared).filter(F.col("rank") == k).toArrow()
        floors[np.searchsorted(block.ids, first.column("query_id").to_numpy())] = first.column("score").to_numpy() - 1e-8
        shared.destroy()
        shared = spark.sparkContext.broadcast((block, floors))
        best_of(index, shared).write.mode("append").parquet(results)
        shared.destroy()
    return spark.read.schema(RESULT).parquet(results)
