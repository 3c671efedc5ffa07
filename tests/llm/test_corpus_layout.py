"""Manifest, sequence packing and vector codes against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from samples import SCHEMA, documents

from ledgerline.llm import merkle_manifest, queries, sequence_packing, vector_codes


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The last node, and per node the siblings on its way there."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(where):
            run = at // 8 * 8
            paths[i].append((nodes[run:at], nodes[at + 1:run + 8]))
        where = [at // 8 for at in where]
        nodes = [_sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def _plain_manifest(rows: list[tuple]) -> list[tuple]:
    """``doc_id, source, lang, n_chars, text`` rows to those of the job."""
    if not rows:
        return []
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0], _sha(*map(_field, row)), row))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for _, leaf, _ in sorted(groups[g], key=lambda r: r[:2])]) for g in order}
    root, upper = _tree([trees[g][0] for g in order])
    out = []
    for g, up in zip(order, upper):
        for (key, leaf, row), own in zip(sorted(groups[g], key=lambda r: r[:2]), trees[g][1]):
            path = own + up
            node = leaf
            if zlib.crc32(str(key).encode()) % 3 == 0 and row[4] is not None:
                lower = row[4].translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
                node = _sha(*map(_field, (*row[:4], lower)))
            for before, after in path:
                node = _sha(*before, node, *after)
            out.append((key, leaf, trees[g][0], root, _sha(*[h for b, a in path for h in b + a]), node, node == root))
    return out


@pytest.mark.parametrize("sizes", [{"en": 700, "de": 9, None: 8, "": 1, "é": 65}, {"en": 1}, {"en": 2},
                                   {f"l{i}": 1 for i in range(20)}, {}])
def test_manifest_equals_a_plain_tree(spark, tmp_path, monkeypatch, sizes):
    monkeypatch.setattr(merkle_manifest, "BLOCK", 64)
    rng, rows = random.Random(4), []
    for lang, n in sizes.items():
        rows += [(len(rows) + i, rng.choice(["s", None, "Ü"]), lang, rng.choice([None, 5]), rng.choice(
            [None, "", "Abc É", "plain", "X" * 3000])) for i in range(n)]
    columns = "doc_id LONG, source STRING, lang STRING, n_chars LONG, text STRING"
    # Columns that the job doesn't read, with names that it uses itself.
    df = spark.createDataFrame(rows, columns).withColumn("hash", F.lit("x")).withColumn("pos", F.lit(1))
    df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in queries.dataset_manifest(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(_plain_manifest(rows))


def test_manifest_gives_repeated_and_null_keys_their_own_leaves(spark):
    rows = [(1, "a"), (1, "a"), (None, "b"), (1, "c"), (None, None)] * 3
    df = spark.createDataFrame(rows, "id LONG, t STRING")
    leaf = merkle_manifest.leaf_hash(F.col("id"), F.col("t"))
    proofs = merkle_manifest.manifest(df, leaf, F.lit(None), F.col("id"), {"id": F.col("id")})
    got = proofs.select("id", "root", merkle_manifest.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(got) == 15 and all(r.folded == r.root for r in got)
    leaves = sorted(((r[0] is not None, r[0] or 0), _sha(*map(_field, r))) for r in rows)
    assert {r.root for r in got} == {_tree([h for _, h in leaves])[0]}


def _tokenizer():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_packing_keeps_every_token_once(spark):
    rows = documents() + [(900, "word " * 1023, *[None] * 5), (901, "word " * 1022 + "word", *[None] * 5),
                          (902, "<|endoftext|> is text", *[None] * 5)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    pieces = sequence_packing.token_pieces(docs.dropDuplicates(["doc_id"]), "doc_id", "text")
    packed = sequence_packing.pack(pieces.drop("ids"), "length", ["doc_id", "piece"]).collect()
    ids = {(r.doc_id, r.piece): np.frombuffer(r.ids, "<u4").tolist() for r in pieces.collect()}
    tokenizer, texts = _tokenizer(), {r.doc_id: r.text or "" for r in docs.dropDuplicates(["doc_id"]).collect()}
    at = {(r.doc_id, r.piece): r for r in packed}
    assert set(at) == set(ids)
    for doc, text in texts.items():
        mine = [ids[key] for key in sorted(k for k in ids if k[0] == doc)]
        assert sum(mine, []) == tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert all(len(p) == 1024 for p in mine[1:]) and 0 < len(mine[0]) <= 1024
        assert [at[doc, i].start for i in range(len(mine))] == [sum(map(len, mine[:i])) for i in range(len(mine))]
    filled: dict = {}
    for r in packed:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    tokens = sum(map(len, ids.values()))
    assert len(filled) <= 1.04 * math.ceil(tokens / 1024) + 1
    whole = sequence_packing.sequences(pieces, spark.createDataFrame(packed), ["doc_id", "piece"]).collect()
    assert len(whole) == len(filled) and sum(len(r.ids) for r in whole) == 4 * tokens
    first = min(packed, key=lambda r: (r.sequence_id, r.offset))
    start = next(bytes(r.ids) for r in whole if r.sequence_id == first.sequence_id)
    assert np.frombuffer(start, "<u4").tolist()[:first.length] == ids[first.doc_id, first.piece]


@pytest.mark.parametrize("counts", [
    {}, {1: 1}, {1024: 7}, {1: 5000}, {600: 10, 424: 10}, {341: 3000, 342: 1, 683: 40}, {513: 9},
    {n: 1 + n % 7 for n in range(1, 1025)}, {n: 100_000 // n for n in range(1, 1025)}])
def test_plans_hold_the_whole_histogram(counts):
    plan = sequence_packing.plan_sequences(counts)
    held: Counter = Counter()
    for content, repeats in plan:
        assert sum(content) <= 1024 and repeats > 0
        for length in content:
            held[length] += repeats
    assert held == Counter(counts)
    used, tokens = sum(repeats for _, repeats in plan), sum(n * c for n, c in counts.items())
    # A sequence holds one document of over half its size.
    least = max(math.ceil(tokens / 1024), sum(c for n, c in counts.items() if n > 512))
    assert least <= used <= 1.01 * least + 2


def test_fit_meets_a_histogram_made_of_patterns():
    ways = [(600, 424), (500, 300, 224), (512, 512)]
    counts = Counter()
    for way, repeats in zip(ways, [50, 20, 7]):
        for length in way:
            counts[length] += repeats
    fitted = sequence_packing.fit_repeats(ways, counts, 1024)
    assert fitted == pytest.approx([50, 20, 7], abs=0.1)


def _plain_codes(rows: list[tuple]) -> tuple[dict, str]:
    """Codebooks and codes by comparing every part with every entry."""
    kept = sorted((key, [math.floor(256 * x) for x in v], label) for key, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 16
    parts = [[v[i * width:(i + 1) * width] for _, v, _ in kept] for i in range(16)]
    books = [column[:64] for column in parts]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))
    for _ in range(2):
        for i, column in enumerate(parts):
            members: dict = {}
            for part in column:
                members.setdefault(nearest(part, books[i])[1], []).append(part)
            books[i] = [[sum(c) // len(members[e]) for c in zip(*members[e])] if e in members else entry
                        for e, entry in enumerate(books[i])]
    found = {key: [nearest(parts[i][row], books[i]) for i in range(16)] for row, (key, _, _) in enumerate(kept)}
    codes = {key: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for key, f in found.items()}
    total: Counter = Counter()
    for key, _, label in kept:
        total[label] += codes[key][1]
    text = ",".join(str(c) for book in books for entry in book for c in entry)
    return {key: (*codes[key], total[label]) for key, _, label in kept}, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("n", [5, 400])
def test_codes_equal_comparing_everything(spark, tmp_path, n):
    rng = random.Random(n)
    rows = [(3 * i, [rng.gauss(i % 5, 0.4) / 4 for _ in range(32)], i % 3 or None) for i in range(n)]
    rows += [(10_000 + i, rows[1][1], 1) for i in range(30)]                       # copies, and so ties
    rows += [(20_000, None, 1), (20_001, [math.nan] * 32, 1), (20_002, [0.1] * 31 + [None], 1), (-5, [math.inf] * 32, 2),
             (20_003, [], 1), (20_004, [100.0] * 32, None)]
    df = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<FLOAT>, label INT").withColumn("error", F.lit("x"))
    df.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    codes, books = _plain_codes(rows)
    got = queries.vector_compression(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == codes and len(got) == len(codes)
    assert {r.codebooks_sha256 for r in got} == {books}


def test_no_vectors_give_no_codes(spark):
    empty = spark.createDataFrame([(1, None, None)], "k LONG, v ARRAY<FLOAT>, l INT")
    codes, _ = vector_codes.compress(empty, F.col("k"), F.col("v"), F.col("l"))
    assert codes.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 5, 1)], empty.schema), F.col("k"), F.col("v"), F.col("l"))


def test_packing_nothing(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert sequence_packing.placed_documents(docs, "doc_id", "text").count() == 0
