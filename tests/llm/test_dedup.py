"""Window, line-chunk and near-duplicate removal against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from samples import SCHEMA, documents

from ledgerline.llm.line_chunk_dedup import remove_repeated_chunks
from ledgerline.llm.ngram_join import near_duplicates
from ledgerline.llm.window_dedup import remove_repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def expected_windows(rows: list[tuple[int | None, str | None]], n: int) -> list[tuple]:
    first: dict[tuple, int] = {}
    for doc, text in rows:
        w = words(text)
        for i in range(len(w) - n + 1):
            if doc is not None:
                key = tuple(w[i:i + n])
                first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, text in rows:
        w, gone = words(text), set()
        for i in range(len(w) - n + 1):
            if doc is not None and first[tuple(w[i:i + n])] < doc:
                gone |= set(range(i, i + n))
        out.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def expected_groups(rows: list[tuple[int, str | None]], n: int = 5, percent: int = 80) -> dict[int, int]:
    sets = []
    for doc, text in rows:
        w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        k = min(n, len(w))
        sets.append((doc, {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set()))
    parent = {doc: doc for doc, _ in sets}

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                a1, b1 = root(a), root(b)
                parent[max(a1, b1)] = min(a1, b1)
    return {doc: root(doc) for doc, _ in sets}


def test_windows_of_earlier_documents_go(spark):
    rows = [*documents(), (None, documents()[0][1], None, None, 0, None, None)]
    got = remove_repeated_windows(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2], r[3])
    assert sorted(map(tuple, got), key=key) == sorted(expected_windows([r[:2] for r in rows], 13), key=key)


def test_near_duplicates_equal_brute_force(spark):
    rows = documents()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    expected = expected_groups([r[:2] for r in rows])
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == expected
    assert sum(expected[d] != d for d in expected) > 40


def test_near_duplicates_around_the_threshold(spark):
    """Chains of edits of made-up texts: many pairs lie just below or above the limit."""
    rng = random.Random(5)
    rows = []
    for family in range(12):
        text = [f"f{family}w{rng.randrange(500)}" for _ in range(60)]
        for _ in range(14):
            rows.append((len(rows), " ".join(text)))
            text = list(text)
            for _ in range(rng.randrange(1, 4)):
                text[rng.randrange(len(text))] = f"y{rng.randrange(99999)}"
    got = near_duplicates(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert {r.doc_id: r.component_id for r in got} == expected_groups(rows)


def test_line_chunks_keep_the_first_copy(spark):
    rows = documents()
    got = remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert got.columns == ["row", "n_lines", "n_removed", "kept"]
    got = [(r.row.doc_id, r.row.text, r.n_lines, r.n_removed, r.kept) for r in got.collect()]
    assert len(got) == len(rows)
    seen = defaultdict(int)
    for doc, text, n, gone, kept in got:
        assert n == (0 if text is None else len(text.split("\n")))
        if text is None:
            assert kept is None and gone == 0
        else:
            lines = iter(text.split("\n"))
            # What remains is the text without whole lines, in order.
            assert all(x in lines for x in (kept.split("\n") if gone < n else []))
            assert gone < n or kept == ""
        seen[doc] += gone > 0
    originals = {r[0] for r in rows[:40]}
    assert not any(seen[d] for d in originals - {5})
    copies = {r[0]: r[1] for r in rows[40:60]}
    assert all(seen[d] for d, text in copies.items() if text.count("\n") > 1)
    # The passage that ten documents share is cut alike wherever it stands.
    assert sum(seen[d] for d in range(85, 95)) >= 9


def test_short_passages_go_wherever_they_stand(spark):
    """Passages of two to four long lines between other lines; a run goes only past 50 words."""
    rng = random.Random(3)
    line = lambda n: " ".join(f"v{rng.randrange(99999)}" for _ in range(n))
    passages = [[line(26) for _ in range(2 + i % 3)] for i in range(30)]
    brief = [line(25), line(25)]
    around = lambda p: [*(line(8) for _ in range(rng.randrange(1, 5))), *p, *(line(8) for _ in range(rng.randrange(1, 5)))]
    texts = [around(p) for p in passages] + [around(p) for p in passages]
    # The lines of a pair also stand apart: only neighbours repeat.
    texts += [[passages[0][0], line(8), passages[0][1]], around(passages[1] + [line(5)] + passages[2])]
    rows = [(i, "\n".join(t)) for i, t in enumerate(texts)]
    got = {r.row.doc_id: (r.n_removed, r.kept) for r in remove_repeated_chunks(
        spark.createDataFrame(rows, "doc_id LONG, text STRING").repartition(5)).collect()}
    gone = [[]] * 30 + passages + [[], passages[1] + passages[2]]
    assert got == {i: (len(g), "\n".join(x for x in t if x not in g)) for i, (t, g) in enumerate(zip(texts, gone))}

    # 50 words aren't enough for a run; with a minimum of 9 lines no chunk goes either.
    rows = [(i, "\n".join(around(brief))) for i in range(9)]
    brief_docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    assert {r.n_removed for r in remove_repeated_chunks(brief_docs, min_lines=9).collect()} == {0}
    left = remove_repeated_chunks(brief_docs, min_lines=9, over_words=49)
    assert sorted((r.row.doc_id, r.n_removed) for r in left.collect()) == [(i, 2 * (i > 0)) for i in range(9)]


def test_shared_headings_stay(spark):
    rng = random.Random(4)
    line = lambda: " ".join(f"v{rng.randrange(99999)}" for _ in range(12))
    rows = [(i, "\n".join([line(), "", "## Usage", "", line(), line()])) for i in range(12)]
    got = remove_repeated_chunks(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert {r.row.doc_id: r.kept for r in got} == dict(rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).collect() == []
    assert remove_repeated_windows(none).collect() == []
    assert remove_repeated_chunks(none).collect() == []
