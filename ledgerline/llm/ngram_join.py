"""Near duplicates by the Jaccard similarity of word n-grams, found exactly.

1. A count-min sketch over all texts tells which n-grams may repeat.  A text
   that links with another shares most of its n-grams, so one with too many
   certainly unique n-grams has no links and only keeps its count.
2. Texts with equal n-gram sets form one class, represented by its smallest id.
3. Linked sets share one of their first n-grams in any fixed order, so classes
   meet per n-gram of that prefix.  Each class is first compared with the one
   it meets most often, which joins most near copies.
4. Classes that meet and are still apart go into signature trees: nodes hold
   the OR of their members' token bitmaps and their range of sizes.  A dual
   traversal drops node pairs whose largest possible overlap is too small or
   whose members are linked already.  The sets left over are compared where
   they meet, and members joined on the way aren't compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.repeat_sketch import maybe_repeated, repeated_elements
from ledgerline.llm.texts import stored, utf8, window_hashes, word_hashes

BITMAP_BYTES = 256
LEAF = 16
BLOCK = 1024


def shingles(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word windows of the lower-cased text;
    a text of fewer words is one window, a text without words has none."""
    hashes = word_hashes(text.lower().split())
    return np.unique(window_hashes(hashes, min(n, len(hashes)))) if len(hashes) else hashes


def least_overlap(size: int, percent: int) -> int:
    """Least number of common elements that a set of ``size`` needs for a link."""
    return -(-size * percent // 100)


def _bitmap(tokens: np.ndarray, n_bits: int = BITMAP_BYTES * 8) -> bytes:
    bits = np.zeros(n_bits, np.uint8)
    bits[tokens % np.uint64(n_bits)] = 1
    return np.packbits(bits).tobytes()


def _wide_bitmap(tokens: np.ndarray) -> bytes:
    """A bitmap of at least eight bits per element, its width a power of two."""
    return _bitmap(tokens, 1 << max(6, (8 * len(tokens) - 1).bit_length()))


class SignatureTree:
    """Members ordered by size in a binary tree, level by level from the leaves."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, labels: np.ndarray, bitmaps: np.ndarray):
        self.order = order = np.lexsort((ids, sizes))
        self.ids, self.sizes, self.labels, self.bitmaps = ids[order], sizes[order], labels[order], bitmaps[order]
        starts = np.arange(0, len(ids), LEAF)
        at = lambda f, x: f.reduceat(x, starts, axis=0)
        # Elements of a member that share a bit with another one of its own.
        hidden = self.sizes - np.bitwise_count(self.bitmaps).sum(axis=1, dtype=np.int64)
        level = (at(np.minimum, self.sizes), at(np.maximum, self.sizes), at(np.minimum, self.labels),
                 at(np.maximum, self.labels), at(np.bitwise_or, self.bitmaps), at(np.maximum, hidden))
        self.levels = [level]
        while len(level[0]) > 1:
            starts = np.arange(0, len(level[0]), 2)
            level = tuple(f.reduceat(x, starts, axis=0) for f, x in zip(
                (np.minimum, np.maximum, np.minimum, np.maximum, np.bitwise_or, np.maximum), level))
            self.levels.append(level)

    def pairs(self, other: SignatureTree, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Member pairs (positions in ``self`` and ``other``) that may link and carry different labels."""
        top, far = len(self.levels) - 1, len(other.levels) - 1
        a, b = np.zeros(1, int), np.zeros(1, int)
        while True:
            low, high, first, last, bits, hidden = self.levels[top]
            low2, high2, first2, last2, bits2, hidden2 = other.levels[far]
            # The smaller set needs `percent` of the larger one's size in common.
            keep = (100 * high[a] >= percent * low2[b]) & (100 * high2[b] >= percent * low[a])
            keep &= ~((first[a] == last[a]) & (first2[b] == last2[b]) & (first[a] == first2[b]))
            if self is other:
                keep &= a <= b
            a, b = a[keep], b[keep]
            most = np.bitwise_count(bits[a] & bits2[b]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[a], hidden2[b])
            keep = (100 + percent) * most >= percent * (low[a] + low2[b])
            a, b = a[keep], b[keep]
            if top == far == 0:
                break
            top_down, far_down = top >= far, far >= top
            if top_down:
                top -= 1
                a, b = np.r_[2 * a, 2 * a + 1], np.r_[b, b]
            if far_down:
                far -= 1
                a, b = np.r_[a, a], np.r_[2 * b, 2 * b + 1]
            inside = (a < len(self.levels[top][0])) & (b < len(other.levels[far][0]))
            a, b = a[inside], b[inside]
        found_a, found_b = [np.empty(0, int)], [np.empty(0, int)]
        for x, y in zip(a.tolist(), b.tolist()):
            i = np.arange(x * LEAF, min((x + 1) * LEAF, len(self.ids)))
            j = np.arange(y * LEAF, min((y + 1) * LEAF, len(other.ids)))
            # Members that cannot overlap enough with the whole other node go first.
            i = i[self._fits(i, other.levels[0][4][y], other.levels[0][0][y], percent)]
            j = j[other._fits(j, self.levels[0][4][x], self.levels[0][0][x], percent)]
            i, j = np.repeat(i, len(j)), np.tile(j, len(i))
            apart = self.labels[i] != other.labels[j]
            if self is other:
                apart &= i < j
            i, j = i[apart], j[apart]
            ok = self._fits(i, other.bitmaps[j], other.sizes[j], percent)
            ok &= other._fits(j, self.bitmaps[i], self.sizes[i], percent)
            found_a.append(i[ok])
            found_b.append(j[ok])
        return np.concatenate(found_a), np.concatenate(found_b)

    def _fits(self, i: np.ndarray, bits: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
        """Whether members may share enough with a set of at least ``size`` elements within ``bits``:
        every bit that only the member has stands for an element the other lacks."""
        most = self.sizes[i] - np.bitwise_count(self.bitmaps[i] & ~bits).sum(axis=-1)
        return (100 + percent) * most >= percent * (self.sizes[i] + size)


CELL = ("token", "row", "col")


def _cells(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """One table per cell from rows sorted by cell."""
    key, held = None, []
    for batch in rows:
        cells = np.stack([batch.column(c).to_numpy() for c in CELL])
        edges = np.flatnonzero(np.r_[True, (cells[:, 1:] != cells[:, :-1]).any(axis=0)]) if len(batch) else []
        for start, end in zip(edges, [*edges[1:], len(batch)]):
            now = tuple(cells[:, start].tolist())
            if held and now != key:
                yield pa.Table.from_batches(held)
                held = []
            key = now
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _partners(rows: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Per cell, the members that may link with another one, each with the ids of those after it.

    A cell holds one block of a group, or two to be compared.
    """
    def tree(t: pa.Table) -> SignatureTree:
        bits = np.frombuffer(b"".join(t.column("bitmap").to_pylist()), np.uint64).reshape(len(t), -1)
        out = SignatureTree(t.column("id").to_numpy(), t.column("size").to_numpy(), t.column("label").to_numpy(), bits)
        groups = np.empty(len(t), object)
        groups[:] = [np.frombuffer(g, np.int64) for g in t.column("groups").to_pylist()]
        out.groups = groups[out.order]
        return out

    for t in _cells(rows):
        here = [t.column(c)[0].as_py() for c in CELL]
        side = t.column("side").to_numpy()
        if here[1] == here[2]:
            left = right = tree(t)
        elif 0 < side.sum() < len(side):
            left, right = tree(t.filter(pa.array(side == 0))), tree(t.filter(pa.array(side == 1)))
        else:
            continue
        i, j = left.pairs(right, percent)
        # Two members may meet in many groups; only the first group they share compares them.
        first = [np.intersect1d(x, y, assume_unique=True)[0] == here[0] for x, y in zip(left.groups[i], right.groups[j])]
        i, j = i[np.array(first, bool)], j[np.array(first, bool)]
        partners: dict[int, list[int]] = {}
        for a, b in zip(left.ids[i].tolist(), right.ids[j].tolist()):
            partners.setdefault(a, []).append(b)
            partners.setdefault(b, [])
        yield pa.RecordBatch.from_arrays(
            [pa.array([c] * len(partners), kind) for c, kind in zip(here, (pa.int64(), pa.int32(), pa.int32()))]
            + [pa.array(list(partners), pa.int64()), pa.array([np.array(p, np.int64).tobytes() for p in partners.values()],
                                                              pa.binary())], [*CELL, "id", "partners"])


def _cell_links(rows: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that join the members of each cell: fewer than it has members.

    Members that are joined already aren't compared again, so edited copies
    of one text cost about one comparison each.
    """
    for t in _cells(rows):
        ids = t.column("id").to_pylist()
        own = dict(zip(ids, (np.frombuffer(x, np.uint64) for x in t.column("tokens").to_pylist())))
        wide = {i: np.frombuffer(_wide_bitmap(x), np.uint64) for i, x in own.items()}
        labels = dict(zip(ids, t.column("label").to_pylist()))
        parent = {label: label for label in labels.values()}

        def root(node: int) -> int:
            while parent[node] != node:
                parent[node] = node = parent[parent[node]]
            return node

        found = []
        for a, partners in zip(ids, t.column("partners").to_pylist()):
            for b in np.frombuffer(partners, np.int64).tolist():
                x, y = root(labels[a]), root(labels[b])
                if x != y and _may_link(wide[a], len(own[a]), wide[b], len(own[b]), percent) and _similar(
                        own[a], len(own[a]), own[b], len(own[b]), percent):
                    parent[max(x, y)] = min(x, y)
                    found.append((min(a, b), max(a, b)))
        a, b = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _may_link(x: np.ndarray, nx: int, y: np.ndarray, ny: int, percent: int) -> bool:
    """Whether bitmaps as wide as their sets leave a link possible."""
    width = min(len(x), len(y))
    x, y = (np.bitwise_or.reduce(bits.reshape(-1, width)) for bits in (x, y))
    most = min(nx - np.bitwise_count(x & ~y).sum(dtype=int), ny - np.bitwise_count(y & ~x).sum(dtype=int))
    return bool((100 + percent) * most >= percent * (nx + ny))


def _similar(x: np.ndarray, nx: int, y: np.ndarray, ny: int, percent: int) -> bool:
    """Whether two sets link, by exact intersection."""
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (nx + ny - common)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = zip(*[batch.column(c).to_pylist() for c in ("x", "nx", "y", "ny")])
            ok = [_similar(np.frombuffer(x, np.uint64), nx, np.frombuffer(y, np.uint64), ny, percent) for x, nx, y, ny in ends]
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("tokens").alias("x"), F.col("size").alias("nx")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("tokens").alias("y"), F.col("size").alias("ny")), "b"))
    return both.select("a", "b", "x", "nx", "y", "ny").mapInArrow(compare, "a LONG, b LONG")


def components(edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable over ``edges (a, b)``, for every id in them.

    Each round moves every node to its smallest neighbour and drops edges that
    became loops, which at least halves the nodes that still have edges.
    """
    edges = stored(edges.filter("a <> b").distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("parent")), "parents")
        if labels is None:
            labels = parents.select(F.col("a").alias("id"), F.col("parent").alias("component"))
        else:
            labels = stored(labels.join(parents, labels.component == parents.a, "left")
                            .select("id", F.coalesce("parent", "component").alias("component")), "components")
        to = parents.select(F.col("a").alias("b"), F.col("parent").alias("to"))
        edges = stored(edges.join(parents, "a").join(to, "b")
                       .select(F.least("parent", "to").alias("a"), F.greatest("parent", "to").alias("b"))
                       .filter("a <> b").distinct(), "edges")
    return labels if labels is not None else edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles have a Jaccard similarity of ``percent``/100 or more.

    Returns ``doc_id, n_shingles, component_id`` per input row: the size of its
    set and the smallest id reachable over links, itself included.  ASCII
    letters are lower-cased; words are runs without ASCII white space.  Texts
    that are NULL or without words have an empty set and no links.  A row whose id
    is NULL has no links and a NULL component.  Rows that repeat an id share its links.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketch = repeated_elements(docs.filter("doc_id IS NOT NULL"), "text", lambda t: shingles(t, n), per_byte=0.18)

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, tokens = [], []
            for value in utf8(batch, "text"):
                own = shingles(value, n)
                sizes.append(len(own))
                may = len(own) and maybe_repeated(sketch.value, own).sum() >= least_overlap(len(own), percent)
                tokens.append(own.tobytes() if may else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                              pa.array(tokens, pa.binary())], ["doc_id", "n_shingles", "tokens"])

    sets = stored(docs.mapInArrow(sets_of, "doc_id LONG, n_shingles LONG, tokens BINARY")
                  .withColumn("class", F.when(F.col("doc_id").isNotNull(), F.sha2("tokens", 256))), "sets")
    sketch.destroy()  # the sets are stored
    classes = stored(sets.filter("class IS NOT NULL").groupBy("class")
                     .agg(F.min("doc_id").alias("id"), F.first("tokens").alias("tokens"))
                     .select(F.monotonically_increasing_id().alias("class_no"), "id", "tokens", "class"), "classes")
    # A repeated id may stand for several sets; they are told apart by number and joined by id at the end.
    nodes = classes.select(F.col("class_no").alias("id"), "tokens",
                           (F.octet_length("tokens") / 8).cast("long").alias("size"))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, value in zip(batch.column("id").to_pylist(), batch.column("tokens").to_pylist()):
                own = np.frombuffer(value, np.int64)
                first = own[:len(own) - least_overlap(len(own), percent) + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first), pa.array(np.full(len(first), node)), pa.array(np.full(len(first), len(own), np.int32))],
                    ["token", "id", "size"])

    meets = nodes.mapInArrow(prefixes, "token LONG, id LONG, size INT")
    shared = stored(meets.join(meets.groupBy("token").agg(F.count(F.lit(1)).alias("members")).filter("members > 1"), "token"),
                    "meetings")
    # One partner per class.  Every group names, for each order of size, its member with most company, which in a
    # family of edited copies is the least edited one; each class takes the one of fitting size named to it most often.
    shared = shared.withColumn("order", F.floor(F.log2("size")))
    company = shared.groupBy("id").agg(F.sum("members").alias("company"))
    hubs = (shared.join(company, "id").groupBy("token", "order")
            .agg(F.max_by(F.struct(F.col("id").alias("a"), F.col("size").alias("a_size")), "company").alias("hub"))
            .select("token", "order", "hub.*"))
    partners = (shared.join(hubs, ["token", "order"])
                .filter(f"id <> a AND 100 * least(size, a_size) >= {percent} * greatest(size, a_size)")
                .groupBy("a", "id").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("id").agg(F.max_by("a", "n").alias("a")).select("a", F.col("id").alias("b")))
    star = stored(_linked(partners, nodes, percent), "links")
    labels = components(star).withColumnRenamed("id", "b")

    labelled = (shared.join(labels, F.col("id") == F.col("b"), "left")
                .select("token", "members", "id", F.coalesce("component", "id").alias("label")))
    # Groups still apart; of those with the same members, one is enough.
    apart = (labelled.groupBy("token").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.first("members").alias("members"),
        F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")).filter("low < high")
        .groupBy("members", "x", "y").agg(F.min("token").alias("token"))
        .select("token", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x, np.uint64) for x in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("size"), pa.array([_bitmap(x) for x in own], pa.binary())],
                ["id", "size", "bitmap"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = [np.sort(np.array(g, np.int64)).tobytes() for g in batch.column("groups").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(groups, pa.binary())], ["id", "groups"])

    signatures = nodes.mapInArrow(bitmaps, "id LONG, size LONG, bitmap BINARY")
    members = stored(labelled.join(apart, "token"), "apart")
    groups = (members.groupBy("id").agg(F.collect_list("token").alias("groups"))
              .mapInArrow(packed, "id LONG, groups BINARY"))
    # A group of several blocks is compared block by block: each member goes to its block's row and column of cells.
    cells = (members.join(signatures.join(groups, "id"), "id")
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("token", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("col"),
                     F.when(F.col("block") > F.col("other"), 1).otherwise(0).alias("side"),
                     "id", "size", "label", "bitmap", "groups"))
    in_cells = lambda rows: rows.repartition(*CELL).sortWithinPartitions(*CELL)
    partners = stored(in_cells(cells).mapInArrow(lambda rows: _partners(rows, percent),
                                                 "token LONG, row INT, col INT, id LONG, partners BINARY"), "partners")
    # Each set goes to the cells where it has a possible partner, not to every pair.
    meeting = (partners.join(nodes.select("id", "tokens"), "id").join(labels.withColumnRenamed("b", "id"), "id", "left")
               .select(*CELL, "id", "partners", "tokens", F.coalesce("component", "id").alias("label")))
    links = star.union(in_cells(meeting).mapInArrow(lambda rows: _cell_links(rows, percent), "a LONG, b LONG"))

    name = classes.select(F.col("class_no"), "id")
    named = (links.join(name.select(F.col("class_no").alias("a"), F.col("id").alias("x")), "a")
             .join(name.select(F.col("class_no").alias("b"), F.col("id").alias("y")), "b")
             .select(F.col("x").alias("a"), F.col("y").alias("b")))
    # Copies whose id also stands for other sets link those sets' groups.
    same = (sets.select("class", F.col("doc_id").alias("b")).join(classes.select("class", F.col("id").alias("a")), "class")
            .select("a", "b").filter("a <> b"))
    groups = components(named.union(same))
    return (sets.join(groups, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
