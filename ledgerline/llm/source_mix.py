"""Mixing sources to target weights, where documents may belong to several sources.

Documents are summed up by membership pattern (the set of sources they belong
to).  A min-cost flow routes each pattern's words to the quotas of its sources:
the first use of a word is free, every repetition costs more than the one before.
Each pattern's share is then made up of whole documents in a seeded order.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import stored

BUCKETS = 1024


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> dict[str | None, float]:
    """Share the total size among sources by repeating ``weights`` in code-point order, NULL last.

    A target stops at ``most`` times its source's size; the excess is shared again by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out: dict[str | None, float] = {}
    open_names, left = names, float(sum(sizes.values()))
    while open_names:
        unit = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if weight[s] * unit > most * sizes[s]]
        for s in full or open_names:
            out[s] = float(most * sizes[s]) if full else weight[s] * unit
        if not full:
            break
        left -= sum(out[s] for s in full)
        open_names = [s for s in open_names if s not in out]
    return out


def min_cost_flow(patterns: dict[tuple, int], quotas: dict[str | None, float], most: int = 3) -> dict[tuple, float]:
    """Words taken of each pattern (a tuple of sources) so that quotas are met as far as possible, repeating least.

    Successive cheapest paths: repetition ``r`` of a pattern is an edge of capacity its size and cost ``r``.
    The network has a node per pattern and per source; documents don't matter to its size.
    """
    start, end = ("start",), ("end",)
    edges: dict[tuple, dict[tuple, list[list[float]]]] = {}

    def edge(a: tuple, b: tuple, capacity: float, cost: float) -> None:
        there, back = [capacity, cost], [0.0, -cost]
        there.append(back)
        back.append(there)
        edges.setdefault(a, {}).setdefault(b, []).append(there)
        edges.setdefault(b, {}).setdefault(a, []).append(back)

    for pattern, size in patterns.items():
        for r in range(most):
            edge(start, ("pattern", pattern), float(size), float(r))
        for source in pattern:
            edge(("pattern", pattern), ("source", source), float("inf"), 0.0)
    for source, quota in quotas.items():
        edge(("source", source), end, float(quota), 0.0)

    least = 1e-6
    price = dict.fromkeys(edges, 0.0)
    while start in edges and end in edges:
        far, came, heap, n = {start: 0.0}, {}, [(0.0, 0, start)], 0
        while heap:
            cost, _, a = heapq.heappop(heap)
            if cost > far[a]:
                continue
            for b, parallel in edges[a].items():
                for e in parallel:
                    step = cost + e[1] + price[a] - price[b]
                    if e[0] > least and step < far.get(b, float("inf")) - 1e-9:
                        far[b], came[b], n = step, (a, e), n + 1
                        heapq.heappush(heap, (step, n, b))
        if end not in far:
            break
        for node in price:
            price[node] += far.get(node, far[end])
        path, node = [], end
        while node != start:
            node, e = came[node]
            path.append(e)
        flow = min(e[0] for e in path)
        for e in path:
            e[0] -= flow
            e[2][0] += flow
    taken = {}
    for pattern, size in patterns.items():
        spare = sum(e[0] for e in edges.get(start, {}).get(("pattern", pattern), []))
        taken[pattern] = max(0.0, most * size - spare)
    return taken


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; NULL has none."""
    words = F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("long")


def mix(docs: DataFrame, sources: Column, size: Column, key: Column, weights: tuple[int, ...] = (1, 2, 3),
        most: int = 3, seed: int = 11) -> DataFrame:
    """How often the mix uses each document, 0 to ``most`` times.

    ``sources`` is an array of the names (NULL allowed) that a document belongs
    to, ``size`` its words.  Returns ``row`` (all input columns as a struct),
    ``size``, ``uses`` and ``targets``, the size and target of each of its sources.
    Uses are whole documents: per pattern, the first in the seeded order of
    ``key`` are used once more than the rest, up to the document whose end lies
    nearest to the target.  Rows with equal keys are used alike, empty documents
    never, and reruns agree.  Sources and patterns, not documents, reach the driver.
    """
    spark = docs.sparkSession
    order = F.xxhash64(key, F.lit(seed))
    measured = docs.select(
        F.struct("*").alias("row"), size.cast("long").alias("size"),
        F.array_sort(F.array_distinct(sources)).alias("pattern"), F.pmod(order, F.lit(BUCKETS)).alias("b1"),
        F.pmod(F.shiftright(order, 10), F.lit(BUCKETS)).alias("b2"),
        F.pmod(F.shiftright(order, 20), F.lit(1 << 40)).alias("b3"))
    sizes_only = stored(measured.drop("row"), "sizes")
    patterns = {tuple(r[0]): r[1] for r in sizes_only.groupBy("pattern").agg(F.sum("size")).collect() if r[0]}
    sizes: dict[str | None, int] = {}
    for pattern, words in patterns.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + words
    share = targets(sizes, weights, most)
    # Overlapping sources count a document each; the quotas still share its words once.
    scale = min(1.0, sum(patterns.values()) / max(sum(share.values()), 1.0))
    taken = min_cost_flow(patterns, {s: t * scale for s, t in share.items()}, most)

    rows = []
    for pattern, words in patterns.items():
        uses = min(int((taken[pattern] + 1e-3) // words), most) if words else 0
        rows.append((list(pattern), uses, max(0.0, taken[pattern] - uses * words),
                     [(s, sizes[s], share[s]) for s in pattern]))
    plan = spark.createDataFrame(rows, "pattern ARRAY<STRING>, uses INT, left DOUBLE, "
                                       "targets ARRAY<STRUCT<source: STRING, size: BIGINT, target: DOUBLE>>")

    # Find the document at which the running size in seeded order passes the extra words,
    # bucket by bucket; each step keeps one bucket per pattern.
    cut, found = plan.select("pattern", "left"), []
    for level in ("b1", "b2", "b3"):
        inside = sizes_only.join(F.broadcast(cut), "pattern")
        for at in found:
            inside = inside.filter(F.col(at[3:]) == F.col(at))
        running = (inside.groupBy("pattern", level, "left", *found).agg(F.sum("size").alias("n"))
                   .withColumn("before", F.expr(f"sum(n) OVER (PARTITION BY pattern ORDER BY {level}) - n")))
        last = (running.filter("before <= left").groupBy("pattern", *found)
                .agg(F.max(level).alias(f"at_{level}"), F.max_by(F.col("left") - F.col("before"), level).alias("left"),
                     F.max_by("n", level).alias("n")))
        found.append(f"at_{level}")
        names = ["pattern", *found, "left", *(["n"] if level == "b3" else [])]
        kinds = {"pattern": "ARRAY<STRING>", "left": "DOUBLE"}
        cut = spark.createDataFrame(last.select(*names).collect(),
                                    ", ".join(f"{c} {kinds.get(c, 'LONG')}" for c in names))
    here, there = F.struct("b1", "b2", "b3"), F.struct(*(F.col(at).alias(at[3:]) for at in found))
    more = F.when((here < there) | ((here == there) & (2 * F.col("left") > F.col("n"))), 1).otherwise(0)
    return (measured.join(F.broadcast(plan.drop("left")), "pattern", "left").join(F.broadcast(cut), "pattern", "left")
            .select("row", "size", F.when(F.col("size") > 0, F.least(F.lit(most), F.col("uses") + more))
                    .otherwise(0).alias("uses"), "targets"))
