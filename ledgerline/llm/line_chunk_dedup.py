"""Removal of passages of several lines that repeat across documents, in DataFrame functions only.

A document's lines are cut into chunks at content-defined places: a hash rolling
over neighbouring line hashes marks boundaries, so lines added before a passage
don't shift the cuts inside it.  The cuts next to a passage's ends depend on the lines
around it, so every pair of neighbouring lines is looked up too, and long runs of
repeated pairs go wherever they start.  Chunks and pairs that may repeat are found by
hash; their bytes are then compared, and all but the first copy are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import stored


def _computed(df: DataFrame, *columns: Column) -> DataFrame:
    """Project through a generator, so that later expressions use the arrays instead of computing them again."""
    return df.select(F.inline(F.array(F.struct(*columns))))


def line_chunks(docs: DataFrame) -> DataFrame:
    """``id, version, lines, gaps, chunks`` of ``id, version, text``; a chunk has its first line (from 1) and its number of lines.

    The hash of two neighbouring lines stands for the gap between them.  A gap
    is a boundary where its hash is below those of the gaps on both sides, so a
    chunk has two lines at least, three on average, and depends on no line farther off.
    """
    keys = [F.col("id"), F.col("version")]
    lines = _computed(docs, *keys, F.split("text", "\n", -1).alias("lines"))
    hashed = _computed(lines, *keys, F.col("lines"), F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"))
    rolled = _computed(hashed, *keys, F.col("lines"), F.zip_with(
        F.slice("hashes", 1, F.size("hashes") - 1), F.slice("hashes", 2, F.size("hashes")),
        lambda a, b: F.xxhash64(a, b)).alias("gaps"))
    # `gaps[j]` lies before line j + 2; the first chunk starts at line 1.
    starts = _computed(rolled, *keys, F.col("lines"), F.col("gaps"), F.filter(
        F.sequence(F.lit(1), F.size("lines")),
        lambda i: (i == 1) | F.coalesce((F.get("gaps", i - 2) < F.get("gaps", i - 3))
                                        & (F.get("gaps", i - 2) < F.get("gaps", i - 1)), F.lit(False))).alias("starts"))
    return starts.select(*keys, "lines", "gaps", F.transform("starts", lambda start, i: F.struct(
        start.alias("start"), (F.coalesce(F.get("starts", i + 1), F.size("lines") + 1) - start).alias("n"))).alias("chunks"))


def _runs(places: DataFrame, at: str, *more: Column) -> DataFrame:
    """Runs of consecutive numbers ``at`` of each text: ``id, version, start, n`` and the aggregates ``more``."""
    in_order = Window.partitionBy("id", "version").orderBy(at)
    return (places.withColumn("run", F.col(at) - F.row_number().over(in_order)).groupBy("id", "version", "run")
            .agg(F.min(at).alias("start"), F.count(F.lit(1)).cast("int").alias("n"), *more).drop("run"))


def remove_repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           min_lines: int = 2, over_words: int = 50) -> DataFrame:
    """Remove passages that a document with a smaller id, or the same document further up, has too.

    These are chunks of at least ``min_lines`` lines, and runs of lines in which every
    two neighbouring lines repeat.  Both go only with more than ``over_words`` words, so
    headings that many documents share stay.  The first copy of a line always stays.

    Returns ``row`` (all input columns as a struct), ``n_lines``, ``n_removed``
    and ``kept``, the remaining lines.  A NULL text stays NULL and has no lines; a
    row whose id is NULL is left whole and affects no other row; rows that repeat an
    id and its text keep the same lines.
    """
    docs = docs.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("id"),
                       F.xxhash64(F.col(text)).alias("version"), F.col(text).alias("text"))
    known = docs.filter("id IS NOT NULL AND text IS NOT NULL").select("id", "version", "text")
    cut = line_chunks(known)

    def joined(c: Column) -> Column:
        return F.array_join(F.slice("lines", c["start"], c["n"]), "\n")

    def piece(pair: bool, start: Column, n: Column, hash: Column) -> Column:
        return F.struct(F.struct(F.lit(pair).alias("pair"), start.alias("start"), n.alias("n")).alias("piece"),
                        hash.alias("hash"))

    places = (cut.select("id", "version", F.explode(F.concat(
        F.transform(F.filter("chunks", lambda c: c["n"] >= min_lines),
                    lambda c: piece(False, c["start"], c["n"], F.xxhash64(joined(c)))),
        F.transform("gaps", lambda gap, i: piece(True, i + 1, F.lit(2), gap)))).alias("at"))
        .select("id", "version", "at.piece", "at.hash"))
    places = stored(places, "pieces")
    shared = places.groupBy("hash").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1").select("hash")
    suspects = (places.join(shared, "hash").groupBy("id", "version").agg(F.collect_set("piece").alias("pieces")))

    # The bytes of every piece that may repeat; equal ones meet by value.
    read = (_computed(known.join(suspects, ["id", "version"]), F.col("id"), F.col("version"), F.col("pieces"),
                      F.split("text", "\n", -1).alias("lines"))
            .select("id", "version", F.explode(F.transform("pieces", lambda c: F.struct(
                c.alias("piece"), joined(c).alias("bytes")))).alias("at"))
            .select("id", "version", "at.piece.*", "at.bytes"))
    read = stored(read, "piece-bytes")
    first = (read.groupBy("pair", "bytes").agg(F.min(F.struct("id", "start")).alias("first"),
                                               F.count(F.lit(1)).alias("copies")).filter("copies > 1"))
    n_words = lambda lines: F.regexp_count(lines, F.lit(r"[^\x20\x09-\x0D]+"))
    repeated = stored(read.join(first, ["pair", "bytes"]).filter(F.struct("id", "start") != F.col("first")).select(
        "id", "version", "pair", "start", "n", n_words(F.col("bytes")).alias("words"),
        F.when(F.col("pair"), n_words(F.substring_index("bytes", "\n", -1))).alias("lower")), "repeated-pieces")

    # A run of n pairs has n + 1 lines: the upper line of each pair and the lower one of the last.
    long_runs = (_runs(repeated.filter("pair").distinct(), "start",
                       (F.sum(F.col("words") - F.col("lower")) + F.max_by("lower", "start")).alias("words"))
                 .filter(F.col("words") > over_words).select("id", "version", "start", (F.col("n") + 1).alias("n")))
    lines_gone = (repeated.filter(~F.col("pair") & (F.col("words") > over_words))
                  .select("id", "version", "start", "n").unionByName(long_runs)
                  .select("id", "version", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("line"))
                  .distinct())
    gone = _runs(lines_gone, "line").groupBy("id", "version").agg(F.collect_list(F.struct("start", "n")).alias("gone"))

    lines = F.split("text", "\n", -1)
    inside = lambda i: F.exists("gone", lambda c: (i + 1 >= c["start"]) & (i + 1 < c["start"] + c["n"]))
    return docs.join(gone, ["id", "version"], "left").select(
        "row", F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.aggregate("gone", F.lit(0), lambda n, c: n + c["n"]), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text"))
        .otherwise(F.array_join(F.filter(lines, lambda x, i: ~inside(i)), "\n")).alias("kept"))
