"""A Merkle manifest of a dataset: one hash stands for all rows, and every row can be proved to belong to it.

Rows are leaves.  Per group (a language, say) and level, each run of ``FAN``
neighbouring nodes is hashed into a parent, until one node is left; the groups'
last nodes are joined in the same way.  Each level is one pass of windows over
blocks of nodes: lag and lead columns at fixed offsets, masked by a node's slot
and the length of its run, hold its siblings, and the first node of each run
hashes the parent.  A group of any size is spread over blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.numbering import numbered
from ledgerline.llm.texts import stored

FAN = 8
BLOCK = FAN ** 4  # neighbouring nodes that a window sees; whole runs


def leaf_hash(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of the values one after the other, each as its byte count, ``:`` and text; ``-`` if NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``: the joined hashes of the nodes left and right of each one in its run."""
    window = Window.partitionBy("grp", F.floor(F.col("pos") / BLOCK)).orderBy("pos")
    slot = F.col("pos") % FAN
    run = F.least(F.lit(FAN), F.col("n") - F.col("pos") + slot)
    left = [F.when(slot >= d, F.lag("hash", d).over(window)) for d in range(FAN - 1, 0, -1)]
    right = [F.when(slot + d < run, F.lead("hash", d).over(window)) for d in range(1, FAN)]
    return nodes.select("*", F.concat_ws("", *left).alias("before"), F.concat_ws("", *right).alias("after"))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels with their siblings, from the leaves up, and the one node that is left of each group."""
    levels, most = [], nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        level = stored(_with_siblings(nodes), "merkle-level")
        levels.append(level)
        # A node that is alone in its group has arrived and goes up as it is.
        parent = F.when(F.col("n") == 1, F.col("hash")).otherwise(F.sha2(F.concat("hash", "after"), 256))
        nodes = level.filter(F.col("pos") % FAN == 0).select(
            "grp", F.floor(F.col("pos") / FAN).alias("pos"), F.ceil(F.col("n") / FAN).alias("n"), parent.alias("hash"))
        most = -(-most // FAN)
    return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame, carry: list[str]) -> DataFrame:
    """Hand the columns ``carry`` of each group's last node, and the ``path`` up to it, down to the leaves."""
    above = tops.select("grp", F.lit(0).cast("bigint").alias("pos"), "path", *carry)
    for level in reversed(levels):
        up = above.select("grp", F.col("pos").alias("_up"), F.col("path").alias("_path"), *carry)
        own = F.when(F.col("n") > 1, F.array(F.struct("before", "after"))).otherwise(F.array())
        above = (level.withColumn("_up", F.floor(F.col("pos") / FAN)).join(up, ["grp", "_up"])
                 .withColumn("path", F.concat(own, "_path")).drop("_up", "_path", "before", "after"))
    return above


def manifest(rows: DataFrame, leaf: Column, group: Column, key: Column, carry: dict[str, Column]) -> DataFrame:
    """One row per input row: ``leaf, subroot, root, path`` and the columns ``carry``.

    Leaves stand in the order of ``key`` (NULL first, rows of equal key by their
    hash), groups by the UTF-8 bytes of their text (NULL first).  ``subroot`` is the
    last node of the row's group, ``root`` that of all.  ``path`` holds per level
    the hashes ``before`` and ``after`` the row's node, from the leaf to the root.
    Other columns of ``rows`` may have any name.  No rows give no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))  # "" sorts before all
    leaves = stored(rows.select(name.alias("grp"), key.alias("key"), leaf.alias("hash"),
                                F.struct(*[c.alias(n) for n, c in carry.items()]).alias("carry")), "merkle-leaves")
    levels, tops = _climb(numbered(leaves, "grp", ["key", "hash"]))
    if not levels:  # no group has more than one row
        levels = [stored(_with_siblings(tops), "merkle-level")]
    tops = stored(tops.select("grp", "hash"), "merkle-subroots")

    upper = numbered(tops.select(F.lit("").alias("grp"), F.col("grp").alias("of"), "hash"), "grp", ["of"])
    upper_levels, root = _climb(upper)
    if not upper_levels:
        upper_levels = [stored(_with_siblings(upper), "merkle-level")]
    root = root.select("grp", F.array().cast("array<struct<before:string,after:string>>").alias("path"),
                       F.col("hash").alias("root"))
    groups = _descend(upper_levels, root, ["root"]).select(
        F.col("of").alias("grp"), "path", F.col("hash").alias("subroot"), "root")
    return _descend(levels, groups, ["subroot", "root"]).select(
        F.col("hash").alias("leaf"), "subroot", "root", "path", "carry.*")


def proof_hash(path: Column) -> Column:
    """One SHA-256 over all sibling hashes of a path, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; it differs from the manifest's if the leaf was altered."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
