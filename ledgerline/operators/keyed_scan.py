"""Ordered scans per key that stay balanced when one key holds most rows.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so a key holding a third of the log becomes a third of the job in a
single task.  These operators cut the log into contiguous ``seq`` blocks and
scan in two levels:

1. within each (key, block) with a window, which bounds every window group by
   the rows of one block;
2. across blocks with a window over one summary row per (key, block), whose
   exclusive prefix is joined back as the block's carry-in.

Block summaries come from ordinary aggregations, which combine map-side, so
no stage holds more than one block of any key.  Logs of every size take this path.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

BLOCK = "_blk"

# A block never needs to be smaller than this many rows: one task scans a
# million rows in well under a second.
MIN_BLOCK_ROWS = 1 << 20
# Ranges of equal row counts; gaps in the ordering column unbalance one range at most.
RANGES = 64


@dataclass(frozen=True)
class SeqBlocks:
    """Ranges of the ordering column with about equal row counts, each cut evenly into ``pieces`` blocks."""

    starts: tuple[int, ...]
    end: int
    pieces: int

    @staticmethod
    def of(df: DataFrame, order_col: str = "seq", min_block_rows: int = MIN_BLOCK_ROWS) -> "SeqBlocks":
        """Choose blocks for ``df`` from the size and quantiles of its order column.

        Blocks hold about ``max(min_block_rows, sqrt(n))`` rows, so both scan
        levels stay near ``sqrt(n)`` rows per group at any scale.  Only one
        summary row reaches the driver.
        """
        row = df.agg(F.min(order_col).alias("low"), F.max(order_col).alias("high"), F.count(order_col).alias("n"),
                     F.percentile_approx(order_col, [i / RANGES for i in range(1, RANGES)], 10_000).alias("cuts")).first()
        if not row["n"]:
            return SeqBlocks((0,), 0, 1)
        blocks = math.ceil(row["n"] / max(min_block_rows, math.isqrt(row["n"])))
        ranges = min(blocks, RANGES)
        cuts = {int(row["cuts"][RANGES * i // ranges - 1]) + 1 for i in range(1, ranges)}
        low, high = int(row["low"]), int(row["high"])
        return SeqBlocks((low, *sorted(c for c in cuts if low < c <= high)), high, math.ceil(blocks / ranges))

    def column(self, order_col: str = "seq") -> Column:
        """The block number of a row, ascending with the order column."""
        value = F.col(order_col)
        bounds = [*self.starts, self.end + 1]

        def block(first: int, last: int) -> Column:
            if first == last:
                width = math.ceil((bounds[first + 1] - bounds[first]) / self.pieces)
                return F.lit(first * self.pieces) + F.floor((value - F.lit(bounds[first])) / F.lit(width))
            middle = (first + last + 1) // 2
            return F.when(value < bounds[middle], block(first, middle - 1)).otherwise(block(middle, last))
        return block(0, len(self.starts) - 1).cast("bigint")


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint scanned rows to the shared checkpoint folder.

    Both scan levels read them, so upstream work (payload decoding) runs once,
    the rows keep their partitioning for the join back, and a lost executor
    does not send the whole lineage to be recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def running_totals(df: DataFrame, keys: list[str], order: list[str], blocks: SeqBlocks,
                   sums: dict[str, Column] | None = None, maxes: dict[str, Column] | None = None,
                   inclusive: bool = True, order_col: str = "seq") -> DataFrame:
    """Add running sums and maxima per key, in ``order`` (first column = ``order_col``).

    ``inclusive`` counts the current row; otherwise only rows before it.
    Running sums start at 0; running maxima are NULL until a row contributes.
    ``keys`` must not be NULL.
    """
    sums, maxes = sums or {}, maxes or {}
    names = [*sums, *maxes]
    base = df.columns
    d = df.withColumn(BLOCK, blocks.column(order_col))
    for n, c in {**sums, **maxes}.items():
        d = d.withColumn(f"_v_{n}", c)
    w = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    frame = upto if inclusive else before
    local = d.select(
        *base, BLOCK,
        *[F.sum(f"_v_{n}").over(frame).alias(f"_l_{n}") for n in sums],
        *[F.max(f"_v_{n}").over(frame).alias(f"_l_{n}") for n in maxes],
        *[F.sum(f"_v_{n}").over(upto).alias(f"_b_{n}") for n in sums],
        *[F.max(f"_v_{n}").over(upto).alias(f"_b_{n}") for n in maxes],
        F.lead(F.lit(1)).over(w).isNull().alias("_last"))
    local = _materialize(local)
    # Block totals are the inclusive running values at each block's last row;
    # taking them from the scanned rows keeps the scan's partitioning.
    totals = local.filter(F.col("_last")).select(*keys, BLOCK, *[F.col(f"_b_{n}") for n in names])
    wb = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*keys, BLOCK,
                           *[F.sum(f"_b_{n}").over(wb).alias(f"_p_{n}") for n in sums],
                           *[F.max(f"_b_{n}").over(wb).alias(f"_p_{n}") for n in maxes])
    joined = local.join(prefix, [*keys, BLOCK], "left")
    return joined.select(
        *base,
        *[(F.coalesce(F.col(f"_p_{n}"), F.lit(0)) + F.coalesce(F.col(f"_l_{n}"), F.lit(0))).alias(n)
          for n in sums],
        *[F.greatest(F.col(f"_p_{n}"), F.col(f"_l_{n}")).alias(n) for n in maxes])


def previous_values(df: DataFrame, keys: list[str], order_col: str, blocks: SeqBlocks,
                    values: dict[str, Column], out: str = "previous") -> DataFrame:
    """Add ``out``: a struct of ``values`` taken from the previous row of the same
    key in ``order_col`` order (NULL for a key's first row).  ``order_col`` must be
    unique within a key and ``keys`` must not be NULL."""
    base = df.columns
    d = (df.withColumn(BLOCK, blocks.column(order_col))
         .withColumn("_cur", F.struct(*[c.alias(n) for n, c in values.items()])))
    w = Window.partitionBy(*keys, BLOCK).orderBy(order_col)
    local = d.select(*base, BLOCK, "_cur", F.lag("_cur").over(w).alias("_prev_in"),
                     (F.row_number().over(w) == 1).alias("_first"),
                     F.lead(F.lit(1)).over(w).isNull().alias("_last"))
    local = _materialize(local)
    # Each block's last row carries into the key's next block.
    lasts = local.filter(F.col("_last")).select(*keys, BLOCK, F.col("_cur").alias("_tail"))
    wb = Window.partitionBy(*keys).orderBy(BLOCK)
    carry = lasts.select(*keys, BLOCK, F.lag("_tail").over(wb).alias("_carry"))
    joined = local.join(carry, [*keys, BLOCK], "left")
    return joined.select(*base, F.when(F.col("_first"), F.col("_carry"))
                         .otherwise(F.col("_prev_in")).alias(out))
