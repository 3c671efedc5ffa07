"""Stored tables maintained by merging batches, and idempotent bulk publishing.

A stored table is a folder of immutable versions plus a ledger.  Merging a
batch writes the new state to a fresh, uniquely named version folder and only
then appends one ledger row naming the batch and that folder; the ledger row
is the commit.  A batch already in the ledger is skipped, so repeating a
merge changes nothing, and a merge that died before its ledger row is simply
redone: its half-written folder is never referenced.  Nothing is deleted.

Numbered batches (``BatchLog``) work the same way: each is written to a fresh
attempt folder and committed by one row; readers take the latest committed
attempt per batch number, so a retried batch replaces itself.  Streams keep
their results and their state in tables built on them (``KeyedTable``).
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LEDGER_SCHEMA = "batch_id STRING, version BIGINT, path STRING, extra_path STRING, committed_at TIMESTAMP"
COMMIT_SCHEMA = "batch_id BIGINT, attempt STRING, committed_at TIMESTAMP"


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


class VersionedTable:
    """A stored table whose state changes only by committed batch merges."""

    def __init__(self, spark: SparkSession, root: str, schema: str, extra_schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.extra_schema = extra_schema

    def ledger(self) -> list:
        """Committed merges, oldest first (one small row per batch)."""
        df = _read_or_none(self.spark, f"{self.root}/_ledger", LEDGER_SCHEMA)
        return [] if df is None else sorted(df.collect(), key=lambda r: r["version"])

    def applied(self, batch_id: str) -> bool:
        return any(r["batch_id"] == batch_id for r in self.ledger())

    def current(self) -> DataFrame:
        """The latest committed state (empty before the first merge)."""
        entries = self.ledger()
        if not entries:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(entries[-1]["path"])

    def extras(self) -> DataFrame:
        """Union of the side outputs of every committed merge (e.g. applied keys)."""
        paths = [r["extra_path"] for r in self.ledger() if r["extra_path"]]
        if not paths:
            return self.spark.createDataFrame([], self.extra_schema)
        return self.spark.read.schema(self.extra_schema).parquet(*paths)

    def merge(self, batch_id: str, step: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]]) -> bool:
        """Apply ``step(current) -> (new_state, side_output)`` once for ``batch_id``.

        Returns False (and does nothing) when the batch was merged before.
        """
        entries = self.ledger()
        if any(r["batch_id"] == batch_id for r in entries):
            return False
        state, extra = step(self.current())
        version = (entries[-1]["version"] + 1) if entries else 1
        tag = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/data/v={tag}"
        state.write.mode("errorifexists").parquet(path)
        extra_path = None
        if extra is not None:
            extra_path = f"{self.root}/extra/v={tag}"
            extra.write.mode("errorifexists").parquet(extra_path)
        row = self.spark.createDataFrame([(batch_id, version, path, extra_path)],
                                         "batch_id STRING, version BIGINT, path STRING, extra_path STRING")
        row.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_ledger")
        return True


def seq_ranges(log: DataFrame, batches: int, order_col: str = "seq") -> list[tuple[int, int]]:
    """Split the range of ``order_col`` into ``batches`` consecutive, inclusive ranges."""
    row = log.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    lo, hi = int(row["lo"]), int(row["hi"])
    width = max(1, math.ceil((hi - lo + 1) / batches))
    return [(a, min(hi, a + width - 1)) for a in range(lo, hi + 1, width)]


def in_range(df: DataFrame, bounds: tuple[int, int], order_col: str = "seq") -> DataFrame:
    """Rows of ``df`` whose ``order_col`` lies in the inclusive ``bounds``."""
    return df.filter(F.col(order_col).between(bounds[0], bounds[1]))


class BatchLog:
    """Numbered batches of rows, each replaceable by a retry.

    ``write(n, rows)`` puts the rows in a fresh attempt folder and then commits
    that attempt with one row; ``read()`` sees the latest committed attempt of
    every batch, with its number in ``batch_id``.  Batch and attempt are
    partition columns of one table, so any number of batches is one scan, and
    a write never looks at earlier commits.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, batch: int, rows: DataFrame) -> None:
        """Write batch number ``batch`` and commit it."""
        attempt = f"a{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(f"{self.root}/data/batch_id={batch}/attempt={attempt}")
        (self.spark.range(1).select(F.lit(batch).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt"),
                                    F.current_timestamp().alias("committed_at"))
         .write.mode("append").parquet(f"{self.root}/commits"))

    def read(self, below: int | None = None) -> DataFrame:
        """Rows of the committed batches (numbered below ``below``), with ``batch_id``."""
        commits = _read_or_none(self.spark, f"{self.root}/commits", COMMIT_SCHEMA)
        if commits is None:
            if self.schema is None:
                raise ValueError(f"no committed batch below {self.root} and no schema to describe it")
            return self.spark.createDataFrame([], f"{self.schema}, batch_id BIGINT")
        rows = self.spark.read.parquet(f"{self.root}/data").withColumn("batch_id", F.col("batch_id").cast("bigint"))
        if below is not None:
            rows, commits = rows.filter(F.col("batch_id") < below), commits.filter(F.col("batch_id") < below)
        latest = commits.groupBy("batch_id").agg(F.max_by("attempt", "committed_at").alias("attempt"))
        return rows.join(latest, ["batch_id", "attempt"], "left_semi").select(
            *[c for c in rows.columns if c not in ("batch_id", "attempt")], "batch_id")


class KeyedTable:
    """The current row of every key, kept by numbered micro-batches.

    Micro-batch ``n`` writes the rows that it changed; the row of the greatest
    batch is the current one.  Every ``compact_every`` batches the current rows
    are written to the folder of a new generation, so a micro-batch reads one
    full copy and fewer than ``compact_every`` changes, however long the stream
    has run.  ``before(n)`` never shows what an earlier attempt at batch ``n``
    wrote, so a retried micro-batch computes the same rows and replaces them.
    Write each batch once and in order.  Generations before the last two are
    never read again and may be expired.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str, compact_every: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _generation(self, number: int) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/generation={number}", self.schema)

    def _latest(self, rows: DataFrame) -> DataFrame:
        columns = [c for c in rows.columns if c not in (*self.keys, "batch_id")]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("_row"))
        return newest.select(*self.keys, *[F.col("_row")[c].alias(c) for c in columns])

    def before(self, batch: int, touched: DataFrame | None = None) -> DataFrame:
        """The table as micro-batch ``batch`` finds it, for the keys in ``touched`` only if given."""
        if batch == 0:
            return self.spark.createDataFrame([], self.schema)
        rows = self._generation(batch // self.compact_every).read(below=batch)
        if touched is not None:
            rows = rows.join(touched.select(*self.keys), self.keys, "left_semi")
        return self._latest(rows)

    def write(self, batch: int, changed: DataFrame) -> None:
        """Store the rows that micro-batch ``batch`` changed, one per key."""
        generation = self._generation(batch // self.compact_every)
        generation.write(batch, changed)
        if (batch + 1) % self.compact_every == 0:
            current = self._latest(generation.read(below=batch + 1))
            self._generation((batch + 1) // self.compact_every).write(batch, current)

    def changed_by(self, batch: int) -> DataFrame:
        """The rows that micro-batch ``batch`` wrote."""
        rows = self._generation(batch // self.compact_every).read(below=batch + 1)
        return rows.filter(F.col("batch_id") == batch).drop("batch_id")

    def read(self) -> DataFrame:
        """The current row of every key."""
        commits = _read_or_none(self.spark, f"{self.root}/*/commits", COMMIT_SCHEMA)
        if commits is None:
            return self.spark.createDataFrame([], self.schema)
        newest = commits.agg(F.max("batch_id")).first()[0]
        return self._latest(self._generation(newest // self.compact_every).read())


class Publisher(BatchLog):
    """Bulk publishing of a log in numbered batches, each record once.

    Within a batch, copies of a position are written once; across batches, a
    position published by a lower-numbered batch is not written again.  A
    retried batch is written to a new attempt folder and replaces the earlier
    attempt when committed.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str = "seq"):
        super().__init__(spark, root, schema)
        self.key = key

    def published(self, below: int | None = None) -> DataFrame:
        """Published records of the committed batches (those numbered below ``below``)."""
        return self.read(below).drop("batch_id")

    def publish(self, batch: int, records: DataFrame, bounds: tuple[int, int] | None = None) -> None:
        """Write batch number ``batch`` and commit it.

        With ``bounds``, the range of the records' positions, only earlier
        positions that can collide are read (the range reaches the scan).
        """
        earlier = self.published(below=batch).select(self.key)
        if bounds is not None:
            earlier = in_range(earlier, bounds, self.key)
        self.write(batch, records.dropDuplicates([self.key]).join(earlier, self.key, "left_anti"))
