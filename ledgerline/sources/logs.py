"""Record logs: the ``seq, ts, key, value`` shape a topic reader hands over.

A log is read with a declared schema, never inferred.  ``seq`` orders records
("latest" means greatest ``seq``); ``ts`` is the producer's record time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = "seq BIGINT, ts TIMESTAMP, key STRING, value STRING"
# Bits of ``seq`` that hold the offset of a topic's record.
OFFSET_BITS = 48
# Input of one micro-batch: enough to keep a large cluster busy, few enough bytes to store and retry.
MAX_BATCH_BYTES = 64 << 30


def log_path(base_dir: str, table: str) -> str:
    """Location of a named log table stored as parquet below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_log(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read a log table as a batch DataFrame with the record schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(log_path(base_dir, table))


def read_log_stream(spark: SparkSession, path: str, max_batch_bytes: int = MAX_BATCH_BYTES,
                    fmt: str = "parquet") -> DataFrame:
    """Read a log file, or a folder to which log files are added, as a stream where it lies.

    Files are taken in the order of their arrival, up to ``max_batch_bytes`` a
    micro-batch, so keys see their records in log order.
    """
    # A stream's path must name a folder; as a pattern it may also match a single file.
    return (spark.readStream.schema(RECORD_SCHEMA).format(fmt).option("maxBytesPerTrigger", str(max_batch_bytes))
            .load(f"{path[:-1]}[{path[-1]}]"))


def kafka_records(raw: DataFrame) -> DataFrame:
    """The record shape of rows with a Kafka source's columns.

    Offsets repeat across partitions, so ``seq`` holds the partition above the 48
    bits of the offset: no two records of a topic share it, and it orders the
    records of a partition.  Jobs that take the greatest ``seq`` as the latest
    need each key in one partition (the producer's default); where a key's
    records spread over partitions, order them by ``record_version``.
    """
    return raw.select(
        (F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS) + F.col("offset")).alias("seq"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def topic_partition() -> Column:
    """The partition of a record read with ``kafka_records``."""
    return F.shiftright("seq", OFFSET_BITS).cast("int").alias("partition")


def topic_offset() -> Column:
    """The offset of a record read with ``kafka_records``."""
    return F.col("seq").bitwiseAND((1 << OFFSET_BITS) - 1).alias("offset")


def record_version() -> Column:
    """What tells which of two records of a topic is later: time, then partition, then offset."""
    return F.struct("ts", topic_partition(), topic_offset())


def read_kafka_stream(spark: SparkSession, bootstrap: str, topic: str) -> DataFrame:
    """Read a Kafka topic from its earliest offset as ``kafka_records``.

    Needs the Kafka connector on the classpath.
    """
    return kafka_records(spark.readStream.format("kafka")
                         .option("kafka.bootstrap.servers", bootstrap)
                         .option("subscribe", topic)
                         .option("startingOffsets", "earliest")
                         .load())


def write_kafka_stream(df: DataFrame, bootstrap: str, topic: str, checkpoint: str, output_mode: str = "update"):
    """Publish a stream of ``key, value`` rows to a Kafka topic.

    ``value`` may be text or bytes (8-byte counts, JSON text).  Kafka's sink is
    at-least-once; for exactly-once results publish through a ``BatchLog`` or
    make consumers read keyed records as a latest-value table.  Needs the Kafka
    connector on the classpath.
    """
    out = df.select(F.col("key").cast("string").alias("key"), F.col("value").alias("value"))
    return (out.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .outputMode(output_mode)
            .start())
