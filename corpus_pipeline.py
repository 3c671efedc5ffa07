"""From raw documents to token ids: clean, deduplicate, mix and tokenize.

``run(spark, base_dir)`` applies ``STAGES`` in order to the table ``documents``.
Every stage takes ``(spark, docs, base_dir)``; its result is written as Parquet
below ``spark.checkpoint.dir`` and read again as the next stage's documents.  All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, line_chunk_dedup, line_quality, ngram_join, source_mix
from ledgerline.llm.texts import stored


def _with_text(docs: DataFrame, text: F.Column) -> list[F.Column]:
    """The columns of ``docs.row`` with a new text, and with its length where they have one."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return [new.get(name, F.col("row")[name]).alias(name) for name in docs.schema["row"].dataType.names]


def clean(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines that break a quality rule, then documents that fail or lost too much text."""
    cleaned = line_quality.clean_documents(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove passages of several lines that an earlier document has; documents left without a word go."""
    left = line_chunk_dedup.remove_repeated_chunks(docs)
    return left.filter((F.col("n_removed") == 0) | F.col("kept").rlike(r"[^\x20\x09-\x0D]")).select(
        *_with_text(left, F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = stored(ngram_join.near_duplicates(docs), "groups")
    gone = groups.filter("component_id < doc_id").select(F.col("doc_id").alias("gone")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    return rows.join(gone, F.col("id") == F.col("gone"), "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop or repeat documents so that every source comes near its target share."""
    mixed = source_mix.mix(docs, F.array("source"), source_mix.word_count("text"), F.col("doc_id"))
    return mixed.filter("uses > 0").select("row", F.explode(F.sequence(F.lit(1), "uses"))).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode every text: ``doc_id, source, n_tokens, ids``, the ids as little-endian 32-bit integers."""
    encoded = docs.select("doc_id", "source", byte_bpe.encode_texts(docs, "text").alias("t"))
    return encoded.select("doc_id", "source", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"),
                          F.col("t.ids").alias("ids"))


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``<base_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
