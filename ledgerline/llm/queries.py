"""The operators applied to whole tables: each job takes ``(spark, base_dir)`` and reads
``<base_dir>/<table>.parquet``."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    bm25_search,
    byte_bpe,
    compression_quality,
    license_scan,
    line_chunk_dedup,
    line_quality,
    merkle_manifest,
    ngram_join,
    sequence_packing,
    source_mix,
    vector_codes,
    warc_archive,
    window_dedup,
)
from ledgerline.session import new_run_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best BM25 matches among all documents for every document whose id is divisible by 100."""
    docs = _table(spark, base_dir, "documents")
    return bm25_search.search(bm25_search.build_index(docs), docs.filter("doc_id % 100 = 0"),
                              F.col("doc_id"), F.col("text"), k=10)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = _table(spark, base_dir, "documents")
    return docs.select("doc_id", byte_bpe.encode_texts(docs, "text").alias("t")).select(
        "doc_id", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("t.ids", 256).alias("ids_sha256"), F.sha2("t.decoded", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License mentions of every document."""
    return _table(spark, base_dir, "documents").select(
        "doc_id", license_scan.license_mentions("text").alias("m")).select("doc_id", "m.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labels."""
    docs = _table(spark, base_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"))
    model = compression_quality.fit(docs.filter("NOT held_out"), _table(spark, base_dir, "labels"), "doc_id", "text", "quality")
    return (docs.select("doc_id", "held_out", compression_quality.quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's record as read back from the archives that this job writes."""
    path = new_run_dir(spark, "warc")
    warc_archive.write_archives(_table(spark, base_dir, "pages"), path)
    return warc_archive.read_records(warc_archive.read_chunks(spark, path))


def repeated_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without 13-word windows of earlier documents."""
    return window_dedup.remove_repeated_windows(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_line_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without passages of several lines that an earlier one has."""
    return line_chunk_dedup.remove_repeated_chunks(_table(spark, base_dir, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_removed", F.col("kept").alias("text"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    docs = _table(spark, base_dir, "documents")
    mixed = source_mix.mix(docs, F.array("source"), source_mix.word_count("text"), F.col("doc_id"))
    return mixed.select(F.col("row.doc_id").alias("doc_id"), "size", F.col("targets")[0]["size"].alias("source_size"),
                        F.col("targets")[0]["target"].alias("target"), (F.col("size") * F.col("uses")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return ngram_join.near_duplicates(_table(spark, base_dir, "documents"))


def line_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return _table(spark, base_dir, "documents").select("doc_id", line_quality.line_quality("text").alias("q")).select(
        "doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words", "q.base_failed",
        "q.kept", "q.lost")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024."""
    return sequence_packing.placed_documents(_table(spark, base_dir, "documents"), "doc_id", "text")


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's proof in the manifest of all, and what a change of its text does to the proof.

    A third of the documents is altered for the check: their ASCII capitals become small letters.
    """
    docs = _table(spark, base_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    leaf = merkle_manifest.leaf_hash(*[F.col(c) for c in fields])
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0,
                     merkle_manifest.leaf_hash(*[F.col(c) for c in fields[:-1]], small)).otherwise(leaf)
    proofs = merkle_manifest.manifest(docs, leaf, F.col("lang"), F.col("doc_id"),
                                      {"doc_id": F.col("doc_id"), "altered": altered})
    folded = merkle_manifest.fold(F.col("altered"), F.col("path"))
    return proofs.select("doc_id", "leaf", "subroot", "root", merkle_manifest.proof_hash(F.col("path")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_compression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable embedding as 16 codebook indexes, with its error and that of all vectors of its label."""
    codes, books = vector_codes.compress(_table(spark, base_dir, "embeddings"), F.col("vec_id"), F.col("embedding"),
                                         F.col("label"))
    of_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return codes.alias("c").join(of_label.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label"))).select(
        F.col("key").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.books_hash(books)).alias("codebooks_sha256"))
