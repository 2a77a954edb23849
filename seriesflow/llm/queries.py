"""Corpus jobs over the named tables under a base folder: each takes ``(spark, base)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm import (chunking, context_tree, decontamination, language, licences, packing, quality, repeats,
                            simhash, toxicity, warc)
from seriesflow.llm.common import fold
from seriesflow.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Group all documents whose four-word-shingle fingerprints differ in four bits or fewer."""
    return simhash.near_duplicates(read_table(spark, base, "documents"), shingle=4, radius=4)


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Mark the words of all documents that repeat ten consecutive words of a benchmark item."""
    found = decontamination.find_passages(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents for toxicity, learning from two thirds of the labelled ones."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    learnt = docs.where(fold("doc_id", 3) != 1).join(read_table(spark, base, "labels").select("doc_id", "toxic"), "doc_id")
    scored = toxicity.score_toxicity(docs, toxicity.fit_lexicon(learnt), score_col="score")
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Identify the language of all documents, learning from four fifths of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    profiles = language.fit_profiles(docs.where(fold("doc_id", 5) != 0))
    return language.identify_language(docs.drop("lang"), profiles, score_col="score").select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents for quality, learning from three quarters of the labelled ones."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").select("doc_id", "quality")
    learnt = docs.where(fold("doc_id", 4) != 2).withColumn("text_hash", F.xxhash64("text")).join(labels, "doc_id")
    scored = quality.score_quality(docs, quality.fit_rules(learnt, hash_col="text_hash"), score_col="score")
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint all documents by chunks, and compare each with an edited copy and its successor."""
    return chunking.compare_with_edits(read_table(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list the records read back."""
    return warc.archive_pages(read_table(spark, base, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 ids."""
    return packing.pack_documents(read_table(spark, base, "documents"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents under a byte model of six sevenths of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = context_tree.score_texts(docs, docs.where(fold("doc_id", 7) != 2))
    return scored.withColumn("held_out", fold("doc_id", 7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Find the licence notices of all documents."""
    docs = read_table(spark, base, "documents")
    return licences.scan_licences(docs, licences.fit_licences(docs))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Remove from all documents what stands in 50 bytes that a document with a smaller id has too."""
    return repeats.remove_repeats(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
