"""Ready-made jobs over the ``documents`` table, each ``f(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import load
from . import (
    exact_dedup, hard_negatives, lexical_search, license_scan, line_dedup, mixing, ngram_join, packing, quality_classifier,
    quality_rules, repeated_text, sharding, toxicity,
)
from .common import text_of, written


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in windows of 2048 tokens, with a checksum of its ids."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of the sources in weights 1, 2, 3 takes."""
    docs = load(spark, data_dir, "documents", "doc_id", "source", "text")
    sized = written(docs.select("doc_id", "source", mixing.word_count("text").alias("words")), "sizes")
    return mixing.with_copies(sized, F.col("words")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of eight, with row counts at most one apart."""
    text = text_of("text")
    docs = load(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_dedup.find_copies(load(spark, data_dir, "documents", "doc_id", "text"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, and whether the quality rules keep it."""
    docs = load(spark, data_dir, "documents", "doc_id", "text", "lang", "source")
    return quality_rules.judge(docs, keep=("doc_id",)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence phrases and labels."""
    return license_scan.license_labels(load(spark, data_dir, "documents", "doc_id", "text"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = quality_classifier.score_quality(
        load(spark, data_dir, "documents", "doc_id", "text"), load(spark, data_dir, "labels", "doc_id", "quality"), ~held_out
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return ngram_join.near_duplicates(load(spark, data_dir, "documents", "doc_id", "text"))


def find_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of lines and the lines that repeat earlier ones of the corpus."""
    found = line_dedup.repeated_lines(load(spark, data_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_lines", F.size("removed").alias("n_removed"), "removed")


def cut_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages of 100 bytes, and what is left."""
    return repeated_text.cut_repeats(load(spark, data_dir, "documents", "doc_id", "text")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest in words to each benchmark item."""
    return lexical_search.search(load(spark, data_dir, "documents", "doc_id", "text"), load(spark, data_dir, "benchmark"))


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding and its five nearest of the same label.

    Every seventh row's label is moved to the next of ten, so that some near rows differ in
    label; components are rounded down to whole 256ths."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = load(spark, data_dir, "embeddings").where(hard_negatives.is_complete("embedding")).select(
        "vec_id", label.alias("label"), hard_negatives.whole_numbers("embedding", 256).alias("vector")
    )
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, with the labels of four documents in five known."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score_toxicity(
        load(spark, data_dir, "documents", "doc_id", "text"), load(spark, data_dir, "labels", "doc_id", "toxic"), ~held_out
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
