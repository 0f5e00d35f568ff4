"""From raw documents to training windows: drop bad documents, repeated lines and near
duplicates, mix the sources to their weights, and pack the rest into windows of tokens.

Each stage works on all that the one before it kept, from a table in the shared scratch
folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import line_dedup, mixing, ngram_join, packing, quality_rules
from sluice.llm.common import written
from sluice.tables import load


def judge_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Short lines stay, even repeated: clean texts share greetings, headings and brackets, and
    the next stage tells copies by what is left of them."""
    return line_dedup.drop_repeated_lines(docs, least_exact_bytes=30)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return ngram_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix_sources(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", judge_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
