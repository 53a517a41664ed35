"""Prepare a corpus for training: known languages, no near copies, no secrets, mixed and packed.

Each stage takes the documents that the one before it has written and returns documents; the last one
returns the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import jaccard, language, mixing, packing, secret_scan
from tessera.llm.words import word_count
from tessera.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text or in none of the labelled languages."""
    return language.accepted_documents(docs, language.train(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.without_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secret_scan.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares of words."""
    return mixing.mixed_documents(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deal the documents to padded batches, which hold their texts."""
    return packing.pack(docs, word_count("text"), keep=["text"])


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, out = spark.read.parquet(f"{root}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
