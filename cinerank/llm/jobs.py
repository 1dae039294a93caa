"""Whole-table jobs of ``(spark, root)``: each reads its tables under ``root``
and applies one operator with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinerank.llm import alignment, decontamination, language_id, licenses, packing, quality, recipes, sharding, simhash, substrings
from cinerank.llm.common import read


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 shards of equal row counts."""
    return sharding.shard_documents(read(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and group of near-duplicates."""
    return simhash.near_duplicate_groups(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2048 tokens."""
    return packing.packed_documents(read(spark, root, "documents"), tokenizer_path())


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words that every document shares with benchmark items."""
    return decontamination.contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of them."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", language_id.is_held_out())
    model = language_id.train(docs.where("doc_id is not null and not held_out"))
    return language_id.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that repeat."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return substrings.without_repeats(docs, keep_text=False)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's perplexity under a model of trusted ones, and whether to keep it."""
    return quality.classify(read(spark, root, "documents"), read(spark, root, "labels"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of the documents with equal texts stays, for every document."""
    return recipes.exact_duplicates(read(spark, root, "documents"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.align_tokenizers(read(spark, root, "documents"), tokenizer_path(), pieces)
