"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with
the columns of ``documents``; the last returns packed token pieces.  Repeated rows
count as copies of each other, ties are settled by the operators, and rows with
a null text go in the first stage.  Stages are written as Parquet and read back, so a lost executor never costs more than the
stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import decontamination, jobs, language_id, packing, simhash, substrings
from cinerank.llm.common import read, written


#: How sure the language model has to be of a document. Text that resembles
#: none of its languages, or several alike, scores about one half.
SURE = 0.55


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter and those whose text resembles none of
    the languages named in ``lang``.  Where ``lang`` is null throughout there
    is nothing to compare with, and every text with a letter stays."""
    model = language_id.train(docs.where(~language_id.is_held_out()))
    if not model.families.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.guess(model)["score"] >= SURE)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 200 bytes and more that stand in several places, and
    drops documents of which nothing is left."""
    cut = substrings.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.where(F.col("text").rlike(r"\S")).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that share ten words in a row with a benchmark item."""
    leaks = decontamination.contamination(docs, read(spark, sf_dir, "benchmark")).where("contaminated")
    return docs.join(leaks.select("text_key"), F.md5("text") == F.col("text_key"), "left_anti")


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids, placed in sequences of 2048."""
    return packing.packed_documents(docs, jobs.tokenizer_path(), with_ids=True)


STAGES = [
    ("language", in_known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole of ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
