"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents that go on, with the
columns they came with; the last returns the pieces of the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.language_id import language_dictionaries, with_known_language
from tessel.llm.near_duplicates import first_of_each_group
from tessel.llm.packing import pack_documents
from tessel.llm.quality_rules import apply_rules
from tessel.llm.repeated_text import without_repeats
from tessel.session import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that stands out among those of the table."""
    return with_known_language(docs, language_dictionaries(docs))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs learned from ``labels``.

    Of rows that repeat a ``doc_id``, all go if one fails.
    """
    verdicts = apply_rules(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.join(verdicts.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near duplicates, once.

    Rows that share a ``doc_id``, or have none, are told apart by their texts.
    """
    return first_of_each_group(docs)


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier; those with nothing left go."""
    rest = without_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        rest = rest.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return rest.select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences of 1,024."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", new_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each one's result before the next reads it."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
