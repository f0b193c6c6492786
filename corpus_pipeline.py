"""The corpus pipeline: from raw documents to tokens.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before it kept, and the folder of the input tables.  All but the
last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagegrid.llm import bpe, decontamination, exact_dedup, language, simhash
from pagegrid.llm.queries import default_vocabulary
from pagegrid.session import materialize, table_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the corpus labels teach; others go."""
    return language.keep_identified(docs, language.fit(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_exact_copies(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return simhash.drop_near_copies(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return decontamination.drop_leaked(docs, benchmark)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, the token ids of each document and the text they decode to."""
    return bpe.encode_texts(docs, default_vocabulary()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_fingerprints),
    ("decontamination", clean_of_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's rows are written and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
