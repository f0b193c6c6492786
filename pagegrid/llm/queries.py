"""Ready-made jobs over a folder of Parquet tables, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegrid.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    exact_dedup,
    findings,
    language,
    quality,
    secrets,
    simhash,
    suffix_tree,
    urls,
)
from pagegrid.llm.rows import id_remainder
from pagegrid.session import materialize, table_path

#: Which pages are wanted, whatever their hosts are known for.
PAGE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
#: A page counts as bad if words with runs of signs follow each other.
JUNK = r"(%%%|###|\*\*\*|\$\$\$|!!) \S+(%%%|###|\*\*\*|\$\$\$|!!) "


def exact_dedup_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return exact_dedup.exact_copies(docs).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near copies."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    prints = materialize(simhash.fingerprints(docs).select("id", "fingerprint"), "simhash")
    return simhash.near_copies(prints).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return decontamination.leaked_items(docs, benchmark).select(
        F.col("id").alias("doc_id"), "item_id", "share", "changed")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = id_remainder("doc_id", 3) == 1
    model = language.fit(docs.where(~held_out))
    found = language.identify(docs, model)
    return found.select(
        F.col("id").alias("doc_id"), (id_remainder("id", 3) == 1).alias("held_out"),
        F.col("lang").alias("lang_pred"), "score", "ambiguous")


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and decoded text.

    ``vocabulary`` defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    encoded = bpe.encode_texts(docs, vocabulary or default_vocabulary())
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return encoded.select(
        F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    measured = materialize(quality.measure(docs), "text-statistics")
    held_out = id_remainder("id", 5) == 0
    marks = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")).distinct()
    model = quality.fit(measured.where(~held_out).join(marks, "id"))
    return quality.score(measured, model).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from four fifths of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    training = docs.where(id_remainder("doc_id", 5) != 1).select("text")
    tree = suffix_tree.fit(training)
    return suffix_tree.score_texts(docs, tree).select(
        F.col("id").alias("doc_id"), (id_remainder("id", 5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(tree.total).cast("long").alias("train_tokens"), "base_score", "score")


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its near copies of the same label."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return embedding_dedup.near_vectors(vectors).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in all documents, found by a forest that learned from made-up ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    dictionary = secrets.common_words(docs)
    forest = secrets.train(materialize(findings.made_up_findings(docs, dictionary), "labelled-findings"))
    return secrets.scan(secrets.candidates(docs, dictionary), forest).withColumnRenamed("id", "doc_id")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, by the rules or by the reputation of its host, which
    the pages' own text gives."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    labelled = pages.select(urls.url_host(F.col("url")).alias("host"), F.col("html").rlike(JUNK).alias("bad"))
    return urls.judge_urls(pages, labelled, PAGE_RULES).withColumnRenamed("id", "page_id")
