"""Named corpus jobs: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds the tables ``documents`` (doc_id, text, lang, source),
``pages`` (page_id, url), ``embeddings`` (vec_id, embedding, label) and ``benchmark``
(item_id, text) as Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import (contamination, infilling, language, ngram_model, pii, quality,
                          repetition, sharding, simhash, tokenizer, training_order, urls, vectors)
from shoplens.llm.batches import limit_text_batches
from shoplens.session import storage_root


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    limit_text_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again, with digests of both."""
    return tokenizer.token_round_trip(read(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail, IP, card and phone numbers of every document, in disguise too."""
    return pii.personal_data(read(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents reproducibly into eight shards of equal row counts."""
    return sharding.shard_documents(read(spark, data_dir, "documents"), shards=8)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from its text."""
    return language.document_languages(read(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and the verdict of its own and its host's failures."""
    return quality.judge_documents(read(spark, data_dir, "documents"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in three bits at most."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


# The crawl policy: verdict, host, path prefix.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by the crawl policy's URL rules."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return urls.judge_urls(read(spark, data_dir, "pages"), rules)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold at least four fifths of."""
    return contamination.contaminated_documents(read(spark, data_dir, "documents"),
                                                read(spark, data_dir, "benchmark"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by how common its word pairs are in the whole corpus."""
    return ngram_model.score_documents(read(spark, data_dir, "documents"))


def write_training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards; returns the index of their sequences."""
    folder = f"{storage_root(spark)}/training-order-{uuid.uuid4().hex[:12]}"
    training_order.write_shards(read(spark, data_dir, "documents"), folder)
    return training_order.read_index(spark, folder)


def rearrange_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every document in three and move the middle to the end, with digests of the result."""
    return infilling.infilling_digests(read(spark, data_dir, "documents"))


def find_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings of the same label whose cosine is at least 0.98."""
    return vectors.near_vectors(read(spark, data_dir, "embeddings"))


def find_repetition(docs: DataFrame) -> DataFrame:
    """Passages of the documents that repeat the same words over and over."""
    limit_text_batches(docs.sparkSession)
    return repetition.run_digests(docs)
