"""From raw documents to token ids, in stages that can each be run and resumed alone.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last
keep the columns of ``documents``. Between stages the rows are written as Parquet
below the session's shared storage folder, where a later run can take them up.
Columns beyond those of ``documents`` are passed through.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import contamination, language, pii, simhash, tokenizer
from shoplens.llm.batches import limit_text_batches
from shoplens.llm.jobs import read
from shoplens.session import storage_root
from shoplens.sources.layers import is_written

log = logging.getLogger(__name__)


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; name the language where it was missing.

    Without labels to learn from, only texts without a letter go and no language is named.
    """
    limit_text_batches(spark)
    model = language.train_on(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = language.identify(F.col("text"), model)
    judged = docs.select(F.struct("*").alias("document"), told.alias("told"))
    known = judged.where(F.col("told.lang") != language.UNDETERMINED)
    return known.select(F.col("document").withField(
        "lang", F.coalesce("document.lang", "told.lang")).alias("document")).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    limit_text_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contamination.find_items(docs, read(spark, data_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal identifiers in the texts by their kind; no document is dropped."""
    limit_text_batches(spark)
    masked = docs.withColumn("text", pii.mask(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with digests of the ids and of the bytes they decode to."""
    limit_text_batches(spark)
    coded = docs.select("doc_id", "lang", "source",
                        tokenizer.encode_and_decode(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id", "lang", "source", F.expr("octet_length(coded.ids) div 4").alias("n_tokens"),
        F.col("coded.ids").alias("token_ids"), F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the ``documents`` of a data folder; returns the token table.

    Each stage is written below ``folder``, by default a new one. Given the folder of a
    run that stopped, over the same documents, it goes on after the last stage written.
    """
    folder = folder or f"{storage_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    log.info("corpus stages are written to %s", folder)
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        if not is_written(spark, path):
            stage(spark, docs, data_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
