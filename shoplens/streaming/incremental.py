"""Incremental maintenance of clean tables from batches of raw records.

``merge_user_batch`` and ``merge_purchase_batch`` fold one batch into a stored
clean table that always equals a full clean of every record delivered so far:
the first-delivered record of an id decides, an invalid first record keeps the
id out for good, and a repeated batch is a no-op.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.cleaning import valid_purchase
from shoplens.sources.tables import SHOP_SCHEMAS
from shoplens.streaming.batch_store import BatchStore
from shoplens.streaming.first_records import clean_state, merge_first_records


def valid_user(min_age: int = 0, max_age: int = 120) -> Column:
    return (F.col("gender").isNotNull() & F.col("age").isNotNull()
            & F.col("age").between(min_age, max_age))


def merge_user_batch(store: BatchStore, batch: DataFrame, batch_id: int) -> None:
    merge_first_records(store, batch, batch_id, valid_user)


def merge_purchase_batch(store: BatchStore, batch: DataFrame, batch_id: int) -> None:
    merge_first_records(store, batch, batch_id, valid_purchase)


def stored_clean_table(spark: SparkSession, store: BatchStore, table: str) -> DataFrame:
    return clean_state(store, spark.createDataFrame([], SHOP_SCHEMAS[table]))
