"""Structured Streaming jobs over browse and purchase streams.

Sources are folders of Parquet files that arrive over time (arrival order is
file order); each job keeps its progress in a checkpoint folder, so it can be
stopped at any point and restarted without losing or repeating rows:

* :func:`clean_browses_stream` filters rows and appends them with the
  exactly-once file sink.
* :func:`browse_stats_stream` keeps per-pair counts in Spark's state store and
  upserts the changed pairs of every micro-batch into a batch store.
* :func:`first_purchase_stream` and :func:`hourly_orders_stream` keep the
  first record of each order id in Spark's state store, so a micro-batch costs
  as much as its own rows (state never expires by event time, as late rows must
  still be deduplicated).
* :func:`windowed_browse_counts_stream` counts hourly event-time views per
  product, dropping events later than the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.cleaning import valid_browse, valid_purchase
from shoplens.sources.tables import ORDER_COLS, SHOP_SCHEMAS, data_columns
from shoplens.streaming.batch_store import BatchStore, latest_per_key


def read_stream(spark: SparkSession, source_dir: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream of a raw table's files with declared types and row positions.

    All waiting files make one micro-batch, in the order of their names. With
    ``files_per_batch`` they are taken by their times.
    """
    reader = spark.readStream.schema(SHOP_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(source_dir)
    return df.withColumns({"_src_file": F.col("_metadata.file_path"),
                           "_src_row": F.col("_metadata.row_index")})


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    return query


def clean_browses_stream(spark: SparkSession, source_dir: str, out_dir: str,
                         checkpoint: str) -> DataFrame:
    """Append rows passing the browse rule to ``out_dir``; returns the table so far."""
    stream = read_stream(spark, source_dir, "browses").where(valid_browse()) \
        .drop("_src_file", "_src_row")
    _run(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").option("path", out_dir))
    return spark.read.schema(SHOP_SCHEMAS["browses"]).parquet(out_dir)


PAIR_SCHEMA = "user_id bigint, product_id bigint, browse_count bigint, duration_sum double"


def browse_stats_stream(spark: SparkSession, source_dir: str, store_dir: str,
                        checkpoint: str) -> DataFrame:
    """Per-pair browse count and mean dwell time, upserted after each micro-batch."""
    store = BatchStore(spark, store_dir)
    agg = (read_stream(spark, source_dir, "browses").where(valid_browse())
           .groupBy("user_id", "product_id")
           .agg(F.count(F.lit(1)).alias("browse_count"), F.sum("duration").alias("duration_sum")))

    def upsert(changed: DataFrame, epoch: int) -> None:
        store.write(epoch, {"pairs": changed})

    _run(agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(upsert))
    current = latest_per_key(store.read("pairs", PAIR_SCHEMA), ["user_id", "product_id"])
    return current.select("user_id", "product_id", "browse_count",
                          (F.col("duration_sum") / F.col("browse_count")).alias("avg_duration"))


def first_arrivals(stream: DataFrame, key: str = "id") -> DataFrame:
    """The first record of each key, emitted once, in the micro-batch that brings it.

    The time of a micro-batch is kept in the checkpoint, so a repeated one decides alike.
    A key that was seen in more than one micro-batch has been emitted before.
    """
    record = F.struct(*data_columns(stream))
    timed = stream.select(key, record.alias("record"), F.struct(*ORDER_COLS).alias("position"),
                          F.current_timestamp().alias("arrived"))
    firsts = timed.groupBy(key).agg(
        F.min_by("record", F.struct("arrived", "position")).alias("record"),
        F.min("arrived").alias("first_seen"), F.max("arrived").alias("last_seen"))
    return firsts.where("first_seen = last_seen").select("record.*")


def _store_first_purchases(spark: SparkSession, source_dir: str, checkpoint: str, write) -> None:
    _run(first_arrivals(read_stream(spark, source_dir, "purchases")).writeStream
         .outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write))


def first_purchase_stream(spark: SparkSession, source_dir: str, store_dir: str,
                          checkpoint: str) -> DataFrame:
    """Drop re-delivered orders: the first record of each id, across all micro-batches."""
    store = BatchStore(spark, store_dir)
    _store_first_purchases(spark, source_dir, checkpoint,
                           lambda fresh, epoch: store.write(epoch, {"orders": fresh}))
    schema = SHOP_SCHEMAS["purchases"]
    return store.read("orders", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
                      ).select(*schema.names)


HOURLY_SCHEMA = "order_hour int, orders bigint"


def hourly_orders_stream(spark: SparkSession, source_dir: str, store_dir: str,
                         checkpoint: str) -> DataFrame:
    """Running clean orders per hour of day; the first record of an id decides."""
    store = BatchStore(spark, store_dir)

    def count_new(fresh: DataFrame, epoch: int) -> None:
        counted = (fresh.where(valid_purchase() & F.col("created_at").isNotNull())
                   .groupBy(F.hour("created_at").cast("int").alias("order_hour"))
                   .agg(F.count(F.lit(1)).alias("orders")))
        store.write(epoch, {"hourly": counted})

    _store_first_purchases(spark, source_dir, checkpoint, count_new)
    return (store.read("hourly", HOURLY_SCHEMA).groupBy("order_hour")
            .agg(F.sum("orders").cast("bigint").alias("orders")))


WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, product_id bigint, views bigint"


def windowed_browse_counts_stream(spark: SparkSession, source_dir: str, store_dir: str,
                                  checkpoint: str, window: str = "1 hour",
                                  lateness: str = "6 hours") -> DataFrame:
    """Hourly event-time views per product; events later than ``lateness`` are dropped.

    Windows that changed are upserted after each micro-batch, so the latest hours
    show their views so far instead of waiting for the watermark to pass them.
    """
    store = BatchStore(spark, store_dir)
    counts = (read_stream(spark, source_dir, "browses")
              .where(F.col("created_at").isNotNull() & F.col("product_id").isNotNull())
              .withColumn("event_time", F.col("created_at").cast("timestamp"))
              .withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", window).alias("w"), "product_id")
              .agg(F.count(F.lit(1)).alias("views"))
              .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                      "product_id", "views"))

    def upsert(changed: DataFrame, epoch: int) -> None:
        store.write(epoch, {"windows": changed})

    _run(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(upsert))
    return latest_per_key(store.read("windows", WINDOW_SCHEMA), ["window_start", "product_id"]
                          ).select("window_start", "window_end", "product_id", "views")
