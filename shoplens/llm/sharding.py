"""Reproducible shuffling of documents into shards of equal row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.permutation import permute
from shoplens.session import checkpoint_dir


def number_rows(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Add ``row_number`` (from 0, without gaps) along ``order``; also return the row count.

    Rows are sorted in ranges and kept in the shared checkpoint folder, so that a
    lost executor cannot change the order between the two steps; each range then
    adds the sizes of those before it. Rows equal in ``order`` are spread by their
    place in the input, which makes even a single repeated key safe.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*order, "input_place"]
    placed = (rows.withColumn("input_place", F.monotonically_increasing_id())
              .repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
              .drop("input_place")
              .withColumn("place", F.monotonically_increasing_id())
              .checkpoint())
    # The identifier holds the range in its upper and the row in its lower 33 bits.
    placed = placed.withColumns({"range": F.shiftright("place", 33),
                                 "place": F.col("place").bitwiseAND(F.lit((1 << 33) - 1))})
    sizes = placed.groupBy("range").agg(F.count("*").alias("range_rows")).cache()
    before = F.sum("range_rows").over(Window.orderBy("range")) - F.col("range_rows")
    offsets = sizes.select("range", before.alias("offset"))  # one row for each range
    total = sizes.agg(F.coalesce(F.sum("range_rows"), F.lit(0))).first()[0]
    numbered = (placed.join(F.broadcast(offsets), "range")
                .withColumn("row_number", F.col("offset") + F.col("place"))
                .drop("range", "place", "offset"))
    return numbered, total


def shard_documents(docs: DataFrame, shards: int, key: int = 20_240_501) -> DataFrame:
    """A shard and a slot for every document, in an order shuffled by ``key``.

    Documents are numbered by doc_id (nulls first, then by text digest and size),
    the numbers are permuted, and position p goes to slot ``p div shards`` of shard
    ``p mod shards``. Shard sizes differ by one row at most, slots have no gaps,
    and the same documents and key always give the same order. Repeated rows take
    one slot each. A null text counts as no bytes. Only ids, sizes and digests are
    shuffled, never texts. Other columns are ignored.
    """
    brief = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("bigint").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("bigint").alias("text_crc32"))
    numbered, total = number_rows(brief, ["doc_id", "text_crc32", "size"])
    position = numbered.withColumn("position", permute(F.col("row_number"), total, key))
    return position.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        (F.col("position") % shards).cast("int").alias("shard"),
        F.floor(F.col("position") / shards).cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
