"""Token sequences in shuffled order, as binary shards that readers can seek in.

Texts are encoded once and packed into sequences of equal length. A keyed
permutation gives each sequence its place in the training order, so one shuffle
brings every shard's sequences together, and each task writes one shard in order.

A shard is a plain file of records: a sequence's token ids as little-endian unsigned
16-bit integers, then a line feed. Record ``i`` starts at byte ``i * stride``, hence a
stopped reader resumes at any record without reading what lies before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.permutation import permute
from shoplens.llm.quality import bound
from shoplens.llm.tokenizer import default_rank_file, encode_text, load_encoding

SEQUENCE_TOKENS = 2_048
SHARD_TEXT_BYTES = 32 << 20


def stride(sequence_tokens: int = SEQUENCE_TOKENS) -> int:
    """Bytes from one record to the next."""
    return 2 * sequence_tokens + 1


def write_shards(docs: DataFrame, folder: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 shard_text_bytes: int = SHARD_TEXT_BYTES, key: int = 11,
                 rank_file: str | None = None) -> None:
    """Write all texts as shuffled token shards ``folder/shard=<n>/part-*.txt``.

    Each text is followed by a separator, the first id above the vocabulary. Texts run
    on from one sequence into the next; only the last sequence of each input
    partition is filled up with separators. A null text counts as an empty one. The
    same input files, split the same way, and the same key give the same order.

    Shards are equal ranges of the places that the sequences could take if every
    byte were a token, so their sizes differ slightly, by chance alone.
    """
    path = rank_file or default_rank_file()
    separator = load_encoding(path).n_vocab
    if separator > 0xFFFF:
        raise ValueError(f"{separator} tokens do not fit in 16 bits")
    text_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    parts, largest, total = (
        docs.groupBy(F.spark_partition_id().alias("part")).agg(text_bytes.alias("bytes"))
        .agg(F.max("part"), F.max("bytes"), F.sum("bytes")).first())
    if total is None:
        parts = largest = total = 0
    room = largest // sequence_tokens + 1  # sequences of one partition at most
    places = (parts + 1) * room
    shards = -(-total // shard_text_bytes) or 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, made, rest = TaskContext.get().partitionId() * room, 0, b""
        end, size = np.uint16(separator).tobytes(), 2 * sequence_tokens
        for batch in batches:
            for text in batch["text"]:
                ids = np.frombuffer(encode_text(path, text), "<u4").astype("<u2")
                rest += ids.tobytes() + end
                if len(rest) >= size:
                    whole = [rest[at:at + size] for at in range(0, len(rest) - size + 1, size)]
                    rest = rest[len(whole) * size:]
                    yield pd.DataFrame({"number": range(first + made, first + made + len(whole)),
                                        "tokens": whole})
                    made += len(whole)
        if rest:
            yield pd.DataFrame({"number": [first + made],
                                "tokens": [rest + end * (sequence_tokens - len(rest) // 2)]})
            made += 1
        if made > room:
            raise RuntimeError("the input was split differently when it was measured")

    place = permute(F.col("number"), places, key)
    (docs.select("text").mapInPandas(pack, "number bigint, tokens binary")
     .select(place.alias("place"), F.col("tokens").cast("string").alias("record"))
     .withColumn("shard", F.floor(F.col("place") * F.lit(shards).cast("double") / places)
                 .cast("int"))
     .repartitionById(shards, "shard").sortWithinPartitions("shard", "place")
     .select("shard", "record")
     .write.partitionBy("shard").option("lineSep", "\n").text(folder))


def read_index(spark: SparkSession, folder: str,
               sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each sequence of written shards is, in training order, with a checksum.

    Returns slot (from 0, without gaps over all shards), shard, byte_offset and the
    crc32 of the sequence's bytes.
    """
    step = stride(sequence_tokens)
    files = spark.read.format("binaryFile").load(folder).select(
        F.regexp_extract("path", r"/shard=(\d+)/", 1).cast("int").alias("shard"),
        "length", "content")
    records = F.when(F.col("length") > 0, F.sequence(
        F.lit(0), (F.col("length") / step).cast("int") - 1))
    before = F.sum("records").over(Window.orderBy("shard")) - F.col("records")
    sizes = files.select("shard", (F.col("length") / step).cast("bigint").alias("records"))
    offsets = sizes.select("shard", before.alias("first_slot"))  # one row per shard
    # Bound once: a column's bytes are copied each time that they are looked at.
    checked = files.select("shard", bound(F.col("content"), lambda content: F.transform(
        records, lambda at: F.crc32(F.substring(content, at * step + 1, F.lit(step - 1)))))
        .alias("checksums"))
    return (checked.select("shard", F.posexplode("checksums").alias("record", "crc32"))
            .join(F.broadcast(offsets), "shard")
            .select((F.col("first_slot") + F.col("record")).alias("slot"), "shard",
                    (F.col("record").cast("bigint") * step).alias("byte_offset"), "crc32"))
