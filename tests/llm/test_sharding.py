from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.llm.permutation import permute
from shoplens.llm.sharding import shard_documents


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 31, 97, 1000, 1025])
def test_permutation_reaches_every_place_once(spark, size):
    places = [row[0] for row in spark.range(size).select(permute(F.col("id"), size, 5)).collect()]
    assert sorted(places) == list(range(size))


def test_permutation_depends_on_its_key(spark):
    orders = [tuple(row[0] for row in spark.range(200).select(permute(F.col("id"), 200, key))
                    .orderBy("id").collect()) for key in (1, 2)]
    assert orders[0] != orders[1]


def assert_even_shards(rows, shards):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    sizes = [len(slots[shard]) for shard in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_shards_are_even_and_gapless(odd_docs):
    rows = shard_documents(odd_docs, 4).collect()
    assert_even_shards(rows, 4)
    want = Counter((row.doc_id, len((row.text or "").encode()) + 1,
                    zlib.crc32((row.text or "").encode())) for row in odd_docs.collect())
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in rows) == want


def test_order_does_not_depend_on_partitioning(sample_docs):
    first = shard_documents(sample_docs.repartition(5), 8).collect()
    second = shard_documents(sample_docs.repartition(2), 8).collect()
    assert sorted(first) == sorted(second)
    assert_even_shards(first, 8)


def test_no_documents(no_docs):
    assert shard_documents(no_docs, 8).collect() == []


def test_one_repeated_row_fills_all_shards(spark):
    rows = spark.range(500).select(F.lit(7).alias("doc_id"), F.lit("same").alias("text"))
    assert_even_shards(shard_documents(rows, 8).collect(), 8)
