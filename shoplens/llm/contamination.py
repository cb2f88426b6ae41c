"""Benchmark items inside documents, by MinHash sketches and exact containment.

Most of a short item's word shingles must lie in a document, however long that is.
An item's size fixes how many of its shingles may be missing; its sketch is one hash
longer than that, the smallest ones it has. A document that holds the item thus
shares at least one hash with the sketch, so no item is missed, and only documents
with such a hash are compared shingle by shingle.

All steps are column expressions on the document's own row: texts are read once and
never shuffled. The items travel to the tasks in blocks of bounded number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.quality import bound

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
ITEMS_PER_BLOCK = 1_000


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for a null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"),
                    lambda word: word != "")


def _windows(words: Column, combine, length: int = SHINGLE_WORDS) -> Column:
    """``combine`` applied to every run of ``length`` words."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)
                    ).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: combine(*(words[at + k] for k in range(length))))


def _shingle(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def sketch_items(benchmark: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """Per item: its distinct shingles, how many of them a document needs, and the sketch.

    Holds the items whose shingles have ``length`` words. That is five, but an item of
    fewer words is one shingle of its own. Items without a word are left out.
    """
    n_words = F.size(plain_words(F.col("text")))
    benchmark = benchmark.where(
        n_words >= length if length == SHINGLE_WORDS else n_words == length)
    shingles = F.array_distinct(bound(plain_words(F.col("text")),
                                      lambda words: _windows(words, _shingle, length)))
    needed = F.ceil(F.size("shingles") * F.lit(MIN_CONTAINMENT)).cast("int")
    hashes = F.sort_array(bound(plain_words(F.col("text")),
                                lambda words: F.array_distinct(_windows(words, F.xxhash64, length))))
    return (benchmark.select("item_id", shingles.alias("shingles"), hashes.alias("hashes"))
            .where(F.size("shingles") > 0).distinct()
            .select("item_id", "shingles", needed.alias("needed"),
                    F.slice("hashes", 1, F.size("shingles") - needed + 1).alias("sketch")))


def _leaks(text: Column, items: Column, sketches: Column, length: int) -> Column:
    """The items held by one text; its shingles are built only if a sketch is touched."""
    kind = "array<struct<item_id:bigint,containment:double>>"

    def compare(words: Column, touched: Column) -> Column:
        candidates = F.filter(items, lambda item: F.arrays_overlap(item["sketch"], touched))
        return bound(_windows(words, _shingle, length), lambda shingles: F.transform(
            F.filter(
                F.transform(candidates, lambda item: F.struct(
                    item["item_id"].alias("item_id"), item["needed"].alias("needed"),
                    F.size(item["shingles"]).alias("of"),
                    F.size(F.array_intersect(shingles, item["shingles"])).alias("found"))),
                lambda item: item["found"] >= item["needed"]),
            lambda item: F.struct(item["item_id"].alias("item_id"),
                                  (item["found"] / item["of"]).alias("containment"))))

    return bound(plain_words(text), lambda words: bound(
        F.array_intersect(_windows(words, F.xxhash64, length), sketches),
        lambda touched: F.when(F.size(touched) > 0, compare(words, touched).cast(kind))
        .otherwise(F.array().cast(kind))))


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every input row as ``document``, with the array ``leaks`` of the items it holds.

    ``leaks`` has item_id and containment, the share of the item's shingles found in
    the text; it is empty for a null, empty or clean text. A repeated benchmark row
    counts once. Each block of :data:`ITEMS_PER_BLOCK` items is sent to the tasks
    on its own and compared with every text.
    """
    found = docs.select(F.struct("*").alias("document"), F.col("text").alias("text"),
                        F.array().cast("array<struct<item_id:bigint,containment:double>>")
                        .alias("leaks"))
    lengths = F.least(F.size(plain_words(F.col("text"))), F.lit(SHINGLE_WORDS)).alias("length")
    counts = benchmark.groupBy(lengths).count().where("length > 0").orderBy("length").collect()
    for length, count in counts:  # five rows at most
        items, blocks = sketch_items(benchmark, length), -(-count // ITEMS_PER_BLOCK)
        for block in range(blocks):
            chosen = items.where(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(blocks)) == block)
            query = chosen.agg(  # one row
                F.collect_list(F.struct("item_id", "shingles", "needed", "sketch")).alias("items"),
                F.array_distinct(F.flatten(F.collect_list("sketch"))).alias("sketches"))
            found = found.crossJoin(F.broadcast(query)).select(
                "document", "text", F.concat("leaks", _leaks(
                    F.col("text"), F.col("items"), F.col("sketches"), length)).alias("leaks"))
    return found.select("document", "leaks")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row (doc_id, item_id, containment) for each benchmark item in each document.

    Clean documents have no row; repeated documents have theirs each.
    """
    return find_items(docs, benchmark).select("document.doc_id", F.inline("leaks"))
