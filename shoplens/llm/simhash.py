"""Near-duplicate documents by SimHash, found without a missed pair.

Fingerprints within a few bits of each other are brought together by covering
masks: each bit position has a vector over two elements, each table a mask of the
positions whose vector is not orthogonal to the table's own. The vectors of any
``radius`` positions leave some table's vector orthogonal to all of them, so two
fingerprints that differ there agree under that table's mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import smallest_reachable
from shoplens.session import checkpoint_dir

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
# Larger groups under one mask are divided once more by masks over the bits left free.
_GROUP_ROWS = 4_096
_BLOCK = 65_536
_BROADCAST_IDS = 1_000_000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits set in more than half the hashes of a text's word shingles.

    A-Z count as lower case. A text with fewer words has one shingle, a text
    without words the fingerprint 0.
    """
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, at, None) for at in range(
        min(shingle_words, len(words))))))
    set_bits, count = np.zeros(BITS, np.int64), 0
    while block := [xxhash.xxh64_intdigest(shingle, _SEED) for shingle in islice(shingles, _BLOCK)]:
        octets = np.array(block, "<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
        count += len(block)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit integer."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return fingerprints(text)


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over ``positions``, one of which misses any ``radius`` of them."""
    tables = (1 << (radius + 1)) - 1
    return [sum(1 << position for at, position in enumerate(positions)
                if ((at % tables + 1) & table).bit_count() % 2)
            for table in range(1, tables + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _mask_table(radius: int) -> list[list[int]]:
    """Per first mask: the mask itself, then its divisions by masks over its free bits."""
    table = []
    for mask in covering_masks(list(range(BITS)), radius):
        free = [at for at in range(BITS) if not mask >> at & 1]
        table.append([_signed(mask), *(_signed(mask | finer)
                                       for finer in covering_masks(free, radius))])
    return table


def spanning_links(ids: np.ndarray, prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links between fingerprints within ``radius``, as few as keep the group's components."""
    links, waiting = [], np.arange(len(ids))
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            near = np.bitwise_count(prints[waiting] ^ prints[at]) <= radius
            found, waiting = waiting[near], waiting[~near]
            links += [(int(ids[at]), int(ids[other])) for other in found]
            reached += found.tolist()
    return links


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``left``, ``right``) that connect all fingerprints within ``radius`` bits.

    ``prints`` has one row (``id``, ``fingerprint``) per distinct fingerprint. No list of
    all pairs is ever made: a group that shares a mask's bits gives at most one link per
    member. Groups above 4,096 members are divided by finer masks, after which at
    most 16 of 64 bits are free for a radius of 3; this bounds every group.
    """
    masks = F.lit(_mask_table(radius))
    tables = F.explode(F.sequence(F.lit(0), F.lit((1 << (radius + 1)) - 2)))
    keyed = (prints.select("id", "fingerprint", tables.alias("table"))
             .withColumn("key", F.col("fingerprint").bitwiseAND(masks[F.col("table")][0])))
    shared = keyed.groupBy("table", "key").agg(F.count("*").alias("members")).where("members > 1")
    finer = F.when(F.col("members") <= _GROUP_ROWS, F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(1), F.lit((1 << (radius + 1)) - 1)))
    groups = (keyed.join(shared, ["table", "key"])
              .select("id", "fingerprint", "table", F.explode(finer).alias("part"))
              .withColumn("key", F.col("fingerprint").bitwiseAND(
                  masks[F.col("table")][F.col("part")]))
              .groupBy("table", "part", "key")
              .agg(F.collect_list("id").alias("ids"), F.collect_list("fingerprint").alias("prints"))
              .where(F.size("ids") > 1).select("ids", "prints"))

    def link_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for ids, prints in zip(batch["ids"], batch["prints"])
                     for link in spanning_links(np.asarray(ids),
                                                np.asarray(prints, "<i8").view("<u8"), radius)]
            yield pd.DataFrame(links, columns=["left", "right"], dtype="int64")

    return groups.mapInPandas(link_groups, "left bigint, right bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    radius: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and component of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and a
    component is named by its smallest doc_id. One row per input row, repeated rows
    included. Texts without words share fingerprint 0 and are linked like any
    other. A document without an id links nothing and gets no component. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    # Kept, so that the texts are read and hashed once.
    marked = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
                         ).checkpoint()
    prints = (marked.where("doc_id is not null").groupBy("fingerprint")
              .agg(F.min("doc_id").alias("id")))
    roots = smallest_reachable(near_links(prints, radius))
    components = (prints.join(roots, prints["id"] == roots["node"], "left")
                  .select("fingerprint", F.coalesce("root", "id").alias("component_id")))
    return marked.join(components, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         radius: int = MAX_DISTANCE) -> DataFrame:
    """The input without all but the smallest doc_id of each near-duplicate group.

    Rows that share a doc_id are one document and stay or go together; rows without
    an id stay. All columns are kept.
    """
    surplus = (near_duplicates(docs, shingle_words, radius).where("doc_id <> component_id")
               .select("doc_id").distinct().checkpoint())
    if surplus.count() <= _BROADCAST_IDS:  # then the texts need no shuffle
        surplus = F.broadcast(surplus)
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)
