"""Stupid-backoff scores of documents under a bigram model of their own corpus.

Every word and every word pair is counted; both are told apart by 64-bit hashes. Word
pairs are exploded per document and dealt to buckets by their hash, so each bucket
counts its pairs beside the documents' own. A pair's score also needs the count of one
of its words. The most frequent words' counts are sent to all tasks; a pair that needs
another word's count is dealt once more, by that word, to the bucket that holds it.
The scores are then summed per document.

A frequent word costs two bytes in a pair, any other one eight more. Pairs travel
packed, one row for each batch of documents and bucket, since one row per pair would
take several times the size of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BACKOFF = 0.4
MIN_PAIR_COUNT = 2
COMMON_WORDS = 65_534  # their numbers, that of a text's start and _RARE fit 16 bits
_RARE = 0xFFFF
_START = 0  # the hash, and so the number, of a text's start
_NO_ID = -(1 << 63)  # stands for a null id while ids are packed


class CommonWords(NamedTuple):
    """Sorted hashes of the most frequent words, whose places are their numbers."""

    hashes: np.ndarray
    log_counts: np.ndarray
    log_total: float

    def numbers(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at, _RARE).astype(np.uint32)

    def words(self, numbers: np.ndarray, rare: np.ndarray) -> np.ndarray:
        """The hashes behind numbers; ``rare`` has those of the rare words in order."""
        words = self.hashes.take(numbers, mode="clip")
        words[numbers == _RARE] = rare
        return words


def words_of(text: str | None) -> np.ndarray:
    """Hashes of the words between ASCII white space, with A-Z in lower case."""
    words = (text or "").encode().lower().split()
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def count_words(docs: DataFrame, size: int = COMMON_WORDS) -> tuple[CommonWords, DataFrame]:
    """Count all words of all texts: the most frequent ones, and a table of the others.

    The first are the words above the lowest frequency that leaves at most ``size`` of
    them, so words of equal frequency are on the same side.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every = np.concatenate([np.zeros(0, np.uint64), *map(words_of, batch["text"])])
            words, counts = np.unique(every, return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": counts})

    counted = (docs.select("text").mapInPandas(count, "word bigint, n bigint")
               .groupBy("word").agg(F.sum("n").alias("n")).checkpoint())
    texts = docs.count()
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # One row per frequency: few, since most words share the low ones.
    sizes = counted.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    least, taken = 0, 0
    for row in sizes.toLocalIterator():
        taken += row["words"]
        if taken > size:
            least = row["n"]
            break
    common = counted.where(F.col("n") > least).collect()
    hashes = np.array([_START, *(row["word"] for row in common)], np.int64).view(np.uint64)
    counts = np.array([max(texts, 1), *(row["n"] for row in common)])
    order = np.argsort(hashes, kind="stable")
    return (CommonWords(hashes[order], np.log(counts[order]), float(np.log(max(total, 1)))),
            counted.where(F.col("n") <= least))


def pair_hashes(befores: np.ndarray, words: np.ndarray) -> np.ndarray:
    return befores * np.uint64(0x9E3779B97F4A7C15) + words


_ARRAYS = ("ids", "lengths", "batches", "docs", "pairs", "befores", "words", "counts", "scores")
_PACKED = "batch bigint, bucket int, " + ", ".join(f"{name} binary" for name in _ARRAYS)


def _packed_row(batch: int, bucket: int, **arrays: np.ndarray) -> dict:
    return {"batch": batch, "bucket": bucket} | {
        name: arrays[name].tobytes() if name in arrays else None for name in _ARRAYS}


def _packed_rows(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["batch", "bucket", *_ARRAYS])


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _deal(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that gets any of the hashes, and their places in order."""
    bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    for part in range(buckets):
        if ends[part] < ends[part + 1]:
            yield part, order[ends[part]:ends[part + 1]]


def score_documents(docs: DataFrame, common_words: int = COMMON_WORDS) -> DataFrame:
    """Log score of every document under the counts of all documents.

    Returns doc_id, n_words, log_score (the sum over its words, 0 for none) and
    mean_log_score (null without words). The score of a word after another is
    their pair's count over the first word's; pairs seen only once back off to 0.4
    times the word's share of the corpus. One row per input row, repeated rows
    included. Columns other than ``doc_id`` and ``text`` are ignored.

    ``common_words``, at most 65,534, bounds the words whose counts every task
    holds; the scores do not depend on it. A task holds one bucket's pairs, about
    twice the input size over ``spark.sql.shuffle.partitions``.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    common, rare = count_words(docs, common_words)
    shared = spark.sparkContext.broadcast(common)

    def home(batch: int) -> int:
        return (batch + (batch >> 32)) % buckets

    def explode_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for at, batch in enumerate(batches):
            number = (TaskContext.get().partitionId() << 32) + at
            befores, words, counts, lengths = [], [], [], []
            for text in batch["text"]:
                every = words_of(text)
                before = np.concatenate([np.full(min(1, len(every)), _START, np.uint64), every[:-1]])
                _, first, times = np.unique(pair_hashes(before, every), return_index=True,
                                            return_counts=True)
                befores.append(before[first])
                words.append(every[first])
                counts.append(times.astype(np.uint32))
                lengths.append(len(every))
            owners = np.repeat(np.arange(len(batch), dtype=np.uint32), list(map(len, words)))
            befores, words, counts = map(np.concatenate, (befores, words, counts))
            first, second = shared.value.numbers(befores), shared.value.numbers(words)
            pairs = first << np.uint32(16) | second
            rows = [_packed_row(number, home(number), lengths=np.array(lengths, np.int64),
                                ids=batch["doc_id"].to_numpy(np.int64))]
            rows += [_packed_row(number, part, docs=owners[chosen], pairs=pairs[chosen],
                                 befores=befores[chosen][first[chosen] == _RARE],
                                 words=words[chosen][second[chosen] == _RARE],
                                 counts=counts[chosen])
                     for part, chosen in _deal(pair_hashes(befores, words), buckets)]
            yield _packed_rows(rows)

    def score_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums per document, and what still needs the count of a rare word."""
        packed = []
        for batch in batches:
            heads = batch["pairs"].isna()
            yield batch[heads]
            packed.append(batch[~heads])
        if not any(map(len, packed)):
            return
        rows = pd.concat(packed)
        known = shared.value
        pairs, times = _joined(rows["pairs"], np.uint32), _joined(rows["counts"], np.uint32)
        first, second = pairs >> np.uint32(16), pairs & np.uint32(0xFFFF)
        befores = known.words(first, _joined(rows["befores"], np.uint64))
        words = known.words(second, _joined(rows["words"], np.uint64))
        _, place = np.unique(pair_hashes(befores, words), return_inverse=True)
        counts = np.bincount(place, times)[place]
        seen = counts >= MIN_PAIR_COUNT
        # A seen pair's count is divided by the first word's, else the second word's counts.
        number, signed = np.where(seen, first, second), np.where(seen, -1.0, 1.0) * times
        scores = times * np.where(seen, np.log(counts), np.log(BACKOFF) - known.log_total)
        scores += np.where(number == _RARE, 0, signed * known.log_counts.take(number, mode="clip"))
        owners = _joined(rows["docs"], np.uint32)
        lengths = rows["docs"].map(len).to_numpy() // 4
        sums, start = [], 0
        for batch, length in zip(rows["batch"], lengths):
            docs, own = owners[start:start + length], scores[start:start + length]
            start += length
            firsts = np.flatnonzero(np.diff(docs, prepend=np.uint32(0xFFFFFFFF)))
            sums.append(_packed_row(batch, home(batch), docs=docs[firsts],
                                    scores=np.add.reduceat(own, firsts).astype(np.float32)))
        yield _packed_rows(sums)
        left = np.flatnonzero(number == _RARE)
        asked = np.where(seen[left], befores[left], words[left])
        numbers = np.repeat(rows["batch"].to_numpy(np.int64), lengths)[left]
        yield _packed_rows([
            _packed_row(0, part, batches=numbers[chosen], docs=owners[left[chosen]],
                        words=asked[chosen], counts=signed[left[chosen]].astype(np.int32))
            for part, chosen in _deal(asked, buckets)])

    def pack_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packed = list(batches)
        if not packed:
            return
        counted = pd.concat(packed)
        words, counts = counted["word"].to_numpy(np.int64).view(np.uint64), counted["n"].to_numpy()
        yield _packed_rows([_packed_row(0, part, words=words[chosen], counts=counts[chosen])
                            for part, chosen in _deal(words, buckets)])

    def score_rare_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row of sums for each batch of documents with scores in the bucket."""
        packed = []
        for batch in batches:
            heads = batch["ids"].notna()
            yield batch[heads]
            packed.append(batch[~heads])
        if not any(map(len, packed)):
            return
        rows = pd.concat(packed)
        summed, asked = rows[rows["scores"].notna()], rows[rows["batches"].notna()]
        counted = rows[rows["scores"].isna() & rows["batches"].isna()]
        words, counts = _joined(counted["words"], np.uint64), _joined(counted["counts"], np.int64)
        order = np.argsort(words)
        at = np.searchsorted(words[order], _joined(asked["words"], np.uint64))
        numbers = np.concatenate([
            np.repeat(summed["batch"].to_numpy(np.int64), summed["docs"].map(len).to_numpy(int) // 4),
            _joined(asked["batches"], np.int64)])
        docs = np.concatenate([_joined(part["docs"], np.uint32) for part in (summed, asked)])
        scores = np.concatenate([_joined(summed["scores"], np.float32).astype(float),
                                 _joined(asked["counts"], np.int32) * np.log(counts[order])[at]])
        if not len(scores):
            return
        order = np.lexsort((scores, docs, numbers))  # the same sums in whatever order rows arrive
        numbers, docs, scores = numbers[order], docs[order], scores[order]
        firsts = np.flatnonzero(np.r_[True, (np.diff(numbers) != 0) | (docs[1:] != docs[:-1])])
        sums = np.add.reduceat(scores, firsts).astype(np.float32)
        numbers, docs = numbers[firsts], docs[firsts]
        ends = [*np.flatnonzero(np.diff(numbers, prepend=-1)), len(numbers)]
        bucket = TaskContext.get().partitionId()
        yield _packed_rows([
            _packed_row(numbers[low], bucket, docs=docs[low:high], scores=sums[low:high])
            for low, high in zip(ends, ends[1:])])

    def sum_batch(rows: pd.DataFrame) -> pd.DataFrame:
        head = rows[rows["ids"].notna()].iloc[0]
        ids, lengths = (np.frombuffer(head[name], np.int64) for name in ("ids", "lengths"))
        total = np.zeros(len(ids))
        for row in rows[rows["scores"].notna()].sort_values("bucket").itertuples():
            total[np.frombuffer(row.docs, np.uint32)] += np.frombuffer(row.scores, np.float32)
        return pd.DataFrame({"doc_id": ids, "n_words": lengths, "log_score": total})

    named = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text")
    exploded = named.mapInPandas(explode_pairs, _PACKED)
    paired = exploded.repartitionById(buckets, "bucket").mapInPandas(score_pairs, _PACKED)
    scored = (paired.union(rare.mapInPandas(pack_counts, _PACKED))
              .repartitionById(buckets, "bucket").mapInPandas(score_rare_words, _PACKED))
    summed = scored.groupBy("batch").applyInPandas(
        sum_batch, "doc_id bigint, n_words bigint, log_score double")
    return summed.select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "n_words", "log_score",
        F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
        .alias("mean_log_score"))
