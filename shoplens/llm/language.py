"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit, a binary classifier over
hashed letter n-grams tells the languages that have it set from those that do
not. A text is decoded to the language whose codeword costs least, where each
bit's loss counts by how reliable its classifier was on that language in
training; two codewords of nearly equal cost mark the text as ambiguous.

The classifiers are fitted on at most about :data:`SAMPLE_PER_LANGUAGE` labelled
documents of each language, chosen by a hash of their ids; whole texts are
read both in training and in prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_LANGUAGE = 2_000
UNDETERMINED = "und"
AMBIGUOUS_BELOW = 0.1

_BUCKET_BITS = 16
_CHUNK_CHARS = 1 << 20


class Model(NamedTuple):
    """``weights``: n-gram bucket x bit; ``codewords`` (+1, -1) and ``trust``: language x bit."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


@cache
def _lower_letters() -> np.ndarray:
    """The lower-case code point of every letter, 0 for any other character."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of a whole text, a block at a time: for each letter, the pair
    with its successor and the triple with both neighbours (word ends count as 0)."""
    letters = _lower_letters()
    for start in range(0, len(text), _CHUNK_CHARS):
        before = max(start - 1, 0)
        block = text[before:start + _CHUNK_CHARS + 1].encode("utf-32-le", "replace")
        codes = np.pad(letters[np.frombuffer(block, "<u4")], (start == before, 1))
        at = np.flatnonzero(codes[1:-1][:_CHUNK_CHARS]) + 1
        if not len(at):
            continue
        pair = codes[at] * np.uint32(0x9E3779B1) + codes[at + 1] * np.uint32(0x85EBCA77)
        triple = (pair ^ pair >> np.uint32(15)) * np.uint32(0xC2B2AE3D) + codes[at - 1] + np.uint32(1)
        yield np.concatenate([pair, triple]) >> np.uint32(32 - _BUCKET_BITS)


def codewords(count: int, seed: int = 7) -> np.ndarray:
    """A matrix of +1 and -1, one row per language, no column constant or repeated.

    Up to six languages get every way to part them in two; more get random ones,
    15 for each doubling of their number.
    """
    if count < 2:
        return np.ones((count, 0), np.int8)
    if count <= 6:
        splits = np.arange(1, 1 << (count - 1))
        bits = splits[None, :] >> np.arange(count)[:, None] & 1
    else:
        draws = np.random.default_rng(seed).integers(0, 2, (count, 40 * count))
        draws ^= draws[:1]  # a column and its opposite part the languages alike
        draws = draws[:, draws.any(0)]
        _, first_seen = np.unique(draws, axis=1, return_index=True)
        bits = draws[:, np.sort(first_seen)[:15 * int(np.ceil(np.log2(count)))]]
    return (2 * bits - 1).astype(np.int8)


def bit_margins(weights: np.ndarray, text: str | None) -> np.ndarray | None:
    """Mean evidence per n-gram for each bit; none if the text has no letter."""
    total, seen = np.zeros(weights.shape[1]), 0
    for buckets in ngram_buckets(text or ""):
        for part in np.array_split(buckets, len(buckets) // 65_536 + 1):
            total += weights[part].sum(0, dtype=np.float64)
        seen += len(buckets)
    return total / seen if seen else None


def decode(model: Model, margins: np.ndarray | None) -> tuple[str, float]:
    """The language of least weighted loss, and how clearly it wins (0 to 1)."""
    if margins is None or not model.languages:
        return UNDETERMINED, 0.0
    if len(model.languages) == 1:
        return model.languages[0], 1.0
    loss = (model.trust * np.logaddexp(0, -model.codewords * margins)).sum(1)
    best, second = np.argsort(loss, kind="stable")[:2]
    return model.languages[best], float((loss[second] - loss[best]) / (loss[second] or 1))


def train(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Fit the bit classifiers on rows of (doc_id, text, lang) with a known language.

    The driver receives one row per language and n-gram bucket, never texts.
    """
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], codewords(0), np.zeros((1 << _BUCKET_BITS, 0), np.float32), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample / sizes[lang])])
    chosen = labelled.where((F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30))
                            < share[F.col("lang")]).select("lang", "text")

    def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counts = np.zeros(1 << _BUCKET_BITS, np.int64)
                for text in texts.dropna():
                    for buckets in ngram_buckets(text):
                        counts += np.bincount(buckets, minlength=len(counts))
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})

    counted = (chosen.mapInPandas(count_ngrams, "lang string, bucket int, n bigint")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    shares = np.full((len(languages), 1 << _BUCKET_BITS), 0.5)
    np.add.at(shares, (np.searchsorted(languages, counted["lang"]), counted["bucket"]), counted["n"])
    shares /= shares.sum(1, keepdims=True)

    code = codewords(len(languages))
    with_bit, without = code.T > 0, code.T < 0
    weights = np.log((with_bit @ shares) / with_bit.sum(1, keepdims=True)
                     / ((without @ shares) / without.sum(1, keepdims=True))).T if code.size \
        else np.zeros((1 << _BUCKET_BITS, 0))
    # Margins of a few tenths per n-gram become losses that tell the codewords apart.
    weights = (10 * weights).astype(np.float32)

    def judge_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                margins = bit_margins(weights, text)
                if margins is not None:
                    right = code[languages.index(lang)] * margins > 0
                    yield pd.DataFrame({"lang": lang, "bit": np.arange(len(right)), "right": right})

    judged = (chosen.mapInPandas(judge_bits, "lang string, bit int, right boolean")
              .groupBy("lang", "bit").agg(F.avg(F.col("right").cast("double")).alias("share"))
              .toPandas())
    trust = np.full(code.shape, 0.5)
    trust[np.searchsorted(languages, judged["lang"]), judged["bit"]] = judged["share"]
    return Model(languages, code, weights, trust / np.maximum(trust.sum(1, keepdims=True), 1e-9))


def identify(text: Column, model: Model) -> Column:
    """Struct of ``lang``, ``score`` and ``ambiguous`` for a text column."""

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def language(texts: pd.Series) -> pd.DataFrame:
        found = [decode(model, bit_margins(model.weights, text)) for text in texts]
        told = pd.DataFrame(found, columns=["lang", "score"])
        return told.assign(ambiguous=told["score"] < AMBIGUOUS_BELOW)

    return language.asNondeterministic()(text)


def is_held_out() -> Column:
    """Documents kept from training, a quarter of the ids; never those without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_on(docs: DataFrame) -> Model:
    """Fit on the documents with a language label that are not held out."""
    return train(docs.where(~is_held_out() & F.col("lang").isNotNull())
                 .select("doc_id", "text", "lang"))


def document_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, from its text alone.

    One row per input row, repeated rows included. A null text, or one without a
    letter, is ``und`` with score 0; so is everything if no document is labelled.
    Columns other than ``doc_id``, ``text`` and ``lang`` are ignored.
    """
    told = docs.select("doc_id", is_held_out().alias("held_out"),
                       identify(F.col("text"), train_on(docs)).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"),
                       "told.score", "told.ambiguous")
