"""Quality rules for documents, and verdicts on the hosts they come from.

Everything here is a column expression, a small aggregation by host and a join
with its bounded result: texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpoint_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A host is turned away when the odds that a document of it fails are, almost surely, at
# least so many times those of all hosts: its expected rate less three standard deviations.
HOST_ODDS = 2
HOST_DEVIATIONS = 3
HOST_SALTS = 32

_WHITE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, though it is used many times."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text: its longest runs free of ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds more than once.

    Windows are compared by 64-bit hashes. Texts without a repeat stop at the first
    test; in the others the windows are sorted, equal ones end up side by side, and
    the words that their places cover are added up.
    """
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - 2),
        lambda at: F.xxhash64(words[at - 1], words[at], words[at + 1]))

    def covered(sorted_windows: Column) -> Column:
        def repeats(window: Column, at: Column) -> Column:
            return ((window["hash"] == F.get(sorted_windows, at - 1)["hash"])
                    | (window["hash"] == F.get(sorted_windows, at + 1)["hash"]))

        places = F.sort_array(F.transform(F.filter(sorted_windows, repeats), lambda w: w["at"]))
        return bound(places, lambda all_places: F.aggregate(
            F.transform(all_places, lambda place, at: F.least(
                F.lit(3), F.coalesce(F.get(all_places, at + 1) - place, F.lit(3)))),
            F.lit(0), lambda total, new: total + new))

    def count(hashes: Column) -> Column:
        numbered = F.sort_array(F.transform(
            hashes, lambda window, at: F.struct(window.alias("hash"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bound(numbered, covered))

    return F.when(F.size(words) < 3, F.lit(0)).otherwise(bound(windows, count))


def measure(docs: DataFrame) -> DataFrame:
    """Counts of words, characters in words, symbols, repeated lines and repeated words.

    Returns ``doc_id``, ``source``, the counts and ``base_failed``, true for texts
    that are too short or mostly repetition. A null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def length_without(characters: str) -> Column:
        return F.length(F.translate(text, characters, ""))

    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _WHITE, "") != "")
    counts = docs.select(
        "doc_id", "source",
        bound(words_of(text), lambda words: F.struct(
            F.size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words"))
              ).alias("words"),
        length_without(_WHITE).cast("bigint").alias("word_chars"),
        (F.length(text) - length_without(_SYMBOLS)).cast("bigint").alias("n_symbols"),
        bound(lines, lambda every: F.size(every) - F.size(F.array_distinct(every))
              ).cast("bigint").alias("n_dup_lines"))
    n_words, repeated = (F.col(f"words.{name}").cast("bigint")
                         for name in ("n_words", "n_repeat_words"))
    return counts.select(
        "doc_id", "source", n_words.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        repeated.alias("n_repeat_words"),
        ((n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words))
        .alias("base_failed"))


def host_verdicts(measured: DataFrame) -> DataFrame:
    """Per ``source``: documents, failures, the rate shrunk towards the others', and a verdict.

    The prior is the beta distribution whose mean and spread match the hosts' raw
    rates, so a host with few documents keeps near the overall rate, and only failures
    over many documents turn a host away (``host_fails``, see :data:`HOST_ODDS`). A null
    source is no host and gets no verdict.
    """
    hosts = (measured.where(F.col("source").isNotNull()).groupBy("source")
             .agg(F.count("*").alias("host_docs"),
                  F.sum(F.col("base_failed").cast("bigint")).alias("host_failures")))
    rate = F.col("host_failures") / F.col("host_docs")
    overall = hosts.agg(
        (F.sum("host_failures") / F.sum("host_docs")).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"))
    mean, spread = F.col("mean"), F.col("spread")
    # Moments of a beta: strength = mean (1 - mean) / variance - 1, kept within 1 to 1000.
    strength = F.greatest(F.lit(1.0), F.least(F.lit(1000.0), F.when(
        spread > 0, mean * (1 - mean) / spread - 1).otherwise(1000.0)))
    shrunk = (F.col("host_failures") + strength * mean) / (F.col("host_docs") + strength)
    expected = F.col("host_failure_rate")
    deviation = F.sqrt(expected * (1 - expected) / (F.col("host_docs") + strength + 1))
    surely = expected - HOST_DEVIATIONS * deviation
    worse = (surely > 0) & (surely * (1 - mean) >= HOST_ODDS * mean * (1 - surely))
    return (hosts.crossJoin(F.broadcast(overall))  # one row
            .withColumn("host_failure_rate", shrunk)
            .select("source", "host_docs", "host_failures", "host_failure_rate",
                    worse.alias("host_fails")))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Quality counts of every document and whether to keep it.

    A document goes if it fails the base rules itself or if its host fails them clearly
    more often than hosts do (:func:`host_verdicts`). One row per input row,
    repeated rows included; a null text fails as too short. Columns other than
    ``doc_id``, ``text`` and ``source`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    measured = measure(docs).checkpoint()  # counts only, so that texts are read once
    # One host may own a third of all documents: its rows are dealt over several keys.
    spread = F.explode(F.sequence(F.lit(0), F.lit(HOST_SALTS - 1)))
    hosts = host_verdicts(measured).withColumn("salt", spread)
    salted = measured.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(HOST_SALTS)).cast("int"))
    host_fails = F.coalesce("host_fails", F.lit(False))
    return salted.join(hosts, ["source", "salt"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~host_fails).alias("kept"), "host_failure_rate")
