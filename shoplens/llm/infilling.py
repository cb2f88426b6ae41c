"""Fill-in-the-middle examples: a text cut in three, with the middle moved to the end.

A model that reads left to right learns to fill a gap when it sees what follows the
gap first. The cuts come from one match of a repeated group: the regex library keeps
every repetition of a captured group, so the match lists the end of each code point,
and with them the length and the offsets of both cuts.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
# A match keeps about 200 bytes for each repetition; longer texts are matched in pieces.
_PIECE = 262_144


@lru_cache(maxsize=1)
def _units() -> regex.Pattern:
    return regex.compile(r"(.)*", regex.DOTALL)


def unit_ends(text: str, start: int = 0) -> list[int]:
    """The end of every code point from ``start`` up to the end of the piece."""
    return _units().fullmatch(text, start, start + _PIECE).ends(1)


def cut_places(text: str, first: int, second: int) -> tuple[int, int, int]:
    """Code points of the text, then the lower and the upper cut that two draws choose.

    A draw chooses among all places before, between and after the code points.
    """
    ends, n = [0], 0
    for start in range(0, len(text), _PIECE):
        ends = unit_ends(text, start)
        n += len(ends)
    places = sorted((first % (n + 1), second % (n + 1)))
    if n <= _PIECE:
        return (n, *(ends[place - 1] if place else 0 for place in places))
    return (n, *(unit_ends(text, (place - 1) // _PIECE * _PIECE)[(place - 1) % _PIECE]
                 if place else 0 for place in places))


def choose_cuts(text: Column, doc_id: Column, seed: int = 1) -> Column:
    """Struct of ``n``, ``form``, ``prefix_chars`` and ``middle_chars`` for each text.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``
    for texts that stay as they are: a tenth of all, empty and null ones, and those that
    hold a marker already. All choices follow from seed and doc_id alone; a null doc_id
    counts as empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)

    @F.pandas_udf("n bigint, form string, prefix_chars bigint, middle_chars bigint")
    def cuts(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drawn in zip(texts, digests):
            text = text or ""
            first, second, plain, order = (int(drawn[at:at + 8], 16) for at in range(0, 32, 8))
            n, lower, upper = cut_places(text, first, second)
            if not n or plain % 100 >= 100 - PLAIN_PERCENT or any(
                    marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
                rows.append((n, "plain", None, None))
            else:
                form = "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm"
                rows.append((n, form, lower, upper - lower))
        table = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars"])
        return table.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    # Marked so that the optimizer does not match again for each use of the cuts.
    return cuts.asNondeterministic()(text, digest)


def rearrange(text: Column, cuts: Column) -> Column:
    """The training text: its parts in the order of the form, each behind its marker."""
    text = F.coalesce(text, F.lit(""))
    prefix_chars, middle_chars = (cuts[name].cast("int") for name in ("prefix_chars", "middle_chars"))
    prefix = F.substring(text, F.lit(1), prefix_chars)
    middle = F.substring(text, prefix_chars + 1, middle_chars)
    suffix = F.substring(text, prefix_chars + middle_chars + 1, F.length(text))
    return (F.when(cuts["form"] == "psm", F.concat(
                F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
            .when(cuts["form"] == "spm", F.concat(
                F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
            .otherwise(text))


def restore(output: Column, form: Column) -> Column:
    """The original text, from a training text and its form alone."""
    def between(left: str, right: str) -> Column:
        return F.substring_index(F.substring_index(output, left, -1), right, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))


def infilling_texts(docs: DataFrame, seed: int = 1) -> DataFrame:
    """doc_id, the cuts (see :func:`choose_cuts`) and the training text ``output`` per document.

    One row per input row, repeated rows included; equal rows are cut alike. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    cut = docs.select("doc_id", "text", choose_cuts(F.col("text"), F.col("doc_id"), seed).alias("cuts"))
    return cut.select("doc_id", "cuts.*", rearrange(F.col("text"), F.col("cuts")).alias("output"))


def infilling_digests(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The cuts of each document with digests of its training text and of the text restored."""
    return infilling_texts(docs, seed).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
