"""Small document tables that hold the odd cases every operator has to stand."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and to in is that with for on it was as by at from this have are not".split()
# Names that the operators use for their own steps, given to columns they must ignore.
CLASHING = ("document string, key string, place long, hash long, fingerprint long, n long, "
            "told string, leaks string, words string, salt int, ids string")


def prose(seed: int, length: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "", "er", "ing", "."]) for _ in range(length))


def odd_rows() -> list[tuple]:
    long_text = prose(99, 30_000)
    texts = [prose(1, 80), prose(1, 80), prose(2, 60) + "\n" + prose(2, 60), "", None, " \n\t ",
             "a", "a b", "x" * 20_000, "ß é 𝒳 \u0000   !", long_text, prose(3, 55)]
    rows = [(at, text, "en", "src0" if at % 3 else None, len(text or ""))
            for at, text in enumerate(texts)]
    rows.append(rows[0])  # a repeated row
    rows.append((None, prose(4, 70), None, "src1", 0))
    return [(*row, "x", "k", 1, 2, 3, 4, "t", "l", "w", 5, "i") for row in rows]


SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def sample_docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")
