from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from shoplens.llm.ngram_model import score_documents


def scored_one_by_one(docs: list) -> Counter:
    texts = [(row.doc_id, re.findall(r"[^\x20\x09-\x0D]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), row.text or ""))) for row in docs]
    counts = Counter(word for _, words in texts for word in words)
    total = sum(counts.values())
    firsts = counts | Counter({None: len(texts)})
    pairs, by_text = Counter(), []
    for doc_id, words in texts:
        own = list(zip([None, *words], words))
        pairs.update(own)
        by_text.append((doc_id, own))

    def score(before, word):
        if pairs[before, word] >= 2:
            return math.log(pairs[before, word] / firsts[before])
        return math.log(0.4 * counts[word] / total)

    return Counter((doc_id, len(own), round(sum(score(*pair) for pair in own), 1))
                   for doc_id, own in by_text)


@pytest.mark.parametrize("size", [65_534, 300])
def test_scores_equal_the_formula(odd_docs, size):
    docs = odd_docs.where("doc_id is null or doc_id <> 10")  # rounding is compared on short texts
    got = Counter((row.doc_id, row.n_words, round(row.log_score, 1) + 0.0)
                  for row in score_documents(docs, size).collect())
    assert got == scored_one_by_one(docs.collect())


def test_long_and_many_documents(sample_docs):
    got = {row.doc_id: row for row in score_documents(sample_docs, 1000).collect()}
    for doc_id, words, score in scored_one_by_one(sample_docs.collect()):
        assert got[doc_id].n_words == words
        assert got[doc_id].log_score == pytest.approx(score, rel=1e-4, abs=0.1)


def test_rare_words_are_told_apart(spark):
    texts = ["a a a a red fox", "a a red fox", "a a red owl", "a a shy elk"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.doc_id: row.log_score for row in score_documents(docs, 1).collect()}
    start_and_a = math.log(4 / 4) + math.log(6 / 10)
    assert got[1] == pytest.approx(start_and_a + math.log(3 / 10) + math.log(2 / 3), abs=1e-4)
    assert got[2] == pytest.approx(start_and_a + math.log(3 / 10) + math.log(0.4 / 18), abs=1e-4)


def test_no_documents(no_docs):
    assert score_documents(no_docs).collect() == []
