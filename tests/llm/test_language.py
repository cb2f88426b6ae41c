from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import language


@pytest.mark.parametrize("count", [2, 4, 6, 7, 40])
def test_codewords_differ_in_many_bits(count):
    code = language.codewords(count)
    gaps = [(code[a] != code[b]).sum() for a in range(count) for b in range(a)]
    assert min(gaps) >= code.shape[1] // 4 + 1
    assert all(len(set(column)) == 2 for column in code.T)


def test_ngrams_do_not_depend_on_blocks(monkeypatch):
    text = "The cat, ÜBER 12 naïve\n\nx"
    whole = sorted(np.concatenate(list(language.ngram_buckets(text))))
    for size in (1, 4, 7):
        monkeypatch.setattr(language, "_CHUNK_CHARS", size)
        assert sorted(np.concatenate(list(language.ngram_buckets(text)))) == whole
    assert len(whole) == 2 * sum(c.isalpha() for c in text)


def test_held_out_accuracy(sample_docs):
    told = language.document_languages(sample_docs).where("held_out").join(sample_docs, "doc_id")
    right, rows = told.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")),
                           F.count("*")).first()
    assert rows > 200 and right / rows > 0.98


def test_odd_documents(odd_docs):
    rows = language.document_languages(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    told = {row.doc_id: row for row in rows}
    assert all(told[at].lang_pred == "und" and told[at].score == 0 for at in (3, 4, 5))
    assert all(row.lang_pred in ("en", "und") and 0 <= row.score <= 1 for row in rows)
    assert not told[None].held_out


def test_without_labels_or_letters(odd_docs, no_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    assert {row.lang_pred for row in language.document_languages(unlabelled).collect()} == {"und"}
    silent = odd_docs.withColumn("text", F.lit("12 34")).withColumn("lang", F.col("doc_id").cast("string"))
    assert {row.lang_pred for row in language.document_languages(silent).collect()} == {"und"}
    assert language.document_languages(no_docs).collect() == []
