from __future__ import annotations

import pytest
import regex

from shoplens.llm import contamination


def shingles(text: str | None) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return {tuple(words[at:at + 5]) for at in range(len(words) - 4)}


def compare_all(docs: list, items: list) -> set[tuple]:
    known = {(row.item_id, frozenset(shingles(row.text))) for row in items}
    texts = [(row.doc_id, shingles(row.text)) for row in docs]
    return {(doc_id, item_id, round(len(own & item) / len(item), 9))
            for doc_id, own in texts for item_id, item in known
            if item and 5 * len(own & item) >= 4 * len(item)}


def found(docs, items) -> list[tuple]:
    return [(row.doc_id, row.item_id, round(row.containment, 9))
            for row in contamination.contaminated_documents(docs, items).collect()]


@pytest.mark.parametrize("block", [1000, 15])
def test_equals_all_pairs(spark, sample_docs, sf001, monkeypatch, block):
    monkeypatch.setattr(contamination, "ITEMS_PER_BLOCK", block)
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    got = found(sample_docs, items)
    assert got and len(got) == len(set(got))
    assert set(got) == compare_all(sample_docs.collect(), items.collect())


def test_short_item_inside_long_document_with_small_changes(spark, odd_docs):
    item = "One fine day the quick brown fox jumps over the lazy dog near the river bank while it rains"
    filler = " ".join(f"filler{at}" for at in range(20_000))
    texts = [f"{filler} {item.upper().replace(' ', ',  ')}! {filler}",  # other case and punctuation
             f"{filler} {item.replace('rains', 'snows')} {filler}",  # one shingle lost
             f"{filler} {item.replace('lazy', 'old')} {filler}",  # five shingles lost
             " ".join(reversed(item.split()))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(
        [(1, item), (1, item), (2, "too short"), (3, None), (4, "")], "item_id long, text string")
    got = found(docs, items)
    assert {row[:2] for row in got} == {(0, 1), (1, 1)} and len(got) == 2
    assert found(odd_docs, items) == []


def test_items_of_fewer_words_than_a_shingle(spark):
    texts = ["What is the answer? Forty-two, of course, said the machine at last.", "forty two", "two forty",
             "forty", "", None, "the answer is forty two of course said she"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Forty-two!"), (2, "said the machine"), (3, "answer"), (4, "?"),
                                   (5, "forty two of course"), (6, "forty two of course said")],
                                  "item_id long, text string")
    assert sorted(found(docs, items)) == [(0, 1, 1.0), (0, 2, 1.0), (0, 3, 1.0), (0, 5, 1.0), (0, 6, 1.0),
                                          (1, 1, 1.0), (6, 1, 1.0), (6, 3, 1.0), (6, 5, 1.0), (6, 6, 1.0)]


def test_rows_keep_all_columns(odd_docs, spark):
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    kept = contamination.find_items(odd_docs, items).select("document.*")
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()


def test_empty_tables(no_docs, odd_docs, spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert found(no_docs, items) == [] and found(odd_docs, items) == []
