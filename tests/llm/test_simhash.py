from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shoplens.llm import simhash
from shoplens.llm.components import smallest_reachable


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[at:at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def compare_all(rows: list[tuple]) -> set[tuple]:
    """Components by comparing every fingerprint with every other."""
    prints = np.array([plain_fingerprint(text) for _, text in rows], np.uint64)
    near = [np.flatnonzero(np.bitwise_count(prints ^ own) <= 3) for own in prints]
    labels = np.array([doc_id for doc_id, _ in rows])
    while True:
        lower = np.array([labels[others].min() for others in near])
        if (lower == labels).all():
            return {(row[0], f"{own:016x}", int(label))
                    for row, own, label in zip(rows, prints, labels)}
        labels = lower


def test_any_three_positions_are_free_in_some_table():
    masks = simhash.covering_masks(list(range(64)), 3)
    for positions in random.Random(1).sample(list(combinations(range(64), 3)), 4000):
        assert any(not any(mask >> at & 1 for at in positions) for mask in masks)


@pytest.mark.parametrize("group_rows", [4096, 3])
def test_groups_equal_all_pairs(sample_docs, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "_GROUP_ROWS", group_rows)
    got = {tuple(row) for row in simhash.near_duplicates(sample_docs).collect()}
    assert got == compare_all([(row.doc_id, row.text) for row in sample_docs.collect()])


def test_odd_documents(odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    named = [(row.doc_id, row.text) for row in odd_docs.collect() if row.doc_id is not None]
    assert len(rows) == len(named) + 1
    assert {tuple(row) for row in rows if row.doc_id is not None} == compare_all(named)
    assert [row.component_id for row in rows if row.doc_id is None] == [None]


def test_one_of_each_group_stays(odd_docs):
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    roots = {row.component_id for row in simhash.near_duplicates(odd_docs).collect()}
    assert {row.doc_id for row in kept.collect()} == roots


def test_no_documents(no_docs):
    assert simhash.near_duplicates(no_docs).collect() == []


def test_long_chain_is_one_component(spark):
    links = [(at, at + 1) for at in range(1, 60)] + [(100, 101), (7, 7)]
    random.Random(5).shuffle(links)
    roots = {row.node: row.root for row in smallest_reachable(
        spark.createDataFrame(links, "left long, right long")).collect()}
    assert roots == {at: 1 for at in range(2, 61)} | {101: 100}
