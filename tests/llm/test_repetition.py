from __future__ import annotations

import hashlib
import random

import pytest

from shoplens.llm import repetition


def plain_runs(words: list) -> list[tuple]:
    """All runs by trying every period; a stretch counts under its smallest period only."""
    found, seen = [], set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period) and not any(
                    (start, length, part) in seen for part in range(1, period) if period % part == 0):
                found.append((start, length, period))
                seen.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic(rnd: random.Random, letters: int) -> list[bytes]:
    words: list[bytes] = []
    for _ in range(rnd.randint(1, 6)):
        root = [b"%d" % rnd.randrange(letters) for _ in range(rnd.randint(1, 12))]
        words += (root * 12)[:rnd.randint(1, 6 * len(root))]
        words += [b"%d" % rnd.randrange(letters) for _ in range(rnd.randint(0, 8))]
    return words


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_runs_equal_trying_every_period(letters):
    rnd, some = random.Random(letters), 0
    for _ in range(400):
        words = periodic(rnd, letters)
        want = plain_runs(words)
        some += len(want)
        assert repetition.find_runs(words) == want
        if words:
            assert repetition.runs_of_passage(words) == want
    assert some > 100


def test_common_extensions_equal_comparing_word_by_word():
    rnd = random.Random(3)
    symbols = [rnd.choice([1, 1, 2]) for _ in range(60)]
    tree = repetition.CommonExtensions(symbols)
    for one in range(60):
        for two in range(one + 1, 61):
            want = 0
            while two + want < 60 and symbols[one + want] == symbols[two + want]:
                want += 1
            assert tree.length(*map(repetition.np.array, ([one], [two]))).tolist() == [want]


def test_documents(spark, odd_docs):
    looped = [(900, " spam\tham" * 40), (901, "x " * 30 + "a b c " * 10 + "end"), (902, "a " * 23)]
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame(looped, "doc_id long, text string"))
    want = []
    for doc_id, text in docs.collect():
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 3000 else []
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        kept = b" ".join(word for at, word in enumerate(words) if at not in dropped)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        want.append((doc_id, len(runs), *(best or (None,) * 3),
                     best and 1000 * best[1] // best[2], hashlib.sha256(lines.encode()).hexdigest(),
                     hashlib.sha256(kept).hexdigest()))
    got = [tuple(row) for row in repetition.run_digests(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {row[0]: row[1] for row in got if row[0] and row[0] >= 900} == {900: 1, 901: 2, 902: 0}


def test_no_documents(no_docs):
    assert repetition.run_digests(no_docs).collect() == []
