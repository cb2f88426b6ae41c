from __future__ import annotations

import random
import re
from collections import Counter

from shoplens.llm.quality import judge_documents


def counted(text: str | None) -> tuple:
    """The rules written out word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {at + k for at in range(len(words) - 2) for k in range(3)
                if windows[tuple(words[at:at + 3])] > 1}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def assert_counts(docs):
    got = Counter(tuple(row)[:7] for row in judge_documents(docs).collect())
    assert got == Counter((row.doc_id, *counted(row.text)) for row in docs.collect())


def test_counts_of_odd_texts(odd_docs):
    assert_counts(odd_docs)


def test_counts_of_documents(sample_docs):
    assert_counts(sample_docs)


def test_counts_of_random_texts(spark):
    rnd = random.Random(3)
    parts = ["a", "b", "c", "ab", " ", " ", "  ", "\n", "\t", "\x0b", "|", "é", "𝒳"]
    rows = [(at, "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 400))), "s")
            for at in range(200)]
    assert_counts(spark.createDataFrame(rows, "doc_id long, text string, source string"))


def test_host_is_turned_away_only_on_much_evidence(spark):
    good = " ".join(f"word{at}" for at in range(60))
    rows = [(at, "short", "bad") for at in range(400)] + [(1000, good, "bad")]
    rows += [(2000 + at, good, f"good{at % 20}") for at in range(400)]
    rows += [(3000, "short", "new"), (4000, good, None)]
    judged = {row.doc_id: row for row in judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert judged[1000].host_failure_rate >= 0.9 and not judged[1000].kept
    assert judged[3000].host_failure_rate < 0.9
    assert judged[4000].kept and judged[4000].host_failure_rate is None
    assert all(judged[2000 + at].kept for at in range(400))


def test_documents_of_a_clearly_worse_host_go_though_they_pass(spark):
    good = " ".join(f"word{at}" for at in range(60))
    # Of 20 hosts with 100 documents, one fails two fifths and the others about a tenth.
    rows = [(host * 1000 + at, "short" if at < (40 if host == 7 else 8 + host % 5) else good, f"h{host}")
            for host in range(20) for at in range(100)]
    rows += [(50_000 + at, "short" if at < 2 else good, "few") for at in range(5)]
    judged = {row.doc_id: row.kept for row in judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {doc_id for doc_id, text, host in rows if text == good and not judged[doc_id]} == {
        7000 + at for at in range(40, 100)}


def test_no_documents(no_docs):
    assert judge_documents(no_docs).collect() == []
