from __future__ import annotations

import hashlib

import pytest

from shoplens.llm import infilling


def moved(doc_id, text) -> tuple:
    """The same rule, written with slices."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, plain, order = (int(digest[at:at + 8], 16) for at in (0, 8, 16, 24))
    lower, upper = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    parts = text[:lower], text[lower:upper], text[upper:]
    if not text or plain % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return doc_id, len(text), "plain", None, None, text
    if order % 100 < 20:
        return (doc_id, len(text), "spm", lower, upper - lower,
                f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}")
    return (doc_id, len(text), "psm", lower, upper - lower,
            f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}")


@pytest.mark.parametrize("piece", [262_144, 7])
def test_cuts_equal_slices_of_any_length(monkeypatch, piece):
    monkeypatch.setattr(infilling, "_PIECE", piece)
    for text in ("", "a", "é𝒳\n" * 3, "ab𝒳cd\r\n" * 5, "x" * 14):
        for first, second in ((0, 0), (3, 11), (len(text), 1), (12345, 987)):
            places = sorted((first % (len(text) + 1), second % (len(text) + 1)))
            assert infilling.cut_places(text, first, second) == (len(text), *places)


def test_outputs_equal_slices_and_texts_come_back(spark, odd_docs, sample_docs):
    marked = spark.createDataFrame(
        [(at, text) for at in range(500, 540) for text in ("a<S>b c d", "<<S", "<M", "><P", "S>\0<")],
        "doc_id long, text string")
    for docs in (odd_docs, sample_docs, marked):
        rows = docs.select("doc_id", "text").collect()
        want = [moved(*row) for row in rows]
        got = [tuple(row) for row in infilling.infilling_texts(docs).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)
        sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
        digests = infilling.infilling_digests(docs).collect()
        assert sorted((row.output_sha256, row.restored_sha256) for row in digests) == sorted(
            (sha(one[-1]), sha(row.text)) for one, row in zip(want, rows))


def test_no_documents(no_docs):
    assert infilling.infilling_digests(no_docs).collect() == []
