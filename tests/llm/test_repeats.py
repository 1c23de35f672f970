import hashlib

import pytest

from staffwise.llm import repeats
from tests.llm.texts import SCHEMA, documents, odd_texts


def by_hand(texts):
    """Remove what earlier documents hold, window by window."""
    first = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at: at + 50], i) < i:
                removed[at: at + 50] = b"\1" * 50
        kept = bytes(b for b, r in zip(data, removed, strict=True) if not r)
        spans = bytes(removed).count(b"\0\1") + (removed[:1] == b"\1")
        yield len(data), sum(removed), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("block", [2_000, 8 << 20])
def test_removes_exactly_what_an_earlier_document_holds(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    texts = [*odd_texts(), "ab" * 60, "xab" + "ab" * 60, "z" * 49, "z" * 49, "z" * 50, "q" + "z" * 50]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == list(by_hand(texts))


def test_rows_without_an_id_come_last(spark):
    text = "a passage of more than fifty bytes that two rows of this table share"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert got == [(0, len(text)), (7, 0), (7, 0)]
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
