import random
import re

import pytest

from staffwise.llm import decontamination
from tests.llm.texts import SCHEMA, documents, lower, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("block_bytes", [1 << 24, 150])
def test_hits_equal_those_by_hand(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(8)
    items = [prose(rng, 30), prose(rng, 13), "Only four words here", "zyx", "", None, "..."]
    items += [items[0]]
    texts = odd_texts() + [prose(rng, 20) + " " + (items[0] or "").upper(), items[1], "x only FOUR words, here zyx", "zyx"]
    benchmark = spark.createDataFrame([*enumerate(items), (None, "zyx")], "item_id long, text string")
    windows = {}
    for i, item in enumerate(items):
        words = WORD.findall(lower(item))
        size = min(13, len(words))
        for at in range(len(words) - size + 1) if size else ():
            windows.setdefault(tuple(words[at: at + size]), set()).add(str(i))
    got = {r.doc_id: r for r in decontamination.contamination(documents(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, held = WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                found = windows.get(tuple(words[at: at + size]))
                if found:
                    hit.update(range(at, at + size))
                    held |= found
        assert (got[i].n_words, sorted(got[i].hit_words), got[i]["items"]) == (len(words), sorted(hit), sorted(held))
        assert got[i].contaminated == (bool(hit) and 20 * len(hit) >= len(words))
    assert got[len(texts) - 4].longest_match == 30


def test_contaminated_documents_go(spark):
    passage = " ".join(f"word{i}" for i in range(15))
    docs = documents(spark, [passage, "clean text", None])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2]
    assert decontamination.contamination(spark.createDataFrame([], SCHEMA), benchmark).collect() == []
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 3
