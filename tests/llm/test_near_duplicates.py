import random

import numpy as np
import pytest

from staffwise.llm import near_duplicates
from staffwise.llm.components import connected_components
from tests.llm.texts import SCHEMA, WORD, documents, lower, odd_texts, prose


def shingles(text, size):
    words = WORD.findall(lower(text))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i: i + size]) for i in range(len(words) - size + 1)}


def by_hand(texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


@pytest.mark.parametrize("crowd", [4096, 8])
def test_groups_equal_those_by_hand(spark, monkeypatch, crowd):
    # A family of near copies: each changes one to four words of one text.
    rng = random.Random(2)
    words = prose(rng, 90).split()
    family = []
    for _ in range(40):
        copy = list(words)
        for _ in range(rng.randint(1, 4)):
            copy[rng.randrange(90)] = f"w{rng.randrange(10**6)}"
        family.append(" ".join(copy))
    texts = odd_texts() + family
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents(spark, texts), shingle=3, percent=85).collect()}
    want = by_hand(texts, 3, 85)
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_one_of_each_group_stays_with_all_columns(spark):
    docs = documents(spark, ["one two three four five six"] * 3 + [None, None, ""])
    left = near_duplicates.keep_one_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 3, 4, 5]
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 30)] + [(3, 3), (50, 4), (4, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 4 for i in [4, 5, 50, *range(6, 30)]}}


def test_union_estimate_keeps_similar_pairs():
    rng = np.random.default_rng(4)
    keep = near_duplicates._similar_sketches(80)
    found = {0.85: 0, 0.2: 0}
    for similarity in found:
        for _ in range(300):
            values = rng.choice(2**50, 1000, replace=False)
            shared = int(1000 * similarity)
            rest = (1000 - shared) // 2
            sets = [values[: shared + rest], np.concatenate([values[:shared], values[shared + rest:]])]
            found[similarity] += len(keep([np.sort(s)[: near_duplicates.SKETCH] for s in sets], np.array([7, 3])))
    assert found[0.85] == 300
    assert found[0.2] < 15
