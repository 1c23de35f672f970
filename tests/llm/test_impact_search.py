import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from staffwise.llm import impact_search
from staffwise.llm.frames import written
from tests.llm.texts import SCHEMA, documents, lower, odd_texts, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked_by_hand(texts, items, k=10):
    docs = [Counter(TERM.findall(lower(t))) for t in texts]
    n_docs, n_terms = sum(1 for d in docs if d), sum(d.total() for d in docs)
    held = Counter(t for d in docs for t in d)
    out = []
    for item, text in items:
        scores = []
        for i, d in enumerate(docs):
            m = 100 - 90 + 90 * d.total() * n_docs // n_terms
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 8 * m))
                for t in set(TERM.findall(lower(text))) & d.keys()), i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k])]
    return sorted(out)


def test_ranking_equals_scoring_every_document(spark):
    texts = odd_texts()
    items = [(i, texts[i]) for i in range(0, 40, 3)] + [(90, ""), (91, None), (92, "nowhere-to-be-found"), (93, "same LINE é 漢字")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    index = impact_search.impact_index(documents(spark, texts).repartition(9))
    assert index.count() == 9
    got = sorted(tuple(r) for r in impact_search.search(index, queries).collect())
    assert got == ranked_by_hand(texts, items)


def test_blocks_of_queries_give_the_same_ranks(spark, monkeypatch):
    texts = odd_texts(2)
    items = [(i, texts[i]) for i in range(0, 40, 5)]
    queries = spark.createDataFrame(items, "item_id long, text string")
    index = impact_search.impact_index(documents(spark, texts))
    monkeypatch.setattr(impact_search, "BLOCK_TERMS", 150)
    got = sorted(tuple(r) for r in impact_search.search(index, queries, 3).collect())
    assert got == ranked_by_hand(texts, items, 3)


def test_best_positions_stop_before_the_lists_end_and_keep_ties():
    rng = np.random.default_rng(1)
    n, lists = 20_000, []
    for size in (15_000, 9_000, 300):
        places = np.sort(rng.choice(n, size, replace=False))
        lists.append(impact_search.ImpactList(places, rng.integers(1, 40, size) ** 3))
    total = np.zeros(n, np.int64)
    for one in lists:
        total[one.places] += one.scores
    places, scores = impact_search.best_documents(lists, n, 10)
    assert len(places) < n / 2
    assert (scores == total[places]).all()
    kth = np.sort(total)[-10]
    assert set(np.flatnonzero(total >= kth)) <= set(places.tolist())


def test_repeated_query_ids_and_empty_tables(spark):
    rng = random.Random(4)
    texts = [prose(rng, 50) for _ in range(20)]
    one, two = texts[3].split()[:9], texts[7].split()[:9]
    queries = spark.createDataFrame([("a", " ".join(one)), ("a", " ".join(two)), (None, "x")], "item_id string, text string")
    index = impact_search.impact_index(documents(spark, texts))
    got = sorted(tuple(r) for r in impact_search.search(index, queries, 4).collect())
    assert got == ranked_by_hand(texts, [("a", " ".join(one + two))], 4)
    nothing = impact_search.impact_index(spark.createDataFrame([], SCHEMA))
    assert impact_search.search(nothing, queries).collect() == []
    assert impact_search.search(index, queries.limit(0)).collect() == []


def test_each_shard_is_read_alone(spark):
    """A group of several shards would have to fit in memory at once, however many documents a task has."""
    texts = [(i, f"word{i} common") for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4).sortWithinPartitions("doc_id")
    shards = written(impact_search.impact_index(docs).coalesce(1), "impact_index", large_rows=True)
    groups = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in shards.inputFiles()]
    assert sum(g.num_rows for g in groups) == 4
    assert all(g.num_row_groups == g.num_rows for g in groups)
