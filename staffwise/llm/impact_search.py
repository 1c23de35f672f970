"""Ranked search over impact lists, stopped early by best positions.

``impact_index`` cuts the documents into shards of bounded size. A shard holds, for
each of its terms, the documents with that term and how often they use it. The index
is a plain table: write it once and search it as often as needed.

``search`` turns the entries of a query's terms into impact lists, sorted by what
each entry adds to a document's score. It reads the lists of one query side by side
and looks every document met up in the other lists at once. Each list remembers
which of its positions have been seen either way; its *best position* is the end of
the unbroken run from the top. No unseen document can beat the sum of the scores at
the best positions, so a shard is done as soon as that sum is strictly below its
k-th best score. Ties are therefore never lost. The best of all shards are ranked
in the end.

Queries travel to the shards in blocks of bounded size, whatever their number.

Defined results: a null text has no terms; a query without terms, or whose terms no
document holds, has no rows; rows that repeat a query id are one query with the terms
of all of them, a null id included; rows that repeat a doc_id are ranked one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm import blocks
from staffwise.llm.frames import documents, id_and_text, written
from staffwise.llm.toxicity import NOT_ALPHANUMERIC

#: Text bytes per shard, about; a longer text is a shard of its own.
SHARD_BYTES = 16 << 20
#: Terms of all queries that are searched together, about.
BLOCK_TERMS = 1_000_000

#: A shard's entries are ordered by term; those of term i end where those of i + 1 start.
SHARD = ("n_docs long, n_terms long, doc_ids array<long>, lengths array<long>, "
         "terms array<long>, starts array<int>, places array<int>, counts array<int>")
HITS = "query int, doc_id long, score long"


def _entries(b: blocks.TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms, text numbers and counts of a block, by term and text."""
    words, owner = b.words(), b.text_of_words()
    order = np.argsort(words, kind="stable")
    words, owner = words[order], owner[order]
    if not len(words):
        return words, owner, owner
    first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])))
    return words[first], owner[first], np.diff(np.append(first, len(words)))


def _shard(parts: list[tuple], doc_ids: list[pa.Array], lengths: list[np.ndarray]) -> pa.RecordBatch:
    terms, places, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(terms, kind="stable")
    terms, places, counts = terms[order], places[order], counts[order]
    starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else np.zeros(0, np.int64)
    lengths = np.concatenate(lengths)
    row = {
        "n_docs": int(np.count_nonzero(lengths)), "n_terms": int(lengths.sum()),
        "doc_ids": pa.concat_arrays(doc_ids), "lengths": lengths,
        "terms": terms[starts].view(np.int64), "starts": np.append(starts, len(terms)).astype(np.int32),
        "places": places.astype(np.int32), "counts": counts.astype(np.int32),
    }
    columns = [pa.array([v]) if isinstance(v, int) else
               pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for v in row.values()]
    return pa.RecordBatch.from_arrays(columns, names=list(row))


def impact_index(docs: DataFrame) -> DataFrame:
    """One row per shard of ``docs``: its documents, and the entries of all its terms."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, ids, lengths, n, size = [], [], [], 0, 0
        for batch in batches:
            for b in blocks.text_blocks(batch.column("text"), separators=NOT_ALPHANUMERIC, lower=True):
                terms, owner, counts = _entries(b)
                parts.append((terms, owner + n, counts))
                ids.append(batch.column("doc_id").slice(b.first, b.n))
                lengths.append(b.word_counts().astype(np.int64))
                n, size = n + b.n, size + len(b.data)
                if size >= SHARD_BYTES:
                    yield _shard(parts, ids, lengths)
                    parts, ids, lengths, n, size = [], [], [], 0, 0
        if n:
            yield _shard(parts, ids, lengths)

    return id_and_text(docs).mapInArrow(shards, SHARD)


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of each query: item_id, terms."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for b in blocks.text_blocks(batch.column("text"), separators=NOT_ALPHANUMERIC, lower=True):
                words = b.words().view(np.int64)
                found += [np.unique(words[a:z]) for a, z in zip(b.word_offsets[:-1], b.word_offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.list_(pa.int64()))],
                                             names=["item_id", "terms"])

    rows = queries.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return (rows.mapInArrow(terms, "item_id string, terms array<long>")
            .groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
            .where(F.size("terms") > 0))


class ImpactList:
    """One term's documents in a shard, by place and by falling score."""

    def __init__(self, places: np.ndarray, scores: np.ndarray):
        self.places, self.scores = places, scores
        order = np.argsort(-scores, kind="stable")
        self.ranked_places, self.ranked_scores = places[order], scores[order]
        self.position = np.empty(len(order), np.int64)
        self.position[order] = np.arange(len(order))


def best_documents(lists: list[ImpactList], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the shard's documents that can be among the ``k`` best, ties included."""
    known = np.zeros(n_docs, bool)
    seen = [np.zeros(len(one.places) + 1, bool) for one in lists]
    best = [0] * len(lists)
    places, totals = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    depth, step, longest = 0, 4 * k, max(len(one.places) for one in lists)
    while depth < longest:
        met = np.unique(np.concatenate([one.ranked_places[depth: depth + step] for one in lists]))
        met = met[~known[met]]
        known[met] = True
        total = np.zeros(len(met), np.int64)
        for one, positions in zip(lists, seen, strict=True):
            at = np.minimum(np.searchsorted(one.places, met), len(one.places) - 1)
            held = one.places[at] == met
            total[held] += one.scores[at[held]]
            positions[one.position[at[held]]] = True
        places.append(met)
        totals.append(total)
        depth, step = depth + step, 2 * step
        threshold = 0
        for i, (one, positions) in enumerate(zip(lists, seen, strict=True)):
            # The last entry is never seen, so argmin finds the end of the unbroken run.
            best[i] += int(np.argmin(positions[best[i]:]))
            threshold += int(one.ranked_scores[best[i] - 1]) if best[i] < len(one.places) else 0
        scores = np.concatenate(totals)
        if len(scores) >= k and threshold < np.partition(scores, -k)[-k]:
            break
    return np.concatenate(places), np.concatenate(totals)


def _numpy(row: pa.RecordBatch, name: str, i: int) -> np.ndarray:
    return row.column(name)[i].values.to_numpy(zero_copy_only=False)


def _search_block(index: DataFrame, queries: list[list[int]], n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best documents of every shard for a block of queries, given as lists of terms."""
    wanted = np.unique(np.concatenate([np.array(q, np.int64) for q in queries]).view(np.uint64))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                terms, starts = _numpy(batch, "terms", i).view(np.uint64), _numpy(batch, "starts", i)
                _, at, into = np.intersect1d(terms, wanted, assume_unique=True, return_indices=True)
                total[into] += np.diff(starts)[at]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "df"])

    weights = np.zeros(len(wanted), np.int64)
    counted = index.select("terms", "starts").mapInArrow(frequencies, "term long, df long")
    for r in counted.groupBy("term").agg(F.sum("df").alias("df")).collect():
        weights[r.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r.df + 1)))
    places_of = [np.searchsorted(wanted, np.array(q, np.int64).view(np.uint64)) for q in queries]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, lengths = batch.column("doc_ids")[i].values, _numpy(batch, "lengths", i)
                terms, starts = _numpy(batch, "terms", i).view(np.uint64), _numpy(batch, "starts", i)
                places, counts = _numpy(batch, "places", i), _numpy(batch, "counts", i).astype(np.int64)
                damping = 8 * (10 + 90 * lengths * n_docs // n_terms)
                lists: dict[int, ImpactList] = {}
                for at, term in zip(*np.intersect1d(terms, wanted, assume_unique=True, return_indices=True)[1:],
                                    strict=True):
                    if weights[term] > 0:
                        a, z = starts[at], starts[at + 1]
                        scores = weights[term] * (10**9 * counts[a:z] // (1000 * counts[a:z] + damping[places[a:z]]))
                        lists[int(term)] = ImpactList(places[a:z], scores)
                found = []
                for number, own in enumerate(places_of):
                    held = [lists[t] for t in own.tolist() if t in lists]
                    if not held:
                        continue
                    docs, scores = best_documents(held, len(lengths), k)
                    names = ids.take(pa.array(docs)).fill_null(0).to_numpy()
                    top = np.lexsort((names, -scores))[:k]
                    top = top[scores[top] > 0]
                    found.append((np.full(len(top), number, np.int32), docs[top], scores[top]))
                if found:
                    numbers, docs, scores = (np.concatenate(x) for x in zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(numbers), ids.take(pa.array(docs)), pa.array(scores)], names=["query", "doc_id", "score"])

    return index.mapInArrow(shards, HITS)


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each query: item_id, rank, doc_id, score.

    ``index`` comes from ``impact_index``; it is read twice per block of queries, so
    pass a written table. Equal scores rank by doc_id.
    """
    spark = index.sparkSession
    id_type = queries.schema["item_id"].dataType
    counts = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)).alias("docs"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    items = written(query_terms(queries), "search_queries")
    size = items.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0)).alias("n")).first().n
    n_blocks = -(-size // BLOCK_TERMS)
    found = None
    for block in range(n_blocks if counts.terms else 0):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect()
        if not rows:
            continue
        hits = _search_block(index, [r.terms for r in rows], counts.docs, counts.terms, k)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], "query int, item_id string")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        hits = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(names, "query")
        hits = hits.select(F.col("item_id").cast(id_type).alias("item_id"), "rank", "doc_id", "score")
        if n_blocks > 1:
            hits = written(hits, "search_results")
        found = hits if found is None else found.union(hits)
    if found is None:
        found = spark.createDataFrame([], "item_id string, rank int, doc_id long, score long")
        found = found.withColumn("item_id", F.col("item_id").cast(id_type))
    return found


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to see where its passages may come from."""
    index = written(impact_index(documents(spark, data_dir)), "impact_index", large_rows=True)
    return search(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
