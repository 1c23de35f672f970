"""Benchmark decontamination with suffix arrays over the training documents.

Every task lays the words of its documents out as one sequence and sorts the
suffixes that can begin a match, which gives a suffix array per shard. Every
suffix of every test item that is long enough is then found in it by binary
search. The result holds the matched word positions, the items and the longest
verbatim match. A suffix enters the array only if its first words open some test
window; others cannot match, so nothing is lost.

Test items come in blocks of about ``BLOCK_BYTES`` of text, each searched in all
shards. With several blocks, the matches of one are written before the next is
read, so neither the driver nor a task ever holds more than one block.

Defined results: null texts have no words; an item without words matches nothing;
an item with fewer words than a window counts as one window; rows that repeat a
doc_id give one result row, with the hits of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm import blocks
from staffwise.llm.frames import documents, id_and_text, rows_without, written
from staffwise.llm.toxicity import NOT_ALPHANUMERIC

WINDOW = 13
#: Text of the test items in a block, about; a block holds the items of some hash values.
BLOCK_BYTES = 16 << 20
RESULT = "doc_id long, n_words long, hit_words array<int>, items array<string>, longest long"


class TestWindows:
    """All windows of a block of test items, grouped by length and sorted."""

    __test__ = False  # not a test class, whatever its name suggests to pytest

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self.names = np.array([name for name, _ in items], dtype=object)
        keys: dict[int, list[bytes]] = {}
        owners: dict[int, list[tuple[int, int]]] = {}
        position = 0
        column = pa.array([text for _, text in items], pa.string())
        for b in blocks.text_blocks(column, separators=NOT_ALPHANUMERIC, lower=True):
            words = b.words().astype(">u8").tobytes()
            for i in range(b.n):
                a, z = int(b.word_offsets[i]), int(b.word_offsets[i + 1])
                size = min(window, z - a)
                for at in range(a, z - size + 1) if size else ():
                    keys.setdefault(size, []).append(words[8 * at: 8 * (at + size)])
                    owners.setdefault(size, []).append((b.first + i, position + at))
            position += int(b.word_offsets[-1]) + window
        for size, some in keys.items():
            order = sorted(range(len(some)), key=some.__getitem__)
            self.by_length[size] = (
                np.array([some[i] for i in order], dtype=f"V{8 * size}"),
                np.array([owners[size][i][0] for i in order]), np.array([owners[size][i][1] for i in order]))

    def openings(self, size: int) -> np.ndarray:
        """Fingerprints of the first one or two words of this length's windows."""
        keys = self.by_length[size][0]
        words = np.frombuffer(keys.tobytes(), ">u8").astype(np.uint64).reshape(len(keys), size)
        first = words[:, 0] if size == 1 else words[:, 0] * np.uint64(3) + words[:, 1]
        return np.unique(first)


def search(b: blocks.TextBlock, tests: TestWindows, openings: dict[int, tuple[np.ndarray, np.ndarray]]):
    """Hit words, items and longest match per text: lists of (text, word), (text, item) and an array."""
    words = b.words()
    owner = b.text_of_words()
    hits, items = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)]
    longest = np.zeros(b.n, np.int64)
    pairs = words[:-1] * np.uint64(3) + words[1:]
    for size, (keys, item_of, place_of) in tests.by_length.items():
        present, wanted = openings[size]
        first = words if size == 1 else pairs
        at = np.flatnonzero(present[(first >> np.uint64(44)).astype(np.int64)])
        at = at[np.isin(first[at], wanted)]
        at = at[at + size <= b.word_offsets[owner[at] + 1]]
        if not len(at):
            continue
        # The suffix array of this shard: positions in the order of what follows them.
        suffixes = words[at[:, None] + np.arange(size)].astype(">u8")
        order = np.lexsort(suffixes.T[::-1])
        at = at[order]
        text = np.ascontiguousarray(suffixes[order]).view(f"S{8 * size}").ravel()
        sought = keys.view(f"S{8 * size}")
        low, high = np.searchsorted(text, sought, "left"), np.searchsorted(text, sought, "right")
        found = high - low
        test = np.repeat(np.arange(len(keys)), found)
        where = at[np.arange(len(test)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)]
        if not len(where):
            continue
        items.append(np.unique(np.stack([owner[where], item_of[test]], 1), axis=0))
        starts = np.unique(where)
        covered = np.unique((starts[:, None] + np.arange(size)).ravel())
        hits.append(np.stack([owner[covered], covered - b.word_offsets[owner[covered]]], 1))
        # Windows that follow each other in text and test item form one longer match.
        order = np.lexsort((where, where - place_of[test]))
        where, line = where[order], (where - place_of[test])[order]
        breaks = np.flatnonzero(np.append(True, (np.diff(where) != 1) | (np.diff(line) != 0)))
        lengths = np.diff(np.append(breaks, len(where))) + size - 1
        np.maximum.at(longest, owner[where[breaks]], lengths)
    return np.unique(np.concatenate(hits), axis=0), np.concatenate(items), longest


def find_matches(docs: DataFrame, items: list[tuple[str, str]], window: int = WINDOW) -> DataFrame:
    """Search one block of test items in all documents; every document gets a row."""
    tests = TestWindows(items, window)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        openings = {}
        for size in tests.by_length:
            wanted = tests.openings(size)
            present = np.zeros(1 << 20, bool)
            present[(wanted >> np.uint64(44)).astype(np.int64)] = True
            openings[size] = present, wanted
        for batch in batches:
            counts, hit_words, names, longest = [], [], [], []
            for b in blocks.text_blocks(batch.column("text"), separators=NOT_ALPHANUMERIC, lower=True):
                hits, found, most = search(b, tests, openings)
                ends = np.searchsorted(hits[:, 0], np.arange(b.n + 1))
                held: dict[int, list[str]] = {}
                for text, item in found.tolist():
                    held.setdefault(text, []).append(tests.names[item])
                counts += b.word_counts().tolist()
                longest += most.tolist()
                hit_words += [hits[ends[i]: ends[i + 1], 1] for i in range(b.n)]
                names += [held.get(i, []) for i in range(b.n)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hit_words, pa.list_(pa.int32())),
                pa.array(names, pa.list_(pa.string())), pa.array(longest, pa.int64())],
                names=["doc_id", "n_words", "hit_words", "items", "longest"])

    return id_and_text(docs).mapInArrow(shards, RESULT)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, hit words, matched items and longest verbatim match."""
    tests = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    tests = tests.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    found = None
    for k in range(n_blocks):
        items = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).distinct().collect()
        part = find_matches(docs, sorted((r.item_id, r.text) for r in items), window)
        if n_blocks > 1:
            part = written(part if k == 0 else part.where(F.size("items") > 0), "benchmark_matches")
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("hit_words"))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.max("longest").alias("longest_match"),
    ).withColumn("n_hit", F.size("hit_words").cast("long")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which."""
    found = contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "longest_match")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that benchmark passages make up to a twentieth or more."""
    return rows_without(docs, contamination(docs, benchmark).where("contaminated"))
