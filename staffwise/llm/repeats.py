"""Removal of long passages that an earlier document already holds.

Hashes of the text at places chosen by its content find the passages; suffixes are not
sorted. Every 50-byte window belongs to its smallest 20-byte string, and neighbouring
windows with the same smallest string form one stretch. Equal windows have equal
smallest strings, wherever they stand, so no match is lost. Then Spark compares hashes,
called ranks here, in two steps:

1. Each stretch is ranked by the pair of its smallest string and its full text.
   Pairs that are unique drop out; pairs held by an earlier document are settled.
2. Where one smallest string occurs in different stretches, a match may end
   inside them; their single windows are ranked at the full 50 bytes.

Documents lie in blocks of bounded size. A block asks about each distinct rank
once, however many of its documents share it, so a passage found in a third of all
documents costs one question per block. Answers are a byte per question.

Defined results: null texts are empty; rows without an id count as the latest and
never as earlier than another; rows with the same id don't remove each other's
text; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm import blocks
from staffwise.llm.frames import documents, id_and_text

LENGTH = 50
ANCHOR = 20
#: Text bytes in a block, about.
BLOCK = 8 << 20
LATEST = np.iinfo(np.int64).max
EARLIER, OPEN = 1, 2

QUESTIONS = "bucket long, block long, part int, ranks binary, places binary, first_ids binary"
ANSWERS = "block long, part int, bucket long, answers binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values byte by byte place, so that equal high bytes vanish."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], decompressed_size=8 * n, codec="zstd", asbytes=True), np.uint8) if n else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel().astype(np.uint64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    out = values
    while 2 * reach <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


class Block:
    """The stretches of one block of documents: equal inputs give equal arrays."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        column = table.column("text").chunk(0) if table.num_rows else pa.array([], pa.string())
        self.data, self.offsets = blocks.column_arrays(column)
        ids = table.column("doc_id")
        self.missing = ids.is_null().to_numpy()
        self.ids = ids.fill_null(LATEST).to_numpy()
        parts = [self._stretches(a, z) for a, z in blocks.cuts(self.offsets)]
        empty = (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        rank, text, start, count = (np.concatenate(x) for x in zip(empty, *parts, strict=True))
        owner = self.ids[np.searchsorted(self.offsets, start, "right") - 1]
        order = np.lexsort((owner, text, rank))
        #: Per stretch: its smallest string, its text, first window, number of windows and document.
        self.rank, self.text, self.start, self.count, self.owner = (x[order] for x in (rank, text, start, count, owner))
        new = np.append(True, (self.rank[1:] != self.rank[:-1]) | (self.text[1:] != self.text[:-1]))[: len(order)]
        self.firsts = np.flatnonzero(new)
        self.question = np.cumsum(new) - 1

    def _stretches(self, a: int, z: int):
        offsets = self.offsets[a: z + 1] - self.offsets[a]
        b = blocks.TextBlock(self.data[self.offsets[a]: self.offsets[z]], offsets)
        none = np.zeros(0, np.int64)
        if len(b.data) < LENGTH:
            return none.astype(np.uint64), none.astype(np.uint64), none, none
        at = np.arange(len(b.data) - ANCHOR + 1)
        smallest = _sliding_minimum(b.fingerprints(at, at + ANCHOR), LENGTH - ANCHOR + 1)
        change = np.append(True, smallest[1:] != smallest[:-1])
        inside = np.zeros(len(smallest) + 1, np.int32)
        long_enough = np.flatnonzero(np.diff(offsets) >= LENGTH)
        change[offsets[long_enough]] = True
        np.add.at(inside, offsets[long_enough], 1)
        np.add.at(inside, offsets[long_enough + 1] - LENGTH + 1, -1)
        inside = np.cumsum(inside[:-1]) > 0
        start = np.flatnonzero(change & inside)
        # A stretch ends at the next change or where its document has no window left.
        document = np.searchsorted(offsets, start, "right")
        end = np.minimum(np.append(start[1:], len(smallest)), offsets[document] - LENGTH + 1)
        return smallest[start], b.fingerprints(start, end - 1 + LENGTH), start + self.offsets[a], end - start

    def window_prints(self, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, fingerprint and document of every single window in ``stretches``."""
        count = self.count[stretches]
        within = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(self.start[stretches], count) + within
        prints = np.zeros(len(at), np.uint64)
        for a, z in blocks.cuts(self.offsets):
            here = np.flatnonzero((at >= self.offsets[a]) & (at < self.offsets[z]))
            if len(here):
                b = blocks.TextBlock(self.data[self.offsets[a]: self.offsets[z]], self.offsets[a: z + 1] - self.offsets[a])
                local = at[here] - self.offsets[a]
                prints[here] = b.fingerprints(local, local + LENGTH)
        return at, prints, np.repeat(self.owner[stretches], count)


def _ask(block: int, part: int, ranks: np.ndarray, places: np.ndarray, ids: np.ndarray, buckets: int) -> dict[str, list]:
    """Split distinct questions by bucket, in a stable order."""
    bucket = (ranks % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows: dict[str, list] = {"bucket": [], "block": [], "part": [], "ranks": [], "places": [], "first_ids": []}
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        some = order[cuts[k]: cuts[k + 1]]
        rows["bucket"].append(k)
        rows["block"].append(block)
        rows["part"].append(part)
        rows["ranks"].append(pack(np.diff(ranks[some], prepend=np.uint64(0))))
        # Six bytes tell texts with the same smallest string apart.
        rows["places"].append(pack(places[some] >> np.uint64(16)) if len(places) else b"")
        rows["first_ids"].append(pack(ids[some].view(np.uint64)))
    return rows


def _answers(table: pa.Table, part: int, ranks: np.ndarray, buckets: int) -> np.ndarray:
    """Put the answers of all buckets back into the order of the questions."""
    bucket = (ranks % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    out = np.zeros(len(ranks), np.uint8)
    for row in table.to_pylist():
        if row["part"] == part:
            k = row["bucket"]
            out[order[cuts[k]: cuts[k + 1]]] = unpack(row["answers"]).astype(np.uint8)
    return out


def _first_questions(buckets: int):
    def ask(table: pa.Table) -> pa.Table:
        b = Block(table)
        rows = _ask(table.column("block")[0].as_py(), 1, b.rank[b.firsts], b.text[b.firsts], b.owner[b.firsts], buckets)
        return pa.table(rows, schema=_schema(QUESTIONS))
    return ask


def _open_windows(b: Block, answers: np.ndarray):
    """Windows of stretches whose text no earlier document holds in full, but maybe in part."""
    first = b.owner == b.owner[b.firsts][b.question]
    at, prints, owner = b.window_prints(np.flatnonzero(first & (answers[b.question] == OPEN)))
    order = np.lexsort((owner, prints))
    at, prints, owner = at[order], prints[order], owner[order]
    new = np.append(True, prints[1:] != prints[:-1])[: len(prints)]
    return at, prints, owner, np.flatnonzero(new), np.cumsum(new) - 1


def _second_questions(buckets: int):
    def ask(key, table: pa.Table, answered: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _schema(QUESTIONS).empty_table()
        b = Block(table)
        _, prints, owner, firsts, _ = _open_windows(b, _answers(answered, 1, b.rank[b.firsts], buckets))
        rows = _ask(key[0].as_py(), 2, prints[firsts], np.zeros(0, np.uint64), owner[firsts], buckets)
        return pa.table(rows, schema=_schema(QUESTIONS))
    return ask


def answer(table: pa.Table) -> pa.Table:
    """Compare the questions of all blocks: which ranks does an earlier document hold?"""
    rows = table.to_pylist()
    parts = [np.cumsum(unpack(r["ranks"]), dtype=np.uint64) for r in rows]
    ends = np.cumsum([len(p) for p in parts])
    ranks = np.concatenate(parts)
    ids = np.concatenate([unpack(r["first_ids"]) for r in rows]).view(np.int64)
    places = np.concatenate([unpack(r["places"]) if r["places"] else np.zeros(len(p), np.uint64) for r, p in zip(rows, parts, strict=True)])
    order = np.lexsort((ids, places, ranks))
    ranks, places, ids = ranks[order], places[order], ids[order]
    new_rank = np.append(True, ranks[1:] != ranks[:-1])
    new_text = new_rank | np.append(True, places[1:] != places[:-1])
    least = ids[np.flatnonzero(new_text)][np.cumsum(new_text) - 1]
    rank_of = np.cumsum(new_rank) - 1
    texts = np.bincount(rank_of, weights=new_text)[rank_of]
    out = np.zeros(len(order), np.uint64)
    out[order] = np.where(ids > least, EARLIER, np.where(texts > 1, OPEN, 0))
    return pa.table({
        "block": [r["block"] for r in rows], "part": [r["part"] for r in rows], "bucket": [r["bucket"] for r in rows],
        "answers": [pack(x) for x in np.split(out, ends[:-1])]}, schema=_schema(ANSWERS))


def _remove(buckets: int, keep_text: bool):
    def remove(table: pa.Table, answered: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _schema(RESULT).empty_table()
        b = Block(table)
        answers = _answers(answered, 1, b.rank[b.firsts], buckets)
        at, prints, owner, firsts, question = _open_windows(b, answers)
        single = _answers(answered, 2, prints[firsts], buckets)
        whole = (answers[b.question] == EARLIER) | (b.owner > b.owner[b.firsts][b.question])
        part = (single[question] == EARLIER) | (owner > owner[firsts][question]) if len(at) else np.zeros(0, bool)
        change = np.zeros(len(b.data) + 1, np.int32)
        np.add.at(change, np.concatenate([b.start[whole], at[part]]), 1)
        np.add.at(change, np.concatenate([b.start[whole] + b.count[whole] - 1, at[part]]) + LENGTH, -1)
        removed = np.cumsum(change[:-1]) > 0
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        inner = b.offsets[1:-1][b.offsets[1:-1] < len(removed)]
        begins[inner] = removed[inner]
        kept, gone = b.data[~removed].tobytes(), blocks.per_text(removed, b.offsets)
        sizes = np.diff(b.offsets)
        ends = np.cumsum(sizes - gone).tolist()
        texts = [kept[a:z] for a, z in zip([0, *ends[:-1]], ends, strict=True)]
        return pa.table({
            "doc_id": pa.array(b.ids, pa.int64(), mask=b.missing), "n_bytes": sizes, "n_removed": gone,
            "n_spans": blocks.per_text(begins, b.offsets), "kept_sha256": [hashlib.sha256(t).hexdigest() for t in texts],
            "kept": texts if keep_text else [None] * len(texts)}, schema=_schema(RESULT))
    return remove


def _schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def remove_repeats(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Remove every byte covered by a 50-byte string that starts in an earlier document too.

    Earlier means a smaller doc_id; strings are judged on the input. ``kept``
    holds the remaining bytes when ``keep_text`` is set.
    """
    texts = id_and_text(docs)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK + 1
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n)))
    first = texts.groupBy("block").applyInArrow(_first_questions(n), QUESTIONS)
    settled = first.groupBy("bucket").applyInArrow(answer, ANSWERS)
    second = texts.groupBy("block").cogroup(settled.groupBy("block")).applyInArrow(_second_questions(n), QUESTIONS)
    single = second.groupBy("bucket").applyInArrow(answer, ANSWERS)
    answered = settled.union(single)
    return texts.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(_remove(n, keep_text), RESULT)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much text earlier documents hold and a digest of the rest."""
    return remove_repeats(documents(spark, data_dir), keep_text=False).drop("kept")
