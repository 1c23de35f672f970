"""MinHash near-duplicates from bottom-k sketches.

One hash function orders the word shingles of a document; the sketch keeps the
smallest values. Work proceeds from cheap to exact:

1. Documents with the same shingle set form a class; one stands for all.
2. Inverted lists of retained values bring sketches together. A document enters
   the lists of its rarest values only, enough of them that no similar pair is
   missed, so a line found in a third of all documents opens no large list.
3. Inside a list, the smallest values of the union of two sketches estimate the
   similarity: the share of them that both sketches hold. Pairs that fall clearly
   short of the threshold are ruled out; the others end up in one family.
4. Each family compares full shingle sets and keeps the links at or above the
   exact threshold. Documents linked directly or through others are one group.

Lists and families send on one link per document, never all pairs. Beyond
``CROWD`` members they are cut into parts, so no task holds an unbounded group.
What the parts leave open is compared with the whole group, so no link is lost.

Defined results: a document without words has no shingles and is linked with
nothing; one with fewer words than a shingle has its whole sequence as one; rows
that repeat a doc_id with the same text change nothing; null ids are ignored
when linking and stay in the result as their own group with a null id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm import blocks
from staffwise.llm.components import connected_components
from staffwise.llm.frames import documents, id_and_text, rows_without, written

#: Values a sketch retains.
SKETCH = 24
#: Chance that the estimate rules out a pair at the threshold.
MISSED = 1e-5
#: Fills up sketches of short texts; fingerprints are smaller.
NOTHING = np.iinfo(np.int64).max
#: Members that one task compares with each other; each ``LONG`` shingles count as one more.
CROWD = 4096
LONG = 1000
#: Values counted as frequent: those in more than this share of all sketch entries.
FREQUENT = 1e-5


def shingle_sets(b: blocks.TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of each text, ascending, and their offsets."""
    words, counts = b.words(), b.word_counts()
    at = blocks.run_starts(b.word_offsets, size)
    prints = [blocks.chained(words, size)[at]]
    texts = [b.text_of_words()[at]]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        sequence = words[b.word_offsets[i]: b.word_offsets[i + 1]]
        prints.append(blocks.chained(sequence, len(sequence)))
        texts.append(np.array([i]))
    keys = np.unique(blocks.keyed(np.concatenate(texts), np.concatenate(prints)))
    offsets = np.searchsorted(keys, np.arange(b.n, dtype=np.uint64) << np.uint64(56))
    return keys & np.uint64((1 << 56) - 1), np.append(offsets, len(keys))


def _sketch_batches(size: int) -> Callable:
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, rows = [], [], []
            for b in blocks.text_blocks(batch.column("text"), lower=True):
                values, offsets = shingle_sets(b, size)
                counts += np.diff(offsets).tolist()
                mixed = np.zeros(len(values) + 1, np.uint64)
                np.cumsum(blocks.scramble(values), out=mixed[1:])
                keys.append((mixed[offsets[1:]] - mixed[offsets[:-1]]).view(np.int64))
                rows += [values[a: min(z, a + SKETCH)].view(np.int64) for a, z in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])),
                pa.array(rows, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_key", "sketch"])
    return sketches


def least_shared(percent: int) -> int:
    """Values of a union sketch that two documents this similar share, but for a chance of ``MISSED``.

    Each of the ``SKETCH`` smallest values of a union lies in both sets with a
    probability equal to their similarity.
    """
    p, below = percent / 100, 0.0
    for n in range(SKETCH + 1):
        below += math.comb(SKETCH, n) * p**n * (1 - p) ** (SKETCH - n)
        if below > MISSED:
            return n
    return SKETCH


def groups_of(ids: np.ndarray, near: Callable) -> list[tuple[int, int]]:
    """Link each member to the smallest id it reaches over similar pairs.

    ``near(v, others)`` tells which of ``others`` are similar to member ``v``. Members
    that already belong to a group are not compared again, so a group of near
    copies costs a few comparisons per member.
    """
    links, unseen = [], np.argsort(ids, kind="stable")
    while len(unseen):
        first, unseen = int(unseen[0]), unseen[1:]
        waiting = [first]
        while waiting and len(unseen):
            found = near(waiting.pop(), unseen)
            waiting += unseen[found].tolist()
            links += [(int(i), int(ids[first])) for i in ids[unseen[found]]]
            unseen = unseen[~found]
    return links


def _similar_sketches(percent: int) -> Callable:
    """Compare by the estimate from the union of two sketches."""
    least = least_shared(percent)

    def links(members: list[np.ndarray], ids: np.ndarray) -> list[tuple[int, int]]:
        sketches = np.full((len(members), SKETCH), NOTHING)
        for row, values in zip(sketches, members, strict=True):
            row[: len(values)] = values

        def near(v: int, others: np.ndarray) -> np.ndarray:
            both = np.concatenate([np.broadcast_to(sketches[v], (len(others), SKETCH)), sketches[others]], axis=1)
            both.sort(axis=1)
            again = np.zeros(both.shape, bool)
            np.equal(both[:, 1:], both[:, :-1], out=again[:, 1:])
            real = both != NOTHING
            place = np.cumsum(real & ~again, axis=1)
            shared = (real & again & (place <= SKETCH)).sum(axis=1)
            return SKETCH * shared >= least * np.minimum(place[:, -1], SKETCH)
        return groups_of(ids, near)
    return links


def _similar_sets(percent: int) -> Callable:
    """Compare by the exact Jaccard similarity of full shingle sets."""
    def links(members: list[np.ndarray], ids: np.ndarray) -> list[tuple[int, int]]:
        sizes = np.array([len(x) for x in members])
        if len(members) == 2:
            shared = len(np.intersect1d(*members, assume_unique=True))
            return [(int(ids.max()), int(ids.min()))] if 100 * shared >= percent * (sizes.sum() - shared) else []
        values, place = np.unique(np.concatenate(members), return_inverse=True)
        places = np.split(place, np.cumsum(sizes)[:-1])
        marked = np.zeros(len(values), bool)
        rows = np.zeros(0, np.int64)
        at = np.zeros(len(members), np.int64)

        def near(v: int, others: np.ndarray) -> np.ndarray:
            nonlocal rows, place, offsets
            if not len(rows) or 2 * len(others) <= len(rows):
                # Half of the members have found their group: lay out the rest anew.
                rows, place = others, np.concatenate([places[i] for i in others])
                offsets = np.append(0, np.cumsum(sizes[others]))
                at[others] = np.arange(len(others))
            marked[places[v]] = True
            shared = blocks.per_text(marked[place], offsets)[at[others]]
            marked[places[v]] = False
            return 100 * shared >= percent * (sizes[v] + sizes[others] - shared)
        offsets = np.zeros(1, np.int64)
        return groups_of(ids, near)
    return links


def _meetings(batches: Iterator[pa.RecordBatch], compare: Callable) -> Iterator[pa.RecordBatch]:
    """Compare the members of every meeting; rows arrive sorted by meeting."""
    held: list[pa.Table] = []

    def links(table: pa.Table) -> pa.RecordBatch:
        keys, ids = table.column("meeting").to_numpy(), table.column("doc_id").to_numpy()
        lists = table.column("members").combine_chunks()
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.chunk(0)
        data, offsets = blocks.column_arrays(lists)
        values = np.frombuffer(data.tobytes(), np.int64)
        offsets = offsets // 8
        cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist() + [len(keys)]
        out = []
        for a, z in zip(cuts[:-1], cuts[1:], strict=True):
            if z - a > 1:
                out += compare([values[offsets[i]: offsets[i + 1]] for i in range(a, z)], ids[a:z])
        pairs = np.array(sorted(set(out)), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        keys = batch.column("meeting").to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or keys[0] != held[0].column("meeting")[0].as_py():
            table = pa.concat_tables(held)
            done = len(table) - (len(keys) - last)
            yield links(table.slice(0, done))
            held = [table.slice(done)]
    if held:
        yield links(pa.concat_tables(held))


def _compare(met: DataFrame, sets: DataFrame, compare: Callable) -> DataFrame:
    """Links between the documents that share a meeting."""
    together = met.select("meeting", "doc_id").join(sets.select("doc_id", "members"), "doc_id")
    together = together.repartition("meeting").sortWithinPartitions("meeting")
    return together.mapInArrow(lambda batches: _meetings(batches, compare), "a long, b long")


def _parts(load: str) -> Column:
    """Parts of half a crowd that a group of this load is cut into."""
    return F.when(F.col(load) <= CROWD, 1).otherwise(F.ceil(2 * F.col(load) / CROWD)).cast("int")


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(parts)).cast("int")


def _groups_within(rows: DataFrame, key: str, sets: DataFrame, compare: Callable) -> DataFrame:
    """Label documents linked inside a group (``key``), directly or through others.

    ``rows`` (key, doc_id, load) says who is in which group. Groups beyond
    ``CROWD`` are cut into parts, and their first member visits every part. This
    settles most of a large family at a cost in proportion to its size. Members
    outside the largest set found so far then meet all members of their group.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum("load").alias("group_load"), F.min("doc_id").alias("first"))
    placed = rows.join(sizes.where("n > 1"), key).withColumn("parts", _parts("group_load")).withColumn("part", _part("parts"))
    placed = written(placed.select(key, "doc_id", "load", "first", "parts", "part"), "near_duplicate_meetings")
    visits = F.when(F.col("doc_id") == F.col("first"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    met = placed.select(key, "doc_id", F.explode(visits).alias("at")).withColumn("meeting", F.xxhash64(key, "at"))
    groups = connected_components(_compare(met, sets, compare))
    crowds = placed.where("parts > 1")
    if crowds.isEmpty():
        return groups
    known = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("label"))
    labelled = crowds.join(known, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    labels = labelled.groupBy(key, "label").agg(F.count(F.lit(1)).alias("n"), F.sum("load").alias("label_load"))
    settled = labels.groupBy(key).agg(
        F.max_by("label", F.struct("n", "label")).alias("settled"),
        (F.sum("label_load") - F.max_by("label_load", F.struct("n", "label"))).alias("open_load")).where("open_load > 0")
    unsettled = labelled.join(settled.withColumn("open_parts", _parts("open_load")), key)
    hosts = unsettled.select(key, "doc_id", F.col("part").alias("at"), F.explode(F.sequence(F.lit(0), F.col("open_parts") - 1)).alias("guests"))
    guests = unsettled.where("label <> settled").select(
        key, "doc_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("at"), _part("open_parts").alias("guests"))
    met = hosts.union(guests).distinct().withColumn("meeting", F.xxhash64(key, "at", "guests"))
    return connected_components(groups.toDF("a", "b").union(_compare(met, sets, compare)))


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: n_shingles, component_id and whether it is kept.

    Documents whose sets of ``shingle``-word shingles have a Jaccard similarity
    of at least ``percent`` hundredths are linked.
    """
    texts = id_and_text(docs)
    sketches = written(texts.mapInArrow(_sketch_batches(shingle), "doc_id long, n_shingles long, set_key long, sketch array<long>"),
                       "near_duplicate_sketches")
    classes = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    classes = written(classes, "near_duplicate_classes")
    # Rarest values first: only frequent values need their counts, and there are few of those.
    entries = classes.select(F.explode("sketch").alias("value"))
    total = classes.agg(F.sum(F.size("sketch"))).first()[0] or 0
    frequent = entries.groupBy("value").count().where(F.col("count") > max(50, FREQUENT * total))
    ranked = classes.select("doc_id", "n_shingles", "sketch", F.posexplode("sketch").alias("place", "value"))
    ranked = ranked.drop("sketch").join(F.broadcast(frequent), "value", "left")
    chosen = ranked.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "value"))).alias("by_rarity"))
    size = F.size("by_rarity")
    needed = F.ceil(least_shared(percent) * size / SKETCH).cast("int")
    chosen = chosen.select("doc_id", F.explode(F.slice("by_rarity", F.lit(1), size - needed + 1)).alias("entry"))
    lists = chosen.select(F.col("entry.value").alias("value"), "doc_id", F.lit(1.0).alias("load"))
    members = classes.select("doc_id", "sketch").mapInArrow(_packed, "doc_id long, members binary")
    families = _groups_within(lists, "value", members, _similar_sketches(percent))
    # Full sets, for the documents in families only. Families grow with the corpus,
    # so texts meet them in a sort-merge join at every size.
    relatives = texts.join(families.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id")
    sets = relatives.mapInArrow(_full_sets(shingle), "doc_id long, component long, n_shingles long, members binary")
    sets = written(sets, "near_duplicate_sets")
    relatives = sets.select("component", "doc_id", (1 + F.col("n_shingles") / LONG).alias("load"))
    groups = _groups_within(relatives, "component", sets, _similar_sets(percent))
    labelled = classes.select("set_key", F.col("n_shingles").alias("n"), F.col("doc_id").alias("node")).join(groups, "node", "left")
    labelled = labelled.select("set_key", "n", F.coalesce("component", "node").alias("component_id"))
    same = (sketches["set_key"] == labelled["set_key"]) & (sketches["n_shingles"] == labelled["n"])
    result = sketches.join(labelled, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("sketch")
        offsets = lists.offsets.to_numpy()
        raw = lists.values.to_numpy()
        rows = [raw[a:z].tobytes() for a, z in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], names=["doc_id", "members"])


def _full_sets(size: int) -> Callable:
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, rows = [], []
            for b in blocks.text_blocks(batch.column("text"), lower=True):
                values, offsets = shingle_sets(b, size)
                counts += np.diff(offsets).tolist()
                rows += [values[a:z].tobytes() for a, z in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("component"), pa.array(counts, pa.int64()),
                                              pa.array(rows, pa.binary())], names=["doc_id", "component", "n_shingles", "members"])
    return full


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 % alike."""
    return near_duplicate_groups(documents(spark, data_dir), shingle=3, percent=85)


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id."""
    return rows_without(docs, near_duplicate_groups(docs).where(~F.col("kept")))
