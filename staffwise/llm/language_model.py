"""Language-model scores by online logistic context mixing.

Running text is predicted token by token. Hashed contexts of up to two preceding
words give the probability of the token's class (``word_mixing``), and exact counts
its share of the class. What the counts give up goes to spelling: the product of the
token's bits' probabilities from predictors that see its earlier bytes (``bit_mixing``).
Spelling doesn't depend on other words, so it is learned and scored once per distinct token.

The corpus is only ever summarised by aggregation. Token counts are exact and grow
with the corpus; tables and weights of the predictors have a fixed size. Each
task learns weights online over its share of the training text, and their mean,
weighted by what each has seen, is used. Documents in a block ask for each distinct
token once, so frequent tokens cause no large group.

Defined results: a null or empty text is a single end token; repeated rows are
counted and scored as separate documents; without training documents every token
has the probability that untrained predictors give it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm import blocks, word_mixing
from staffwise.llm.bit_mixing import LEVELS, ORDERS, PLACES, SLOTS, Mixer, count_bits, log_odds
from staffwise.llm.frames import documents, id_remainder, written
from staffwise.llm.repeats import BLOCK, pack, unpack
from staffwise.llm.word_mixing import CLASSES, CONTEXTS, WordMixer

#: Pieces in which each predictor's table travels.
SLICES = 8
#: Share of each token's probability that follows the document's own past.
OWN_PAST = 0.1
#: Candidates for what every training token's count gives up in favour of the predictors.
DISCOUNTS = np.array([0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.98])


class Tokens:
    """The tokens of some texts: fingerprints, bytes and text numbers, one end per text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        prints, texts, starts, ends = [], [], [], []
        self.data = blocks.LOWER[data]
        for a, z in blocks.cuts(offsets):
            b = blocks.TextBlock(self.data[offsets[a]: offsets[z]], offsets[a: z + 1] - offsets[a])
            prints.append(b.words())
            texts.append(b.text_of_words() + a)
            starts.append(b.word_starts + offsets[a])
            ends.append(b.word_ends + offsets[a])
        n = len(offsets) - 1
        # The end token is the empty word, whose fingerprint is 0.
        self.prints = np.concatenate([*prints, np.zeros(n, np.uint64)])
        self.texts = np.concatenate([*texts, np.arange(n)])
        self.starts = np.concatenate([*starts, np.zeros(n, np.int64)])
        self.ends = np.concatenate([*ends, np.zeros(n, np.int64)])

    def running(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions in reading order, and the class and preceding words of the token at each."""
        order = np.argsort(self.texts, kind="stable")
        prints = self.prints[order]
        return order, word_mixing.classes(prints), word_mixing.preceding(prints, self.texts[order])

    def spelled(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lengths and joined bytes of the tokens ``at``."""
        lengths = self.ends[at] - self.starts[at]
        return lengths, take(self.data, self.starts[at], lengths)


def take(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``data`` that begin at ``starts``, one after the other."""
    total = int(lengths.sum())
    return data[np.arange(total) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)]


def _by_bucket(prints: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    bucket = (prints % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        yield k, order[cuts[k]: cuts[k + 1]]


def _parts(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    a, n = 0, len(offsets) - 1
    while a < n:
        z = min(n, max(a + 1, int(np.searchsorted(offsets, offsets[a] + BLOCK))))
        yield a, z
        a = z


TYPES = "bucket long, tokens long, types long, prints binary, lengths binary, letters binary, counts binary"


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _distinct_tokens(buckets: int):
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = blocks.column_arrays(batch.column("text"))
            train = batch.column("train").to_numpy(zero_copy_only=False).astype(np.int64)
            for a, z in _parts(offsets):
                t = Tokens(data[offsets[a]: offsets[z]], offsets[a: z + 1] - offsets[a])
                prints, at, back = np.unique(t.prints, return_index=True, return_inverse=True)
                counts = np.bincount(back, train[a:z][t.texts], minlength=len(prints)).astype(np.uint64)
                rows = []
                for k, some in _by_bucket(prints, buckets):
                    lengths, letters = t.spelled(at[some])
                    rows.append((k, 0, 0, pack(np.diff(prints[some], prepend=np.uint64(0))), pack(lengths),
                                 pa.compress(letters.tobytes(), codec="zstd", asbytes=True), pack(counts[some])))
                yield _rows(rows, _schema(TYPES))
    return distinct


def _read_types(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints, lengths, joined letters and counts of one row of tokens."""
    prints = np.cumsum(unpack(row["prints"]), dtype=np.uint64)
    lengths = unpack(row["lengths"]).astype(np.int64)
    letters = pa.decompress(row["letters"], decompressed_size=int(lengths.sum()), codec="zstd", asbytes=True) if lengths.sum() else b""
    return prints, lengths, np.frombuffer(letters, np.uint8), unpack(row["counts"]).astype(np.int64)


def _merge_types(table: pa.Table) -> pa.Table:
    """Add up the counts that the tasks found for the tokens of one bucket."""
    parts = [_read_types(row) for row in table.to_pylist()]
    prints, lengths, letters, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    starts = np.cumsum(lengths) - lengths
    prints, at, back = np.unique(prints, return_index=True, return_inverse=True)
    counts = np.bincount(back, counts, minlength=len(prints)).astype(np.int64)
    letters = take(letters, starts[at], lengths[at])
    row = (table.column("bucket")[0].as_py(), int(counts.sum()), int((counts > 0).sum()), pack(np.diff(prints, prepend=np.uint64(0))),
           pack(lengths[at]), pa.compress(letters.tobytes(), codec="zstd", asbytes=True), pack(counts))
    return pa.Table.from_batches([_rows([row], _schema(TYPES))])


def _known(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and letters of the tokens that occur in training documents."""
    _, lengths, letters, counts = _read_types(row)
    seen = counts > 0
    return lengths[seen], take(letters, (np.cumsum(lengths) - lengths)[seen], lengths[seen])


def _count_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(ORDERS), 2, SLOTS), np.int32)
    for batch in batches:
        for row in batch.to_pylist():
            count_bits(*_known(row), counts)
    if counts.any():
        pieces = counts.reshape(-1, SLOTS // SLICES)
        yield _rows([(i, pack(p.astype(np.uint64))) for i, p in enumerate(pieces)], _schema("piece int, counts binary"))


def _add_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the tasks' tables piece by piece; a task holds no more than one full table."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            total[row["piece"]] = total.get(row["piece"], 0) + unpack(row["counts"])
    yield _rows([(i, pack(p)) for i, p in total.items()], _schema("piece int, counts binary"))


def _fit_weights(counts: np.ndarray):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, seen = Mixer(), 0
        for batch in batches:
            for row in batch.to_pylist():
                seen += mixer.learn(*_known(row), counts)
        if seen:
            values = np.concatenate([mixer.weights.ravel() * seen, mixer.corrections.ravel()])
            yield _rows([(i, float(v), seen) for i, v in enumerate(values)], _schema("place int, value double, seen long"))
    return fit


def fit_mixer(types: DataFrame) -> tuple[Mixer, np.ndarray]:
    """Count bits over all training tokens, then learn the mixing weights."""
    pieces = types.mapInArrow(_count_tables, "piece int, counts binary").repartition("piece").mapInArrow(_add_tables, "piece int, counts binary")
    counts = np.zeros((len(ORDERS) * 2 * SLICES, SLOTS // SLICES), np.float32)
    for row in pieces.collect():
        counts[row.piece] = unpack(bytes(row.counts))
    counts = counts.reshape(len(ORDERS), 2, SLOTS)
    fitted = types.mapInArrow(_fit_weights(counts), "place int, value double, seen long")
    sums = {r.place: r for r in fitted.groupBy("place").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")).collect()}
    tables = log_odds(counts[:, 1], counts[:, 0])
    if not sums:
        return Mixer(), tables
    values = np.array([sums[i].value for i in range(len(sums))])
    n = 8 * PLACES * len(ORDERS)
    return Mixer((values[:n] / sums[0].seen).reshape(-1, len(ORDERS)), values[n:].reshape(2, -1, LEVELS)), tables


def _running_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Classes and preceding words of all tokens, part by part."""
    for batch in batches:
        data, offsets = blocks.column_arrays(batch.column("text"))
        for a, z in _parts(offsets):
            yield Tokens(data[offsets[a]: offsets[z]], offsets[a: z + 1] - offsets[a]).running()[1:]


def _count_running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((CONTEXTS, 2, word_mixing.SLOTS), np.int32)
    for codes, before in _running_text(batches):
        word_mixing.count_words(codes, before, counts)
    if counts.any():
        pieces = counts.reshape(CONTEXTS * 2 * SLICES, -1)
        yield _rows([(i, pack(p.astype(np.uint64))) for i, p in enumerate(pieces)], _schema("piece int, counts binary"))


def _fit_running(pairs: np.ndarray):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, seen = WordMixer(), 0
        for codes, before in _running_text(batches):
            seen += mixer.learn(codes, before, pairs)
        if seen:
            yield _rows([(i, float(v), seen) for i, v in enumerate(mixer.weights.ravel() * seen)], _schema("place int, value double, seen long"))
    return fit


def fit_word_mixer(texts: DataFrame) -> tuple[WordMixer, np.ndarray]:
    """Count what follows which words in all training text, then learn the mixing weights."""
    pieces = texts.mapInArrow(_count_running, "piece int, counts binary").repartition("piece").mapInArrow(_add_tables, "piece int, counts binary")
    counts = np.zeros((CONTEXTS * 2 * SLICES, word_mixing.SLOTS // SLICES), np.float32)
    for row in pieces.toLocalIterator():
        counts[row.piece] = unpack(bytes(row.counts))
    counts = counts.reshape(CONTEXTS, 2, -1)
    fitted = texts.mapInArrow(_fit_running(word_mixing.paired(counts)), "place int, value double, seen long")
    sums = {r.place: r.value / r.seen for r in fitted.groupBy("place").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")).collect()}
    weights = np.array([sums[i] for i in range(len(sums))]).reshape(-1, CONTEXTS) if sums else None
    return WordMixer(weights), word_mixing.predictions(counts)


def _count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((2, CLASSES), np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            counts = unpack(row["counts"]).astype(np.int64)
            codes = word_mixing.classes(np.cumsum(unpack(row["prints"]), dtype=np.uint64))
            sums[0] += np.bincount(codes, counts, minlength=CLASSES).astype(np.int64)
            sums[1] += np.bincount(codes[counts > 0], minlength=CLASSES)
    yield _rows([(i, pack(s.astype(np.uint64))) for i, s in enumerate(sums)], _schema("piece int, counts binary"))


def class_sizes(types: DataFrame) -> np.ndarray:
    """Training tokens and distinct training tokens of every class."""
    pieces = types.select("prints", "counts").mapInArrow(_count_classes, "piece int, counts binary")
    sizes = np.zeros((2, CLASSES))
    for row in pieces.repartition("piece").mapInArrow(_add_tables, "piece int, counts binary").collect():
        sizes[row.piece] = unpack(bytes(row.counts))
    return sizes


SCORED = "bucket long, prints binary, counts binary, scores binary, fits array<double>"


def mixture(counts: np.ndarray, log10_chances: np.ndarray, discount: float, total: int, types: int,
            lift: np.ndarray | float = 1.0) -> np.ndarray:
    """log10 of the probability that counts and bit predictors give a token together.

    Each of ``types`` tokens gives up ``discount`` of its count, and the
    predictors share out what that frees. ``lift`` is how much likelier the
    preceding words make the token's class than it is in all training text.
    """
    free = discount * types / total if total else 1.0
    own = lift * np.maximum(0, counts - discount) / max(1, total)
    mixed = np.log10(np.maximum(own + free * 10**log10_chances, 1e-300))
    return np.maximum(mixed, log10_chances + np.log10(free))  # a very long token's chance may be too small for a float


def _score_types(mixer: Mixer, tables: np.ndarray, total: int, types: int):
    schema = pa.schema([("bucket", pa.int64()), ("prints", pa.binary()), ("counts", pa.binary()), ("scores", pa.binary()), ("fits", pa.list_(pa.float64()))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, lengths, letters, counts = _read_types(row)
                scores = mixer.log10_chances(lengths, letters, tables)
                # How well each discount would have predicted the training tokens, each left out once.
                seen = counts > 0
                fits = [float((mixture(counts[seen] - 1, scores[seen], d, total, types) * counts[seen]).sum()) for d in DISCOUNTS]
                yield _rows([(row["bucket"], row["prints"], row["counts"], scores.astype("<f4").tobytes(), fits)], schema)
    return score


def _ask_tokens(buckets: int):
    def ask(table: pa.Table) -> pa.Table:
        data, offsets = blocks.column_arrays(table.column("text").combine_chunks() if table.column("text").num_chunks == 1 else table.combine_chunks().column("text").chunk(0))
        prints = np.unique(Tokens(data, offsets).prints)
        block = table.column("block")[0].as_py()
        rows = [(k, block, pack(np.diff(prints[some], prepend=np.uint64(0)))) for k, some in _by_bucket(prints, buckets)]
        return pa.Table.from_batches([_rows(rows, _schema("bucket long, block long, prints binary"))])
    return ask


ANSWERS = "block long, bucket long, counts binary, scores binary"


def _answer(asked: pa.Table, scored: pa.Table) -> pa.Table:
    """Send each block the counts and scores of the tokens it asked for."""
    rows = []
    for known in scored.to_pylist():
        prints = np.cumsum(unpack(known["prints"]), dtype=np.uint64)
        counts, scores = unpack(known["counts"]), np.frombuffer(known["scores"], "<f4")
        for row in asked.to_pylist():
            at = np.searchsorted(prints, np.cumsum(unpack(row["prints"]), dtype=np.uint64))
            rows.append((row["block"], row["bucket"], pack(counts[at]), scores[at].tobytes()))
    return pa.Table.from_batches([_rows(rows, _schema(ANSWERS))])


def adapted(texts: np.ndarray, tokens: np.ndarray, log10_chances: np.ndarray) -> np.ndarray:
    """Mix in how often the document itself has used each token so far.

    ``texts`` and ``tokens`` number the text and the token of every position, in
    reading order within each text. The share taken from the document's own past
    is ``OWN_PAST``, so the chances still add up to one.
    """
    order = np.lexsort((tokens, texts))
    new = np.append(True, (np.diff(texts[order]) != 0) | (np.diff(tokens[order]) != 0))[: len(order)]
    begin = np.flatnonzero(new)
    used = np.empty(len(order), np.int64)
    used[order] = np.arange(len(order)) - begin[np.cumsum(new) - 1]
    by_text = np.argsort(texts, kind="stable")
    sizes = np.bincount(texts)
    place = np.empty(len(order), np.int64)
    place[by_text] = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    own = np.where(place > 0, OWN_PAST, 0.0)
    past = own * used / np.maximum(1, place)
    return np.where(past > 0, np.log10(past + (1 - own) * 10 ** np.maximum(log10_chances, -300)), np.log10(1 - own) + log10_chances)


RESULT = "doc_id long, n_tokens long, n_known long, n_bytes long, base_score double, score double"


def _score_documents(buckets: int, total: int, types: int, discount: float, sizes: np.ndarray, words: WordMixer, known: np.ndarray):
    held = np.maximum(sizes[0] - discount * sizes[1], 1e-9)  # what each class keeps of its counts

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _schema(RESULT).empty_table()
        table = table.combine_chunks()
        data, offsets = blocks.column_arrays(table.column("text").chunk(0))
        t = Tokens(data, offsets)
        prints, back = np.unique(t.prints, return_inverse=True)
        counts, scores = np.zeros(len(prints)), np.zeros(len(prints))
        rows = {row["bucket"]: row for row in answers.to_pylist()}
        for k, some in _by_bucket(prints, buckets):
            counts[some] = unpack(rows[k]["counts"])
            scores[some] = np.frombuffer(rows[k]["scores"], "<f4")
        base = np.log10((counts + 0.5) / (total + 0.5 * (types + 1)))
        order, codes, before = t.running()
        lift = np.empty(len(order))
        lift[order] = 10 ** words.log10_chances(codes, before, known) * (total - discount * types) / held[codes]
        own = adapted(t.texts, back, mixture(counts[back], scores[back], discount, total, types, lift))
        n = table.num_rows
        return pa.table([
            table.column("doc_id"), np.bincount(t.texts, minlength=n), np.bincount(t.texts, counts[back] > 0, minlength=n).astype(np.int64),
            np.diff(offsets), np.bincount(t.texts, base[back], minlength=n), np.bincount(t.texts, own, minlength=n)], schema=_schema(RESULT))
    return score


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Score every whole text with a model of the documents where ``train`` holds.

    Adds train_tokens, the number of training tokens, and bits_per_byte.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.coalesce(train, F.lit(False)).alias("train"))
    n = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK + 1
    types = written(texts.select("text", "train").mapInArrow(_distinct_tokens(n), TYPES).groupBy("bucket").applyInArrow(_merge_types, TYPES), "tokens")
    total, distinct = types.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    scored = written(types.mapInArrow(_score_types(*fit_mixer(types), total, distinct), SCORED), "token_scores")
    fits = scored.select(F.posexplode("fits").alias("place", "fit")).groupBy("place").agg(F.sum("fit").alias("fit")).collect()
    discount = float(DISCOUNTS[max(fits, key=lambda r: (r.fit, r.place)).place]) if total else 1.0
    context = fit_word_mixer(texts.where("train").select("text"))
    texts = texts.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(n)).alias("block"))
    asked = texts.groupBy("block").applyInArrow(_ask_tokens(n), "bucket long, block long, prints binary")
    answers = asked.groupBy("bucket").cogroup(scored.drop("fits").groupBy("bucket")).applyInArrow(_answer, ANSWERS)
    result = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score_documents(n, total, distinct, discount, class_sizes(types), *context), RESULT)
    bits = -F.col("score") * float(np.log2(10)) / F.greatest(F.lit(1), F.col("n_bytes"))
    return result.withColumn("train_tokens", F.lit(total).cast("long")).withColumn("bits_per_byte", bits)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; one fifth of the ids is held out from training."""
    scored = score_texts(documents(spark, data_dir), id_remainder(5) != 1)
    return scored.select("doc_id", (id_remainder(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")
