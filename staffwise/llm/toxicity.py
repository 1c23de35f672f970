"""Toxicity scores from an FTRL-proximal logistic regression.

Features are hashed words, word beginnings, neighbouring word pairs and pairs
that skip one word, counted once per document. Training follows the regularised
leader with a learning rate for every coordinate; its L1 term leaves most
weights at zero, so the model is a short list that every task can hold.

Defined results: a null or empty text gets the score of the intercept alone;
labels of unknown documents and null labels are ignored; repeated rows get the
same score. With no labelled document of either kind every score is the prior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm import blocks
from staffwise.llm.frames import documents, id_and_text, id_remainder

#: Labelled documents of each kind that the fit uses at most, picked by hash.
TRAINING_DOCUMENTS = 5000
BITS = 20
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.15, 1.0, 1.5, 1.0
#: Bytes of a word that stand for its beginning.
BEGINNINGS = (4, 6, 8)

#: All bytes that are no ASCII letter or digit and no part of another character.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def block_features(b: blocks.TextBlock, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, feature number) pairs of a block, in text order.

    ``wanted`` says per feature number whether it matters; the others are left
    out before the pairs are sorted.
    """
    words, texts = b.words(), b.text_of_words()
    prints, owners = [words], [texts]
    lengths = b.word_ends - b.word_starts
    for k in BEGINNINGS:
        longer = lengths > k
        prints.append(b.fingerprints(b.word_starts[longer], b.word_starts[longer] + k) + np.uint64(k))
        owners.append(texts[longer])
    for gap, salt in ((1, 0x51ED270B), (2, 0x2545F491)):
        first, second = words[:-gap], words[gap:]
        same = texts[:-gap] == texts[gap:]
        prints.append(blocks.scramble(first[same] * np.uint64(3) + second[same] + np.uint64(salt)))
        owners.append(texts[:-gap][same])
    number = blocks.scramble(np.concatenate(prints)) >> np.uint64(64 - BITS)
    owner = np.concatenate(owners).astype(np.uint64)
    if wanted is not None:
        used = wanted[number.astype(np.int64)]
        owner, number = owner[used], number[used]
    pairs = np.unique((owner << np.uint64(BITS)) | number)
    return (pairs >> np.uint64(BITS)).astype(np.int64), (pairs & np.uint64((1 << BITS) - 1)).astype(np.int64)


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for b in blocks.text_blocks(batch.column("text"), separators=NOT_ALPHANUMERIC, lower=True):
            texts, features = block_features(b)
            ends = np.searchsorted(texts, np.arange(b.n + 1))
            packed = features.astype(np.uint32)
            rows += [packed[ends[i]: ends[i + 1]].tobytes() for i in range(b.n)]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.binary())], names=["toxic", "features"])


def fit_weights(examples: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray, float]:
    """FTRL-proximal over ``(features, label)`` pairs: weight places, weights, intercept.

    Both kinds count equally in sum, however rare one of them is.
    """
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias_z = bias_n = 0.0
    kinds = np.array([y for _, y in examples])
    weight = [0.5 / max(1e-9, np.mean(kinds == k)) for k in (0, 1)] if len(kinds) else [1, 1]
    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            at, y = examples[i]
            za, na = z[at], n[at]
            w = np.where(np.abs(za) <= L1, 0.0, -(za - np.sign(za) * L1) / ((BETA + np.sqrt(na)) / ALPHA + L2))
            bias = -bias_z / ((BETA + bias_n**0.5) / ALPHA)
            p = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30)))
            g = float(p - y) * weight[y]
            step = (np.sqrt(na + g * g) - np.sqrt(na)) / ALPHA
            z[at] = za + g - step * w
            n[at] = na + g * g
            bias_z += g - (((bias_n + g * g) ** 0.5 - bias_n**0.5) / ALPHA) * bias
            bias_n += g * g
    w = np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))
    at = np.flatnonzero(w)
    return at, w[at], -bias_z / ((BETA + bias_n**0.5) / ALPHA)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = [(np.frombuffer(f.as_py(), np.uint32), int(y.as_py()))
                for batch in batches for y, f in zip(batch.column("toxic"), batch.column("features"), strict=True)]
    at, w, bias = fit_weights(examples)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(w, bias))], names=["place", "weight"])


def train(docs: DataFrame, labels: DataFrame, per_kind: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on at most ``per_kind`` labelled documents of each kind.

    The documents are picked by a hash of their id. One task fits the model: its
    input is bounded by ``per_kind``, and its result by the number of places.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.where(F.col("toxic").isin(0, 1))
    picked = None
    for kind in (0, 1):
        some = known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_kind)
        picked = some if picked is None else picked.union(some)
    examples = id_and_text(docs).join(F.broadcast(picked), "doc_id").select("toxic", "text")
    features = examples.mapInArrow(_feature_batches, "toxic int, features binary")
    rows = features.repartition(1).mapInArrow(_fit, "place long, weight double").collect()
    bias = next((r.weight for r in rows if r.place < 0), 0.0)
    rows = [r for r in rows if r.place >= 0]
    return np.array([r.place for r in rows], np.int64), np.array([r.weight for r in rows]), bias


def score_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """The probability that each whole text is toxic: doc_id and score."""
    places, weights, bias = model

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(1 << BITS, np.float32)
        dense[places] = weights
        wanted = dense != 0
        for batch in batches:
            out = [np.zeros(0)]
            for b in blocks.text_blocks(batch.column("text"), separators=NOT_ALPHANUMERIC, lower=True):
                texts, features = block_features(b, wanted)
                total = np.bincount(texts, weights=dense[features], minlength=b.n) + bias
                out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(out))], names=["doc_id", "score"])

    return id_and_text(docs).mapInArrow(scores, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one fifth of the ids is held out from training."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(docs, labels.where(id_remainder(5) != 0))
    return score_documents(docs, model).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
