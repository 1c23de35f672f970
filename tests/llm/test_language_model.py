import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffwise.llm import language_model, word_mixing
from staffwise.llm.bit_mixing import ORDERS, SLOTS, Mixer, count_bits, log_odds
from tests.llm.texts import SCHEMA, WORD, documents, lower, odd_texts, prose


@pytest.mark.parametrize("block", [5_000, 8 << 20])
def test_counts_are_exact_and_scores_are_log_probabilities(spark, monkeypatch, block):
    monkeypatch.setattr(language_model, "BLOCK", block)
    texts = odd_texts()
    tokens = [[*WORD.findall(lower(t)), ""] for t in texts]
    train = Counter(t for i, some in enumerate(tokens) if i % 3 for t in some)
    total, distinct = sum(train.values()), len(train)
    got = {r.doc_id: r for r in language_model.score_texts(documents(spark, texts), F.col("doc_id") % 3 != 0).collect()}
    for i, some in enumerate(tokens):
        base = sum(math.log10((train[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in some)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(some), sum(train[t] > 0 for t in some), total)
        assert r.base_score == pytest.approx(base)
        assert -math.inf < r.score < 0


def test_mixed_predictors_learn_and_their_chances_add_up():
    rng = random.Random(6)
    words = ["".join(rng.choice(["ab", "ba", "aab"]) for _ in range(rng.randint(1, 3))).encode() for _ in range(3000)]
    lengths, data = np.array([len(w) for w in words]), np.frombuffer(b"".join(words), np.uint8)
    counts = np.zeros((len(ORDERS), 2, SLOTS), np.int32)
    count_bits(lengths, data, counts)
    mixer = Mixer()
    mixer.learn(lengths, data, counts)
    tables = log_odds(counts[:, 1].astype(float), counts[:, 0].astype(float))
    # The empty token and all one-byte beginnings share out all of the probability.
    single = np.arange(256, dtype=np.uint8)
    one_byte = 10 ** mixer.log10_chances(np.ones(256, np.int64), single, tables)
    assert one_byte.sum() < 1
    known, strange = (10 ** mixer.log10_chances(np.array([4]), np.frombuffer(w, np.uint8), tables)[0] for w in (b"abab", b"zzzz"))
    assert known > 1000 * strange


def test_no_training_text_and_no_rows(spark):
    got = language_model.score_texts(documents(spark, ["some text", None]), F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens) for r in got] == [(0, 0)] * 2 and all(r.score < 0 for r in got)
    assert language_model.score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_word_order_counts_and_chances_after_any_words_add_up(spark):
    # Made-up language in which every word allows only a few next words.
    rng = random.Random(4)
    words = [prose(rng, 1).strip(" .,\n") + str(i) for i in range(200)]
    following = {w: rng.sample(words, 3) for w in words}

    def running(n):
        text = [rng.choice(words)]
        while len(text) < n:
            text.append(rng.choice(following[text[-1]]))
        return text

    held_out = [running(100) for _ in range(10)]
    texts = [" ".join(t) for t in held_out] + [" ".join(rng.sample(t, len(t))) for t in held_out] + [" ".join(running(200)) for _ in range(200)]
    got = {r.doc_id: r.score for r in language_model.score_texts(documents(spark, texts), F.col("doc_id") >= 20).collect()}
    # In order, a word has 3 likely successors instead of 200: at least one decimal digit a word.
    assert all(got[i] > got[i + 10] + 100 for i in range(10))


def test_class_chances_after_given_words_add_up():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 300, np.uint64)[rng.integers(0, 300, 20_000)] * np.uint64(2)
    codes, before = word_mixing.classes(prints), word_mixing.preceding(prints, np.arange(20_000) // 100)
    counts = np.zeros((word_mixing.CONTEXTS, 2, word_mixing.SLOTS), np.int32)
    word_mixing.count_words(codes, before, counts)
    mixer = word_mixing.WordMixer()
    mixer.learn(codes, before, word_mixing.paired(counts))
    every = np.arange(word_mixing.CLASSES)
    same = np.repeat(before[:, 50:51], len(every), 1)
    chances = mixer.log10_chances(every, same, word_mixing.predictions(counts))
    assert (10**chances).sum() == pytest.approx(1, abs=1e-4)
