import random

from staffwise.llm import toxicity
from tests.llm.texts import SCHEMA, documents, prose


def test_held_out_documents_are_told_apart(spark):
    # Made-up marker words stand for toxic language.
    rng = random.Random(5)
    markers = ["grobble", "snarkle", "vextrum", "plotzen"]
    texts, marks = [], []
    for _ in range(400):
        words = prose(rng, 60).split()
        toxic = rng.random() < 0.25
        for _ in range(3 if toxic else 0):
            words.insert(rng.randrange(60), rng.choice(markers))
        texts.append(" ".join(words))
        marks.append(int(toxic))
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([*enumerate(marks[:300]), (5, None), (9999, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()}
    right = sum((got[i] >= 0.5) == bool(marks[i]) for i in range(300, 400))
    assert right >= 97
    assert got[400] == got[401] < 0.5
    assert all(0 <= s <= 1 for s in got.values())


def test_without_labels_or_rows_nothing_fails(spark):
    docs = documents(spark, ["some words", None])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(docs, none)
    assert [r.score for r in toxicity.score_documents(docs, model).collect()] == [0.5, 0.5]
    assert toxicity.score_documents(spark.createDataFrame([], SCHEMA), model).collect() == []
