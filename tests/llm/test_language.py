import random

from pyspark.sql import functions as F

from staffwise.llm import language
from tests.llm.texts import SCHEMA, SYLLABLES, documents, prose


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(4)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(240)]
    texts = [prose(rng, rng.randint(8, 120), lang) for lang in langs]
    known = documents(spark, texts[:120], [*langs[:119], None])
    odd = [None, "", "123 ... !?", "— … 。", "漢"]
    rest = documents(spark, texts[120:] + odd, langs[120:] + ["en"] * len(odd), first=120)
    got = {r.doc_id: r for r in language.identify(rest, language.learn(known)).collect()}
    assert sum(got[i].lang_pred == langs[i] for i in range(120, 240)) >= 117
    assert [got[i].lang_pred == "und" for i in range(240, 245)] == [True, True, True, True, False]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_a_shared_opening_does_not_hide_the_language(spark):
    rng = random.Random(7)
    opening = prose(rng, 200, "en")
    langs = [rng.choice(list(SYLLABLES)) for _ in range(400)]
    texts = [opening + " " + prose(rng, rng.randint(100, 200), lang) for lang in langs]
    known = documents(spark, texts[:200], langs[:200]).withColumn("n", F.lit(1))
    rest = documents(spark, texts[200:], first=200)
    got = {r.doc_id: r.lang_pred for r in language.identify(rest, language.learn(known)).collect()}
    assert sum(got[i] == langs[i] for i in range(200, 400)) >= 190


def test_phrases_are_the_longest_that_the_text_holds():
    import numpy as np

    text = [1, 2, 1, 3, 2, 1]
    automaton = language.suffix_automaton(text)
    known = {tuple(text[i:j]) for i in range(6) for j in range(i + 1, 7)}
    rng = random.Random(1)
    for _ in range(200):
        new = [rng.randint(1, 4) for _ in range(12)]
        phrases, now = 1, ()
        for c in new:
            if now + (c,) in known:
                now += (c,)
            else:
                phrases, now = phrases + 1, (c,) if (c,) in known else ()
        assert language.phrase_counts(np.array(new, np.uint8), np.array([0, 12]), [automaton])[0, 0] == phrases


def test_without_labelled_text_everything_is_undetermined(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert language.learn(empty) == {}
    assert [r.lang_pred for r in language.identify(documents(spark, ["some text"]), {}).collect()] == ["und"]
    assert language.identify(empty, {}).collect() == []
