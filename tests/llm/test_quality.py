import random
import re
from collections import Counter

from staffwise.llm import quality
from tests.llm.texts import SCHEMA, WORD, documents, odd_texts, prose


def by_hand(text):
    text = text or ""
    words, seen, repeated_lines = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i: i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i: i + 5])] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)


def test_counts_equal_those_by_hand(spark):
    texts = [*odd_texts(), "a # b ** | <c>"]
    got = quality.quality_verdicts(documents(spark, texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        want = by_hand(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_outliers_go_and_clean_documents_stay(spark):
    rng = random.Random(3)
    clean = [prose(rng, rng.randint(40, 300)) for _ in range(400)]
    junk = [re.sub(r"(\w+)", r"\1###%%%", prose(rng, 80)) for _ in range(30)]
    docs = documents(spark, clean + junk, sources=["one"] * 430)
    left = quality.keep_good_documents(docs)
    assert left.columns == docs.columns
    ids = {r.doc_id for r in left.select("doc_id").collect()}
    assert ids == set(range(400))


def test_an_empty_table_gives_an_empty_result(spark):
    assert quality.quality_verdicts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_group_with_many_failing_documents_is_judged_with_the_small_groups(spark):
    rng = random.Random(5)
    clean = [prose(rng, rng.randint(40, 300)) for _ in range(240)]
    junk = [re.sub(r"(\w+)", r"\1###%%%", prose(rng, 80)) for _ in range(10)]
    failing = ["too short"] * 100
    # The second source has 250 documents, of which 100 fail the base rule.
    docs = documents(spark, clean + junk + failing, sources=["other"] * 100 + ["one"] * 250)
    got = {r.doc_id for r in quality.quality_verdicts(docs).where("kept").collect()}
    assert got == set(range(240))
