import os
import random

import pytest

import corpus_pipeline
from tests.llm.texts import prose


def test_every_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    # Made-up corpus: clean texts, one copy, one damaged text, one benchmark passage, one credential.
    rng = random.Random(9)
    texts = [prose(rng, 60) for _ in range(12)]
    passage = prose(rng, 40)
    texts += [texts[0], "word " * 100, passage, texts[11] + ' password = "q7Zk29LmX0pTs4Vb81"' + prose(rng, 60), None]
    rows = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) == {*range(12), 15}
    assert all(r.n_tokens > 60 for r in got.values())
