import os
import random

import numpy as np
import pytest

from staffwise.llm import pieces
from tests.llm.texts import SCHEMA, documents, odd_texts

sentencepiece = pytest.importorskip("sentencepiece")


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(model_file):
    codec = pieces.Codec(pieces.Vocabulary(model_file))
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(1)
    letters = "abcde éèñ the \n\t ▁漢字😀ﬁＡ́​\r\0.,<0x41>12"
    texts = [t or "" for t in odd_texts()] + ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(1500)]
    texts += ["a" * 3000, "▁", " " * 300 + "x", "<s>", "</s><unk>"]
    texts += ["".join(rng.choice(["the", "ing", "er", "in", " ", "on", "s", "t", "e"]) for _ in range(rng.randrange(30))) for _ in range(1500)]
    for text in texts:
        ids = np.frombuffer(codec.encode(text), "<u4")
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert codec.decode(ids).decode("utf-8", "replace") == library.decode(ids.tolist())


def test_documents_round_trip(spark, model_file):
    texts = odd_texts()
    got = {r.doc_id: r for r in pieces.encode_documents(documents(spark, texts), model_file).collect()}
    assert all(got[i].decoded == (t or "") for i, t in enumerate(texts))
    assert got[texts.index(None)].ids == [1, 2]
    assert pieces.encode_documents(spark.createDataFrame([], SCHEMA), model_file).collect() == []
