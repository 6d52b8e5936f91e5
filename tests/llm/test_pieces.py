"""Piece ids against the sentencepiece library, and round trips of odd texts."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from sensorwatch.llm.pieces import MODEL_FILE, encode_pieces

SCHEMA = "doc_id long, text string, id string, ids string"


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    alphabet = "aaeeiotnshrdlu  ABC.,'-019\n\té ß中文字🙂́‍"
    texts = ["".join(rng.choices(alphabet, k=rng.choice([1, 3, 20, 300]))) for _ in range(400)]
    return texts + [None, "", " ", "   ", "a", " a  b ", "the same words, the same words", "x" * 3000, "internationalisation " * 5000,
                    "5 m². 5 m²; x².", "one,two;3.5 (a.b). c...d!?e", "word.word. .word"]


def test_ids_equal_the_library(spark, model_file):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)] + [(4, texts[4], None, None)], SCHEMA)
    found = encode_pieces(docs, model_file).collect()
    library = SentencePieceProcessor(model_file=model_file)
    assert len(found) == len(texts) + 1
    for r in found:
        assert r.ids == (library.encode(texts[r.doc_id]) if texts[r.doc_id] else [])
        assert r.restored and r.n_ids == len(r.ids)


def test_empty_table(spark, model_file):
    assert encode_pieces(spark.createDataFrame([], SCHEMA), model_file).collect() == []
