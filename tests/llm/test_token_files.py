"""Token files: ids equal the tokenizer's own after a round trip; blocks and tables of odd shapes."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sensorwatch.llm import token_files
from sensorwatch.llm.token_files import (LANES, TOKENIZER_FILE, FrequencyTable, PieceCache, document_tokens, read_token_files,
                                         write_token_files)


@pytest.mark.parametrize("n", [0, 1, LANES - 1, LANES, 5 * LANES + 7])
def test_block_round_trip(n):
    rng = np.random.default_rng(n)
    ids = (rng.pareto(.7, n) * 3).clip(0, 60_000).astype(np.uint32)
    table = FrequencyTable(np.bincount(ids, minlength=10))
    assert (table.decode(*table.encode(ids), n) == ids).all()


def test_one_id_only():
    table = FrequencyTable(np.array([0, 9]))
    ids = np.ones(9, np.uint32)
    assert (table.decode(*table.encode(ids), 9) == ids).all()


def test_equals_tokenizer(spark, sf001):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    want, start = {}, 0
    for doc, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want[doc] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in document_tokens(spark, sf001).collect()} == want


def test_odd_texts_and_several_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 20)
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", " ", "  a  b\t\n c", "it's    x 　 y \x1c z", "日本 語🎉", "a\n\n\n", "'ll 12 ab!? x",
             "one <|endoftext|>two<|endoftext|>  three", "<|endoftext|>", "<|endoftext |>"] * 5
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] + [(None, "none", "own")], "doc_id long, text string, start string")
    assert tokenizer.encode("a<|endoftext|>", add_special_tokens=False).ids[-1] == 50256
    table = write_token_files(docs, str(tmp_path / "files"), path)
    got = {r.doc_id: np.frombuffer(r.tokens, "<u4").tolist() for r in read_token_files(spark, str(tmp_path / "files"), table).collect()}
    assert got == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in [*enumerate(texts), (None, "none")]}
    table = write_token_files(docs.where("false"), str(tmp_path / "none"), path)
    assert read_token_files(spark, str(tmp_path / "none"), table).collect() == []


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def test_pieces_give_the_ids_of_whole_texts(tokenizer):
    # Texts made up for the test: white space, marks and letters of several scripts in any order.
    rng = random.Random(5)
    some = [*"      \n\n\t\r\x0b\x1c\x00\x85ab9é×÷Ö²½.,;:!?'\"-_#$stЖ҂ßΑ΄日🎉\xa0\u2003\u3000\u200b", "'s", "'ll", "<|endoftext|>"]
    texts = [None, "", *("".join(rng.choices(some, k=rng.choice([1, 2, 3, 8, 30]))) for _ in range(20_000)), ""]
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids + [7] for t in texts]
    cache = PieceCache(tokenizer.to_str())
    for column in (pa.array(texts), pa.array(["cut off", *texts], pa.large_string())[1:], pa.array(texts[:1], pa.string())):
        got = cache.encode(column, np.array([7], cache.kind).tobytes())
        assert [np.frombuffer(ids, cache.kind).tolist() for ids in got.to_pylist()] == want[:len(column)]


def test_a_repeated_word_is_handled_once(tokenizer, monkeypatch):
    cache, asked = PieceCache(tokenizer.to_str()), []
    find = cache.ids_by_piece
    monkeypatch.setattr(cache, "ids_by_piece", lambda pieces: asked.extend(pieces) or find(pieces))
    texts = ["over and over, and over again.\n" * 500] * 3
    got = cache.encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, cache.kind).tolist() for ids in got] == [tokenizer.encode(t).ids for t in texts]
    assert sorted(asked) == sorted(["over", " and", " over", ",", " again", ".", "\n"])
