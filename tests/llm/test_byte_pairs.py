"""Byte-pair encoding agrees with the tokenizers library, text by text."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from crema.llm import byte_pairs as B

# Made-up pieces of text: contractions, digits, letters of several scripts, odd white space, special symbols.
PIECES = ["a", "Be", "the", " ", "  ", "\n", "\r\n", "\t", "'s", "'LL", "'re", "<|endoftext|>", "<|", "é", "é", "中文",
          "1", "2345", "!?", " ", "　", "\x1c", "​", "\U0001f600", "ال", "_", "-", "\x00"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(B.default_vocabulary())


def texts() -> list[str]:
    rnd = random.Random(3)
    return ["".join(rnd.choices(PIECES, k=rnd.randint(0, 16))) for _ in range(4000)] + ["ab" * 40_000, " " * 5_000, "x y" * 3_000]


def test_ids_and_texts_equal_the_librarys(spark, library):
    rows = [(i, text) for i, text in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in B.decode_ids(B.encode_texts(docs)).collect()}
    for i, text in rows:
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i].ids == ids, repr(text)
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False) == text


def test_any_ids_decode_as_in_the_library(spark, library):
    rnd = random.Random(5)
    rows = [(i, rnd.choices(range(50257), k=rnd.randint(0, 6))) for i in range(2000)]
    got = {r.doc_id: r.decoded for r in B.decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>")).collect()}
    assert got == {i: library.decode(ids, skip_special_tokens=False) for i, ids in rows}


def test_long_texts_are_cut_where_nothing_changes(monkeypatch, library):
    pairs = B.BytePairs(open(B.default_vocabulary(), encoding="utf-8").read())
    monkeypatch.setattr(B, "STRETCH", 3)
    monkeypatch.setattr(B, "KEPT_PARTS", 5)
    for text in texts()[:1500]:
        assert pairs.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_nulls_repeats_and_other_columns(spark):
    docs = spark.createDataFrame(
        [("x", None, 1), ("x", None, 1), (None, "hi", 2), ("y", "", 3)], "doc_id string, text string, ids int"
    )
    rows = B.decode_ids(B.encode_texts(docs)).collect()
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in rows) == [("None", [5303], "hi"), ("x", [], ""), ("x", [], ""), ("y", [], "")]
    assert B.decode_ids(B.encode_texts(docs.limit(0))).count() == 0
    assert B.decode_ids(spark.createDataFrame([(1, None)], "n int, ids array<int>")).first().decoded == ""


def test_other_kinds_of_vocabulary_are_refused(spark):
    other = B.default_vocabulary().replace("byte_bpe_50k", "word_bpe_49k")
    with pytest.raises(ValueError):
        B.BytePairs(open(other, encoding="utf-8").read())
