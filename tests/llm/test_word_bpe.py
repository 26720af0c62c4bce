"""Encoding through the word table against the tokenizer itself, on whole made-up texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from shoplens.llm import word_bpe


@pytest.fixture(scope="module")
def tokenizer():
    return word_bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.TOKENIZER_FILE))


def test_words_are_encoded_independently(tokenizer):
    split = word_bpe.splitter(tokenizer)
    signs = "aBz09 .,'’-—|<>!\n\té́ǅßΣσς日本🙂 ​ͅK½²\x1c"
    pieces = st.sampled_from(["'s", "'re", "don't", "<|endoftext|>", "<|", "|>", "endoftext", "é", "well-known", " "])

    @settings(max_examples=1500, deadline=None)
    @given(st.lists(st.one_of(pieces, st.text(signs, max_size=4), st.text(max_size=3)), max_size=12).map("".join))
    def check(text):
        apart = [i for w in split(text) for i in tokenizer.encode(w, add_special_tokens=False).ids]
        assert apart == tokenizer.encode(text, add_special_tokens=False).ids

    check()


@pytest.mark.parametrize("frequent_bytes", [0, 120, 6_000_000])
def test_encoding_and_decoding_match_the_tokenizer(spark, tokenizer, monkeypatch, frequent_bytes):
    monkeypatch.setattr(word_bpe, "FREQUENT_BYTES", frequent_bytes)
    texts = ["The cat, the DOG and don't!", "", None, " \n", "naïve 日本 12.50€ <|endoftext|>end", "odd odd even odd rare", "x" * 5000, "the " * 3000 + "last"]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[5]), (None, texts[4]), (90, texts[5])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, ids string, text_key int")
    got = word_bpe.decode_ids(word_bpe.encode_texts(docs, tokenizer), tokenizer).collect()
    want = []
    for i, t in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        want.append((i, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted([(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in got], key=str) == sorted(want, key=str)


def test_no_documents(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert word_bpe.decode_ids(word_bpe.encode_texts(docs, tokenizer), tokenizer).count() == 0
