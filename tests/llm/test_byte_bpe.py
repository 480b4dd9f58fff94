"""Tree encoding against encoding whole texts at once, and the round trip."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from tagflow.llm.byte_bpe import TreeBpe, encode_documents

ODD = ["", " ", "it's", "we'll they're 'real 'r", "a" * 300, " \n\n  x  \n", "été 12 345 ... !!!",
       "日本語のテキスト" * 20, "x y" * 200, "　 tab\t\tend  ", "don't " * 99]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def small_pieces(vocabulary):
    with open(vocabulary, "rb") as f:
        return TreeBpe(f.read(), piece=7)


@settings(max_examples=200, deadline=None)
@given(text=st.one_of(st.text(max_size=120), st.text("ab'srel \n.1é", max_size=200)))
def test_tree_equals_whole_text(small_pieces, text):
    ids = small_pieces.encode(text)
    assert ids.tolist() == small_pieces.bpe.encode_ordinary(text)
    assert small_pieces.decode(ids) == text.encode()


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(small_pieces, text):
    assert small_pieces.encode(text).tolist() == small_pieces.bpe.encode_ordinary(text)


def test_documents(spark, vocabulary, small_pieces):
    rows = [(i, t, "c") for i, t in enumerate([None, *ODD])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    for row in encode_documents(docs, vocabulary).collect():
        text = rows[row.doc_id][1] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == small_pieces.bpe.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode() and row.n_tokens * 4 == len(row.token_ids)
    assert encode_documents(docs.limit(0), vocabulary).count() == 0
