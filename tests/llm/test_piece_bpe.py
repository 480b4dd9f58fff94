"""The pair agenda against the sentencepiece library on whole texts, and the round trip."""

from __future__ import annotations

import os
from array import array

import pytest
from hypothesis import given, settings, strategies as st

from tagflow.llm import piece_bpe

ODD = ["", " ", "   ", "a", " a  b ", "▁", "a▁b", "▁▁ x", "it's 12,345!\n\n\tEnd", "été 日本語のテキスト",
       "aaaa" * 999, "\0 \x07  ", "🙂👍🏽 ok", "<s> </s> <0x41> <unk>", "word " * 500, "日本" * 3000]


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def bpe(model_file):
    with open(model_file, "rb") as f:
        return piece_bpe.PieceBpe(f.read())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=80), st.text("  abeinrst▁é\n", max_size=120)),
                max_size=5))
def test_agenda_equals_library(bpe, texts):
    ids = bpe.encode(texts)
    want = bpe.library.encode(texts)
    assert [array("i", x).tolist() for x in ids] == want
    assert bpe.decode(ids) == bpe.library.decode(want)
    assert [array("i", bpe.merge(t)).tolist() for t in bpe.library.normalize(texts)] == want


def test_documents(spark, model_file, bpe, monkeypatch):
    monkeypatch.setattr(piece_bpe, "ROWS_AT_ONCE", 3)
    rows = [(i, t, "c") for i, t in enumerate([None, *ODD, *ODD])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    got = piece_bpe.encode_with_pieces(docs, model_file).collect()
    assert len(got) == len(rows)
    for row in got:
        want = bpe.library.encode(rows[row.doc_id][1] or "")
        assert row.token_ids == want and row.decoded == bpe.library.decode(want)
    assert piece_bpe.encode_with_pieces(docs.limit(0), model_file).count() == 0


def test_other_ids_than_the_library_are_an_error(bpe):
    with pytest.raises(ValueError, match="differ"):
        bpe.check(["▁word"], [b"\0\0\0\0"])


def test_words_end_where_nothing_joins(bpe):
    assert bpe.words.findall("▁Hello,▁▁wörld.\n") == ["▁Hello", ",", "▁▁wörld", ".\n"]
    assert piece_bpe._word_pattern({"a▁", "ab"}) == ".+"
    assert piece_bpe._word_pattern({"▁a", "a.", "ab"}) == "▁*[^▁]+|▁+"


def test_kept_words_stay_few(bpe, monkeypatch):
    monkeypatch.setattr(piece_bpe, "KNOWN_WORDS", 50)
    bpe.encode([" ".join(map(str, range(60))), "x" * 100])
    assert not bpe.known
