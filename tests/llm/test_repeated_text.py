"""Removal of repeated text against looking up every 50-byte string."""

from __future__ import annotations

import random

import pytest

from tagflow.llm import repeated_text


def directly(texts):
    first, out = {}, {}
    for i, t in sorted(texts.items()):
        for at in range(len(t) - 49):
            first.setdefault(t[at:at + 50], i)
    for i, t in texts.items():
        gone = [False] * len(t)
        for at in range(len(t) - 49):
            if first[t[at:at + 50]] < i:
                gone[at:at + 50] = [True] * 50
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out[i] = (len(t), spans, bytes(b for b, g in zip(t, gone) if not g))
    return out


def made_up_texts():
    rng = random.Random(4)

    def words(n):
        return "".join(rng.choice("abcdefé ,") for _ in range(n))
    shared = [words(n) for n in (49, 50, 51, 70, 120, 400)]
    texts = [words(rng.randint(0, 200)) + rng.choice(shared) + words(rng.randint(0, 90))
             for _ in range(150)]
    texts += [texts[3], texts[3], texts[5][:80], None, "", "a" * 49, "a" * 50, "a" * 300, "a" * 51,
              "ab" * 200, "ba" * 90, "x" + shared[5] * 3, shared[1] + shared[2] + shared[3]]
    return [(7 * i % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block_bytes, part", [(1 << 24, 4096), (6000, 3)])
def test_removes_what_direct_lookup_removes(spark, monkeypatch, block_bytes, part):
    monkeypatch.setattr(repeated_text, "PART_PHRASES", part)
    monkeypatch.setattr(repeated_text, "BATCH_BYTES", 2000)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int")
    want = directly({i: (t or "").encode() for i, t in rows})
    got = repeated_text.drop_repeated_text(docs, block_bytes=block_bytes).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in got} == want


def shared_passage():
    rng = random.Random(5)
    passage, *around = ("".join(rng.choice("abcdefgh ") for _ in range(90)) for _ in range(601))
    return {i: around[2 * i] + passage + around[2 * i + 1] for i in range(300)}


def test_passage_shared_by_very_many_documents(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "PART_PHRASES", 1)
    texts = shared_passage()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = repeated_text.drop_repeated_text(docs, block_bytes=20_000).collect()
    assert {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in got} == directly(
        {i: t.encode() for i, t in texts.items()})


def test_common_string_travels_once_from_a_block(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "PART_PHRASES", 4)
    sent, ranges = [], repeated_text.repeated_ranges
    monkeypatch.setattr(repeated_text, "repeated_ranges",
                        lambda candidates: sent.append(candidates) or ranges(candidates))
    texts = shared_passage()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    repeated_text.drop_repeated_text(docs, block_bytes=20_000)
    rows = sent[0].filter("phrase IS NOT NULL").collect()
    blocks = sum(map(len, texts.values())) // 20_000 + 1
    passage = texts[0][90:180].encode()
    most = max(sum(passage[at:at + 50] in r.phrase for r in rows) for at in range(41))
    assert 0 < most <= blocks


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_text.drop_repeated_text(docs).count() == 0


def test_missing_and_shared_ids(spark):
    passage = "0123456789" * 6 + "the end"
    rows = [(None, passage), (2, "x" + passage), (2, "y" + passage), (3, passage), (3, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, bytes(r.kept).decode())
           for r in repeated_text.drop_repeated_text(docs).collect()]
    assert sorted(got, key=str) == sorted(
        [(None, passage), (2, "x" + passage), (2, "y" + passage), (3, ""), (3, "short")], key=str)
