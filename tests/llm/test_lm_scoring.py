"""Backoff scores against a direct computation, and on held-out documents."""

from __future__ import annotations

from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagflow.llm.lm_scoring import (NOVELTY, document_scores, packed, score_documents,
                                    unpacked)

ROWS = [(1, "the cat sat", True), (2, "The  cat ran\n", True), (3, "the dog sat", False),
        (4, None, True), (5, " ", False), (6, "new words", None), (7, "the cat sat", True),
        (7, "the cat sat", True), (8, "a b " * 30_000, True)]


@pytest.mark.parametrize("block_bytes", [1 << 24, 40_000])
def test_scores_by_hand(spark, block_bytes):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, learn boolean")
    docs = docs.withColumn("block", F.lit("x"))
    texts = [(i, [*(t or "").lower().split(), "\n"], bool(learn)) for i, t, learn in ROWS]
    words = Counter(w for _, t, learn in texts if learn for w in t)
    pairs = Counter(p for _, t, learn in texts if learn for p in zip(["\n", *t], t))
    n, v = sum(words.values()), len(words)

    def p(w, u=None):
        alone = (words[w] + 0.5) / (n + 0.5 * (v + 1))
        if u is None or not words[u]:
            return alone
        novel = words[u] ** NOVELTY
        return (pairs[u, w] + novel * alone) / (words[u] + novel)

    got = score_documents(docs, F.col("learn"), block_bytes=block_bytes).collect()
    want = sorted((i, len(t), sum(words[w] > 0 for w in t), n, sum(log10(p(w)) for w in t),
                   sum(log10(p(w, u)) for u, w in zip(["\n", *t], t))) for i, t, _ in texts)
    got = sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score)
                 for r in got)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == pytest.approx(b, rel=1e-9)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(docs, F.lit(True)).count() == 0


def test_held_out_text_scores_above_single_words(spark, sf01):
    rows = document_scores(spark, sf01).filter("held_out").select(
        F.avg("score"), F.avg("base_score"), F.avg((F.col("score") > F.col("base_score"))
                                                   .cast("int"))).first()
    assert rows[0] > rows[1] and rows[2] > 0.7


@pytest.mark.parametrize("counts", [[], [0, 7, 2 ** 32 - 1], [3, 2 ** 32, 5 * 10 ** 9, 2 ** 52]])
def test_counts_of_any_size_are_sent_whole(counts):
    low, high = packed(np.array(counts, dtype=np.int64))
    assert unpacked(low, high).tolist() == counts and bool(high) == (max(counts, default=0) >= 2 ** 32)
