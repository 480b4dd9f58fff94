"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagflow.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, min_chars=5, min_count=3):
    counts = {w: n for w, n in Counter(words).items() if n >= min_count and len(w) >= min_chars}
    forms, out = {}, {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
        out[w] = [forms[w], n, len(others), counts[best] if forms[w] else None]
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out[w].insert(1, root)
    return out


def variants(frame, **options):
    return {r.word: [r.form, r.root, r.n, r.n_near, r.form_n]
            for r in spelling.spelling_variants(frame, **options).collect()}


def made_up_words(seed, letters, lengths, n):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.choice(lengths))) for _ in range(n)]


@pytest.mark.parametrize("block", [8, spelling.BLOCK])
def test_every_pair_is_found_once(spark, monkeypatch, block):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (block,))
    words = made_up_words(3, "abé", range(4, 9), 9000) + ["abababab"] * 40
    frame = spark.createDataFrame([(" ".join(words[i::50]),) for i in range(50)], "text string")
    want = expected(words)
    assert variants(frame) == want and sum(v[3] for v in want.values()) > 1000


def test_short_and_very_long_words(spark):
    words = ["a", "b", "ab", "abc", "", "x" * 3000, "x" * 2999 + "y", "x" * 2999] * 2 + ["b"] * 5
    frame = spark.createDataFrame([(words, 1)], "words array<string>, word int")
    got = variants(frame, words=F.col("words"), min_chars=0, min_count=1)
    assert got == expected(words, 1, 1)


def test_odd_texts(spark):
    rows = [(None, 1), ("", 2), ("12 34", 3), ("Straße ÉCOLE école straße STRASSE", 4)] + [
        ("Straße, école;strase", 5)] * 3
    frame = spark.createDataFrame(rows, "text string, n int")
    words = ["straße", "École", "école", "straße"] + [
        "straße", "école", "strase"] * 3
    assert variants(frame) == expected(words)
    assert variants(frame.limit(0)) == {}
