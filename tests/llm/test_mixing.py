"""Mixing: targets, flow and the selection of documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tagflow.llm.mixing import capped_targets, mix, route_words, source_mix


def test_targets_share_the_excess():
    got = capped_targets({"a": 900, None: 10, "b": 90})
    assert got == {None: 30.0, "b": 270.0, "a": 700.0}
    assert capped_targets({}) == {} and capped_targets({"a": 0}) == {"a": 0.0}


def test_flow_moves_routed_words_and_repeats_last():
    # The pattern {a, b} must leave b to the pattern that has no other source.
    assert route_words([10, 10], [["a", "b"], ["b"]], {"a": 10, "b": 10}, 3) == [10, 10]
    assert route_words([10, 10], [["a"], ["a", "b"]], {"a": 25, "b": 5}, 3) == [20, 10]
    assert route_words([10], [["a"]], {"a": 99}, 3) == [30]


def test_mix_meets_quotas_of_overlapping_sources(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([["a"], ["a", "b"], ["b"], ["c"], [None]]), rng.randint(0, 50))
            for i in range(3000)] + [(9, ["c"], 7)] * 2 + [(9001, None, 3), (9002, [], 3)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    docs = docs.withColumn("high", F.lit("x"))
    quotas = {"a": 40_000, "b": 10_000, "c": 20_000, None: 5000}
    got = mix(docs, quotas)
    again = {(r.doc_id, r.copies) for r in mix(docs, quotas).collect()}
    found = got.collect()
    assert got.columns == [*docs.columns, "copies"] and len(found) == len(rows)
    assert {(r.doc_id, r.copies) for r in found} == again
    assert all(0 <= r.copies <= 3 for r in found)
    taken = {}
    for r in found:
        key = "ab" if r.sources and set(r.sources) & {"a", "b"} else str(r.sources)
        taken[key] = taken.get(key, 0) + r.copies * r.size
    assert taken["ab"] == pytest.approx(50_000, abs=100)
    assert taken["['c']"] == pytest.approx(20_000, abs=50)
    assert taken["[None]"] == pytest.approx(5000, abs=50)
    assert taken["None"] == taken["[]"] == 0
    assert mix(docs.limit(0), quotas).count() == 0


def test_documents_come_near_their_targets(spark, sf01):
    rows = source_mix(spark, sf01).collect()
    assert len(rows) == spark.read.parquet(f"{sf01}/documents.parquet").count()
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    for size, target in {(r.source_size, r.target) for r in rows}:
        mine = [r for r in rows if (r.source_size, r.target) == (size, target)]
        assert abs(sum(r.taken for r in mine) - target) <= max(r.size for r in mine)
