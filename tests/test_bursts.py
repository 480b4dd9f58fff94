"""Keeping the first row of each burst, against a walk over the rows in order (made-up rows)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tagflow.operators.bursts import keep_first_of_bursts

START = dt.datetime(2026, 1, 5, 9, 59)


def walked(rows, apart):
    last, kept = {}, []
    for row in sorted(rows):
        if row[0] not in last or (row[1] - last[row[0]]).total_seconds() >= apart:
            last[row[0]] = row[1]
            kept.append(row)
    return kept


def frame(spark, rows):
    return spark.createDataFrame(rows, "tag string, at timestamp_ntz, n int, _since string")


@pytest.mark.parametrize("apart", [0, 0.5, 60, 3600, 9000])
def test_equals_a_walk_in_order(spark, apart):
    rng = random.Random(4)
    rows = []
    for tag, gap in (("a", 7), ("b", 61), ("c", 1800), ("d", 40_000), ("e", 0.3)):
        at = START
        for _ in range(1500):
            at += dt.timedelta(seconds=rng.choice([0, gap, gap * rng.random()]))
            rows.append((tag, at, len(rows), None))
    rows.append(("z", dt.datetime(1, 1, 1), 0, None))
    rows.append(("z", dt.datetime(9999, 12, 31), 0, None))
    df = frame(spark, rows).drop("_since")
    got = keep_first_of_bursts(df.repartition(5), "tag", "at", "n", apart)
    assert sorted(tuple(r) for r in got.collect()) == [r[:3] for r in walked(rows, apart)]


def test_an_endless_run_is_spread_by_the_hour(spark):
    rows = [("gate", START + dt.timedelta(seconds=10 * i), i, None) for i in range(3 * 8640)]
    df = frame(spark, rows).drop("_since")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = keep_first_of_bursts(df, "tag", "at", "n", 60)
        sizes = [len(part) for part in got.rdd.glom().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 3 * 1440 and max(sizes) < sum(sizes) / 3
    assert keep_first_of_bursts(df.limit(0), "tag", "at", "n", 60).count() == 0
