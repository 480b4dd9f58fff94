"""Jobs without reference SQL: estimates within their error bounds, and the TTL dedupe against a
brute-force walk."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from tagflow.jobs import JOBS
from tagflow.functions import parse_read_time, present
from tagflow.plans import reader_reports


def _exact_tags(spark, root):
    r = spark.read.parquet(os.path.join(root, "tag_reads.parquet")).withColumn(
        "read_time", parse_read_time("read_timestamp"))
    r = r.filter(F.col("read_time").isNotNull() & present("epc"))
    return r.groupBy("hardwareKey", F.to_date("read_time").alias("day")).agg(
        F.count(F.lit(1)).alias("reads_x"), F.countDistinct("epc").alias("exact"))


def test_distinct_tags_estimate_within_bounds(spark, sf01):
    est = JOBS["distinct_tags_per_reader_day_approx"](spark, sf01)
    j = est.join(_exact_tags(spark, sf01), ["hardwareKey", "day"], "full_outer").toPandas()
    assert j["tags_est"].notna().all() and j["exact"].notna().all(), "every group appears"
    assert (j["reads"] == j["reads_x"]).all()
    err = (j["tags_est"] - j["exact"]).abs() / j["exact"]
    assert (err <= 0.15).all()
    assert (err <= 0.05).mean() >= 0.95
    small = j[j["exact"] <= 100]
    assert ((small["tags_est"] - small["exact"]).abs() / small["exact"] <= 0.02).all()


def test_burst_quantiles_within_rank_bounds(spark, sf01):
    est = JOBS["read_burst_quantiles_approx"](spark, sf01).toPandas().set_index("hardwareKey")
    r = spark.read.parquet(os.path.join(sf01, "tag_reads.parquet")).filter(
        F.col("read_timestamp").isNotNull())
    sizes = r.groupBy("hardwareKey", "read_timestamp").count().toPandas()
    for hk, g in sizes.groupby("hardwareKey"):
        s = sorted(g["count"].tolist())
        n = len(s)
        assert est.loc[hk, "bursts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = est.loc[hk, col]
            lo = sum(x < v for x in s)
            hi = sum(x <= v for x in s)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (hk, col, v)


def brute_force_ttl(pdf: pd.DataFrame, ttl_s: int) -> set:
    kept = set()
    for epc, g in pdf.sort_values(["read_time", "seq"]).groupby("epc", sort=False):
        k = []
        for t in g["read_time"]:
            if not any(t - x < pd.Timedelta(seconds=ttl_s) and t >= x for x in k[-1:]):
                k.append(t)
        kept |= {(epc, t) for t in k}
    return kept


def test_ttl_dedupe_matches_brute_force(spark, sf001):
    got = reader_reports.dedupe_reads_ttl(spark, sf001, 60).toPandas()
    r = spark.read.parquet(os.path.join(sf001, "tag_reads.parquet")).withColumn(
        "read_time", parse_read_time("read_timestamp"))
    src = r.filter(F.col("read_time").isNotNull() & present("epc")).select(
        "epc", "read_time", "seq").toPandas()
    want = brute_force_ttl(src, 60)
    assert set(zip(got["epc"], got["read_time"])) == want
    assert len(got) == len(want)


def test_ttl_dedupe_edge_cases(spark, tmp_path):
    # made-up reads: a chain where suppressed reads must not extend the window
    base = dt.datetime(2026, 1, 5, 10, 0, 0)
    rows = []
    for i, sec in enumerate([0, 30, 59, 60, 61, 119, 120, 300, 300, 359, 3600 * 5]):
        t = base + dt.timedelta(seconds=sec)
        rows.append((i, f"id{i}", t.isoformat(), "R1", "E1", "C", "1", "1", "24", False, False))
    rows.append((100, "x", "not a time", "R1", "E1", "C", "1", "1", "24", False, False))
    rows.append((101, "y", base.isoformat(), "R1", "", "C", "1", "1", "24", False, False))
    from tagflow.schemas import TAG_READS
    folder = tmp_path / "t"
    spark.createDataFrame(rows, TAG_READS).write.parquet(str(folder / "tag_reads.parquet"))
    got = reader_reports.dedupe_reads_ttl(spark, str(folder), 60).orderBy("read_time").collect()
    secs = [int((g.read_time - base).total_seconds()) for g in got]
    assert secs == [0, 60, 120, 300, 3600 * 5]
