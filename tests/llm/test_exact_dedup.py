"""Exact deduplication against a direct grouping of small texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tagflow.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

ROWS = ([(i, "the same  words\n") for i in range(100, 140)]
        + [(1, "a b"), (2, "a\t\tb"), (3, " a b"), (4, None), (5, ""), (6, "x"), (6, "x"),
           (7, "x" * 200_000), (8, "a b")])


def test_groups_match_direct_grouping(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    groups = defaultdict(list)
    for i, text in ROWS:
        plain = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[hashlib.sha256(plain.encode()).hexdigest()].append(i)
    want = {(i, min(ids), len(ids), i == min(ids), digest)
            for digest, ids in groups.items() for i in ids}
    got = exact_duplicates(docs, support=0.1).drop("n_rows").collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_drop_keeps_one_row_of_each_group_and_all_columns(spark):
    docs = spark.createDataFrame([(i, t, "k") for i, t in ROWS] + [(6, "other", "k")],
                                 "doc_id long, text string, kept string")
    left = drop_exact_duplicates(docs, support=0.1)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4, 6, 6, 7, 8, 100]


def shuffle_files(spark):
    """Size of each shuffle file that the session holds on disk."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = disk.getAllFiles()
    found = [files.apply(i) for i in range(files.size())]
    return {f.getPath(): f.length() for f in found if f.getName().startswith("shuffle_")}


def test_drop_leaves_single_texts_in_place_when_the_list_is_too_long_to_send(spark, tmp_path):
    # Made-up texts of 12,800 hexadecimal digits; every 20th document repeats the one before it.
    number = F.when(F.col("id") % 20 == 19, F.col("id") - 1).otherwise(F.col("id"))
    text = F.concat(*[F.sha2(F.concat_ws(":", number, F.lit(i)), 256) for i in range(200)])
    spark.range(2000).select(F.col("id").alias("doc_id"), text.alias("text")).write.parquet(
        f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    names = ["spark.sql.autoBroadcastJoinThreshold",
             "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    usual = {name: spark.conf.get(name) for name in names}
    before = shuffle_files(spark)
    try:
        for name in names:
            spark.conf.set(name, "-1")
        left = drop_exact_duplicates(docs)
        left.write.parquet(f"{tmp_path}/left")
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    written = sum(size for path, size in shuffle_files(spark).items() if path not in before)
    ids = {r.doc_id for r in spark.read.parquet(f"{tmp_path}/left").select("doc_id").collect()}
    assert ids == {i for i in range(2000) if i % 20 != 19}
    assert written < 0.4 * 2000 * 12_800 / 2  # a digit takes half a byte when compressed well


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
