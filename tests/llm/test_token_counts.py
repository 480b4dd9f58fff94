"""Token totals after inserts, revisions, deletes and repeated commits."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagflow.llm.token_counts import commit_changes, document_token_totals, token_totals

COLUMNS = ("source string, lang string, tokenizer string, change string, tokens long, "
           "old_tokens long")


def test_totals_follow_the_changes(spark, tmp_path):
    store = str(tmp_path / "counts")
    first = spark.createDataFrame([("a", "en", "v1", "insert", 10, None)] * 3
                                  + [(None, None, "v1", "insert", 5, None),
                                     ("b", "en", "v1", "insert", None, None)], COLUMNS)
    second = spark.createDataFrame([("a", "en", "v1", "revise", 12, 10),
                                    ("a", "en", "v1", "delete", 10, None),
                                    (None, None, "v1", "delete", 5, None),
                                    ("b", "en", "v1", "unknown", 9, None)], COLUMNS)
    commit_changes(first, store, "1")
    commit_changes(second, store, "2")
    want = {("a", "en", "v1", 2, 22), ("b", "en", "v1", 1, 0)}
    assert set(map(tuple, token_totals(spark, store).collect())) == want
    commit_changes(second, store, "2")
    commit_changes(first.limit(0), store, "3")
    assert set(map(tuple, token_totals(spark, store).collect())) == want


def test_document_totals_cover_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter("text is not null")
    total = document_token_totals(spark, sf001).agg(F.sum("documents"), F.sum("tokens")).first()
    assert total[0] == docs.count() and total[1] > docs.agg(F.sum(F.size(F.split("text", " ")))).first()[0]
