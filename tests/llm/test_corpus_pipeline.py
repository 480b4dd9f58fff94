"""The corpus pipeline over a small corpus whose outcome is known."""

from __future__ import annotations

import corpus_pipeline


def test_stages_leave_documents_and_drop_copies(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf01), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[1] > 0.97 * counts[0] and counts[3] <= counts[2] < counts[1]
    coded = corpus_pipeline.encode_texts(spark, docs, sf01)
    assert coded.count() == counts[-1] and coded.filter("not round_trip").count() == 0


def test_documents_without_text_are_rejected(spark):
    docs = spark.createDataFrame([(1, None, "en", "s", 1), (2, "12", None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            rows = stage(spark, rows, "")
        assert rows.count() == 0
