"""Streaming jobs: equal to the batch result, exactly once across replays and restarts.

Input rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from oracle import rows_of_spark
from tagflow.plans import readers, refresh
from tagflow.plans.reader_reports import dedupe_reads_ttl
from tagflow.schemas import HANDHELD_SUBMISSIONS, SKIPPED_TAGS, STAGED_READ, TAG_READS
from tagflow.streaming import alerts, ingest, inventory, reads

RUN = "2026-07-05 00:00:00"


def _copy_tables(src: str, dst: str, names: list[str]) -> None:
    os.makedirs(dst, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(src, f"{n}.parquet"), os.path.join(dst, f"{n}.parquet"))


def test_inventory_stream_equals_one_refresh_and_replays_nothing(spark, sf001, tmp_path):
    state, cp = str(tmp_path / "state"), str(tmp_path / "cp")
    q = inventory.start_inventory_refresh(spark, sf001, state, cp, RUN)
    q.awaitTermination()
    got = inventory.latest_tables(spark, sf001, state)
    want = refresh.full_inventory_refresh(spark, sf001, RUN)
    assert rows_of_spark(got["tag_inventory"]) == rows_of_spark(want)
    before = {k: rows_of_spark(v) for k, v in got.items()}
    q2 = inventory.start_inventory_refresh(spark, sf001, state, cp, RUN)
    q2.awaitTermination()
    after = {k: rows_of_spark(v) for k, v in inventory.latest_tables(spark, sf001, state).items()}
    assert after == before


def test_inventory_stream_resumes_with_new_files(spark, sf001, tmp_path):
    root = str(tmp_path / "tables")
    _copy_tables(sf001, root, ["picking_details", "cleaning_tours", "tag_log", "tag_inventory",
                               "processed_ledger", "skipped_tags"])
    staged = spark.read.schema(HANDHELD_SUBMISSIONS).parquet(os.path.join(sf001, "handheld_submissions.parquet"))
    folder = os.path.join(root, "handheld_submissions.parquet")
    staged.filter(F.col("seq") % 2 == 0).write.mode("append").parquet(folder)
    state, cp = str(tmp_path / "state"), str(tmp_path / "cp")
    inventory.start_inventory_refresh(spark, root, state, cp, RUN).awaitTermination()
    first = inventory.latest_tables(spark, root, state)
    n_first = first["tag_log"].count()
    staged.filter(F.col("seq") % 2 == 1).write.mode("append").parquet(folder)
    inventory.start_inventory_refresh(spark, root, state, cp, RUN).awaitTermination()
    second = inventory.latest_tables(spark, root, state)
    # every submission was exploded exactly once over the two batches
    refresh.run_refresh(spark, sf001, str(tmp_path / "once"), RUN)
    total = spark.read.parquet(str(tmp_path / "once" / "tag_log.parquet")).count()
    assert n_first < second["tag_log"].count() == total
    assert second["handheld_submissions"].count() == staged.count()


def test_inventory_stream_repeats_a_batch_that_broke_off(spark, sf001, tmp_path, monkeypatch):
    state, cp = str(tmp_path / "state"), str(tmp_path / "cp")

    def break_off(*_):
        raise RuntimeError("made up for the test")

    for step in ("pending_work", "new_entries", "merge_work"):  # between two writes each
        with monkeypatch.context() as m:
            m.setattr(refresh, step, break_off)
            with pytest.raises(StreamingQueryException, match="made up"):
                inventory.start_inventory_refresh(spark, sf001, state, cp, RUN).awaitTermination()
        found = inventory.latest_tables(spark, sf001, state)
        assert found["handheld_submissions"].count() == 0  # as before the first batch
    inventory.start_inventory_refresh(spark, sf001, state, cp, RUN).awaitTermination()
    refresh.run_refresh(spark, sf001, str(tmp_path / "once"), RUN)
    for name, table in inventory.latest_tables(spark, sf001, state).items():
        once = spark.read.parquet(str(tmp_path / "once" / f"{name}.parquet"))
        assert rows_of_spark(table) == rows_of_spark(once.select(table.columns)), name


def test_reader_ingest_stream_exactly_once(spark, sf001, tmp_path):
    base = str(tmp_path)
    for _ in range(2):
        q = ingest.start_reader_ingest(spark, sf001, f"{base}/reads", f"{base}/rejects", f"{base}/cp")
        q.awaitTermination()
    got = ingest.read_sink(spark, f"{base}/reads", STAGED_READ)
    assert rows_of_spark(got) == rows_of_spark(readers.ingest_reader_messages(spark, sf001))
    rejects = spark.read.parquet(f"{base}/rejects/batch_id=*")
    assert rejects.count() == readers.ingest_reads(
        spark.read.parquet(os.path.join(sf001, "reader_messages.parquet"))).rejected.count()


def _reads(spark, folder, rows):
    spark.createDataFrame(rows, TAG_READS).write.mode("append").parquet(folder)


def _read(seq, t, hk="R1", epc="E1"):
    return (seq, f"id{seq}", t.isoformat(), hk, epc, "C", "1", "1", "24", False, False)


def test_settled_reads_emit_closed_windows_once(spark, tmp_path):
    root = str(tmp_path / "tables")
    folder = os.path.join(root, "tag_reads.parquet")
    t0 = dt.datetime(2026, 1, 5, 10, 0)
    _reads(spark, folder, [_read(1, t0 + dt.timedelta(minutes=1)), _read(2, t0 + dt.timedelta(minutes=7)),
                           _read(3, t0 + dt.timedelta(minutes=16), epc=None)])
    sink, cp = str(tmp_path / "sink"), str(tmp_path / "cp")
    reads.start_settled_reads(spark, root, sink, cp, delay="15 minutes").awaitTermination()
    # a late sentinel an hour on moves the watermark past the first two windows
    _reads(spark, folder, [_read(9, t0 + dt.timedelta(hours=1))])
    reads.start_settled_reads(spark, root, sink, cp, delay="15 minutes").awaitTermination()
    reads.start_settled_reads(spark, root, sink, cp, delay="15 minutes").awaitTermination()
    out = spark.read.parquet(sink)
    rows = sorted((r.window_start, r.epc, r.seq, r.reads) for r in out.collect())
    assert rows == [(t0, "E1", 2, 2), (t0 + dt.timedelta(minutes=15), None, 3, 1)]
    batch = reads.settled_reads(spark, root).filter(F.col("window_start") < t0 + dt.timedelta(minutes=30))
    assert sorted((r.window_start, r.epc, r.seq, r.reads) for r in batch.collect()) == rows


def test_dedupe_stream_keeps_same_reads_as_batch(spark, tmp_path):
    root = str(tmp_path / "tables")
    folder = os.path.join(root, "tag_reads.parquet")
    t0 = dt.datetime(2026, 1, 5, 10, 0)
    secs = [0, 20, 59, 60, 90, 121, 500]
    _reads(spark, folder, [_read(i, t0 + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
           + [_read(50, t0, epc="E2"), _read(51, t0 + dt.timedelta(seconds=30), epc="E2")])
    sink, cp = str(tmp_path / "sink"), str(tmp_path / "cp")
    reads.start_dedupe_reads(spark, root, sink, cp, 60).awaitTermination()
    want = {(r.epc, r.read_time) for r in dedupe_reads_ttl(spark, root, 60).collect()}
    # a later read of another tag moves the watermark past all of them
    _reads(spark, folder, [_read(99, t0 + dt.timedelta(hours=1), epc="E3")])
    reads.start_dedupe_reads(spark, root, sink, cp, 60).awaitTermination()
    got = {(r.epc, r.read_time) for r in spark.read.parquet(sink).collect()}
    assert got == want
    assert {s for e, s in got if e == "E1"} == {t0 + dt.timedelta(seconds=s) for s in (0, 60, 121, 500)}


def test_dedupe_stream_keeps_reads_that_arrive_late(spark, tmp_path):
    root, sink, cp = (str(tmp_path / n) for n in ("tables", "sink", "cp"))
    folder = os.path.join(root, "tag_reads.parquet")
    t0 = dt.datetime(2026, 1, 5, 10, 0)
    for batch in ([300, 330], [0, 280], [3600]):
        _reads(spark, folder, [_read(s, t0 + dt.timedelta(seconds=s)) for s in batch])
        reads.start_dedupe_reads(spark, root, sink, cp, 60).awaitTermination()
    got = sorted(r.read_time for r in spark.read.parquet(sink).collect())
    want = sorted(r.read_time for r in dedupe_reads_ttl(spark, root, 60).collect())
    assert got == want[:-1] == [t0, t0 + dt.timedelta(seconds=280)]
    assert want[-1] == t0 + dt.timedelta(seconds=3600)  # still waits for the watermark


def test_skip_alert_stream(spark, tmp_path):
    root = str(tmp_path / "tables")
    folder = os.path.join(root, "skipped_tags.parquet")
    at = dt.datetime(2026, 1, 5, 10, 5)
    rows = [(f"l{i % 3}", None, "receiving", "missing field(s)", at, at + dt.timedelta(minutes=i % 50))
            for i in range(5)]
    spark.createDataFrame(rows, SKIPPED_TAGS).write.parquet(folder)
    sink, cp = str(tmp_path / "sink"), str(tmp_path / "cp")
    alerts.start_skip_alerts(spark, root, sink, cp, threshold=3).awaitTermination()
    late = [("x", None, "picking", None, at, at + dt.timedelta(hours=3))]
    spark.createDataFrame(late, SKIPPED_TAGS).write.mode("append").parquet(folder)
    alerts.start_skip_alerts(spark, root, sink, cp, threshold=3).awaitTermination()
    alerts.start_skip_alerts(spark, root, sink, cp, threshold=3).awaitTermination()
    out = [(r.log_type, r.reason, r.skips) for r in spark.read.parquet(sink).collect()]
    assert out == [("receiving", "missing field(s)", 5)]
