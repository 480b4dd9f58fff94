"""Hand-worked cases for each pipeline, on small tables built in the test.

The tag ids, log ids and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagflow.plans.picking import sync_picking
from tagflow.plans.readers import ingest_reads, reads_by_id, reads_latest
from tagflow.plans.receiving import apply_stage, sync_handheld
from tagflow.plans.stock import sync_stock
from tagflow.schemas import (
    CLEANING_TOURS, HANDHELD_SUBMISSIONS, PICKING_DETAILS, PROCESSED_LEDGER, READER_MESSAGES,
    READ_LOG, SKIPPED_TAGS, STOCK_BALANCES, STOCK_ENTRIES, TAG_INVENTORY, TAG_LOG, TAG_READS,
)
from tagflow.plans.refresh import appended_rows

RUN = "2025-04-07 15:00:00"
LOCAL = dt.datetime(2025, 4, 8, 0, 0)


def inv_rows(*tags, epc=None):
    return [(t, "initial", (epc or {}).get(t), None, None, None, None) for t in tags]


def as_log(spark, sync_log, kind):
    return appended_rows(sync_log, kind, spark.createDataFrame([], TAG_LOG))


def test_receiving_case(spark):
    staging = spark.createDataFrame([
        (1, "s1", "A, B,,A", "W1", "L1", False),
        (2, "s2", "B,Z", "W2", "L2", False),
        (3, "s3", "C", "", "L3", False),
        (4, "s4", " , ", "W1", "L1", False),
        (5, "s5", "D", "W1", "L1", False),
        (6, "s6", "D", "W1", "L1", None),
    ], HANDHELD_SUBMISSIONS)
    skipped = spark.createDataFrame([], SKIPPED_TAGS)
    s = sync_handheld(staging, skipped, RUN)
    log = s.log.collect()
    assert len(log) == 7
    assert {r.received_at for r in log} == {LOCAL}
    flagged = {r.seq for r in s.staging.collect() if r.processed}
    assert flagged == {1, 2, 3, 5}
    skips = s.skips.collect()
    assert [(r.log_id, r.reason) for r in skips] == [("s4", "empty rfid list")]

    inventory = spark.createDataFrame(inv_rows("A", "B", "C", "D", epc={"A": "OLD"}), TAG_INVENTORY)
    ledger = spark.createDataFrame([("s5", "D", "receiving", None), ("s2", "B", "picking", None)],
                                   PROCESSED_LEDGER)
    r = apply_stage(as_log(spark, s.log, "small"), inventory, ledger, skipped, "receive_small", RUN)
    inv = {row.rfid_id: row for row in r.inventory.collect()}
    assert (inv["A"].status, inv["A"].epc, inv["A"].wh_name, inv["A"].listing_id) == ("receiving", "A", "W1", "L1")
    assert inv["A"].hardwareKey == "AppSheet"
    assert inv["A"].read_timestamp == "2025-04-08 00:00:00.000000"
    assert (inv["B"].wh_name, inv["B"].listing_id) == ("W2", "L2")
    assert inv["C"].status == "initial" and inv["D"].status == "initial"
    assert "Z" not in inv and r.inventory.count() == 4
    assert r.ledger.count() == 5
    assert [(x.log_id, x.rfid_id, x.reason) for x in r.skips.collect()] == [("s3", "C", "missing field(s)")]
    summary = r.summary.first()
    assert (summary.pending, summary.valid, summary.invalid, summary.matched, summary.unmatched) == (6, 5, 1, 2, 1)


def test_receiving_twice_changes_nothing(spark):
    staging = spark.createDataFrame([(1, "s1", "A,B", "W1", "L1", False)], HANDHELD_SUBMISSIONS)
    skipped = spark.createDataFrame([], SKIPPED_TAGS)
    s = sync_handheld(staging, skipped, RUN)
    again = sync_handheld(s.staging, skipped, RUN)
    assert again.log.count() == 0
    inventory = spark.createDataFrame(inv_rows("A", "B"), TAG_INVENTORY)
    ledger = spark.createDataFrame([], PROCESSED_LEDGER)
    log = as_log(spark, s.log, "small")
    r1 = apply_stage(log, inventory, ledger, skipped, "receive_small", RUN)
    led1 = ledger.unionByName(r1.ledger)
    r2 = apply_stage(log, r1.inventory, led1, skipped, "receive_small", RUN)
    assert sorted(r2.inventory.collect()) == sorted(r1.inventory.collect())
    assert r2.ledger.count() == 0


def test_picking_case(spark):
    tours = spark.createDataFrame([(1, "c1", "L7", "Room7"), (2, "c1", "L8", "Room8"),
                                   (3, "c3", "L9", "Room9")], CLEANING_TOURS)
    details = spark.createDataFrame([
        (1, None, "c1", "BathMat", "A", False, False),
        (2, "p1", "c1", "END", "A,B,B", False, False),
        (3, "p2", "c2", "END", "A", False, False),
        (4, "p3", "c3", "END", "B", False, True),
    ], PICKING_DETAILS)
    skipped = spark.createDataFrame([], SKIPPED_TAGS)
    s = sync_picking(details, tours, skipped, RUN)
    log = s.log.collect()
    assert len(log) == 3 and {(r.listing_id, r.warehouse_name) for r in log} == {("L7", "Room7")}
    st = {r.seq: r for r in s.staging.collect()}
    assert st[1].is_formatted and st[2].is_formatted and st[1].log_id == "p1" and st[2].log_id == "p1"
    assert not st[3].is_formatted and not st[4].is_formatted
    assert [(r.log_id, r.reason) for r in s.skips.collect()] == [("p2", "unknown cleaning_id")]

    inventory = spark.createDataFrame(inv_rows("A", "B", epc={"A": "OLD"}), TAG_INVENTORY)
    ledger = spark.createDataFrame([], PROCESSED_LEDGER)
    r = apply_stage(as_log(spark, s.log, "picking"), inventory, ledger, skipped, "apply_picking", RUN)
    inv = {row.rfid_id: row for row in r.inventory.collect()}
    assert (inv["A"].status, inv["A"].epc, inv["A"].listing_id, inv["A"].wh_name) == ("Picking", "OLD", "L7", "Room7")
    assert (inv["B"].status, inv["B"].epc, inv["B"].hardwareKey) == ("Picking", "B", "AppSheet")
    assert r.ledger.count() == 3
    assert {x.processed_at for x in r.ledger.collect()} == {dt.datetime(2025, 4, 7, 15, 0)}


def _entry(tid, wh, cat, bathmat=None, bathtowel=None, tick=None):
    cells = [bathmat, bathtowel, None, None, None, None, None, None, None]
    return (tid, "2025/04/07", "u1", wh, wh, cat, *cells, tick)


def test_stock_case(spark):
    stock = spark.createDataFrame([
        (1, "W1", "402117", 10, dt.date(2025, 1, 1)),
        (2, "W1", "402118", None, dt.date(2025, 1, 1)),
        (3, "W1", "402119", 5, dt.date(2025, 1, 1)),
    ], STOCK_BALANCES)
    entries = spark.createDataFrame([
        _entry("t1", "W1", "1_通常入庫", "5", "２"),
        _entry("t2", "W1", "3_通常出庫", "5", "7"),
        _entry("t3", "W1", "1_通常入庫", "100", "1.5", tick="✔️"),
        _entry("t4", "W1", "9_other", "9"),
        _entry("t5", "W2", "5_不具合品", "3", "0"),
    ], STOCK_ENTRIES)
    r = sync_stock(entries, stock, RUN)
    out = {x.SKU: x for x in r.stock.collect()}
    assert out["402117"].current_quantity == 10 and out["402117"].recorded_at == dt.date(2025, 4, 8)
    assert out["402118"].current_quantity == -5
    assert out["402119"].current_quantity == 5 and out["402119"].recorded_at == dt.date(2025, 1, 1)
    assert r.vertical.count() == 6
    assert r.matched_cells.first()[0] == 4
    ticked = {x.transaction_id for x in r.entries.collect() if x.tick == "✔️"}
    assert ticked == {"t1", "t2", "t3", "t5"}
    assert [(u.warehouse_id, u.SKU, u.delta) for u in r.unmatched.collect()] == [("W2", "402117", -3)]


def test_reader_case(spark):
    at = dt.datetime(2025, 4, 7, 1, 0)
    # made-up reader messages: one good, one with no records, one without a reader, one not JSON
    msgs = spark.createDataFrame([
        (1, at, '{"commandCode":"C","hardwareKey":"R1","tagRecNums":"3","tagRecords":[{"Epc":"A"},{"Epc":"B"},{}]}'),
        (2, at, '{"commandCode":"C","hardwareKey":"R1","tagRecNums":"0","tagRecords":[]}'),
        (3, at, '{"commandCode":"C","tagRecNums":"1","tagRecords":[{"Epc":"A"}]}'),
        (4, at, '{"commandCode":"C",'),
    ], READER_MESSAGES)
    out = ingest_reads(msgs)
    reads = out.reads.collect()
    assert len(reads) == 3 and sum(r.epc is None for r in reads) == 1
    assert {r.read_timestamp for r in reads} == {"2025-04-07T10:00:00.000000"}
    assert out.rejected.count() == 3

    def read(seq, rid, hk, epc, t):
        return (seq, rid, f"2025-04-07T{t}:00", hk, epc, "C", "1", "1", "24", False, False)
    staged = spark.createDataFrame([read(1, "r1", "R1", "A", "10:00"), read(2, "r2", "R1", "A", "10:05"),
                                    read(3, "r3", "R2", "A", "10:01"), read(4, "r4", "R1", "B", "10:02")],
                                   TAG_READS)
    latest = reads_latest(staged)
    assert sorted(r.id for r in latest.log.collect()) == ["r2", "r3", "r4"]
    assert all(r.processed for r in latest.staging.collect())
    logged = spark.createDataFrame([(1, "r1", None, "R1", None, None, None, None, None, False)], READ_LOG)
    by_id = reads_by_id(staged, logged, ["R1"])
    assert sorted(r.id for r in by_id.collect()) == ["r2", "r4"]


def test_validation_splits_every_row(spark, sf001):
    from tagflow.jobs import JOBS
    v = JOBS["validate_tag_log"](spark, sf001)
    total = spark.read.parquet(f"{sf001}/tag_log.parquet").count()
    assert v.count() == total
    assert v.filter(F.col("valid")).count() + v.filter(~F.col("valid")).count() == total
